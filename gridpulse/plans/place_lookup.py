"""Coordinates from place texts, by lookups in a fixed order.

Each text is expanded into all of its search texts at once, these are joined
to the lookup table in one go, and the earliest that hits wins. Work grows
with the number of distinct texts, not with the tickets that name them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text, timeparse
from ..operators.geocode import MODE_ADDRESS, MODE_KEYWORD, lookup_table
from ..operators.sequence import sequence_numbers
from . import calendar, contracts, places

EXPORT_START = dt.date(2024, 8, 1)
EXPORT_END = dt.date(2025, 8, 1)

#: Position words taken out in the last attempt at a place.
VAGUE_WORDS = ("사이", "삼거리", "방면", "방향", "부근", "인근", "주변", "앞", "뒤", "옆", "입구", "출구", "맞은편", "건너편", "근처")
LOT_START = "^[가-힣]+[동리] ?[0-9]"
ROAD_AND_REST = "^([가-힣0-9]+[로길]) (.+)$"

#: City and district written as one word, and the spelling of the address register.
DISTRICT_SPELLINGS = {
    "성남분당구": "성남시 분당구",
    "부천원미구": "부천시 원미구",
    "부천소사구": "부천시 소사구",
    "부천오정구": "부천시 오정구",
    "안양동안구": "안양시 동안구",
    "안양만안구": "안양시 만안구",
}
CITIES = {"pangyo": "성남", "bucheon": "부천", "pyeongchon": "안양"}

#: Name or number of an attempt, the kind of search, and the text to search for.
Attempt = tuple[int | str, str, Column]


def first_hits(rows: DataFrame, key: list[str], attempts: list[Attempt], lookup: DataFrame, scope: list[str]) -> DataFrame:
    """Per ``key`` that hits at all: ``attempt``, ``lat`` and ``lng`` of the first hit.

    ``attempts`` are tried in list order and may share a name. ``lookup``
    has one row per ``scope``, mode and query.
    """
    tried = F.array(
        *[
            F.struct(F.lit(i).alias("_order"), F.lit(name).alias("attempt"), F.lit(mode).alias("mode"), query.alias("query"))
            for i, (name, mode, query) in enumerate(attempts)
        ]
    )
    asked = rows.select(*key, F.inline(tried)).where("query IS NOT NULL")
    hits = asked.join(lookup, [*scope, "mode", "query"])
    best = hits.groupBy(*key).agg(F.min(F.struct("_order", "attempt", "_hit")).alias("_best"))
    return best.select(*key, "_best.attempt", "_best._hit.lat", "_best._hit.lng")


PLACE = ["region_code", "place_text"]


def five_steps(exports: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each place of the exports with its number of tickets and the step that finds it, null if none does.

    The steps: the text as written; without export prefix and tail; without
    position words; its address and building; its first word.
    """
    counted = (
        exports.where("place_text IS NOT NULL")
        .dropDuplicates(["ticket_no"])
        .groupBy(*PLACE)
        .agg(F.count("*").alias("tickets"))
    )
    parts = places.with_parts(counted.select(*PLACE))
    address, building, cleaned = F.col("address"), F.col("building"), F.col("cleaned")
    first = text.first_word(cleaned)
    found = first_hits(
        parts,
        PLACE,
        [
            (1, MODE_KEYWORD, text.strip_blanks(F.col("place_text"))),
            (2, MODE_KEYWORD, F.col("stripped")),
            (3, MODE_KEYWORD, cleaned),
            (4, MODE_KEYWORD, F.concat(address, F.lit(" "), building)),
            (4, MODE_ADDRESS, address),
            (4, MODE_KEYWORD, F.when(building.isNull(), address)),
            (5, MODE_KEYWORD, F.when(F.length(first) >= 2, first).otherwise(cleaned)),
        ],
        lookup_table(gazetteer),
        ["region_code"],
    )
    return counted.join(found, PLACE, "left").select(*PLACE, F.col("attempt").alias("step"), "lat", "lng", "tickets")


def second_attempts(looked_up: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Another search for the places that ``five_steps`` leaves without coordinates.

    Lot addresses come first, then what follows a road name, then the road,
    and last the text without any position word and with road names set apart.
    """
    open_places = looked_up.where("step IS NULL").select(*PLACE)
    cleaned = F.col("cleaned")
    bare = F.regexp_replace("stripped", "|".join(VAGUE_WORDS), "")
    parts = places.with_parts(open_places).withColumn("_bare", text.strip_blanks(F.regexp_replace(bare, "([로길])(?=[가-힣])", "$1 ")))
    part = lambda i: text.empty_to_null(F.regexp_extract(cleaned, ROAD_AND_REST, i))
    first = text.first_word(F.col("_bare"))
    found = first_hits(
        parts,
        PLACE,
        [
            (1, MODE_ADDRESS, F.when(cleaned.rlike(LOT_START), cleaned)),
            (2, MODE_KEYWORD, part(2)),
            (3, MODE_ADDRESS, part(1)),
            (4, MODE_KEYWORD, text.empty_to_null(F.col("_bare"))),
            (5, MODE_KEYWORD, F.when(F.length(first) > 2, first)),
        ],
        lookup_table(gazetteer),
        ["region_code"],
    )
    return open_places.join(found, PLACE, "left").select(*PLACE, "attempt", "lat", "lng")


def export_contract(
    exports: DataFrame, holidays: DataFrame, positions: DataFrame, start: dt.date = EXPORT_START, end: dt.date = EXPORT_END
) -> DataFrame:
    """Tickets of the exports on working days of [start, end), numbered per region in time order.

    ``positions`` holds lat and lng per region and place as written. Tickets
    without a readable date and time drop; those without coordinates stay.
    """
    clock = F.when(F.length("time_text") == 5, F.concat("time_text", F.lit(":00"))).otherwise(F.col("time_text"))
    timed = exports.dropDuplicates(["ticket_no"]).select(
        *PLACE, "ticket_no", timeparse.parse_ticket_time(F.concat("date_text", F.lit(" "), clock)).alias("enforced_at")
    )
    working = calendar.working_day_tickets(timed, holidays, start, end)
    numbered = sequence_numbers(working, ["region_code"], [F.col("enforced_at"), F.col("ticket_no")], "enforcement_id")
    # Tickets without a place skip the join: they would all meet on one key.
    named = numbered.where("place_text IS NOT NULL").join(positions.select(*PLACE, "lat", "lng"), PLACE, "left")
    unnamed = numbered.where("place_text IS NULL").withColumns({c: F.lit(None).cast("double") for c in ("lat", "lng")})
    return named.unionByName(unnamed).select(
        "region_code",
        "enforcement_id",
        "ticket_no",
        "enforced_at",
        F.lit(timeparse.DAY_TYPE_WEEKDAY).alias("day_type"),
        text.collapse_blanks(F.col("place_text")).alias("place_text"),
        "lat",
        "lng",
        F.when(F.col("lat").isNotNull(), F.lit(contracts.SUCCESS)).otherwise(F.lit(contracts.FAILURE)).alias("geocode_status"),
    )


def _respelled(address: Column) -> Column:
    for written, right in DISTRICT_SPELLINGS.items():
        address = F.replace(address, F.lit(written), F.lit(right))
    return address


def complex_positions(complexes: DataFrame, register: DataFrame) -> DataFrame:
    """Coordinates of each regional complex: its own, else by road address, lot address or name.

    ``found_by`` is given, road, lot or name, and null where nothing is found.
    """
    regional = complexes.where("region_code IS NOT NULL")
    has_position = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    given = regional.where(has_position).select("kapt_code", "region_code", "lat", "lng", F.lit("given").alias("found_by"))

    lot = text.first_comma_part(F.col("jibun_address"))
    to_number = text.empty_to_null(F.regexp_extract(lot, r"^(.+?\s[0-9]+(?:-[0-9]+)?)", 1))
    lot = text.strip_blanks(F.regexp_replace(F.coalesce(to_number, lot), "-+$", ""))
    city = F.element_at(F.create_map(*[F.lit(x) for pair in CITIES.items() for x in pair]), F.col("region_code"))
    name = F.concat(city, F.lit(" "), text.empty_to_null(text.strip_blanks(F.col("complex_name"))))
    lacking = regional.where(~has_position)
    hits = first_hits(
        lacking,
        ["kapt_code"],
        [
            ("road", MODE_ADDRESS, text.empty_to_null(_respelled(text.first_comma_part(F.col("road_address"))))),
            ("lot", MODE_ADDRESS, text.empty_to_null(_respelled(lot))),
            ("name", MODE_KEYWORD, name),
        ],
        register.groupBy("mode", "query").agg(F.min(F.struct("address_id", "lat", "lng")).alias("_hit")),
        [],
    )
    found = lacking.select("kapt_code", "region_code").join(hits, "kapt_code", "left")
    return given.union(found.select("kapt_code", "region_code", "lat", "lng", F.col("attempt").alias("found_by")))
