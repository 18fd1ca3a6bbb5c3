"""Places of tickets that have no coordinates yet: splitting and search texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text

#: Words that say where at a place something stood, in removal order.
POSITION_WORDS = (
    "주변", "부근", "인근", "일원", "일대", "앞", "뒤", "옆", "건너편", "맞은편", "근처", "정류장",
    "승강장", "BRT", "사거리", "삼거리", "교차로", "입구", "출구", "방향", "방면",
)
EXPORT_PREFIX = r"^D_[Nn]ame\s*"
#: Road name, then its number if one follows, and the side street of that number.
ROAD_ADDRESS = r"^([가-힣0-9]+(?:로|길)(?: ?[0-9]+(?:번길)?)?)"
#: District name and the lot number that follows it.
LOT_ADDRESS = r"^([가-힣0-9]+(?:동|읍|면|리) ?[0-9]+)"


def with_parts(places: DataFrame) -> DataFrame:
    """Add to each ``place_text`` its form without export prefix and tail
    (``stripped``), without position words (``cleaned``), and the address and
    building name in it. Empty parts are null."""
    bare = F.regexp_replace(text.strip_blanks(F.col("place_text")), EXPORT_PREFIX, "")
    stripped = text.strip_blanks(F.substring_index(text.remove_brackets(bare), "-", 1))
    found = places.withColumn("stripped", stripped)
    found = found.withColumn("cleaned", text.collapse_blanks(text.remove_words_anywhere(F.col("stripped"), POSITION_WORDS)))
    cut = lambda pattern: text.empty_to_null(F.regexp_extract("cleaned", pattern, 1))
    found = found.withColumn("address", F.coalesce(cut(ROAD_ADDRESS), cut(LOT_ADDRESS)))
    rest = F.substring(F.col("cleaned"), F.coalesce(F.length("address"), F.lit(0)) + 1, F.length("cleaned"))
    return found.select(
        *places.columns,
        text.empty_to_null(F.col("stripped")).alias("stripped"),
        text.empty_to_null(F.col("cleaned")).alias("cleaned"),
        "address",
        text.empty_to_null(text.strip_blanks(rest)).alias("building"),
    )


def split_places(exports: DataFrame) -> DataFrame:
    """The parts of each distinct place."""
    return with_parts(exports.select("place_text").where("place_text IS NOT NULL").distinct())


def lookup_requests(events: DataFrame) -> DataFrame:
    """One row per search text with the number of tickets that need it.

    Repeated tickets count once. The tickets are counted before any join or
    distinct, so a busy place is one row from each task.
    """
    place, dong = text.strip_blanks(F.col("place_text")), F.coalesce(text.strip_blanks(F.col("dong")), F.lit(""))
    lacking = events.where(F.col("lat").isNull() | F.col("lng").isNull()).where(place != "").dropDuplicates(["event_id"])
    wanted = F.when((dong == "") | F.contains(place, dong), place).otherwise(F.concat_ws(" ", dong, place))
    query = text.collapse_blanks(text.region_query(F.col("region_code"), wanted))
    return lacking.groupBy("region_code", query.alias("query")).agg(F.count(F.lit(1)).alias("tickets"))
