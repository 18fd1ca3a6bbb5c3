"""Contract tables: raw inputs cleaned into the typed tables the index reads.

* tickets (enforcement contract): one row per ticket, parsed time, weekday,
  geocode status
* apartments: regional complexes with parking count, open flag, idle spaces
* cells: polygon rings reduced to centroid, bounds and area
* air: distinct readings with parsed hour labels, and the per station, month
  and hour contract with imputed gaps
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text, timeparse
from ..functions.geometry import ring_geometry
from ..operators.joins import broadcast_bounded
from ..operators.sequence import sequence_numbers
from ..session import cut_lineage

SUCCESS = "성공"  # geocoded
FAILURE = "실패"  # not geocoded

# Idle-space rates: share of parking spaces free in the day (commuters away by car).
# bucheon 0.301; pyeongchon = commute rate 0.788 x car share 105529 / 259171.
IDLE_RATES = {"bucheon": 0.301, "pyeongchon": 0.788 * 105529 / 259171}
DEFAULT_IDLE_RATE = 0.301
# Words that mark a complex as open to outside parkers ("open", "allowed", "Y").
OPEN_WORDS = ("개방", "허용", "Y")

ANALYSIS_YEAR = 2025


# --------------------------------------------------------------------- tickets
def tickets(events: DataFrame) -> DataFrame:
    """Distinct tickets with parsed time and cleaned place text.

    Keeps every raw column the downstream jobs read (type, dong, arrival time).
    Rows equal in event_id are copies, so one row per id is kept.
    """
    return parsed_tickets(events.dropDuplicates(["event_id"]))


def one_row_per_ticket(events: DataFrame) -> DataFrame:
    """``events`` with one row per event_id, for jobs that read whole tables.

    The repeated ids are found first, so only their rows are sorted and
    shuffled whole; all other rows stay where they are. Nearly every id is
    different, so ids are counted behind the shuffle only, in as many parts as
    the session shuffles into: counting before it would hold them all and save nothing.
    """
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = events.select(F.col("event_id").alias("_id")).repartition(parts, "_id")
    repeated = cut_lineage(ids.groupBy("_id").count().where("count > 1").select("_id"))
    same = F.col("event_id").eqNullSafe(F.col("_id"))
    return events.join(repeated, same, "left_anti").union(events.join(repeated, same, "left_semi").dropDuplicates(["event_id"]))


def parsed_tickets(t: DataFrame) -> DataFrame:
    """Ticket rows with parsed time and cleaned place text."""
    enforced_at = timeparse.parse_ticket_time(F.col("enforced_text"))
    return t.select(
        "event_id",
        "region_code",
        enforced_at.alias("enforced_at"),
        F.regexp_replace(F.col("place_text"), r"\s+", " ").alias("_p"),
        F.col("place_text").alias("raw_place_text"),
        "dong",
        "enforcement_type",
        "lat",
        "lng",
        "grid_code",
        "loaded_at",
    ).select(
        "event_id",
        "region_code",
        "enforced_at",
        timeparse.weekday_short(F.col("enforced_at")).alias("day_of_week"),
        text.strip_blanks(F.col("_p")).alias("place_text"),
        "raw_place_text",
        "dong",
        "enforcement_type",
        "lat",
        "lng",
        "grid_code",
        F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.lit(SUCCESS))
        .otherwise(F.lit(FAILURE))
        .alias("geocode_status"),
        "loaded_at",
    )


ENFORCEMENT_COLUMNS = (
    "event_id",
    "region_code",
    "enforced_at",
    "day_of_week",
    "place_text",
    "lat",
    "lng",
    "grid_code",
    "geocode_status",
)


def enforcement_contract(events: DataFrame) -> DataFrame:
    return tickets(events).select(*ENFORCEMENT_COLUMNS)


# ------------------------------------------------------------------ apartments
def _rate_column(rates: Mapping[str, float], default: float):
    expr = F.lit(default)
    for region, rate in rates.items():
        expr = F.when(F.col("region_code") == region, F.lit(float(rate))).otherwise(expr)
    return expr


def parking_count(c):
    """Parking spaces as text -> int; commas dropped; anything else gives 0."""
    digits = text.strip_blanks(F.regexp_replace(c, ",", ""))
    return F.coalesce(F.when(digits.rlike("^[0-9]+$"), digits.try_cast("int")), F.lit(0))


def apartments(complexes: DataFrame, idle_rate_pangyo: float = DEFAULT_IDLE_RATE) -> DataFrame:
    """Regional complexes: parking count, open flag, estimated idle spaces."""
    rates = dict(IDLE_RATES)
    rates["pangyo"] = idle_rate_pangyo
    a = complexes.filter(F.col("region_code").isNotNull())
    jibun = text.first_comma_part(F.col("jibun_address"))
    total = parking_count(F.col("total_parking"))
    is_open = text.contains_any(F.col("open_above"), OPEN_WORDS) | text.contains_any(
        F.col("open_below"), OPEN_WORDS
    )
    return a.select(
        "kapt_code",
        "region_code",
        F.trim(F.col("complex_name")).alias("name"),
        F.when(jibun != "", jibun).otherwise(F.col("road_address")).alias("address"),
        "lat",
        "lng",
        total.alias("total_parking"),
        F.when(is_open, F.lit("Y")).otherwise(F.lit("N")).alias("is_open"),
        F.bround(total * _rate_column(rates, DEFAULT_IDLE_RATE), 0).cast("int").alias("open_count"),
        "jibun_address",
    )


APARTMENT_COLUMNS = (
    "kapt_code",
    "region_code",
    "name",
    "address",
    "lat",
    "lng",
    "total_parking",
    "is_open",
    "open_count",
)


def apartment_contract(complexes: DataFrame, idle_rate_pangyo: float = DEFAULT_IDLE_RATE) -> DataFrame:
    return apartments(complexes, idle_rate_pangyo).select(*APARTMENT_COLUMNS)


# ----------------------------------------------------------------------- cells
def cell_geometry(polygons: DataFrame) -> DataFrame:
    """One row per (region_code, grid_code): centroid, bounds, ring area."""
    g = polygons.dropDuplicates(["region_code", "grid_code"])
    return g.select("region_code", "grid_code", ring_geometry(F.col("ring")).alias("g")).select(
        "region_code", "grid_code", "g.*"
    )


def cell_centres(polygons: DataFrame) -> DataFrame:
    return cell_geometry(polygons).select("region_code", "grid_code", "center_lat", "center_lng")


CELL_AREA_KM2 = 0.01  # a 100 m x 100 m cell


def cell_contract(polygons: DataFrame, boxes: DataFrame | None = None) -> DataFrame:
    """Cells whose centre lies inside the region box, numbered per region.

    ``boxes``: region_code, min_lat, max_lat, min_lng, max_lng (inclusive);
    default keeps every cell.
    """
    g = cell_geometry(polygons)
    if boxes is not None:
        b = broadcast_bounded(
            boxes.select(
                "region_code",
                F.col("min_lat").alias("_b_min_lat"),
                F.col("max_lat").alias("_b_max_lat"),
                F.col("min_lng").alias("_b_min_lng"),
                F.col("max_lng").alias("_b_max_lng"),
            )
        )
        g = g.join(b, "region_code").filter(
            F.col("center_lat").between(F.col("_b_min_lat"), F.col("_b_max_lat"))
            & F.col("center_lng").between(F.col("_b_min_lng"), F.col("_b_max_lng"))
        )
    numbered = sequence_numbers(g, ["region_code"], [F.col("grid_code").asc()], name="grid_id")
    return numbered.select(
        "region_code",
        "grid_code",
        F.col("grid_id").cast("long").alias("grid_id"),
        "center_lat",
        "center_lng",
        "min_lat",
        "min_lng",
        "max_lat",
        "max_lng",
        F.lit(CELL_AREA_KM2).alias("area_km2"),
        F.lit(CELL_AREA_KM2).alias("effective_area_km2"),
    )


# ------------------------------------------------------------------------- air
READING_KEY = ["station_code", "source_file", "measured_text"]
READING_VALUES = ("pm10", "pm25", "o3", "no2", "co", "so2")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per station, report file and label.

    A short label has no year of its own, so the file belongs to the key:
    equal labels in the files of two years are two readings. Exact repeats collapse to one row. Copies of one reading that disagree
    are resolved to a single row deterministically: the copy with the most
    non-null pollutant values, then the larger values in column order.
    """
    filled = sum((F.col(c).isNotNull().cast("int") for c in READING_VALUES), F.lit(0))
    best = F.max(F.struct(filled.alias("_filled"), *[F.col(c) for c in READING_VALUES])).alias("_r")
    # Copies are few: rows are brought together first and sorted once, not on both sides of the shuffle.
    # The sort compares one number for most rows, not the texts of the key.
    number = F.xxhash64(*READING_KEY).alias("_key")
    return readings.repartition(*READING_KEY).groupBy(number, *READING_KEY).agg(best).select(
        *READING_KEY, *[F.col(f"_r.{c}").alias(c) for c in READING_VALUES]
    )


def air_readings(readings: DataFrame, midnight: str = "next_day") -> DataFrame:
    """Distinct readings (one per station, file and label) with parsed hour labels."""
    r = distinct_readings(readings)
    ts = timeparse.parse_air_label(F.col("measured_text"), F.col("source_file"), midnight)
    return r.withColumn("measured_at", ts).select(
        "*",
        F.year("measured_at").alias("analysis_year"),
        F.month("measured_at").alias("analysis_month"),
        F.hour("measured_at").alias("hour_of_day"),
    )


def air_time_labels(readings: DataFrame, midnight: str = "next_day") -> DataFrame:
    return air_readings(readings, midnight).select(
        *READING_KEY, "measured_at", "analysis_year", "analysis_month", "hour_of_day"
    )


def with_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    s = stations.select(
        "station_code",
        "station_name",
        "region_code",
        "station_kind",
        F.col("lat").alias("station_lat"),
        F.col("lng").alias("station_lng"),
    )
    return readings.join(s, "station_code", "left")


def air_contract(readings: DataFrame, stations: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    """Per station, month and hour mean NO2 and CO, gaps filled from the region."""
    r = air_readings(readings).filter(F.col("analysis_year") == year)
    means = r.groupBy("station_code", "analysis_month", "hour_of_day").agg(
        F.avg("no2").alias("no2"), F.avg("co").alias("co")
    )
    m = with_station(means, stations)
    by_hour = Window.partitionBy("region_code", "analysis_month", "hour_of_day")
    by_month = Window.partitionBy("region_code", "analysis_month")
    filled = m.select(
        "*",
        *[
            F.coalesce(F.col(c), F.avg(c).over(by_hour), F.avg(c).over(by_month)).alias(f"_{c}")
            for c in ("no2", "co")
        ],
    )
    return filled.select(
        "station_code",
        "station_name",
        "region_code",
        F.col("station_lat").alias("lat"),
        F.col("station_lng").alias("lng"),
        "analysis_month",
        "hour_of_day",
        F.make_timestamp_ntz(
            F.lit(year), F.col("analysis_month"), F.lit(1), F.col("hour_of_day"), F.lit(0), F.lit(0)
        ).alias("measured_at"),
        F.col("_no2").alias("no2"),
        F.col("_co").alias("co"),
    )
