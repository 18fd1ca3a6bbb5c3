"""Air quality jobs: time labels, gap filling, corrections, profiles, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.impute import group_means, join_means, limited_interpolation, tiered_fill
from . import contracts

ANALYSIS_YEAR = contracts.ANALYSIS_YEAR
ROAD_NAME_MARKS = ("도로변", "_road_")  # "roadside" in report names


def parsed_readings(readings: DataFrame, midnight: str = "next_day") -> DataFrame:
    return contracts.air_readings(readings, midnight).filter(F.col("measured_at").isNotNull())


def interpolated(readings: DataFrame, limit: int = 2) -> DataFrame:
    r = parsed_readings(readings)
    # The label breaks ties of two labels naming the same hour, so positions are total.
    return limited_interpolation(r, ["station_code"], ["measured_at", "measured_text", "source_file"], ["no2", "co"], limit)


def air_limited_interpolation(readings: DataFrame, limit: int = 2) -> DataFrame:
    return interpolated(readings, limit).select("station_code", "measured_at", "no2", "co")


def air_gap_fill(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Interpolation, then station-month-hour mean, region-month-hour mean and
    region mean, all taken over the interpolated values."""
    r = contracts.with_station(interpolated(readings), stations)
    tiers = [
        ["station_code", "analysis_month", "hour_of_day"],
        ["region_code", "analysis_month", "hour_of_day"],
        ["region_code"],
    ]
    filled = tiered_fill(r, ["no2", "co"], tiers)

    def tier_of(c):
        return F.when(F.col(f"{c}_interpolated"), F.lit(1)).otherwise(
            F.when(F.col(f"{c}_tier") > 0, F.col(f"{c}_tier") + 1).otherwise(F.col(f"{c}_tier"))
        )

    return filled.select(
        "station_code",
        "measured_at",
        "no2",
        "co",
        F.greatest(tier_of("no2"), tier_of("co")).alias("tier"),
    )


def air_ingest_imputation(readings: DataFrame, stations: DataFrame) -> DataFrame:
    r = contracts.with_station(parsed_readings(readings), stations)
    tiers = [["region_code", "analysis_month", "hour_of_day"], ["region_code", "analysis_month"]]
    return tiered_fill(r, ["no2", "co"], tiers).select("station_code", "measured_at", "no2", "co")


def station_from_file_name(readings: DataFrame) -> DataFrame:
    files = readings.select("source_file").distinct()
    name = F.trim(F.regexp_extract(F.col("source_file"), r"^([^(_]*)", 1))
    road = F.lit(False)
    for mark in ROAD_NAME_MARKS:
        road = road | F.contains(F.col("source_file"), F.lit(mark))
    year = F.regexp_extract(F.col("source_file"), r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return files.select(
        "source_file",
        name.alias("station_name"),
        F.when(road, F.lit("road")).otherwise(F.lit("background")).alias("station_kind"),
        F.nullif(year, F.lit("")).cast("int").alias("year"),
    )


POLLUTANTS_WEEKDAY = ("pm10", "pm25", "no2", "co")


def road_side_correction_weekday(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Background readings scaled by road / background means per region,
    month, weekday and hour; road readings unchanged."""
    r = contracts.with_station(parsed_readings(readings), stations).withColumn(
        "weekday", F.weekday("measured_at")
    )
    keys = ["region_code", "analysis_month", "weekday", "hour_of_day"]
    road = group_means(r.filter(F.col("station_kind") == "road"), keys, POLLUTANTS_WEEKDAY, "_road")
    bg = group_means(r.filter(F.col("station_kind") == "background"), keys, POLLUTANTS_WEEKDAY, "_bg")
    weights = road.join(bg, keys, "inner").select(
        *keys,
        *[
            F.when(F.col(f"{c}_bg") > 0, F.col(f"{c}_road") / F.col(f"{c}_bg"))
            .when(F.col(f"{c}_bg") == 0, F.lit(1.0))
            .alias(f"{c}_w")
            for c in POLLUTANTS_WEEKDAY
        ],
    )
    j = join_means(r, weights, keys)
    is_bg = F.col("station_kind") == "background"
    return j.select(
        "station_code",
        "measured_at",
        *[F.when(is_bg, F.col(c) * F.col(f"{c}_w")).otherwise(F.col(c)).alias(c) for c in POLLUTANTS_WEEKDAY],
    )


def road_side_correction_station(
    readings: DataFrame, stations: DataFrame, reference_stations: DataFrame | None = None
) -> DataFrame:
    """NO2 and CO scaled to the reference (road) level per station, month, hour."""
    r = contracts.with_station(parsed_readings(readings), stations)
    if reference_stations is None:
        reference_stations = stations.filter(F.col("station_kind") == "road").select("station_code")
    ref_rows = r.join(reference_stations.select("station_code").distinct(), "station_code", "left_semi")
    ref = group_means(ref_rows, ["region_code", "analysis_month", "hour_of_day"], ["no2", "co"], "_ref")
    own = group_means(r, ["station_code", "analysis_month", "hour_of_day"], ["no2", "co"], "_own")
    j = join_means(join_means(r, ref, ["region_code", "analysis_month", "hour_of_day"]), own, ["station_code", "analysis_month", "hour_of_day"])

    def weight(c):
        return F.coalesce(F.when(F.col(f"{c}_own") > 0, F.col(f"{c}_ref") / F.col(f"{c}_own")), F.lit(1.0))

    return j.select("station_code", "measured_at", *[(F.col(c) * weight(c)).alias(c) for c in ("no2", "co")])


class MissingHoursError(ValueError):
    pass


def require_complete_hours(contract: DataFrame) -> None:
    """Fail when a station lacks an hour of the day in a month it reports in."""
    gaps = air_completeness(contract).where(~F.col("complete")).orderBy("station_code", "analysis_month").limit(5).collect()
    if gaps:
        found = ", ".join(f"station {r['station_code']} month {r['analysis_month']} hours {r['missing']}" for r in gaps)
        raise MissingHoursError(f"air readings lack hours: {found}")


def air_completeness(contract: DataFrame) -> DataFrame:
    g = contract.groupBy("station_code", "analysis_month").agg(
        F.countDistinct("hour_of_day").cast("int").alias("hours"),
        F.collect_set("hour_of_day").alias("_present"),
    )
    return g.select(
        "station_code",
        "analysis_month",
        "hours",
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.lit(23)), F.col("_present"))).alias("missing"),
        (F.col("hours") == 24).alias("complete"),
    )


class IncompleteAirError(ValueError):
    pass


def check_air_completeness(contract: DataFrame, allow_missing: bool = False) -> DataFrame:
    """The completeness report; raises when a station lacks an hour unless allowed."""
    report = air_completeness(contract)
    if not allow_missing:
        bad = report.filter(~F.col("complete")).orderBy("station_code", "analysis_month").limit(5).collect()
        if bad:
            detail = ", ".join(f"station {b['station_code']} month {b['analysis_month']}" for b in bad)
            raise IncompleteAirError(f"air contract lacks hours: {detail}")
    return report


def annual_air_profile(
    readings: DataFrame, stations: DataFrame, placeholder_month: int = 10, year: int = ANALYSIS_YEAR
) -> DataFrame:
    r = parsed_readings(readings).filter(F.col("analysis_year") == year)
    prof = r.groupBy("station_code", "hour_of_day").agg(
        F.bround(F.avg("no2"), 4).alias("no2"), F.bround(F.avg("co"), 4).alias("co")
    )
    return contracts.with_station(prof, stations).select(
        "station_code",
        "station_name",
        F.col("station_lat").alias("lat"),
        F.col("station_lng").alias("lng"),
        F.lit(placeholder_month).alias("analysis_month"),
        "hour_of_day",
        F.make_timestamp_ntz(
            F.lit(year), F.lit(placeholder_month), F.lit(1), F.col("hour_of_day"), F.lit(0), F.lit(0)
        ).alias("measured_at"),
        "no2",
        "co",
    )


def station_summary_stats(readings: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    r = parsed_readings(readings).filter(F.col("analysis_year") == year)
    return r.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("no2").alias("no2_min"),
        F.avg("no2").alias("no2_mean"),
        F.max("no2").alias("no2_max"),
        F.min("co").alias("co_min"),
        F.avg("co").alias("co_mean"),
        F.max("co").alias("co_max"),
    )
