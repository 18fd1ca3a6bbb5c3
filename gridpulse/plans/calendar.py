"""Calendar jobs: working-day filters, weekday labels, annual collapse, ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeparse
from ..operators.joins import broadcast_bounded
from ..operators.sequence import sequence_numbers
from . import contracts

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2026, 1, 1)


def working_day_tickets(
    tickets: DataFrame, holidays: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Tickets in [start, end) on Monday to Friday, not on a holiday of every
    region (null region) or of the ticket's own region."""
    t = tickets.filter(
        (F.col("enforced_at") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
        & (F.col("enforced_at") < F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz"))
        & (F.weekday("enforced_at") <= 4)
    ).withColumn("_date", F.to_date("enforced_at"))
    everywhere = broadcast_bounded(
        holidays.filter(F.col("region_code").isNull()).select(F.col("holiday_date").alias("_date")).distinct()
    )
    regional = broadcast_bounded(
        holidays.filter(F.col("region_code").isNotNull())
        .select(F.col("holiday_date").alias("_date"), "region_code")
        .distinct()
    )
    return (
        t.join(everywhere, "_date", "left_anti")
        .join(regional, ["_date", "region_code"], "left_anti")
        .drop("_date")
    )


def weekday_holiday_filter(tickets: DataFrame, holidays: DataFrame, **period) -> DataFrame:
    return working_day_tickets(tickets, holidays, **period).select("event_id", "region_code", "enforced_at")


def working_dates(tickets: DataFrame, holidays: DataFrame, **period) -> DataFrame:
    return (
        working_day_tickets(tickets, holidays, **period)
        .select("region_code", F.to_date("enforced_at").alias("_date"))
        .distinct()
    )


def working_day_readings(
    readings: DataFrame, stations: DataFrame, tickets: DataFrame, holidays: DataFrame, **period
) -> DataFrame:
    r = contracts.with_station(contracts.air_readings(readings, "next_day"), stations).withColumn(
        "_date", F.to_date("measured_at")
    )
    dates = working_dates(tickets, holidays, **period)
    return r.join(dates, ["region_code", "_date"], "left_semi").select("station_code", "measured_at", "no2", "co")


def day_category_labels(tickets: DataFrame) -> DataFrame:
    t = tickets.filter(F.col("enforced_at").isNotNull())
    ts = F.col("enforced_at")
    return t.select(
        "event_id",
        timeparse.weekday_long(ts).alias("day_name"),
        timeparse.day_type(ts).alias("day_type"),
        timeparse.week_part(ts).alias("week_part"),
    )


def ticket_sequence_ids(tickets: DataFrame) -> DataFrame:
    """enforcement_id 1..n per region by enforced_at (nulls last), then event_id."""
    numbered = sequence_numbers(
        tickets.select("event_id", "region_code", "enforced_at"),
        ["region_code"],
        [F.col("enforced_at").asc_nulls_last(), F.col("event_id").asc()],
        name="enforcement_id",
    )
    return numbered.select("event_id", "region_code", "enforcement_id")


def month_days(spark: SparkSession, year: int, month: int) -> DataFrame:
    """Per weekday (0 = Monday) the dates of that month with it, in date order."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(nxt - dt.timedelta(days=1)))).alias("day")
    )
    return days.groupBy(F.weekday("day").alias("_wd")).agg(F.array_sort(F.collect_list("day")).alias("_days"))


def annual_collapse(tickets: DataFrame, year: int = 2025, placeholder_month: int = 10) -> DataFrame:
    """Move a year of tickets into one month, keeping weekday and time of day,
    spread round-robin over that month's days with the same weekday."""
    spark = tickets.sparkSession
    t = tickets.filter(F.year("enforced_at") == year).withColumn("_wd", F.weekday("enforced_at"))
    numbered = sequence_numbers(
        t.select("event_id", "region_code", "enforced_at", "day_of_week", "_wd"),
        ["region_code", "_wd"],
        [F.col("enforced_at").asc(), F.col("event_id").asc()],
        name="_k",
    )
    days = F.broadcast(month_days(spark, year, placeholder_month))
    j = numbered.join(days, "_wd", "left")
    k = F.col("_k") - 1
    target = F.element_at(F.col("_days"), (F.pmod(k, F.size("_days")) + 1).cast("int"))
    seconds = (
        F.hour("enforced_at") * 3600 + F.minute("enforced_at") * 60 + F.second("enforced_at")
    )
    new_ts = F.to_timestamp_ntz(F.date_format(target, "yyyy-MM-dd")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds
    )
    return j.select(
        "event_id",
        "region_code",
        F.col("enforced_at").alias("source_enforced_at"),
        new_ts.alias("enforced_at"),
        "day_of_week",
    )


def collapse_distribution_check(collapsed: DataFrame) -> DataFrame:
    before = collapsed.groupBy(
        "region_code", timeparse.weekday_short(F.col("source_enforced_at")).alias("day_of_week")
    ).agg(F.count(F.lit(1)).alias("before"))
    after = collapsed.groupBy(
        "region_code", timeparse.weekday_short(F.col("enforced_at")).alias("day_of_week")
    ).agg(F.count(F.lit(1)).alias("after"))
    j = before.join(after, ["region_code", "day_of_week"], "full_outer")
    b = F.coalesce(F.col("before"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("after"), F.lit(0)).cast("long")
    return j.select("region_code", "day_of_week", b.alias("before"), a.alias("after"), (b == a).alias("equal"))
