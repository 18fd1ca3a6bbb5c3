"""Data reports and guards over the raw and contract tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions import text


class GuardError(ValueError):
    pass


def enforcement_type_frequency(tickets: DataFrame) -> DataFrame:
    counts = tickets.groupBy("region_code", "enforcement_type").agg(F.count(F.lit(1)).alias("tickets"))
    total = Window.partitionBy("region_code")
    order = Window.partitionBy("region_code").orderBy(
        F.col("tickets").desc(), F.col("enforcement_type").asc_nulls_last()
    )
    return counts.select(
        "region_code",
        "enforcement_type",
        "tickets",
        (100.0 * F.col("tickets") / F.sum("tickets").over(total)).alias("share_pct"),
        F.row_number().over(order).alias("rank"),
    )


def missing_value_counts(named_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count per column; one aggregate pass per table."""
    out = None
    for name, df in named_tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        )
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        long = agg.selectExpr(
            f"'{name}' as table_name", "_rows as row_count", f"stack({len(cols)}, {pairs}) as (column_name, nulls)"
        ).select(
            "table_name",
            "column_name",
            F.col("row_count").cast("long"),
            F.col("nulls").cast("long"),
            F.when(F.col("row_count") > 0, 100.0 * F.col("nulls") / F.col("row_count")).alias("null_pct"),
        )
        out = long if out is None else out.unionByName(long)
    return out


def duplicate_keys(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys on more than one row, extra rows, and keys whose rows differ."""
    row = F.struct(*df.columns)
    k = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), (~F.min(row).eqNullSafe(F.max(row))).alias("_differ"))
    return k.agg(
        F.lit(name).alias("table_name"),
        F.sum("_rows").cast("long").alias("row_count"),
        F.count_if(F.col("_rows") > 1).cast("long").alias("duplicate_keys"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("extra_rows"),
        F.count_if("_differ").cast("long").alias("conflicting_keys"),
    )


def duplicate_key_check(named: Mapping[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    out = None
    for name, (df, keys) in named.items():
        part = duplicate_keys(name, df, keys)
        out = part if out is None else out.unionByName(part)
    return out


def match_rate_report(tickets: DataFrame, apartments: DataFrame) -> DataFrame:
    def rates(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("region_code").agg(
            (F.count_if(F.col("grid_code").isNotNull()) / F.count(F.lit(1))).alias(f"{prefix}_match_rate")
        )

    t = rates(tickets, "enforcement")
    a = rates(apartments.filter(F.col("region_code").isNotNull()), "apartment")
    j = t.join(a, "region_code", "full_outer")
    e = F.coalesce(F.col("enforcement_match_rate"), F.lit(0.0))
    ap = F.coalesce(F.col("apartment_match_rate"), F.lit(0.0))
    return j.select(
        "region_code",
        e.alias("enforcement_match_rate"),
        ap.alias("apartment_match_rate"),
        (e >= 0.99).alias("enforcement_passed"),
        (ap >= 1.0).alias("apartment_passed"),
    )


def referential_violations(tickets: DataFrame, cells: DataFrame) -> DataFrame:
    """Ticket cell codes unknown in their region's cell table."""
    t = tickets.filter(F.col("grid_code").isNotNull())
    bad = t.join(cells.select("region_code", "grid_code").distinct(), ["region_code", "grid_code"], "left_anti")
    return bad.groupBy("region_code", "grid_code").agg(F.countDistinct("event_id").alias("tickets"))


def raise_on_violations(violations: DataFrame) -> None:
    sample = violations.select("region_code", "grid_code").orderBy("grid_code", "region_code").limit(5).collect()
    if sample:
        codes = ", ".join(f"{r['grid_code']} ({r['region_code']})" for r in sample)
        raise GuardError(f"tickets name cells outside their region's cell table: {codes}")


def region_guard(expected: str, slices: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in slices.items():
        part = df.agg(
            F.lit(name).alias("table_name"),
            F.lit(expected).alias("expected"),
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.count_if(F.col("region_code").isNotNull() & (F.col("region_code") != expected))
            .cast("long")
            .alias("foreign_rows"),
            F.count_if(F.col("region_code").isNull()).cast("long").alias("null_rows"),
        ).withColumn("passed", (F.col("row_count") > 0) & (F.col("foreign_rows") == 0))
        out = part if out is None else out.unionByName(part)
    return out


def raise_on_region_guard(report: DataFrame) -> None:
    bad = report.filter(~F.col("passed")).collect()
    if bad:
        raise GuardError(
            "region guard failed: "
            + ", ".join(f"{r['table_name']} ({r['row_count']} rows, {r['foreign_rows']} foreign)" for r in bad)
        )


def place_text_cleaning(places: DataFrame) -> DataFrame:
    p = places.select("place_text").filter(F.col("place_text").isNotNull()).distinct()
    return p.select("place_text", text.clean_place(F.col("place_text")).alias("cleaned"))


def core_address_extraction(places: DataFrame) -> DataFrame:
    c = place_text_cleaning(places)
    return c.select(
        "place_text", text.road_name(F.col("cleaned")).alias("road"), text.core_address(F.col("cleaned")).alias("core")
    )


def place_evidence_filter(places: DataFrame) -> DataFrame:
    p = places.select("place_text").filter(F.col("place_text").isNotNull()).distinct()
    bare = text.is_bare_number(F.col("place_text"))
    short = text.has_short_first_word(F.col("place_text"))
    return p.select("place_text", bare.alias("bare_number"), short.alias("short_word"), (~bare & ~short).alias("usable"))


def apartment_address_normalise(complexes: DataFrame) -> DataFrame:
    return complexes.select(
        "kapt_code",
        text.lot_address(F.col("jibun_address")).alias("address"),
        text.empty_to_null(text.collapse_blanks(text.first_comma_part(F.col("road_address")))).alias("road"),
    )
