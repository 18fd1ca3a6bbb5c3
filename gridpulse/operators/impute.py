"""Gap filling of sensor series: limited interpolation and tiered group means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def limited_interpolation(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    limit: int = 2,
) -> DataFrame:
    """Linear interpolation by row position within each series, at most
    ``limit`` rows away from a known value on either side.

    For a null at position i, p is the last non-null position before it and q
    the first after it. It is filled when i - p <= limit or q - i <= limit; with
    both sides known by linear interpolation on positions, else with the one
    side's value. Adds ``<col>_interpolated`` flags.

    Both neighbours come from running frames (forward and reversed order), so
    each series is sorted and scanned, never compared pairwise.
    """
    fwd = Window.partitionBy(*series).orderBy(*[F.col(c).asc() for c in order])
    rev = Window.partitionBy(*series).orderBy(*[F.col(c).desc() for c in order])
    out = df.withColumn("_pos", F.row_number().over(fwd))
    before = fwd.rowsBetween(Window.unboundedPreceding, -1)
    after = rev.rowsBetween(Window.unboundedPreceding, -1)
    for c in columns:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("i"), F.col(c).alias("v")))
        out = out.withColumn(f"_{c}_p", F.last(known, ignorenulls=True).over(before)).withColumn(
            f"_{c}_q", F.last(known, ignorenulls=True).over(after)
        )
    for c in columns:
        p, q, i = F.col(f"_{c}_p"), F.col(f"_{c}_q"), F.col("_pos")
        near = F.coalesce(i - p["i"] <= limit, F.lit(False)) | F.coalesce(q["i"] - i <= limit, F.lit(False))
        both = p["v"] + F.try_divide((q["v"] - p["v"]) * (i - p["i"]), q["i"] - p["i"])
        value = F.when(p.isNotNull() & q.isNotNull(), both).otherwise(F.coalesce(p["v"], q["v"]))
        fill = F.col(c).isNull() & near
        out = out.withColumn(f"{c}_interpolated", fill).withColumn(c, F.when(fill, value).otherwise(F.col(c)))
    return out.drop("_pos", *[f"_{c}_{s}" for c in columns for s in ("p", "q")])


def group_means(df: DataFrame, keys: Sequence[str], columns: Sequence[str], suffix: str) -> DataFrame:
    """Means of non-null values per group, as a small table to join back."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"{c}{suffix}") for c in columns])


def join_means(df: DataFrame, means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of per-group means onto detail rows.

    The means table has one row per group, partially aggregated before its
    shuffle; adaptive execution broadcasts it when its measured size is
    small, so the detail rows are then not shuffled for it.
    """
    return df.join(means, list(keys), "left")


def tiered_fill(
    df: DataFrame, columns: Sequence[str], tiers: Sequence[Sequence[str]], base: DataFrame | None = None
) -> DataFrame:
    """Fill nulls tier by tier from group means of ``base`` (default ``df``).

    Every tier's means are taken over the same base values; a null takes the
    first tier whose group mean is not null. Adds ``<col>_tier`` (0 when the
    value was present, k for the k-th tier, null when still missing).
    """
    base = df if base is None else base
    out = df
    for n, keys in enumerate(tiers, start=1):
        out = join_means(out, group_means(base, keys, columns, f"_m{n}"), keys)
    for c in columns:
        tier: Column = F.when(F.col(c).isNotNull(), F.lit(0))
        value: Column = F.col(c)
        for n in range(1, len(tiers) + 1):
            m = F.col(f"{c}_m{n}")
            tier = tier.when(m.isNotNull(), F.lit(n))
            value = F.coalesce(value, m)
        out = out.withColumn(f"{c}_tier", tier).withColumn(c, value)
    return out.drop(*[f"{c}_m{n}" for c in columns for n in range(1, len(tiers) + 1)])
