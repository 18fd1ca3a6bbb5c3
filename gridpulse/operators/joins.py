"""Join helpers: when a join side may be shipped whole to every task, and
joins that check their keys.

Sides bounded by construction, whatever the input volume, are hinted: one row
per region, per region and month, per region, month and hour, or fixed tables
(holidays, run history). All others get no hint: adaptive execution measures
their shuffle output and broadcasts only what is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATED, UNMATCHED = "repeated key", "row without a match"


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast hint for a side whose row count is bounded by construction
    (regions x months x hours at most, or a fixed table)."""
    return F.broadcast(df)


def _named(on: Sequence[str]) -> Column:
    return F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in on])


def unique_rows(df: DataFrame, on: Sequence[str], what: str) -> DataFrame:
    """``df``, whose use fails and names the key if two of its rows share one."""
    others = [c for c in df.columns if c not in on]
    grouped = df.groupBy(*on).agg(F.count("*").alias("_rows"), F.min(F.struct(F.lit(1), *others)).alias("_row"))
    failure = F.raise_error(F.concat(F.lit(f"{what}: {REPEATED} "), _named(on)))
    # A filter runs on every key, also on those that no other table asks for.
    once = grouped.where(F.when(F.col("_rows") > 1, failure.cast("boolean")).otherwise(F.lit(True)))
    return once.select(*on, *[F.col(f"_row.{c}").alias(c) for c in others])


def many_to_one(left: DataFrame, right: DataFrame, on: Sequence[str], what: str) -> DataFrame:
    """Join each row of ``left`` to its one row of ``right``, both checked within the plan.

    Running it fails when a key stands twice on the right, even if no row asks
    for it (keys that a filter on the left rules out may go unread), and when a
    row of the left finds no match (a null key never does). The error
    names ``what`` and the key, so no row is lost or doubled unseen and
    neither side is counted in a job of its own.
    """
    found = left.join(unique_rows(right, on, what).withColumn("_matched", F.lit(True)), list(on), "left")
    failure = F.raise_error(F.concat(F.lit(f"{what}: {UNMATCHED} "), _named(on)))
    return found.where(F.when(F.col("_matched").isNull(), failure.cast("boolean")).otherwise(F.lit(True))).drop("_matched")


def failed_check(error: PySparkException, what: str) -> str | None:
    """Message of a check of ``what`` that made a job fail, or None for any other failure."""
    message = str(error)
    for kind in (REPEATED, UNMATCHED):
        found = message.find(f"{what}: {kind} ")
        if found >= 0:
            return message[found:].split("\n")[0].split(" SQLSTATE")[0].strip()
    return None
