"""Does the index foretell where the next month's tickets fall?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import sequence_numbers
from ..session import cut_lineage

MEASURES = ("supply_shortage", "demand_pressure", "env_sensitivity", "risk_score")
MONTH = ["region_code", "analysis_month"]


def with_places(df: DataFrame, groups: list[str], value: str, place: str, rank: str) -> DataFrame:
    """Add each cell's place by falling ``value`` and the mean place of the cells that share its value."""
    placed = sequence_numbers(df, groups, [F.col(value).desc(), F.col("grid_code")], place)
    shared = placed.groupBy(*groups, value).agg(F.avg(place).alias(rank))
    return placed.join(shared, [*groups, value])


def rank_correlation(x: str, y: str) -> Column:
    """Correlation of two columns of ranks, null when one of them never changes."""
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    return F.round(F.try_divide(F.covar_pop(x, y), F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), spread)), 6)


def index_backtest(index: DataFrame, demand: DataFrame) -> DataFrame:
    """Per region, month and measure: how well the scored cells' values order
    them by their tickets of the month after.

    ``demand``: tickets per region, month and scored cell. Months whose next
    month is not in the index have no rows.
    """
    means = cut_lineage(index.groupBy(*MONTH, "grid_code").agg(*[F.round(F.avg(m), 6).alias(m) for m in MEASURES]))
    months = means.select("region_code", (F.col("analysis_month") - 1).alias("analysis_month")).distinct()
    later = demand.select("region_code", (F.col("analysis_month") - 1).alias("analysis_month"), "grid_code", "tickets")
    outcomes = with_places(cut_lineage(later.join(F.broadcast(months), MONTH, "left_semi")), MONTH, "tickets", "_place", "outcome_rank").drop("_place")
    measured = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("m")
    values = cut_lineage(means.join(outcomes, [*MONTH, "grid_code"]).select(*MONTH, "grid_code", "tickets", "outcome_rank", measured).select("*", "m.*").drop("m"))
    key = [*MONTH, "measure"]
    ranked = with_places(values, key, "value", "place", "value_rank")
    sizes = values.groupBy(*key).agg(F.count("*").alias("cells"), F.sum("tickets").alias("all_tickets"))
    in_top = F.col("place") <= F.ceil(F.col("cells") / 10)
    return ranked.join(F.broadcast(sizes), key).groupBy(*key, "cells", "all_tickets").agg(
        rank_correlation("value_rank", "outcome_rank").alias("rank_correlation"),
        F.sum(F.when(in_top, F.col("tickets")).otherwise(0)).alias("_top"),
    ).select(*key, "cells", "rank_correlation", F.try_divide(F.col("_top"), F.col("all_tickets")).alias("top_tenth_share"))
