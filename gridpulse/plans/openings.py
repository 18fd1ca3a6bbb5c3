"""What opening apartment parking does to a region's mean risk, cell after cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_bounded
from ..operators.selection import REASON_TICKETS, active_cells
from ..operators.sequence import running_totals, sequence_numbers
from ..session import cut_lineage
from .prepare import Prepared
from .risk import W_SUPPLY, supply_per_cell, with_minmax

APARTMENT_SHARE = 0.38


def comparable_minimum(cells: DataFrame, share: float = APARTMENT_SHARE) -> DataFrame:
    """Per region, the least ticket count for which the share of kept cells
    with an apartment comes closest to ``share``.

    ``cells``: all cells that a minimum of one ticket keeps. The share only
    changes where the minimum passes the ticket count of a cell kept for its
    tickets, so only those counts are compared.
    """
    by_tickets = F.col("reason") == REASON_TICKETS
    sizes = cells.groupBy("region_code").agg(
        F.count_if(~by_tickets).alias("always"), F.count_if(by_tickets).alias("above"), F.count("complexes").alias("with_apartment")
    )
    busiest_first = [F.col("tickets").desc(), F.col("grid_code")]
    placed = sequence_numbers(cells.where(by_tickets).select("region_code", "grid_code", "tickets"), ["region_code"], busiest_first)
    steps = placed.groupBy("region_code", "tickets").agg((F.min("seq") - 1).alias("above"))
    choices = steps.select("region_code", (F.col("tickets") + 1).alias("k"), "above").union(sizes.select("region_code", F.lit(1).cast("long"), "above"))
    judged = choices.join(broadcast_bounded(sizes.drop("above")), "region_code").withColumn("kept", F.col("always") + F.col("above"))
    # Rounded, so that two minimums equally far from the share compare as equal.
    off = F.round(F.abs(F.col("with_apartment") / F.col("kept") - share), 12)
    best = judged.where("kept > 0").groupBy("region_code").agg(F.min(F.struct(off.alias("off"), "k")).alias("best"))
    return best.select("region_code", F.col("best.k").cast("int").alias("enforcement_min"))


def opening_curves(p: Prepared, share: float = APARTMENT_SHARE) -> DataFrame:
    """How far each further cell that opens its apartment parking lowers the
    region's mean score, most idle spaces first, on cells chosen so that regions compare."""
    supply = supply_per_cell(p.apartments).select("region_code", "grid_code", "complexes", F.coalesce("open_count", F.lit(0)).alias("open_count"))
    cells = cut_lineage(active_cells(p.cells, p.tickets, p.apartments, p.stations, 1).join(supply, ["region_code", "grid_code"], "left"))
    minimum = cut_lineage(comparable_minimum(cells, share))
    kept = cells.join(broadcast_bounded(minimum), "region_code").where((F.col("reason") != REASON_TICKETS) | (F.col("tickets") >= F.col("enforcement_min")))
    kept = kept.withColumn("supply", F.coalesce("open_count", F.lit(0)).cast("double"))
    opened = cut_lineage(with_minmax(kept, ["region_code"], ["supply"]).where("supply > 0").select("region_code", "grid_code", "enforcement_min", "open_count", "supply"))
    order = [F.col("open_count").desc(), F.col("grid_code")]
    curve = running_totals(opened, ["region_code"], order, {"supply": "so_far"}, "opened")
    whole = curve.groupBy("region_code").agg(F.max("so_far").alias("whole")).join(kept.groupBy("region_code").agg(F.count("*").alias("kept")), "region_code")
    return curve.join(broadcast_bounded(whole), "region_code").select(
        "region_code",
        F.col("opened").cast("int"),
        "grid_code",
        "enforcement_min",
        "open_count",
        (-100 * W_SUPPLY * F.col("so_far") / F.col("kept")).alias("reduction"),
        (F.col("so_far") / F.col("whole")).alias("effect_share"),
    )
