"""Choice of the cells to score, and pruning of the inputs to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_SUPPLY_OR_AIR = "apartment_or_air"
REASON_TICKETS = "enforcement"
DEFAULT_MIN_TICKETS = 50


def _cells_of(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Distinct (region, cell) of rows that name a known cell of their region."""
    return (
        rows.filter(F.col("grid_code").isNotNull())
        .select("region_code", "grid_code")
        .distinct()
        .join(cells.select("region_code", "grid_code"), ["region_code", "grid_code"], "left_semi")
    )


def count_tickets(tickets: DataFrame, position: Sequence[str] = ()) -> DataFrame:
    """``tickets`` per region, cell and month, for steps that only count them.

    ``enforced_at`` is the month's start. Tickets without a cell are counted per
    ``position``, if its columns are named, so that a search can still place them.
    """
    no_cell = F.col("grid_code").isNull()
    place = [F.when(no_cell, F.col(c)).alias(c) for c in position]
    month = [F.year("enforced_at").alias("_year"), F.month("enforced_at").alias("_month")]
    counted = tickets.groupBy("region_code", "grid_code", *place, *month).agg(F.sum(tickets_per_row(tickets)).alias("tickets"))
    start = F.try_make_timestamp_ntz("_year", "_month", F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return counted.select("region_code", "grid_code", *position, start.alias("enforced_at"), "tickets")


def tickets_per_row(tickets: DataFrame) -> Column:
    """How many tickets a row stands for: one, unless the rows are counts."""
    return F.col("tickets") if "tickets" in tickets.columns else F.lit(1)


def ticket_counts(tickets: DataFrame, cells: DataFrame) -> DataFrame:
    """Tickets per known cell (``tickets`` holds one row per ticket, or counts). The hot place's cell is pre-aggregated
    map-side by the partial count, so it never lands in one task."""
    return (
        tickets.filter(F.col("grid_code").isNotNull())
        .groupBy("region_code", "grid_code")
        .agg(F.sum(tickets_per_row(tickets)).alias("tickets"))
        .join(cells.select("region_code", "grid_code"), ["region_code", "grid_code"], "left_semi")
    )


def active_cells(
    cells: DataFrame,
    tickets: DataFrame,
    apartments: DataFrame,
    stations: DataFrame,
    min_tickets: int = DEFAULT_MIN_TICKETS,
) -> DataFrame:
    """Cells holding an apartment or a station, plus other cells with at least
    ``min_tickets`` distinct tickets. Columns: region_code, grid_code, reason,
    tickets."""
    supply_or_air = _cells_of(apartments, cells).unionByName(_cells_of(stations, cells)).distinct()
    counts = ticket_counts(tickets, cells)
    first = supply_or_air.join(counts, ["region_code", "grid_code"], "left").select(
        "region_code",
        "grid_code",
        F.lit(REASON_SUPPLY_OR_AIR).alias("reason"),
        F.coalesce(F.col("tickets"), F.lit(0)).cast("long").alias("tickets"),
    )
    busy = (
        counts.filter(F.col("tickets") >= min_tickets)
        .join(supply_or_air, ["region_code", "grid_code"], "left_anti")
        .select("region_code", "grid_code", F.lit(REASON_TICKETS).alias("reason"), F.col("tickets").cast("long"))
    )
    return first.unionByName(busy)


def selection_report(
    cells: DataFrame,
    kept: DataFrame,
    tickets: DataFrame,
    apartments: DataFrame,
    min_tickets: int = DEFAULT_MIN_TICKETS,
) -> DataFrame:
    """Per region: cells before and after, tickets retained, apartment cell share."""
    before = cells.groupBy("region_code").agg(F.count(F.lit(1)).alias("grids_before"))
    after = kept.groupBy("region_code").agg(F.count(F.lit(1)).alias("grids_after"))
    kept_keys = kept.select("region_code", "grid_code", F.lit(True).alias("_kept"))
    retained = (
        tickets.select("region_code", "grid_code", tickets_per_row(tickets).alias("_tickets"))
        .join(kept_keys, ["region_code", "grid_code"], "left")
        .groupBy("region_code")
        .agg(
            F.sum("_tickets").alias("_all"),
            F.sum(F.when(F.col("_kept"), F.col("_tickets")).otherwise(F.lit(0))).alias("_kept_tickets"),
        )
    )
    apt_cells = (
        _cells_of(apartments, cells)
        .join(kept.select("region_code", "grid_code"), ["region_code", "grid_code"], "left_semi")
        .groupBy("region_code")
        .agg(F.count(F.lit(1)).alias("_apt_cells"))
    )
    j = before.join(after, "region_code", "left").join(retained, "region_code", "left").join(
        apt_cells, "region_code", "left"
    )
    n_after = F.coalesce(F.col("grids_after"), F.lit(0))
    return j.select(
        "region_code",
        F.lit(min_tickets).alias("enforcement_min_per_year"),
        F.col("grids_before").cast("long"),
        n_after.cast("long").alias("grids_after"),
        F.coalesce(
            F.bround(100.0 * F.col("_kept_tickets") / F.when(F.col("_all") > 0, F.col("_all")), 1), F.lit(0.0)
        ).alias("enforcement_retained_pct"),
        F.bround(
            100.0 * F.coalesce(F.col("_apt_cells"), F.lit(0)) / F.greatest(n_after, F.lit(1)), 1
        ).alias("apartment_grid_share_pct"),
    )


def keep_selected(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows whose (region, cell) is kept; rows without a cell drop."""
    return rows.join(kept.select("region_code", "grid_code"), ["region_code", "grid_code"], "left_semi")


RULE_TICKETS_OR_APARTMENTS = "enforcement_or_apartment"
RULE_ANY_SOURCE = "any_source"


def simple_active_cells(
    cells: DataFrame,
    tickets: DataFrame,
    apartments: DataFrame,
    stations: DataFrame | None = None,
    rule: str = RULE_TICKETS_OR_APARTMENTS,
) -> DataFrame:
    """Older rules: cells with tickets or apartments; or with any of the three sources."""
    if rule not in (RULE_TICKETS_OR_APARTMENTS, RULE_ANY_SOURCE):
        raise ValueError(f"unknown rule {rule}")
    out = _cells_of(tickets, cells).unionByName(_cells_of(apartments, cells))
    if rule == RULE_ANY_SOURCE:
        if stations is None:
            raise ValueError("any_source needs the stations")
        out = out.unionByName(_cells_of(stations, cells))
    return out.distinct()
