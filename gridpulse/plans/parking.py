"""Where parking is short, and where idle spaces near by could help."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import KM_PER_DEGREE
from ..operators.components import components
from ..operators.cover import greedy_cover
from ..operators.nearest import pairs_within
from ..operators.selection import DEFAULT_MIN_TICKETS, ticket_counts
from ..operators.sequence import running_totals
from ..session import cut_lineage
from .prepare import Prepared
from .risk import ANALYSIS_YEAR, supply_per_cell, year_tickets

WALKING_KM = 0.3
#: Centres of cells that share a side or a corner are at most this far apart, in degrees.
NEIGHBOUR_DEG = 0.0016
AMPLE_SUPPLY = 50


def demand_cells(p: Prepared, year: int = ANALYSIS_YEAR, min_tickets: int = DEFAULT_MIN_TICKETS) -> DataFrame:
    """Cells with at least ``min_tickets`` tickets in the year, with their centres."""
    busy = ticket_counts(year_tickets(p, year), p.cells).where(F.col("tickets") >= min_tickets)
    return busy.join(p.centres, ["region_code", "grid_code"])


def idle_parking(p: Prepared, walking_km: float = WALKING_KM, **demand: int) -> DataFrame:
    """Complexes with idle spaces within walking distance of each demand cell, nearest first."""
    cells = cut_lineage(demand_cells(p, **demand))
    complexes = p.apartments.where("lat IS NOT NULL AND lng IS NOT NULL AND open_count > 0")
    points = cells.select("region_code", F.col("grid_code").alias("id"), F.col("center_lat").alias("lat"), F.col("center_lng").alias("lng"))
    cands = complexes.select("region_code", F.struct("kapt_code", "open_count").alias("id"), "lat", "lng")
    # The limit is checked in kilometres, so the search reaches a little beyond it.
    near = pairs_within(points, cands, ["region_code"], walking_km / KM_PER_DEGREE * 1.0001)
    distance = F.col("distance") * KM_PER_DEGREE
    matched = near.select("region_code", F.col("point_id").alias("grid_code"), "cand_id.*", distance.alias("distance_km"))
    by_distance = Window.partitionBy("region_code", "grid_code").orderBy("distance_km", "kapt_code")
    ranked = matched.where(F.col("distance_km") <= walking_km).withColumn("rank", F.row_number().over(by_distance))
    return ranked.join(cells, ["region_code", "grid_code"]).select(
        "region_code", "grid_code", "tickets", "kapt_code", "distance_km", "open_count", "rank"
    )


def demand_areas(p: Prepared, ample_supply: int = AMPLE_SUPPLY, **demand: int) -> DataFrame:
    """Neighbouring demand cells joined into areas named by their smallest cell.

    An area without idle spaces is Red: it needs new public parking. One with
    ample idle spaces is Green: sharing them would do.
    """
    cells = cut_lineage(demand_cells(p, **demand))
    points = cells.select("region_code", F.col("grid_code").alias("id"), F.col("center_lat").alias("lat"), F.col("center_lng").alias("lng"))
    near = pairs_within(points, points, ["region_code"], NEIGHBOUR_DEG).where("cand_id < point_id")
    node = lambda cell: F.struct("region_code", F.col(cell).alias("grid_code"))
    areas = components(near.select(node("point_id").alias("high"), node("cand_id").alias("low")))
    named = cells.join(areas.select("node.*", F.col("root.grid_code").alias("_root")), ["region_code", "grid_code"], "left")
    supplied = named.join(supply_per_cell(p.apartments).select("region_code", "grid_code", "open_count"), ["region_code", "grid_code"], "left")
    summed = supplied.groupBy("region_code", F.coalesce("_root", "grid_code").alias("area_code")).agg(
        F.count("*").alias("cells"),
        F.sum("tickets").alias("tickets"),
        F.coalesce(F.sum("open_count"), F.lit(0)).cast("long").alias("open_count"),
    )
    zone = F.when(F.col("open_count") == 0, "Red").when(F.col("open_count") >= ample_supply, "Green")
    return summed.withColumn("zone", zone)


def public_sites(p: Prepared, walking_km: float = WALKING_KM, **demand: int) -> DataFrame:
    """Cells for new public car parks, in the order in which they serve most
    tickets that neither idle apartment parking nor an earlier site serves."""
    key = ["region_code", "grid_code"]
    shared = idle_parking(p, walking_km, **demand).select(*key).distinct()
    unserved = cut_lineage(demand_cells(p, **demand).join(shared, key, "left_anti"))
    points = unserved.select("region_code", F.struct("grid_code", "tickets").alias("id"), F.col("center_lat").alias("lat"), F.col("center_lng").alias("lng"))
    sites = p.centres.select("region_code", F.col("grid_code").alias("id"), F.col("center_lat").alias("lat"), F.col("center_lng").alias("lng"))
    near = pairs_within(points, sites, ["region_code"], walking_km / KM_PER_DEGREE * 1.0001).where(F.col("distance") * KM_PER_DEGREE <= walking_km)
    named = lambda cell: F.struct("region_code", F.col(cell).alias("grid_code"))
    reach = cut_lineage(near.select(named("cand_id").alias("site"), named("point_id.grid_code").alias("item"), F.col("point_id.tickets").alias("weight")))
    served = greedy_cover(reach).groupBy("site").agg(F.count("*").alias("cells"), F.sum("weight").alias("tickets"))
    chosen = cut_lineage(served.select("site.*", "cells", "tickets"))
    ranked = running_totals(chosen, ["region_code"], [F.col("tickets").desc(), F.col("grid_code")], {"tickets": "total_tickets"}, "rank")
    return ranked.select("region_code", F.col("rank").cast("int"), "grid_code", "cells", "tickets", "total_tickets")
