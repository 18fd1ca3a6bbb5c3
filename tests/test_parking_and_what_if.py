"""Parking areas, idle spaces near by, and comparisons of risk runs on small frames."""

from __future__ import annotations

import datetime as dt

from gridpulse.operators.components import components
from gridpulse.plans import parking
from gridpulse.plans.prepare import Prepared

STEP = 0.001  # degrees between the centres of neighbouring cells


def _inputs(spark, tickets, apartments=()):
    """A row of cells per region; ``tickets`` maps (region, cell) to a number of tickets."""
    cells = [(r, f"{i:06d}", 37.0, 127.0 + STEP * i) for r in ("a", "b") for i in range(40)]
    when = dt.datetime(2025, 3, 3, 9)
    rows = [(r, f"{i:06d}", when) for (r, i), n in tickets.items() for _ in range(n)] + [("a", "000020", dt.datetime(2024, 3, 3))] * 9
    return Prepared(
        spark.createDataFrame(rows, "region_code string, grid_code string, enforced_at timestamp_ntz"),
        spark.createDataFrame(
            list(apartments),
            "kapt_code string, region_code string, grid_code string, lat double, lng double, is_open string, open_count int, total_parking int",
        ),
        None,
        spark.createDataFrame(cells, "region_code string, grid_code string, center_lat double, center_lng double"),
    )


def test_long_chains_of_cells_are_one_area(spark):
    tickets = {("a", i): 2 for i in range(17)} | {("a", 18): 3, ("a", 20): 1, ("b", 3): 2, ("b", 4): 5}
    complexes = [("k1", "a", "000005", None, None, "Y", 30, 90), ("k2", "a", "000016", None, None, "N", 20, 90), ("k3", "b", "000003", None, None, "N", 7, 9)]
    areas = parking.demand_areas(_inputs(spark, tickets, complexes), min_tickets=2).collect()
    assert {tuple(r) for r in areas} == {("a", "000000", 17, 34, 50, "Green"), ("a", "000018", 1, 3, 0, "Red"), ("b", "000003", 2, 7, 7, None)}


def test_idle_parking_is_ranked_within_walking_distance(spark):
    complexes = [
        ("far", "a", None, 37.0, 127.0 + 0.0028, "Y", 5, 9),
        ("near2", "a", None, 37.001, 127.0, "Y", 5, 9),
        ("near1", "a", None, 37.001, 127.0, "Y", 6, 9),
        ("full", "a", None, 37.0, 127.0, "Y", 0, 9),
        ("nowhere", "a", None, None, 127.0, "Y", 5, 9),
        ("other", "b", None, 37.0, 127.0, "Y", 5, 9),
    ]
    found = parking.idle_parking(_inputs(spark, {("a", 0): 2, ("a", 30): 2, ("b", 0): 1}, complexes), min_tickets=2).collect()
    assert {(r.grid_code, r.tickets, r.kapt_code, r.open_count, r["rank"]) for r in found} == {("000000", 2, "near1", 6, 1), ("000000", 2, "near2", 5, 2)}
    assert all(abs(r.distance_km - 0.111) < 1e-9 for r in found)


def test_components_of_no_edges(spark):
    assert components(spark.createDataFrame([], "high string, low string")).collect() == []
