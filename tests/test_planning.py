"""Jobs that plan ahead or look back over months, each against a plain version
of its rule. Tickets, stations and complexes are made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridpulse.operators.cover import greedy_cover
from gridpulse.operators.selection import active_cells
from gridpulse.operators.sequence import running_totals
from gridpulse.plans import backtest, openings, parking, risk
from gridpulse.plans.prepare import Prepared

STEP = 0.001  # degrees between the centres of neighbouring cells
WIDTH = 7
ENDS = [dt.date(2025, month, 1) for month in (2, 4, 7, 10, 11)]


@pytest.fixture(scope="module")
def town(spark):
    """Two regions of 49 cells and five months of tickets, some of them months
    late; in region b no station reports at 7 o'clock in month 4."""
    rng = np.random.default_rng(5)
    code = lambda i: f"{i:06d}"
    cells = [(r, code(i), 37.0 + STEP * (i // WIDTH), 127.0 + STEP * (i % WIDTH)) for r in "ab" for i in range(WIDTH * WIDTH)]
    tickets = []
    for n in range(2400):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=int(rng.integers(150 * 1440)))
        late = int(rng.integers(100)) if rng.random() < 0.1 else 0
        cell = code(int(WIDTH * WIDTH * rng.random() ** 2)) if n % 50 else None
        tickets.append((n, "ab"[n % 2], cell, at, at + dt.timedelta(days=late, hours=3) if n % 97 else None))
    complexes = [(f"k{n}", "ab"[n % 2], code(int(rng.integers(49))), 37.0, 127.0 + STEP * n, "YN"[n % 3 // 2], int(rng.integers(4)) * 10, 90) for n in range(12)]
    air = [
        (r, 10 * k + s, 37.0 + 0.004 * s, 127.0 + 0.003 * s, m, h, float(rng.integers(1, 60)), float(rng.random()))
        for k, r in enumerate("ab") for s in range(2) for m in range(1, 7) for h in range(24) if (r, m, h) != ("b", 4, 7)
    ]
    p = Prepared(
        spark.createDataFrame(tickets, "event_id long, region_code string, grid_code string, enforced_at timestamp_ntz, loaded_at timestamp_ntz"),
        spark.createDataFrame(complexes, "kapt_code string, region_code string, grid_code string, lat double, lng double, is_open string, open_count int, total_parking int"),
        spark.createDataFrame([("a", "000003"), ("b", "000048")], "region_code string, grid_code string"),
        spark.createDataFrame(cells, "region_code string, grid_code string, center_lat double, center_lng double"),
    )
    contract = "region_code string, station_code long, lat double, lng double, analysis_month int, hour_of_day int, no2 double, co double"
    return p, spark.createDataFrame(air, contract)


def _index(p: Prepared, air, min_tickets: int):
    able = risk.scorable(p, air)
    return risk.regional_risk(able, air, active_cells(able.cells, able.tickets, able.apartments, able.stations, min_tickets))


def test_running_totals_span_blocks(spark, monkeypatch):
    monkeypatch.setattr("gridpulse.operators.sequence.BLOCK_ROWS", 7)
    rows = [(g, i, (i * 37) % 11) for g, n in (("a", 40), ("b", 1), ("c", 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i long, v long")
    got = {(r.g, r.i): (r.place, r.total) for r in running_totals(df, ["g"], [F.col("i").desc()], {"v": "total"}, "place").collect()}
    for g, i, _ in rows:
        later = [v for h, j, v in rows if h == g and j >= i]
        assert got[g, i] == (len(later), sum(later))


def test_backtest_equals_pandas(town):
    p, air = town
    able = risk.scorable(p, air)
    kept = active_cells(able.cells, able.tickets, able.apartments, able.stations, 25)
    index, demand = risk.regional_risk(able, air, kept), risk.demand_counts(able, kept)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in backtest.index_backtest(index, demand).collect()}
    scores, later = index.toPandas(), demand.toPandas()
    later["analysis_month"] -= 1
    expected = {}
    for measure in backtest.MEASURES:
        values = scores.groupby(["region_code", "analysis_month", "grid_code"])[measure].mean().round(6).reset_index()
        for (region, month), g in values.merge(later).groupby(["region_code", "analysis_month"]):
            g = g.sort_values([measure, "grid_code"], ascending=[False, True])
            top = g.tickets.head(math.ceil(len(g) / 10)).sum() / g.tickets.sum()
            constant = g[measure].nunique() == 1 or g.tickets.nunique() == 1
            expected[region, month, measure] = (len(g), None if constant else g[measure].rank().corr(g.tickets.rank()), top)
    assert got.keys() == expected.keys() and len(got) == 16
    for k, (cells, correlation, top) in expected.items():
        assert got[k] == (cells, correlation if correlation is None else pytest.approx(correlation, abs=1e-6), pytest.approx(top))


def test_opening_curves_equal_a_plain_count(town):
    p, _ = town
    spaces = p.apartments.toPandas()
    spaces = spaces[spaces.grid_code.notna()].groupby(["region_code", "grid_code"]).open_count.sum()
    got = openings.opening_curves(p, 0.3).toPandas().sort_values(["region_code", "opened"])
    for region in "ab":
        everything = active_cells(p.cells, p.tickets, p.apartments, p.stations, 1).where(F.col("region_code") == region).toPandas()
        kept = lambda k: everything[(everything.reason != "enforcement") | (everything.tickets >= k)]
        share = lambda k: len(spaces[region]) / len(kept(k))
        k = min(range(1, 400), key=lambda k: (round(abs(share(k) - 0.3), 12), k))
        cells = {c: int(spaces[region].get(c, 0)) for c in kept(k).grid_code}
        low, high = min(cells.values()), max(cells.values())
        order = sorted((c for c in cells if cells[c] > low), key=lambda c: (-cells[c], c))
        total = np.cumsum([(cells[c] - low) / (high - low) for c in order])
        mine = got[got.region_code == region]
        assert k > 1 and set(mine.enforcement_min) == {k}
        assert list(mine.grid_code) == order and list(mine.open_count) == [cells[c] for c in order]
        assert np.allclose(mine.reduction, -35 * total / len(cells)) and np.allclose(mine.effect_share, total / total[-1])


def _one_by_one(reach: list[tuple[str, str, int]]) -> list[tuple[str, int]]:
    left, order = list(reach), []
    while left:
        gains: dict[str, int] = {}
        for site, _, weight in left:
            gains[site] = gains.get(site, 0) + weight
        site = min(gains, key=lambda s: (-gains[s], s))
        order.append((site, gains[site]))
        served = {item for s, item, _ in left if s == site}
        left = [r for r in left if r[1] not in served]
    return order


def test_sites_are_those_of_one_choice_after_another(spark):
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 4, 60)
    reach = [(f"s{s:02d}", f"i{i:02d}", int(weights[i])) for s in range(60) for i in range(max(0, s - 2), min(60, s + 1 + s % 3))]
    served = greedy_cover(spark.createDataFrame(reach, "site string, item string, weight long")).collect()
    assert len({r["item"] for r in served}) == len(served) == len({r[1] for r in reach})
    gains: dict[str, int] = {}
    for r in served:
        gains[r.site] = gains.get(r.site, 0) + r.weight
    assert sorted(gains.items(), key=lambda g: (-g[1], g[0])) == _one_by_one(reach)
    assert greedy_cover(spark.createDataFrame([], "site string, item string, weight long")).collect() == []


def test_car_parks_serve_demand_without_idle_parking(town):
    p, _ = town
    shared = {(r.region_code, r.grid_code) for r in parking.idle_parking(p, 0.12, min_tickets=20).collect()}
    demand = [r for r in parking.demand_cells(p, min_tickets=20).collect() if (r.region_code, r.grid_code) not in shared]
    got = parking.public_sites(p, 0.12, min_tickets=20).toPandas().sort_values(["region_code", "rank"])
    assert shared
    for region in "ab":
        reach = [
            (c.grid_code, d.grid_code, d.tickets)
            for c in p.centres.where(F.col("region_code") == region).collect() for d in demand
            if d.region_code == region and math.hypot(c.center_lat - d.center_lat, c.center_lng - d.center_lng) * 111 <= 0.12
        ]
        mine = got[got.region_code == region]
        assert list(zip(mine.grid_code, mine.tickets)) == _one_by_one(reach)
        assert list(mine.total_tickets) == list(np.cumsum(mine.tickets)) and list(mine["rank"]) == list(range(1, len(mine) + 1))
