"""The bucketed nearest-neighbour join equals a brute-force search, ties included."""

from __future__ import annotations

import math
import random

from gridpulse.operators.nearest import BLOCK_CANDIDATES, nearest, nearest_nearby
from gridpulse.plans import spatial


def _brute(points, cands):
    out = {}
    for region, lat, lng in points:
        best = None
        for cregion, cid, clat, clng in cands:
            if cregion != region:
                continue
            d = math.sqrt((lat - clat) * (lat - clat) + (lng - clng) * (lng - clng))
            if best is None or (d, cid) < best:
                best = (d, cid)
        if best is not None:
            out[(region, lat, lng)] = best
    return out


def _run(spark, points, cands, first_radius, enclosure=None):
    p = spark.createDataFrame(points, "region_code string, lat double, lng double")
    c = spark.createDataFrame(cands, "region_code string, cid string, lat double, lng double")
    got = nearest(p, c, ["region_code"], cand_id="cid", first_radius=first_radius, enclosure=enclosure)
    return {(r["region_code"], r["lat"], r["lng"]): (r["distance"], r["nearest_id"]) for r in got.collect()}


def _same(got, want):
    assert got.keys() == want.keys()
    for k, (d, cid) in want.items():
        gd, gid = got[k]
        assert gid == cid, (k, got[k], want[k])
        assert abs(gd - d) < 1e-12


def test_random_points_and_a_lattice_with_ties(spark):
    rng = random.Random(7)
    cands = []
    for region, lat0 in (("a", 37.0), ("b", 37.5)):
        for i in range(12):
            for j in range(12):
                cands.append((region, f"{i:02d}{j:02d}", lat0 + i * 0.001, 127.0 + j * 0.001))
    points = []
    for region, lat0 in (("a", 37.0), ("b", 37.5)):
        for _ in range(150):
            points.append((region, lat0 + rng.uniform(-0.01, 0.02), 127.0 + rng.uniform(-0.01, 0.02)))
        # exact midpoints between centres: ties broken by the smaller id
        points.append((region, lat0 + 0.0005, 127.0 + 0.0005))
        points.append((region, lat0 + 0.003, 127.0 + 0.0045))
        # far away and swapped coordinates
        points.append((region, 0.0, 0.0))
        points.append((region, 127.0, 37.0))
    # a region without candidates gives no row
    points.append(("c", 37.0, 127.0))
    want = _brute(points, cands)
    _same(_run(spark, points, cands, 0.002, enclosure=0.004), want)
    _same(_run(spark, points, cands, 0.0005), want)


def test_few_sparse_candidates(spark):
    rng = random.Random(3)
    cands = [("a", f"s{i}", 37.0 + rng.uniform(0, 0.5), 127.0 + rng.uniform(0, 0.5)) for i in range(6)]
    cands.append(("a", "s9", cands[0][2], cands[0][3]))  # two stations on one site
    points = [("a", 37.0 + rng.uniform(-0.2, 0.7), 127.0 + rng.uniform(-0.2, 0.7)) for _ in range(200)]
    _same(_run(spark, points, cands, 0.01), _brute(points, cands))


def test_more_candidates_at_one_place_than_one_array_holds(spark):
    rng = random.Random(5)
    cands = [("a", f"s{i:04d}", 37.0 + rng.uniform(0, 0.001), 127.0) for i in range(2 * BLOCK_CANDIDATES + 1)]
    points = [("a", 37.0 + rng.uniform(0, 0.001), 127.0) for _ in range(20)]
    _same(_run(spark, points, cands, 0.01), _brute(points, cands))


def test_far_points_are_searched_once(spark):
    cells = [("a", f"{i}-{j}", 37.0 + i * 0.001, 127.0 + j * 0.001) for i in range(5) for j in range(5)]
    p = spark.createDataFrame([("a", 0.0, 0.0), ("a", 37.0, 127.0)], "region_code string, lat double, lng double")
    c = spark.createDataFrame(cells, "region_code string, cid string, lat double, lng double")
    found = nearest(p, c, ["region_code"], cand_id="cid", first_radius=0.001, enclosure=0.004)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 2 and "Join" not in plan and "Aggregate" not in plan


def test_sets_of_many_stations_have_short_names(spark, monkeypatch):
    stations = [("a", 10**12 + i, 37.0 + i * 0.001, 127.0) for i in range(50)]
    reporting = spark.createDataFrame(
        [(*s, 1, hour) for hour in (0, 1, 2) for s in stations[hour // 2 :]],
        "region_code string, station_code long, lat double, lng double, analysis_month int, hour_of_day int",
    )
    centres = spark.createDataFrame([("a", "c", 37.0, 127.0)], "region_code string, grid_code string, center_lat double, center_lng double")
    searched = []

    def watched(points, candidates, scope, **how):
        searched.extend(points.select(*scope).collect())
        return nearest(points, candidates, scope, **how)

    monkeypatch.setattr(spatial, "nearest", watched)
    rows = spatial.nearest_station_per_hour(reporting, centres).collect()
    assert {r["hour_of_day"]: r["station_code"] - 10**12 for r in rows} == {0: 0, 1: 0, 2: 1}
    assert len(searched) == 2 and all(len("".join(map(str, key))) < 10 for key in searched)


def test_no_row_for_points_beyond_the_distance_of_interest(spark):
    cells = [("a", f"{i}-{j}", 37.0 + i * 0.001, 127.0 + j * 0.001) for i in range(9) for j in range(9)]
    points = [("a", 37.0, 127.0), ("a", 36.99, 127.0), ("a", 36.9, 127.0), ("a", 0.0, 0.0), ("a", 127.0, 37.0)]
    p = spark.createDataFrame(points, "region_code string, lat double, lng double")
    c = spark.createDataFrame(cells, "region_code string, cid string, lat double, lng double")
    found = nearest(p, c, ["region_code"], cand_id="cid", first_radius=0.001, enclosure=0.004, within=0.03).collect()
    assert {(r["lat"], r["nearest_id"]) for r in found} == {(37.0, "0-0"), (36.99, "0-0")}


def test_nearby_candidates_are_found_without_grouping_the_rows(spark):
    rng = random.Random(11)
    cells = [("a", f"{i}-{j}", 37.0 + i * 0.001, 127.0 + j * 0.001) for i in range(5) for j in range(5)]
    points = [("a", 37.0 + rng.uniform(-0.002, 0.006), 127.0 + rng.uniform(-0.002, 0.006)) for _ in range(100)] + [("a", 37.0005, 127.0005)]
    p = spark.createDataFrame([*points, ("a", None, 127.0)], "region_code string, lat double, lng double")
    c = spark.createDataFrame(cells, "region_code string, cid string, lat double, lng double")
    found = nearest_nearby(p, c, ["region_code"], cand_xy=("lat", "lng"), cand_id="cid", radius=0.0008)
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = {(r["region_code"], r["lat"], r["lng"]): r["nearest_id"] for r in found.collect()}
    want = {k: cid if d <= 0.0008 else None for k, (d, cid) in _brute(points, cells).items()}
    assert got == {**want, ("a", None, 127.0): None}


def test_nearby_cells_are_compared_without_functions_on_arrays(spark):
    points = spark.createDataFrame([("a", 0.5, 0.5), ("a", 0.5, 0.9)], "region_code string, lat double, lng double")
    cells = spark.createDataFrame([("a", "right", 0.5, 0.6), ("a", "left", 0.5, 0.4), ("a", "far", 0.5, 0.75)], "region_code string, cid string, lat double, lng double")
    found = nearest_nearby(points, cells, ["region_code"], cand_xy=("lat", "lng"), cand_id="cid", radius=0.12)
    assert {(r.lng, r.nearest_id) for r in found.collect()} == {(0.5, "left"), (0.9, None)}
    assert "transform(" not in found._jdf.queryExecution().toString()
