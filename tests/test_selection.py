"""Cell selection: which cells are scored and how the inputs are pruned."""

from __future__ import annotations

from gridpulse.operators.selection import active_cells, count_tickets, keep_selected, selection_report, simple_active_cells


def _cells(spark, region="r1", codes=("g1", "g2", "g3", "g4")):
    return spark.createDataFrame([(region, c) for c in codes], "region_code string, grid_code string")


def _tickets(spark, counts):
    rows = []
    n = 0
    for (region, code), k in counts.items():
        for _ in range(k):
            n += 1
            rows.append((n, region, code))
    return spark.createDataFrame(rows, "event_id bigint, region_code string, grid_code string")


def _points(spark, rows):
    return spark.createDataFrame(rows, "region_code string, grid_code string")


def _kept(df):
    return {(r["region_code"], r["grid_code"]): (r["reason"], r["tickets"]) for r in df.collect()}


def test_keeps_apartment_and_station_cells_without_tickets(spark):
    kept = active_cells(
        _cells(spark), _tickets(spark, {}), _points(spark, [("r1", "g1")]), _points(spark, [("r1", "g2")])
    )
    assert _kept(kept) == {("r1", "g1"): ("apartment_or_air", 0), ("r1", "g2"): ("apartment_or_air", 0)}


def test_ticket_threshold_is_inclusive(spark):
    tickets = _tickets(spark, {("r1", "g3"): 50, ("r1", "g4"): 49})
    kept = active_cells(_cells(spark), tickets, _points(spark, []), _points(spark, []))
    assert _kept(kept) == {("r1", "g3"): ("enforcement", 50)}


def test_unknown_and_null_cells_are_ignored(spark):
    tickets = _tickets(spark, {("r1", "zz"): 80, ("r1", None): 80, ("r2", "g1"): 80})
    apartments = _points(spark, [("r1", "nope"), ("r1", None)])
    kept = active_cells(_cells(spark), tickets, apartments, _points(spark, []))
    assert kept.count() == 0


def test_report_retention_and_apartment_share(spark):
    # 60 of 100 tickets sit in a kept cell; the one kept cell holds an apartment.
    tickets = _tickets(spark, {("r1", "g1"): 60, ("r1", "g2"): 30, ("r1", None): 10})
    apartments = _points(spark, [("r1", "g1")])
    cells = _cells(spark)
    kept = active_cells(cells, tickets, apartments, _points(spark, []))
    row = selection_report(cells, kept, tickets, apartments).collect()[0]
    assert row["grids_before"] == 4
    assert row["grids_after"] == 1
    assert row["enforcement_retained_pct"] == 60.0
    assert row["apartment_grid_share_pct"] == 100.0


def test_report_of_a_region_without_tickets(spark):
    cells = _cells(spark)
    kept = active_cells(cells, _tickets(spark, {}), _points(spark, [("r1", "g1")]), _points(spark, []))
    row = selection_report(cells, kept, _tickets(spark, {}), _points(spark, [("r1", "g1")])).collect()[0]
    assert row["enforcement_retained_pct"] == 0.0
    assert row["grids_after"] == 1


def test_pruning_applies_to_every_source(spark):
    kept = _points(spark, [("r1", "g1")])
    for rows in (_tickets(spark, {("r1", "g1"): 2, ("r1", "g2"): 3, ("r1", None): 1}),):
        assert keep_selected(rows, kept).count() == 2
    assert keep_selected(_points(spark, [("r1", "g1"), ("r1", "g2"), ("r2", "g1")]), kept).count() == 1


def test_same_code_in_two_regions_stays_apart(spark):
    cells = _cells(spark, "r1", ("g1",)).unionByName(_cells(spark, "r2", ("g1",)))
    tickets = _tickets(spark, {("r1", "g1"): 30, ("r2", "g1"): 30})
    kept = active_cells(cells, tickets, _points(spark, []), _points(spark, []))
    assert kept.count() == 0


def test_older_rules(spark):
    cells = _cells(spark)
    tickets = _tickets(spark, {("r1", "g1"): 1})
    apartments = _points(spark, [("r1", "g2")])
    stations = _points(spark, [("r1", "g3")])
    two = {tuple(r) for r in simple_active_cells(cells, tickets, apartments, stations).collect()}
    three = {tuple(r) for r in simple_active_cells(cells, tickets, apartments, stations, "any_source").collect()}
    assert two == {("r1", "g1"), ("r1", "g2")}
    assert three == {("r1", "g1"), ("r1", "g2"), ("r1", "g3")}


def test_counts_of_tickets_select_and_report_as_the_tickets_do(spark):
    rows = [(i, "r1", cell, f"2025-0{i % 2 + 1}-05 08:00:00") for i, cell in enumerate(["g1"] * 60 + ["g2"] * 9 + [None] * 3)]
    tickets = spark.createDataFrame(rows, "event_id long, region_code string, grid_code string, at string").selectExpr(
        "event_id", "region_code", "grid_code", "CAST(at AS timestamp_ntz) AS enforced_at", "37.0D + event_id AS lat", "127.0D AS lng"
    )
    counted = count_tickets(tickets, ("lat", "lng"))
    # Two cells in two months, and each ticket without a cell by its position.
    assert sorted(r["tickets"] for r in counted.collect()) == [1, 1, 1, 4, 5, 30, 30]
    none = _points(spark, [])
    for least in (9, 50):
        kept = [active_cells(_cells(spark), t, none, none, least) for t in (tickets, counted)]
        assert _kept(kept[0]) == _kept(kept[1])
        reports = [selection_report(_cells(spark), k, t, none, least).collect() for k, t in zip(kept, (tickets, counted))]
        assert reports[0] == reports[1]
