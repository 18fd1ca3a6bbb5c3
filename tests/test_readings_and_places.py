"""Readings of several years, address splitting and joins that skip rows without a key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridpulse.functions import text
from gridpulse.plans import contracts, places, spatial
from gridpulse.plans.geocode_override import apply_overrides

READING = "station_code long, source_file string, measured_text string, pm10 double, pm25 double, o3 double, no2 double, co double, so2 double"


def test_equal_short_labels_of_two_years_are_two_readings(spark):
    rows = [(1, f"site_road_{year}.xlsx", "01-02-05", None, None, None, no2, 1.0, None) for year, no2 in ((2024, 9.0), (2025, 3.0), (2025, None), (2025, 3.0))]
    readings = contracts.air_readings(spark.createDataFrame(rows, READING)).collect()
    assert {(r.analysis_year, r.no2) for r in readings} == {(2024, 9.0), (2025, 3.0)} and len(readings) == 2


@pytest.mark.parametrize(
    ("place", "core"),
    [("중앙로12번길", "중앙로12번길"), ("중앙로12번길 7-3 상가", "중앙로12번길 7-3"), ("중앙로 12", "중앙로 12"), ("중앙로12", "중앙로 12"), ("가동 12-3", "12-3"), ("마트 옆", "마트")],
)
def test_core_address_takes_the_number_behind_the_road(spark, place, core):
    row = spark.createDataFrame([(place,)], "p string").select(text.core_address(F.col("p")).alias("core")).first()
    assert row.core == core


def test_split_places(spark):
    cases = {
        "D_Name  중앙로 12번길 가온빌딩 (정문) 앞-2층": ("중앙로 12번길 가온빌딩  앞", "중앙로 12번길 가온빌딩", "중앙로 12번길", "가온빌딩"),
        "가온동 77 하늘마트": ("가온동 77 하늘마트", "가온동 77 하늘마트", "가온동 77", "하늘마트"),
        "하늘마트 BRT정류장": ("하늘마트 BRT정류장", "하늘마트", None, "하늘마트"),
        "(x)-y": (None, None, None, None),
    }
    df = spark.createDataFrame([(p,) for p in [*cases, *cases, None]], "place_text string")
    assert {r[0]: tuple(r)[1:] for r in places.split_places(df).collect()} == cases


def test_lookup_requests_count_each_ticket_once(spark):
    rows = [(1, "pangyo", " 중앙로  1 ", "가동", None, None), (1, "pangyo", " 중앙로  1 ", "가동", None, None), (2, "pangyo", "가동 중앙로 1", "가동", 1.0, None)]
    rows += [(3, "pangyo", "중앙로 1", None, None, None), (4, "pangyo", "중앙로 1", "가동", 1.0, 2.0), (5, "pangyo", " ", "가동", None, None)]
    df = spark.createDataFrame(rows, "event_id long, region_code string, place_text string, dong string, lat double, lng double")
    found = {r.query: r.tickets for r in places.lookup_requests(df).collect()}
    assert found == {"성남시 분당구 가동 중앙로 1": 2, "성남시 분당구 중앙로 1": 1}


def test_rows_that_need_no_cell_skip_the_join(spark):
    rows = [(1, "a", 1.0, 1.0, None), (2, "a", 1.0, 1.0, "given"), (3, "a", None, 1.0, None), (4, None, 1.0, 1.0, None), (5, "a", 9.0, 9.0, None)]
    df = spark.createDataFrame(rows, "id long, region_code string, lat double, lng double, grid_code string")
    found = spark.createDataFrame([("a", 1.0, 1.0, "near", 0.01), ("a", 9.0, 9.0, "far", 5.0)], "region_code string, lat double, lng double, nearest_grid string, distance double")
    out = {r.id: (r.grid_code, r.distance) for r in spatial.attach_cells(df, found).collect()}
    assert out == {1: ("near", 0.01), 2: ("given", None), 3: (None, None), 4: (None, None), 5: (None, 5.0)}


def test_overrides_change_only_tickets_without_coordinates(spark):
    tickets = spark.createDataFrame(
        [(1, "a", " here  now ", None, None), (2, "a", "here now", 5.0, 6.0), (3, "a", None, None, None), (4, "a", "else", None, 1.0)],
        "event_id long, region_code string, raw_place_text string, lat double, lng double",
    )
    entries = [("a", "here now", 1.0, 2.0, 1), ("a", "here  now", 3.0, 4.0, 2), ("a", "here now", None, None, 3)]
    overrides = spark.createDataFrame(entries, "region_code string, place_text string, lat double, lng double, entry_order int")
    out = {r.event_id: (r.lat, r.lng, r.overridden) for r in apply_overrides(tickets, overrides).collect()}
    assert out == {1: (3.0, 4.0, True), 2: (5.0, 6.0, False), 3: (None, None, False), 4: (None, 1.0, False)}


def test_hour_labels_are_matched_once_and_readings_sorted_by_a_number(spark):
    rows = [(1, "site_2025.csv", label, None, None, None, 1.0, 1.0, None) for label in ("2025-02-28 24:00", "02-30-05", "03-01-05", "2025-03-01 25:00", "noon")]
    readings = contracts.air_readings(spark.createDataFrame(rows, READING))
    assert {r.measured_text: r.measured_at and r.measured_at.isoformat() for r in readings.collect()} == {
        "2025-02-28 24:00": "2025-03-01T00:00:00", "02-30-05": None, "03-01-05": "2025-03-01T05:00:00", "2025-03-01 25:00": None, "noon": None,
    }
    plan = readings._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract(measured_text" not in plan and "xxhash64(station_code" in plan
