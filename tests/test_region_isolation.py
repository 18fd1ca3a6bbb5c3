"""Region isolation of the risk index, on small frames built here.

Two regions share the same local cell codes; one region's demand changing,
or a region being added, must not change the other regions' rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from gridpulse.plans.prepare import Prepared
from gridpulse.plans.risk import regional_risk

CELL_SCHEMA = "region_code string, grid_code string, center_lat double, center_lng double"
TICKET_SCHEMA = "event_id bigint, region_code string, grid_code string, enforced_at timestamp_ntz"
APARTMENT_SCHEMA = "region_code string, grid_code string, is_open string, open_count int, total_parking int"
AIR_SCHEMA = (
    "station_code bigint, region_code string, lat double, lng double, analysis_month int, hour_of_day int, "
    "no2 double, co double"
)
REGION_ORIGIN = {"a": (37.0, 127.0), "b": (37.5, 126.8), "c": (37.3, 127.2)}


def _inputs(spark, regions, tickets_per_cell, months=(10,)):
    cells, tickets, apartments, air = [], [], [], []
    n = 0
    for k, region in enumerate(regions):
        lat0, lng0 = REGION_ORIGIN[region]
        cells += [(region, "g1", lat0, lng0), (region, "g2", lat0 + 0.001, lng0)]
        apartments.append((region, "g1", "Y", 40 + k, 100))
        for month in months:
            for cell, count in tickets_per_cell[(region, month)].items():
                for i in range(count):
                    n += 1
                    tickets.append((n, region, cell, dt.datetime(2025, month, 1 + i % 28, 9, 0)))
            for hour in range(24):
                air.append((100 + k, region, lat0 + 0.002, lng0, month, hour, 0.02 + 0.001 * hour, 0.4 + 0.01 * ((hour + k) % 5)))
    cell_df = spark.createDataFrame(cells, CELL_SCHEMA)
    p = Prepared(
        spark.createDataFrame(tickets, TICKET_SCHEMA),
        spark.createDataFrame(apartments, APARTMENT_SCHEMA),
        cell_df.limit(0),
        cell_df,
    )
    kept = cell_df.select("region_code", "grid_code")
    return p, spark.createDataFrame(air, AIR_SCHEMA), kept


def test_same_cell_code_in_two_regions_gives_separate_rows(spark):
    counts = {("a", 10): {"g1": 3, "g2": 1}, ("b", 10): {"g1": 1, "g2": 2}}
    rows = regional_risk(*_inputs(spark, ["a", "b"], counts))
    assert rows.count() == 96  # 2 regions x 2 cells x 24 hours
    assert rows.select("region_code", "grid_code", "analysis_month", "hour_of_day").distinct().count() == 96
    assert rows.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count() == 0


def test_months_are_normalised_apart(spark):
    counts = {("a", 10): {"g1": 10, "g2": 0}, ("a", 11): {"g1": 0, "g2": 5}}
    rows = regional_risk(*_inputs(spark, ["a"], counts, months=(10, 11)))
    demand = {
        (r["analysis_month"], r["grid_code"]): r["demand_pressure"]
        for r in rows.select("analysis_month", "grid_code", "demand_pressure").distinct().collect()
    }
    assert demand == {(10, "g1"): 1.0, (10, "g2"): 0.0, (11, "g1"): 0.0, (11, "g2"): 1.0}
