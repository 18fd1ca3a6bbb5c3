"""Every job that has reference SQL gives the same rows as DuckDB running it.

Jobs that snap points to the 4,096-cell lattices are compared on the
smallest table folder (the SQL finds nearest cells by brute force), the risk
jobs on the 0.01 folder, all others on the 0.01 folder and on the folder
with nulls and repeated rows.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_close_by_key, assert_same, run_sql
from gridpulse import jobs
from gridpulse.oracle import load_sql, sql_names

# Jobs whose SQL searches nearest cells by brute force.
LATTICE_JOBS = {
    "snap_to_grid",
    "snap_distance_summary",
    "match_rate_report",
    "active_grid_selection",
    "apply_grid_selection",
    "grid_selection_report",
    "simple_active_grids",
    "apartment_supply_per_grid",
    "enforcement_demand_counts",
    "regional_risk_index",
    "air_grid_env",
    "policy_zones",
    "risk_fact_reconciled_insert",
    "nearest_station_per_hour",
    "log_demand_risk_index",
    "enforcement_stream_demand",
    "source_fact_insert",
}

# Risk jobs need every scored month-hour to have a reporting station, which
# the smallest folder does not offer (see test_risk_guards.py).
RISK_JOBS = {"regional_risk_index", "air_grid_env", "policy_zones", "risk_fact_reconciled_insert"}

CASES = []
for _name in sql_names():
    if _name in RISK_JOBS:
        CASES.append((_name, "sf0.01"))
    elif _name in LATTICE_JOBS:
        CASES.append((_name, "sf0.001"))
    else:
        CASES.append((_name, "sf0.01"))
        CASES.append((_name, "odd"))


# Jobs whose floats are rounded to fixed places: (key columns, tolerance of one
# unit in the last place, since a mean on a rounding tie may go either way).
ROUNDED = {
    "annual_air_profile": (["station_code", "hour_of_day"], 1.0001e-4),
    "log_demand_risk_index": (["region_code", "grid_code", "hour_of_day"], 1.0001e-2),
    "geocode_tier_report": (["region_code", "tier"], 1.0001e-1),
    "grid_selection_report": (["region_code"], 1.0001e-1),
}


@pytest.mark.parametrize("name,folder", CASES)
def test_job_equals_reference_sql(spark, data_root, name, folder):
    d = os.path.join(data_root, folder)
    expected = run_sql(d, load_sql(name))
    got = getattr(jobs, name)(spark, d)
    if name in ROUNDED:
        keys, tolerance = ROUNDED[name]
        assert_close_by_key(got, expected, keys, tolerance)
    else:
        assert_same(got, expected)
