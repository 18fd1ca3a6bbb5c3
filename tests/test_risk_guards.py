"""Jobs that must refuse their input say so instead of returning rows."""

from __future__ import annotations

import pytest

from gridpulse import jobs
from gridpulse.plans.risk import RiskInputError
from gridpulse.plans.spatial import DistanceLimitError, nearest_cell_checked
from gridpulse.plans import contracts
from gridpulse.sources.tables import tables


def test_risk_index_fails_when_a_scored_hour_has_no_station(spark, tiny_dir):
    # In the smallest folder some scored month-hours have no reporting station.
    with pytest.raises(RiskInputError):
        jobs.regional_risk_index(spark, tiny_dir).count()


def test_nearest_check_reports_far_apartments(spark, tiny_dir):
    t = tables(spark, tiny_dir)
    with pytest.raises(DistanceLimitError) as err:
        nearest_cell_checked(t.apartment_complexes, contracts.cell_centres(t.grid_polygons), reject_deg=0.0)
    assert "apartments lie farther" in str(err.value)


def test_region_guard_flags_foreign_rows(spark, tiny_dir):
    from gridpulse.plans.reports import GuardError, raise_on_region_guard, region_guard

    t = tables(spark, tiny_dir)
    pangyo = t.enforcement_events.filter("region_code = 'pangyo'")
    report = region_guard("pangyo", {"mixed": t.enforcement_events, "own": pangyo})
    passed = {r["table_name"]: r["passed"] for r in report.collect()}
    assert passed == {"mixed": False, "own": True}
    with pytest.raises(GuardError):
        raise_on_region_guard(report)


def test_referential_guard_names_unknown_codes(spark):
    from gridpulse.plans.reports import GuardError, raise_on_violations, referential_violations

    cells = spark.createDataFrame([("a", "g1"), ("b", "g2")], "region_code string, grid_code string")
    tickets = spark.createDataFrame(
        [(1, "a", "g1"), (2, "a", "g2"), (3, "a", "g2"), (4, "b", None), (5, "b", "zz")],
        "event_id bigint, region_code string, grid_code string",
    )
    bad = referential_violations(tickets, cells)
    assert {(r["region_code"], r["grid_code"], r["tickets"]) for r in bad.collect()} == {("a", "g2", 2), ("b", "zz", 1)}
    with pytest.raises(GuardError) as err:
        raise_on_violations(bad)
    assert "g2 (a)" in str(err.value) and "zz (b)" in str(err.value)
