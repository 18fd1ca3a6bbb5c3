"""A full cycle of publishing with rollbacks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import publish as pub
from ..operators.selection import active_cells, keep_selected
from ..session import cut_lineage
from ..sources.tables import Tables
from . import contracts, risk
from .prepare import Prepared, prepare

RISK_SCHEMA = (
    "pipeline_run_id string, region_code string, grid_code string, analysis_year int, analysis_month int, hour_of_day int, "
    "demand_pressure double, supply_shortage double, traffic_congest double, env_sensitivity double, risk_score double"
)
#: Minimum tickets of a cell in the first, second and third run of a cycle.
CYCLE_MIN_TICKETS = (50, 10, 1)


def publish_rollback_cycle(spark: SparkSession, t: Tables, state_dir: str, year: int, at: dt.datetime) -> DataFrame:
    """Publish two runs of every region, roll the second back, publish a third.

    Returns every cell ever published with its id, the run that brought it and
    its facts in the active run.
    """
    p = prepare(t, ticket_columns=contracts.ENFORCEMENT_COLUMNS)
    p = Prepared(cut_lineage(p.tickets), cut_lineage(p.apartments), p.stations, p.cells)
    air = cut_lineage(contracts.air_contract(t.air_readings, t.air_stations, year))
    runs = []
    for least in CYCLE_MIN_TICKETS:
        kept = cut_lineage(active_cells(p.cells, p.tickets, p.apartments, p.stations, least).select("region_code", "grid_code"))
        runs.append((kept, cut_lineage(risk.regional_risk(p, air, kept, year))))

    no_runs = "pipeline_run_id string, region_code string, analysis_year int, status string, input_version string, input_manifest_sha256 string, quality_report string, activated_at timestamp_ntz"
    no_pointers = "region_code string, analysis_year int, active_run_id string, previous_run_id string, activated_at timestamp_ntz"
    pub.init_state(state_dir, spark.createDataFrame([], no_runs), spark.createDataFrame([], no_pointers))
    regions = sorted({r["region_code"] for kept, _ in runs for r in kept.select("region_code").distinct().collect()})

    def publish(number: int) -> None:
        kept, scored = runs[number - 1]
        centres = p.centres.join(kept, ["region_code", "grid_code"], "left_semi")
        tickets = keep_selected(p.tickets, kept).select(*contracts.ENFORCEMENT_COLUMNS)
        for region in regions:
            own = F.col("region_code") == region
            name = f"{region}-{year}-run-{number}"
            pub.publish(state_dir, region, year, name, at, f"run-{number}", "0" * 64, "{}", centres.where(own), {"enforcement": tickets.where(own)}, scored.where(own))

    publish(1)
    publish(2)
    for region in regions:
        pub.rollback(state_dir, spark, region, year, at)
    publish(3)

    state = pub.State(spark, state_dir)
    first = reduce(DataFrame.union, [kept.withColumn("first_run", F.lit(n)) for n, (kept, _) in enumerate(runs, 1)])
    first = first.groupBy("region_code", "grid_code").agg(F.min("first_run").alias("first_run"))
    counted = lambda name, alias: state.active_facts(name).groupBy("grid_id").agg(F.count(F.lit(1)).alias(alias))
    out = state.table("grids").join(first, ["region_code", "grid_code"])
    out = out.join(counted("enforcement", "tickets"), "grid_id", "left").join(counted("risk_index", "risk_rows"), "grid_id", "left")
    return out.select("region_code", "grid_code", "grid_id", "first_run", F.coalesce("tickets", F.lit(0)).alias("tickets"), F.coalesce("risk_rows", F.lit(0)).alias("risk_rows"))
