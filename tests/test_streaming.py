"""Streaming demand counts: a restart continues from the checkpoint, repeats
count once whenever they arrive, and late tickets count in their own month."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gridpulse.plans import contracts, spatial
from gridpulse.sources.tables import tables
from gridpulse.streaming import demand


def _batch_counts(events, centres):
    t = contracts.tickets(events).filter(F.col("enforced_at").isNotNull())
    snapped = spatial.snap_frames(centres, t)[0].filter(F.col("grid_code").isNotNull())
    return snapped.groupBy(
        "region_code",
        F.year("enforced_at").alias("analysis_year"),
        F.month("enforced_at").alias("analysis_month"),
        "grid_code",
    ).agg(F.count(F.lit(1)).alias("tickets"))


def _as_set(df):
    return {tuple(r) for r in df.select(*demand.COUNT_KEY, F.col("tickets").cast("long")).collect()}


def test_restart_counts_each_ticket_once(spark, tiny_dir, tmp_path):
    t = tables(spark, tiny_dir)
    events = t.enforcement_events
    centres = contracts.cell_centres(t.grid_polygons)
    cut = events.agg(F.percentile_approx("loaded_at", 0.5).alias("m")).first()["m"]
    early = events.filter(F.col("loaded_at") < F.lit(cut))
    late = events.filter(F.col("loaded_at") >= F.lit(cut))
    src = tmp_path / "src"
    early.write.parquet(str(src / "part1"))
    work = tmp_path / "work"
    q = demand.start(spark, str(src / "*"), events.schema, centres, str(work / "ckpt"), str(work / "counts"))
    q.awaitTermination()
    first = _as_set(demand.current_counts(spark, str(work / "counts")))
    assert first == _as_set(_batch_counts(early, centres))

    # The second arrival repeats every early ticket and brings the late ones.
    late.unionByName(early).write.parquet(str(src / "part2"))
    q = demand.start(spark, str(src / "*"), events.schema, centres, str(work / "ckpt"), str(work / "counts"))
    q.awaitTermination()
    second = _as_set(demand.current_counts(spark, str(work / "counts")))
    assert second == _as_set(_batch_counts(events, centres))
    assert os.path.isdir(work / "ckpt")
