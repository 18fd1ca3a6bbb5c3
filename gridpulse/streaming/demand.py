"""Monthly ticket counts per region and cell, kept current as tickets arrive.

Structured Streaming reads ticket files as they land. Repeated event ids are
dropped by the stream's own deduplication state (kept in the checkpoint, so
a repeat is ignored whenever it arrives and a restart never counts a ticket
twice). Each micro-batch is then parsed, snapped to cells, counted and added
to the running counts, which are written as one snapshot per batch id: a
retried batch rewrites the same snapshot, so the output is exactly-once.
Late tickets simply count in their own month.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import cut_lineage
from ..plans import contracts, spatial

COUNT_KEY = ["region_code", "analysis_year", "analysis_month", "grid_code"]


def latest_snapshot(spark: SparkSession, counts_dir: str, before: int | None = None) -> DataFrame | None:
    """The running counts written by the last batch (before ``before``)."""
    try:
        snaps = spark.read.parquet(counts_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing written yet
    if before is not None:
        snaps = snaps.filter(F.col("batch_id") < before)
    top = snaps.agg(F.max("batch_id").alias("b")).first()["b"]
    if top is None:
        return None
    return snaps.filter(F.col("batch_id") == top).drop("batch_id")


def batch_counts(batch: DataFrame, centres: DataFrame) -> DataFrame:
    tickets = contracts.tickets(batch).filter(F.col("enforced_at").isNotNull())
    snapped = spatial.snap_frames(centres, tickets)[0].filter(F.col("grid_code").isNotNull())
    return snapped.groupBy(
        "region_code",
        F.year("enforced_at").alias("analysis_year"),
        F.month("enforced_at").alias("analysis_month"),
        "grid_code",
    ).agg(F.count(F.lit(1)).alias("tickets"))


def start(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    centres: DataFrame,
    checkpoint_dir: str,
    counts_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the counting stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir).dropDuplicates(["event_id"])
    centres = cut_lineage(centres)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch_counts(batch, centres)
        prev = latest_snapshot(spark, counts_dir, before=batch_id)
        total = new if prev is None else prev.unionByName(new)
        total = total.groupBy(*COUNT_KEY).agg(F.sum("tickets").cast("long").alias("tickets"))
        total.write.mode("overwrite").parquet(os.path.join(counts_dir, f"batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    snap = latest_snapshot(spark, counts_dir)
    if snap is None:
        return spark.createDataFrame(
            [], "region_code string, analysis_year int, analysis_month int, grid_code string, tickets long"
        )
    return snap.select(*COUNT_KEY, "tickets")
