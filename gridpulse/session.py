"""Spark session helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one tuned for these jobs.

    AQE stays on so that skewed join keys are split at run time and small
    shuffles are coalesced; the web UI stays off.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (
        SparkSession.builder.appName("gridpulse")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. The setting
    must come from the cluster; there is no machine-local fallback.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), kind, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and continue from the written copy.

    The copy lies in the shared folder, so it survives the loss of executors,
    and later steps read only the columns they need. It stays until the
    folder is cleared, since the returned frame is read lazily.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "tables")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
