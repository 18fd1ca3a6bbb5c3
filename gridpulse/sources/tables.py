"""Parquet readers for the input tables.

Every table lives as ``<name>.parquet`` under one folder. Readers return plain
DataFrames; Catalyst prunes columns and pushes filters into the scan, so
callers select only what they use.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "enforcement_events",
    "apartment_complexes",
    "air_stations",
    "air_readings",
    "grid_polygons",
    "place_gazetteer",
    "geocode_cache",
    "office_exports",
    "address_register",
    "holidays",
    "pipeline_runs",
    "active_versions",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handle on the input tables of one folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)
