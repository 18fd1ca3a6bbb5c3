"""Compare a Spark job with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
from collections import Counter
import os
import re

import duckdb
import numpy as np
import pandas as pd

TABLES = (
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


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return round(v, digits) + 0.0
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(pd.Timestamp(v) if isinstance(v, pd.Timestamp) else v, digits) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6, max_show: int = 5) -> None:
    """Equal as multisets of rows; floats compared after rounding to ``digits``."""
    cols = [c for c in spark_df.columns]
    got_pdf = spark_df.toPandas()
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"columns missing in the expected result: {missing}"
    got = Counter(rows_of(got_pdf, cols, digits))
    exp = Counter(rows_of(expected, cols, digits))
    if got != exp:
        only_got = sorted((got - exp).elements(), key=_key)[:max_show]
        only_exp = sorted((exp - got).elements(), key=_key)[:max_show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(exp.values())} expected\ncolumns {cols}\n"
            f"only in job: {only_got}\nonly in SQL: {only_exp}"
        )


def words(sql: str) -> str:
    return re.sub(r"\s+", " ", sql)


def assert_close_by_key(spark_df, expected: pd.DataFrame, keys, tolerance: float) -> None:
    """Rows matched by key; floats may differ by ``tolerance``.

    For results rounded to a fixed number of places: a mean that lies on a
    rounding tie can land on either side depending on summation order.
    """
    cols = list(spark_df.columns)
    got = {tuple(r[:len(keys)]): r for r in rows_of(spark_df.toPandas(), list(keys) + [c for c in cols if c not in keys], 12)}
    exp = {tuple(r[:len(keys)]): r for r in rows_of(expected, list(keys) + [c for c in cols if c not in keys], 12)}
    assert got.keys() == exp.keys(), f"keys differ: {sorted(set(got) ^ set(exp), key=_key)[:5]}"
    for k, g in got.items():
        e = exp[k]
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tolerance, (k, g, e)
            else:
                assert a == b, (k, g, e)
