"""DuckDB SQL stating the results of the jobs that plain SQL can express.

Each statement lives in ``plans/sql/<job name>.sql`` and reads the input
tables registered as views under their own names. Tests run it next to the
Spark job and compare the two results row for row.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans", "sql")


def load_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


ORACLE_SQL: dict[str, str] = {name: load_sql(name) for name in sql_names()}
