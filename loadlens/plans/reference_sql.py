"""Access to the reference SQL texts kept beside the jobs.

Each ``sql/<job>.sql`` file states in DuckDB SQL what a job returns, over views named after the
tables. The tests run it and compare results with the Spark job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
