"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is a query over the input tables registered as views under
their own names, with the jobs' default parameters written in.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
