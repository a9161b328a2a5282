"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same table as the query of that
name, in DuckDB's dialect, over views named like the input tables.  The
test suite runs both and compares them.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as f:
                out[name[: -len(".sql")]] = f.read()
    return out
