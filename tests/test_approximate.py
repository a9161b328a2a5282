"""Approximate queries stay within their stated error of exact answers."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import duckdb_result, job

from conftest import data_dir

VALID_TIME = (
    "regexp_full_match(event_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(event_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL"
)


def _rank_ok(values: np.ndarray, q: float, got: float, slack: float = 0.01) -> bool:
    """``got`` lies within the allowed rank range around q*n of the sorted values."""
    v = np.sort(values)
    n = len(v)
    lo = max(0, int(np.floor(q * n - slack * n)) - 1)
    hi = min(n - 1, int(np.ceil(q * n + slack * n)))
    return v[lo] - 1e-9 <= got <= v[hi] + 1e-9


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quote_latency_quantiles(spark, dataset):
    tables = data_dir(dataset)
    got = job("approx_quote_latency")(spark, tables).toPandas().set_index("bookmaker")
    delays = duckdb_result(
        "SELECT bookmaker, epoch(received_at) - epoch(quoted_at) AS d FROM (SELECT DISTINCT * FROM odds_quotes)", tables
    )
    for bookmaker, g in delays.groupby("bookmaker"):
        row = got.loc[bookmaker]
        assert row["quotes"] == len(g)
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            assert _rank_ok(g["d"].to_numpy(), q, row[col]), (bookmaker, col)
