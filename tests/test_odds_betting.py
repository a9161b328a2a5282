"""Betting rules, settlement and running totals."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlens.operators import betting as B
from matchlens.operators import odds as O
from matchlens.operators.running import running_max, running_sums

KICK = dt.datetime(2020, 1, 5, 15, 0)


def test_betting_rule_readings(spark):
    # First row of the probability table: p_home = 0.473137.
    p = 0.47313731
    rows = [(book, p, 1 / p, book, book * p - 1) for book in (2.40, 1.90, 2.10)]
    df = spark.createDataFrame(rows, "bookmaker double, model_p double, model_odds double, book_odds double, edge double")
    got = {(r["book_odds"], r["rule"]) for r in O.safe_bets_detail(df).collect()}
    assert got == {(2.40, "value"), (1.90, "literal")}


def test_outcome_normalization(spark):
    df = spark.createDataFrame([(v,) for v in ("h", " D", "A ", "home", "away", "draw", "X", None, "\tH")], "o string")
    got = [r[0] for r in df.select(O.normalize_outcome(F.col("o"))).collect()]
    assert got == ["H", "D", "A", "H", "A", "D", None, None, "H"]


def _matches(spark):
    return spark.createDataFrame(
        [("ENG", 1, "A", "B", "2019-2020", "H", KICK), ("ENG", 2, "C", "D", "2019-2020", "D", KICK)],
        "league string, match_id bigint, home_team string, away_team string, season string, result string, kickoff_ts timestamp_ntz",
    )


def test_closing_odds_rules(spark):
    before = KICK - dt.timedelta(hours=5)
    later = KICK - dt.timedelta(hours=1)
    after = KICK + dt.timedelta(minutes=1)
    quotes = spark.createDataFrame(
        [
            (1, "Bk", "ENG", 1, "H", 2.0, before, before),
            (2, "Bk", "ENG", 1, " home", 2.2, later, later),
            (2, "Bk", "ENG", 1, " home", 2.2, later, later),
            (3, "Bk", "ENG", 1, "H", 2.5, after, after),
            (4, "Bk", "ENG", 1, "D", 1.0, before, before),
            (5, "Bk", "ENG", 99, "A", 3.0, before, before),
            (6, "Bk", "ENG", 1, "Z", 3.0, before, before),
            (7, "Bk", "ENG", 1, "A", None, before, before),
        ],
        "quote_id bigint, bookmaker string, league string, match_id bigint, outcome string, odds double, quoted_at timestamp, received_at timestamp",
    )
    closing = O.closing_odds(quotes, _matches(spark)).collect()
    assert [(r["outcome"], r["book_odds"], r["quote_id"]) for r in closing] == [("H", 2.2, 2)]
    reasons = {r["quote_id"]: r["reason"] for r in O.validate_odds(quotes, _matches(spark)).collect()}
    assert reasons == {3: "after_kickoff", 4: "bad_odds", 5: "unknown_match", 6: "bad_outcome", 7: "bad_odds"}
    moved = O.odds_movement(quotes, _matches(spark)).first()
    assert (moved["opening_odds"], moved["closing_odds"], moved["snapshots"]) == (2.0, 2.2, 2)


def test_ledger_settlement_rules(spark):
    placed = KICK - dt.timedelta(hours=2)
    rows = [
        (1, "a1", placed, "ENG", 1, "Bk", "H", 10.0, 2.0, "placed"),
        (2, "a1", placed, "ENG", 1, "Bk", "A", 10.0, 2.0, "placed"),
        (3, "a1", placed, "ENG", 1, "Bk", "H", 10.0, 2.0, "void"),
        (4, "a1", placed, "ENG", 1, "Bk", "H", None, 2.0, "placed"),
        (5, "a1", placed, "ENG", 1, "Bk", "H", 10.0, 1.0, "placed"),
        (6, "a1", placed, "ENG", 99, "Bk", "H", 10.0, 2.0, "placed"),
        (7, "a1", KICK + dt.timedelta(seconds=1), "ENG", 1, "Bk", "H", 10.0, 2.0, "placed"),
        (8, "a1", placed, "ENG", 1, "Bk", "H", 10.0, 2.0, "cancelled"),
    ]
    ledger = spark.createDataFrame(
        rows,
        "bet_id bigint, account string, placed_at timestamp, league string, match_id bigint, bookmaker string, outcome string, stake double, odds_taken double, status string",
    )
    got = {r["bet_id"]: (r["settlement"], r["profit"], r["result"]) for r in B.settle_ledger_bets(ledger, _matches(spark)).collect()}
    assert got == {
        1: ("won", 10.0, "H"),
        2: ("lost", -10.0, "H"),
        3: ("void", 0.0, None),
        4: ("invalid", None, None),
        5: ("invalid", None, None),
        6: ("unknown_match", None, None),
        7: ("late", 0.0, None),
        8: ("cancelled", 0.0, None),
    }


def test_two_level_running_totals_equal_a_single_window(spark):
    rng = random.Random(7)
    start = dt.datetime(2020, 1, 1)
    # One hot account with most rows, spread over many days, plus small ones.
    rows = []
    for i in range(3000):
        account = "hot" if rng.random() < 0.7 else f"acct{rng.randrange(20)}"
        ts = start + dt.timedelta(seconds=rng.randrange(0, 90 * 86400))
        rows.append((account, i, ts, rng.uniform(-5, 5)))
    df = spark.createDataFrame(rows, "account string, bet_id bigint, placed_at timestamp, profit double")
    order = [F.col("placed_at"), F.col("bet_id")]
    day = F.date_trunc("day", F.col("placed_at"))
    fast = running_sums(df, ["account"], order, day, {"run": F.col("profit"), "seq": F.lit(1)})
    fast = running_max(fast, ["account"], order, day, "run", "peak")
    w = Window.partitionBy("account").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slow = df.select(
        "bet_id",
        F.sum("profit").over(w).alias("run"),
        F.count(F.lit(1)).over(w).alias("seq"),
    )
    a = {r["bet_id"]: (r["run"], r["seq"]) for r in fast.collect()}
    b = {r["bet_id"]: (r["run"], r["seq"]) for r in slow.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == pytest.approx(b[k][0], abs=1e-9) and a[k][1] == b[k][1]
    peaks = {}
    for r in sorted(fast.collect(), key=lambda r: (r["account"], r["placed_at"], r["bet_id"])):
        best = max(peaks.get(r["account"], float("-inf")), r["run"])
        peaks[r["account"]] = best
        assert r["peak"] == pytest.approx(best, abs=1e-9)


def test_account_bankroll_drawdown(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [
        (1, "a", "ENG", 1, "Bk", "H", 10.0, 2.0, t, "H", "won", 10.0),
        (2, "a", "ENG", 1, "Bk", "H", 10.0, 2.0, t + dt.timedelta(days=1), "A", "lost", -10.0),
        (3, "a", "ENG", 1, "Bk", "H", 5.0, 2.0, t + dt.timedelta(days=1), "A", "lost", -5.0),
        (4, "a", "ENG", 1, "Bk", "H", 5.0, 2.0, t + dt.timedelta(days=2), None, "void", 0.0),
    ]
    settled = spark.createDataFrame(
        rows,
        "bet_id bigint, account string, league string, match_id bigint, bookmaker string, outcome string, stake double, odds_taken double, placed_at timestamp, result string, settlement string, profit double",
    )
    got = [(r["seq"], r["running_profit"], r["running_staked"], r["peak"], r["drawdown"]) for r in B.account_bankroll(settled).orderBy("seq").collect()]
    assert got == [(1, 10.0, 10.0, 10.0, 0.0), (2, 0.0, 20.0, 10.0, 10.0), (3, -5.0, 25.0, 10.0, 15.0)]
