"""Pricing, backtest, tuning, audit and repair jobs against brute-force computations on whole tables."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from matchlens.operators import betting as B
from matchlens.operators import feeds as FD
from matchlens.operators import pending as PD
from matchlens.operators.matches import match_dataset
from matchlens.operators.ratings import ORDER_KICKOFF, elo_prematch_ratings
from matchlens.operators.stress import stress_test_accounts
from matchlens.plans.common import save
from matchlens.sources.league_tables import read_league_table
from matchlens.sources.tables import Tables

from conftest import data_dir
from helpers import assert_same_rows, job

TABLES = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir(TABLES))


@pytest.fixture(scope="module")
def matches(tables, tmp_path_factory):
    return save(match_dataset(tables.match_events), str(tmp_path_factory.mktemp("strategy") / "matches"))


@pytest.fixture(scope="module")
def quotes(tables):
    """Usable quotes, each once."""
    sides = {"H": "H", "HOME": "H", "D": "D", "DRAW": "D", "A": "A", "AWAY": "A"}
    q = tables.odds_quotes.toPandas().drop_duplicates("quote_id")
    q["outcome"] = q["outcome"].map(lambda o: sides.get((o or "").strip().upper()))
    return q[q["outcome"].notna() & (q["odds"] > 1.0)].sort_values(["quoted_at", "quote_id"])


def test_played_matches_come_from_the_summary(tables, matches):
    assert_same_rows(PD.played_matches(PD.summarize_events(tables.match_events)).toPandas(), matches.toPandas())


def test_pending_matches_are_rated_as_if_played_alone(spark, tables, matches, quotes):
    found = job("price_pending_matches")(spark, data_dir(TABLES)).toPandas()
    events = tables.match_events.toPandas()
    events["ts"] = pd.to_datetime(events["event_time"], format="%m/%d/%Y %H:%M:%S", errors="coerce", exact=True)
    played = {(r["league"], r["match_id"]) for r in matches.select("league", "match_id").collect()}
    played |= set(events[events["incident"] == "Game cancelled"][["league", "match_id"]].itertuples(index=False, name=None))
    named = events.dropna(subset=["home_team", "away_team", "ts"])
    due = named.groupby(["league", "match_id", "home_team", "away_team"])["ts"].max()
    due = {k: v for k, v in due.items() if k[:2] not in played}
    assert set(found[["league", "match_id", "home_team", "away_team"]].itertuples(index=False, name=None)) == set(due)
    assert len(found) == 3 * len(due) > 0
    for (league, match_id, home, away), ts in due.items():
        rows = found[(found["match_id"] == match_id) & (found["home_team"] == home) & (found["away_team"] == away)]
        row = rows.iloc[0]
        extra = (league, match_id, home, away, row["season"], ts.to_pydatetime(), "D")
        columns = ["league", "match_id", "home_team", "away_team", "season", "kickoff_ts", "result"]
        alone = spark.createDataFrame([extra], matches.select(*columns).schema)
        together = matches.select(*columns).where(f"league = '{league}'").union(alone)
        rated = elo_prematch_ratings(together, ORDER_KICKOFF).where(f"match_id = {match_id}").first()
        assert (row["home_elo"], row["away_elo"]) == pytest.approx((rated.home_elo, rated.away_elo), abs=1e-9)
        offers = quotes[(quotes["league"] == league) & (quotes["match_id"] == match_id) & (quotes["quoted_at"] <= ts)]
        last = offers.groupby(["outcome", "bookmaker"]).last()["odds"]
        for r in rows.itertuples():
            best = last[r.outcome].max() if r.outcome in last.index.get_level_values(0) else math.nan
            assert r.book_odds == best or math.isnan(r.book_odds) and math.isnan(best)
            assert r.bet == (r.model_p * best >= 1.10)


def test_bets_on_predictions_are_settled_at_the_best_odds(spark, matches):
    rows = [r for r in matches.orderBy("match_id").limit(4).collect()]
    key = ["league", "match_id", "home_team", "away_team", "season", "result"]
    predicted = spark.createDataFrame(
        [(*[r[c] for c in key], 0.5, 0.3, 0.2) for r in rows], "league string, match_id long, home_team string, away_team string, season string, result string, p_home double, p_draw double, p_away double"
    )
    odds = [(r.league, r.match_id, o, "b", v) for r in rows[:3] for o, v in (("H", 2.2), ("D", 3.0))]
    best = spark.createDataFrame(odds, "league string, match_id long, outcome string, bookmaker string, book_odds double")
    settled = B.bet_on_predictions(predicted, best, matches).collect()
    assert len(settled) == 12
    for r in settled:
        bet = r.outcome == "H" and r.match_id in {x.match_id for x in rows[:3]}
        assert r.bet == bet
        assert r.profit == (0 if not bet else 2.2 - 1 if r.result == "H" else -1)


def test_bet_prices_match_a_search_of_all_quotes(spark, tables, quotes):
    found = job("audit_bet_prices")(spark, data_dir(TABLES)).toPandas().set_index("bet_id")
    ledger = tables.bet_ledger.toPandas()
    assert len(found) == len(ledger)
    offers = {k: g for k, g in quotes.groupby(["league", "match_id", "bookmaker", "outcome"])}
    groups = defaultdict(list)
    for bet in ledger.itertuples():
        own = offers.get((bet.league, bet.match_id, bet.bookmaker, bet.outcome))
        own = own[own["quoted_at"] <= bet.placed_at] if own is not None else ()
        row = found.loc[bet.bet_id]
        if len(own):
            last = own.iloc[-1]
            assert (row["quote_id"], row["quoted_odds"]) == (last["quote_id"], last["odds"])
            assert row["slippage"] == pytest.approx(bet.odds_taken / last["odds"] - 1)
        else:
            assert math.isnan(row["quote_id"])
        stake = None if math.isnan(bet.stake) else bet.stake
        second = bet.placed_at.floor("s")
        groups[(bet.account, second, bet.league, bet.match_id, bet.bookmaker, bet.outcome, stake, bet.odds_taken, bet.status)].append(bet.bet_id)
    doubles = {i: min(ids) for ids in groups.values() for i in ids if i != min(ids)}
    assert found["double_of"].dropna().to_dict() == doubles


def test_arbitrage_windows_match_a_look_at_every_price_change(spark, matches, quotes):
    found = job("arbitrage_windows")(spark, data_dir(TABLES)).toPandas()
    kickoffs = matches.groupBy("league", "match_id").agg({"kickoff_ts": "min"}).toPandas()
    expected = []
    by_match = dict(list(quotes.groupby(["league", "match_id"])))
    for league, match_id, kickoff in kickoffs.itertuples(index=False, name=None):
        own = by_match.get((league, match_id))
        if own is None:
            continue
        own = own[own["quoted_at"] <= kickoff]
        prices, start, best = {}, None, 0.0
        times = [*sorted(own["quoted_at"].unique()), kickoff]
        by_time = dict(list(own.groupby("quoted_at")))
        for t in times:
            for q in by_time[t].itertuples() if t in by_time else ():
                prices[(q.outcome, q.bookmaker)] = q.odds
            tops = [max((v for (o, _), v in prices.items() if o == outcome), default=0) for outcome in "HDA"]
            total = sum(1 / v for v in tops) if all(tops) else 2
            if total < 1 - 1e-9 and t < kickoff:
                start, best = (t, 1 / total - 1) if start is None else (start, max(best, 1 / total - 1))
            elif start is not None:
                expected.append((league, match_id, start, t, best))
                start = None
    assert expected
    assert_same_rows(found, pd.DataFrame(expected, columns=found.columns))


def test_trials_reach_the_exact_distribution(spark):
    # Made-up accounts with few bets, whose trials can be listed completely.
    profits = {"one": [5.0], "two": [-10.0, 12.0], "three": [-1.0, -1.0, 2.0], "even": [-3.0, 3.0]}
    rows = [(a, p, "won") for a, ps in profits.items() for p in ps] + [("one", 99.0, "late")]
    settled = spark.createDataFrame(rows, "account string, profit double, settlement string")
    found = {r.account: r for r in stress_test_accounts(settled).collect()}
    assert set(found) == set(profits)
    again = {r.account: r for r in stress_test_accounts(settled.repartition(5)).collect()}
    assert found == again
    for account, own in profits.items():
        grids = np.array(np.meshgrid(*[own] * len(own))).reshape(len(own), -1).T
        totals = grids.sum(axis=1)
        running = np.cumsum(grids, axis=1)
        falls = (np.maximum(np.maximum.accumulate(running, axis=1), 0) - running).max(axis=1)
        row = found[account]
        assert (row.bets, row.profit) == (len(own), pytest.approx(sum(own)))
        assert row.loss_chance == pytest.approx((totals < -1e-6).mean(), abs=0.03)
        for value, q, amounts in ((row.profit_q05, 0.05, totals), (row.profit_q50, 0.5, totals), (row.profit_q95, 0.95, totals), (row.drawdown_q95, 0.95, falls)):
            assert (amounts <= value + 1e-6).mean() >= q - 0.03
            assert (amounts < value - 1e-6).mean() <= q + 0.03


def test_only_bets_on_redelivered_matches_change(spark, tables, tmp_path):
    resettle = job("resettle_corrected_bets")
    ledger = str(tmp_path / "ledger")
    found = resettle(spark, data_dir(TABLES), ledger=ledger).toPandas()
    refreshed = save(FD.refreshed_events(tables.match_events, tables.feed_files), str(tmp_path / "match_events.parquet"))
    old = B.settle_ledger_bets(tables.bet_ledger, match_dataset(tables.match_events))
    new = B.settle_ledger_bets(tables.bet_ledger, match_dataset(refreshed))
    assert len(found) > 0
    assert_same_rows(found, B.settlement_changes(old, new).toPandas())
    assert_same_rows(read_league_table(spark, ledger).select(new.columns).toPandas(), new.toPandas())
    # The refreshed table in the place of the old one: nothing is left to change.
    for name in ("bet_ledger", "feed_files"):
        getattr(tables, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert resettle(spark, str(tmp_path), ledger=str(tmp_path / "second")).count() == 0
