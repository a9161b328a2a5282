"""Reports built on priced matches, checked against plain pandas computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from matchlens.operators import betting as B
from matchlens.operators import odds as O
from matchlens.operators import pricing as P
from matchlens.operators.matches import match_dataset
from matchlens.operators.ratings import attach_ratings, elo_prematch_ratings
from matchlens.schema import MATCH_KEY
from matchlens.sources.tables import Tables

from conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    t = Tables(spark, data_dir("sf0.01"))
    m = match_dataset(t.match_events).cache()
    priced = P.price_matches(attach_ratings(m, elo_prematch_ratings(m))).cache()
    closing = O.closing_odds(t.odds_quotes, m).cache()
    compared = O.compare_odds_detail(priced, closing).cache()
    yield priced, closing, compared
    for df in (compared, closing, priced, m):
        df.unpersist()


def _pred(df):
    return np.where(
        (df.p_home >= df.p_draw) & (df.p_home >= df.p_away), "H", np.where(df.p_draw >= df.p_away, "D", "A")
    )


def _p_of(df, outcome_col):
    return np.where(df[outcome_col] == "H", df.p_home, np.where(df[outcome_col] == "D", df.p_draw, df.p_away))


def test_compare_and_safe_bets(inputs):
    priced, closing, compared = inputs
    p = priced.toPandas()
    c = closing.toPandas()
    pairs = p.merge(c, on=["league", "match_id"])
    pairs["model_p"] = _p_of(pairs, "outcome")
    pairs = pairs[pairs.model_p > 0]
    got = compared.toPandas()
    assert len(got) == len(pairs)
    merged = got.merge(pairs, on=[*MATCH_KEY, "bookmaker", "outcome"], suffixes=("", "_x"))
    assert len(merged) == len(got)
    assert np.allclose(merged.edge, merged.model_p_x * merged.book_odds_x - 1)
    safe = O.safe_bets(compared).toPandas()
    value = pairs[pairs.model_p * pairs.book_odds >= 1.10]
    literal = pairs[(1 / pairs.model_p) >= 1.10 * pairs.book_odds]
    assert (safe.rule == "value").sum() == len(value)
    assert (safe.rule == "literal").sum() == len(literal)
    assert not safe.duplicated([*MATCH_KEY, "bookmaker", "outcome"]).any()


def test_settled_safe_bets_and_performance(inputs):
    _, _, compared = inputs
    settled = B.settle_safe_bets(O.safe_bets_detail(compared)).toPandas()
    bets = compared.toPandas()
    bets = bets[bets.model_p * bets.book_odds >= 1.10].copy()
    bets["won"] = bets.outcome == bets.result
    bets["profit"] = np.where(bets.won, bets.book_odds - 1, -1.0)
    order = ["kickoff_ts", "match_id", "home_team", "away_team", "season", "bookmaker", "outcome"]
    bets = bets.sort_values(["league", *order])
    bets["running_profit"] = bets.groupby("league")["profit"].cumsum()
    merged = settled.merge(bets, on=[*MATCH_KEY, "bookmaker", "outcome"], suffixes=("", "_x"))
    assert len(merged) == len(settled) == len(bets)
    assert np.allclose(merged.running_profit, merged.running_profit_x)
    assert (merged.won == merged.won_x).all()
    perf = B.bet_performance(B.settle_safe_bets(O.safe_bets_detail(compared))).toPandas()
    for (league, season), g in bets.groupby(["league", "season"]):
        row = perf[(perf.league == league) & (perf.season == season)].iloc[0]
        assert row.bets == len(g) and row.wins == g.won.sum()
        assert row.profit == pytest.approx(g.profit.sum()) and row.roi == pytest.approx(g.profit.mean())
        assert row.final_running_profit == pytest.approx(g.sort_values(order).running_profit.iloc[-1])
    assert len(perf) == bets.groupby(["league", "season"]).ngroups


def test_prediction_reports(inputs):
    priced, _, _ = inputs
    p = priced.toPandas()
    p["predicted"] = _pred(p)
    metrics = P.prediction_metrics(priced).toPandas()
    for (league, season), g in p.groupby(["league", "season"]):
        for o in "HDA":
            row = metrics[(metrics.league == league) & (metrics.season == season) & (metrics.outcome == o)].iloc[0]
            pn, an = (g.predicted == o).sum(), (g.result == o).sum()
            cn = ((g.predicted == o) & (g.result == o)).sum()
            assert (row.predicted_n, row.actual_n, row.correct_n) == (pn, an, cn)
            assert row.accuracy == pytest.approx((g.predicted == g.result).mean())
            assert (row.precision is None or math.isnan(row.precision)) if pn == 0 else row.precision == pytest.approx(cn / pn)
    scores = P.probability_scores(priced).toPandas().set_index(["league", "season"])
    y = {o: (p.result == o).astype(float) for o in "HDA"}
    p["brier"] = (p.p_home - y["H"]) ** 2 + (p.p_draw - y["D"]) ** 2 + (p.p_away - y["A"]) ** 2
    p["pr"] = _p_of(p, "result")
    for key, g in p.groupby(["league", "season"]):
        row = scores.loc[key]
        assert row.brier == pytest.approx(g.brier.mean())
        ok = g[g.pr > 0]
        assert row.scored_matches == len(ok) and row.log_loss == pytest.approx((-np.log(ok.pr)).mean())


def test_calibration_and_upsets(inputs):
    priced, _, _ = inputs
    p = priced.toPandas()
    pairs = pd.concat([p.assign(outcome=o, pv=p[c]) for o, c in (("H", "p_home"), ("D", "p_draw"), ("A", "p_away"))])
    pairs["bin"] = np.clip(np.floor(pairs.pv * 10), 0, 9).astype(int)
    cal = P.calibration_table(priced).toPandas().set_index(["league", "outcome", "bin"])
    grouped = pairs.groupby(["league", "outcome", "bin"])
    assert len(cal) == grouped.ngroups
    for key, g in grouped:
        assert cal.loc[key, "pairs"] == len(g)
        assert cal.loc[key, "mean_p"] == pytest.approx(g.pv.mean())
        assert cal.loc[key, "observed"] == pytest.approx((g.outcome == g.result).mean())
    p["p_result"] = _p_of(p, "result")
    expected = p.sort_values(["p_result", *MATCH_KEY]).head(100)
    got = P.upset_matches(priced).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(expected) + 1))
    assert list(got.match_id) == list(expected.match_id)


def test_performance_consistency(inputs):
    priced, _, compared = inputs
    settled = B.settle_safe_bets(O.safe_bets_detail(compared))
    out = B.performance_consistency(priced, settled).toPandas()
    p = priced.toPandas()
    p["correct"] = _pred(p) == p.result
    s = settled.toPandas()
    total = out[out.league.isna() & out.season.isna()].iloc[0]
    assert total.matches == len(p) and total.accuracy == pytest.approx(p.correct.mean())
    assert total.bets == len(s) and total.profit == pytest.approx(s.profit.sum())
    league_acc = p.groupby("league").correct.mean()
    assert total.spread == pytest.approx(league_acc.std(ddof=1))
    assert total.worst == sorted(league_acc.items(), key=lambda kv: (kv[1], kv[0]))[0][0]
    for league, g in p.groupby("league"):
        row = out[(out.league == league) & out.season.isna()].iloc[0]
        season_acc = g.groupby("season").correct.mean()
        assert row.matches == len(g) and row.accuracy == pytest.approx(g.correct.mean())
        if len(season_acc) > 1:
            assert row.spread == pytest.approx(season_acc.std(ddof=1))
        assert row.worst == sorted(season_acc.items(), key=lambda kv: (kv[1], kv[0]))[0][0]
    assert len(out) == p.groupby(["league", "season"]).ngroups + p.league.nunique() + 1


def test_threshold_curve_consensus_and_closing_line(spark, inputs):
    priced, closing, compared = inputs
    c = compared.toPandas()
    curve = O.value_threshold_curve(compared).toPandas()
    for t in O.THRESHOLDS:
        sel = c[c.model_p * c.book_odds >= t]
        for league, g in sel.groupby("league"):
            row = curve[(curve.league == league) & np.isclose(curve.threshold, t)].iloc[0]
            profit = np.where(g.outcome == g.result, g.book_odds - 1, -1.0)
            assert row.bets == len(g) and row.profit == pytest.approx(profit.sum())
    implied = O.market_probabilities(closing).toPandas()
    long = pd.concat([implied.assign(outcome=o, p=implied[col]) for o, col in (("H", "p_home"), ("D", "p_draw"), ("A", "p_away"))])
    stats = long.groupby(["league", "match_id", "outcome"]).p.agg(["count", "mean", "std"]).reset_index()
    cons = O.bookmaker_consensus(priced, closing).toPandas()
    merged = cons.merge(stats, on=["league", "match_id", "outcome"])
    assert len(merged) == len(cons)
    assert (merged.bookmakers == merged["count"]).all() and np.allclose(merged.market_p, merged["mean"])
    t = Tables(spark, data_dir("sf0.01"))
    m = match_dataset(t.match_events)
    settled = B.settle_ledger_bets(t.bet_ledger, m)
    best = O.best_odds(closing).toPandas()
    clv = B.closing_line_value(settled, O.best_odds(closing)).toPandas()
    assert len(clv) == t.bet_ledger.count()
    joined = clv.merge(best, on=["league", "match_id", "outcome"], how="left", suffixes=("", "_b"))
    have = joined.book_odds.notna()
    assert np.allclose(joined.clv[have], joined.odds_taken[have] / joined.book_odds[have] - 1)
    assert joined.clv[~have].isna().all()
