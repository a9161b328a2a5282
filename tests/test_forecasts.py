"""Forecasts of goals, outcomes and seasons against brute-force computations."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from matchlens.operators import goals as G
from matchlens.operators import in_play as I
from matchlens.operators import season_forecast as SF
from matchlens.operators import staking as ST
from matchlens.operators.matches import match_dataset
from matchlens.operators.pricing import outcome_probabilities
from matchlens.operators.ratings import ORDER_KICKOFF, attach_ratings, elo_prematch_ratings, elo_seed_teams, season_end_ratings
from matchlens.plans.common import save
from matchlens.sources.tables import Tables
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows

TABLES = "sf0.01"
KEY = ["league", "match_id", "home_team", "away_team", "season"]


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir(TABLES))


@pytest.fixture(scope="module")
def matches(tables, tmp_path_factory):
    return save(match_dataset(tables.match_events), str(tmp_path_factory.mktemp("forecasts") / "matches"))


@pytest.fixture(scope="module")
def priced(matches):
    """Match rows with outcome probabilities from ratings in order of kick-off."""
    return outcome_probabilities(attach_ratings(matches, elo_prematch_ratings(matches, ORDER_KICKOFF))).toPandas()


def test_goals_after_the_last_minute_count_for_the_result_only(spark):
    # Made-up matches: a winner in minute 97, two goals in one minute, and no goal at all.
    rows = [("m1", 3, 1, 0), ("m1", 97, 0, 2), ("m2", 1, 2, 0), ("m3", 50, 0, 0)]
    goals = spark.createDataFrame(
        [("L", i, "a", "b", "2001-2002", minute, h, a) for i, minute, h, a in rows],
        "league string, match_id string, home_team string, away_team string, season string, minute int, home_goals long, away_goals long",
    )
    states = {(r.minute, r.lead, r.result): r.matches for r in I.match_states(goals).collect()}
    assert [states.get((m, 0, "A")) for m in (1, 2, 3, 95)] == [1, 1, None, None]
    assert (states[(3, 1, "A")], states[(95, 1, "A")], states[(1, 2, "H")], states[(95, 0, "D")]) == (1, 1, 1, 1)
    assert sum(n for (minute, _, _), n in states.items() if minute == 95) == 3


def rising_curve(x: np.ndarray, y: np.ndarray):
    """The never-falling least-squares curve, by merging neighbours that fall."""
    blocks = []
    for value in sorted(set(x)):
        blocks.append([y[x == value].sum(), (x == value).sum(), [value]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, values = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + values]
    at = [v for b in blocks for v in b[2]]
    return lambda p: np.interp(p, at, [b[0] / b[1] for b in blocks for _ in b[2]])


def replay_bets(bets: pd.DataFrame, plan: str) -> tuple:
    bankroll = peak = 1000.0
    count, staked, fall = 0, 0.0, 0.0
    for _, own in bets.groupby("kickoff_ts"):
        if bankroll == 0:
            break
        share = (own["p"] * own["odds"] - 1) / (own["odds"] - 1)
        stakes = {"flat": share * 0 + 10, "percent": share * 0 + bankroll / 100, "kelly": share * bankroll, "half_kelly": share * bankroll / 2}[plan]
        stakes *= min(1, bankroll / stakes.sum())
        bankroll += (stakes * np.where(own["won"], own["odds"] - 1, -1)).sum()
        bankroll = 0.0 if bankroll < 0.01 else bankroll
        count, staked, peak = count + len(own), staked + stakes.sum(), max(peak, bankroll)
        fall = max(fall, 1 - bankroll / peak)
    return count, staked, bankroll, fall


def test_a_lost_bankroll_ends_betting(spark):
    # Made-up bets: more flat stakes at one kick-off than the bankroll covers, all lost, then a win.
    times = pd.to_datetime(["2020-01-01"] * 150 + ["2020-01-02"])
    bets = pd.DataFrame({"league": "L", "season": "S", "kickoff_ts": times, "p": 0.6, "odds": 2.0, "won": [False] * 150 + [True]})
    found = ST.compare_staking_plans(spark.createDataFrame(bets)).toPandas()
    expected = [("L", "S", plan, *replay_bets(bets, plan)) for plan in ("flat", "percent", "kelly", "half_kelly")]
    assert_same_rows(found, pd.DataFrame(expected, columns=found.columns))
    assert set(found["bets"]) == {150} and set(found["max_drawdown"]) == {1.0}


def test_outcome_chances_of_poisson_counts(spark):
    means = [(1.4, 1.1), (0.01, 6.0), (30.0, 28.0), (900.0, 880.0), (1e-9, 1e-9)]
    rows = spark.createDataFrame(means, "h double, a double").withColumn("c", G.more_or_equal(F.col("h"), F.col("a")))
    for r in rows.collect():
        k = np.arange(2000)
        logs = np.cumsum(np.log(np.maximum(k, 1)))
        h, a = (np.exp(k * math.log(m) - m - logs) for m in (r.h, r.a))
        more = (h[1:] * np.cumsum(a)[:-1]).sum()
        assert (r.c.more, r.c.equal) == pytest.approx((more, (h * a).sum()), abs=1e-8)


def test_season_forecast_reaches_the_exact_distribution(spark):
    # Made-up season of three teams and four matches, small enough to list every course it can take.
    fixtures = [(1, "a", "b", "H", 0.5, 0.3, 0.2), (2, "b", "c", "D", 0.2, 0.2, 0.6), (3, "c", "a", "A", 0.1, 0.3, 0.6), (4, "a", "b", "A", 0.7, 0.0, 0.3)]
    df = spark.createDataFrame(
        [("L", "S", *f) for f in fixtures],
        "league string, season string, match_id long, home_team string, away_team string, result string, p_home double, p_draw double, p_away double",
    )
    found = {r.team: r for r in SF.forecast_season_tables(df).collect()}
    assert found == {r.team: r for r in SF.forecast_season_tables(df.repartition(3)).collect()}
    title, position, expected = Counter(), Counter(), Counter()
    for course in itertools.product(range(3), repeat=4):
        chance = math.prod(f[4 + r] for f, r in zip(fixtures, course))
        points = Counter(a=0, b=0, c=0)
        for f, r in zip(fixtures, course):
            points[f[1]] += (3, 1, 0)[r]
            points[f[2]] += (0, 1, 3)[r]
        for team, own in points.items():
            level = sum(p == own for p in points.values())
            more = sum(p > own for p in points.values())
            title[team] += chance * (more == 0) / level
            position[team] += chance * (1 + more + (level - 1) / 2)
            expected[team] += chance * own
    for team, r in found.items():
        assert r.expected_points == pytest.approx(expected[team])
        assert r.title_chance == pytest.approx(title[team], abs=0.03)
        assert r.mean_position == pytest.approx(position[team], abs=0.06)
    assert {t: (r.matches, r.points) for t, r in found.items()} == {"a": (3, 6), "b": (3, 4), "c": (2, 1)}
