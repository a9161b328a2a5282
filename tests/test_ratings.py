"""Rating replay: exact small cases, a brute-force replay, and derived tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchlens.operators import pricing as P
from matchlens.operators import ratings as R
from matchlens.operators.matches import match_dataset
from matchlens.schema import MATCH_KEY
from matchlens.sources.tables import Tables
from conftest import data_dir

COLS = "league string, season string, match_id bigint, home_team string, away_team string, result string, kickoff_ts timestamp_ntz"


def _matches(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _ts(day):
    return dt.datetime(2018, 1, 1) + dt.timedelta(days=day)


def _brute_force(matches: pd.DataFrame, order=("season", "match_id", "home_team", "away_team")):
    """Straightforward replay over a pandas frame, league by league."""
    out = {}
    finals = {}
    for league, g in matches.groupby("league"):
        ratings = {}
        season = None
        for r in g.sort_values(list(order)).itertuples():
            if r.season != season:
                if ratings:
                    mu = sum(ratings.values()) / len(ratings)
                    for t in ratings:
                        ratings[t] = mu + 0.8 * (ratings[t] - mu)
                season = r.season
            for team in (r.home_team, r.away_team):
                if team not in ratings:
                    mu = sum(ratings.values()) / len(ratings) if ratings else 1500.0
                    ratings[team] = 1500.0 - 0.85 * (mu - 1500.0)
            rh, ra = ratings[r.home_team], ratings[r.away_team]
            e = 1 / (1 + 10 ** ((ra - rh - 80) / 400))
            s = {"H": 1.0, "A": 0.0}.get(r.result, 0.5)
            d = 30 * (s - e)
            ratings[r.home_team] = rh + d
            ratings[r.away_team] = ra - d
            out[(league, r.match_id, r.home_team, r.away_team, r.season)] = (rh, ra)
        finals.update({(league, t): v for t, v in ratings.items()})
    return out, finals


def test_five_match_case(spark):
    rows = [
        ("L", "2017-2018", 1, "A", "B", "H", _ts(1)),
        ("L", "2017-2018", 2, "B", "C", "D", _ts(2)),
        ("L", "2017-2018", 3, "C", "A", "A", _ts(3)),
        ("L", "2018-2019", 4, "A", "D", "A", _ts(400)),
        ("L", "2018-2019", 5, "B", "A", "H", _ts(401)),
    ]
    got = {r["match_id"]: (r["home_elo"], r["away_elo"]) for r in R.elo_prematch_ratings(_matches(spark, rows)).collect()}
    expected = {
        1: (1500.000000, 1500.000000),
        2: (1488.394105, 1500.000000),
        3: (1502.915251, 1511.605895),
        4: (1523.713643, 1500.000000),
        5: (1488.383083, 1504.364390),
    }
    for k, (h, a) in expected.items():
        assert got[k][0] == pytest.approx(h, abs=1e-6)
        assert got[k][1] == pytest.approx(a, abs=1e-6)


def test_ids_falling_as_seasons_rise_are_joined_by_key(spark):
    rows = [
        ("L", "2017-2018", 20, "A", "B", "H", _ts(1)),
        ("L", "2018-2019", 10, "A", "B", "D", _ts(400)),
    ]
    m = _matches(spark, rows)
    rated = R.attach_ratings(m, R.elo_prematch_ratings(m))
    got = {r["match_id"]: (r["home_elo"], r["away_elo"]) for r in rated.collect()}
    assert got[20] == pytest.approx((1500.0, 1500.0))
    assert got[10][0] == pytest.approx(1509.284716, abs=1e-6)
    assert got[10][1] == pytest.approx(1490.715284, abs=1e-6)


def test_team_playing_itself_keeps_the_away_write(spark):
    rows = [("L", "2017-2018", 1, "A", "A", "H", _ts(1)), ("L", "2017-2018", 2, "A", "B", "D", _ts(2))]
    timeline = R.team_rating_timeline(_matches(spark, rows)).where("match_id = 1").collect()
    e = 1 / (1 + 10 ** (-80 / 400))
    away_value = 1500 - 30 * (1 - e)
    assert {r["venue"]: r["rating_after"] for r in timeline} == pytest.approx({"home": away_value, "away": away_value})


def test_seed_uses_the_league_mean(spark):
    # Three seasons; in the third a team that played itself has moved the mean off 1500.
    rows = [
        ("L", "2016-2017", 1, "A", "A", "H", _ts(1)),
        ("L", "2017-2018", 2, "A", "B", "H", _ts(400)),
        ("L", "2018-2019", 3, "C", "A", "D", _ts(800)),
    ]
    m = _matches(spark, rows)
    seeds = {(r["season"], r["team"]): (r["mean_rating"], r["seed"]) for r in R.elo_seed_teams(m).collect()}
    means = {r["season"]: (r["known_teams"], r["mean_rating"]) for r in R.league_mean_rating(m).collect()}
    assert means["2016-2017"] == (0, 1500.0)
    assert means["2017-2018"][0] == 1
    mu = means["2018-2019"][1]
    assert mu != pytest.approx(1500.0)
    assert seeds[("2018-2019", "C")] == pytest.approx((mu, 1500 - 0.85 * (mu - 1500)))
    assert ("2016-2017", "A") not in seeds


def test_replay_matches_brute_force_on_stored_tables(spark):
    t = Tables(spark, data_dir("odd"))
    m = match_dataset(t.match_events).cache()
    pdf = m.select("league", "season", "match_id", "home_team", "away_team", "result").toPandas()
    expected, finals = _brute_force(pdf)
    got = R.elo_prematch_ratings(m).collect()
    assert len(got) == len(expected)
    for r in got:
        h, a = expected[tuple(r[c] for c in MATCH_KEY)]
        assert r["home_elo"] == pytest.approx(h, abs=1e-6)
        assert r["away_elo"] == pytest.approx(a, abs=1e-6)
    final = {(r["league"], r["team"]): r["rating"] for r in R.elo_final_ratings(m).collect()}
    assert final.keys() == finals.keys()
    for k, v in finals.items():
        assert final[k] == pytest.approx(v, abs=1e-6)


def test_kickoff_order_replay_matches_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    m = match_dataset(t.match_events).cache()
    pdf = m.select("league", "season", "match_id", "home_team", "away_team", "result", "kickoff_ts").toPandas()
    expected, _ = _brute_force(pdf, order=("season", "kickoff_ts", "match_id", "home_team", "away_team"))
    for r in R.elo_prematch_ratings(m, R.ORDER_KICKOFF).collect():
        h, a = expected[tuple(r[c] for c in MATCH_KEY)]
        assert (r["home_elo"], r["away_elo"]) == pytest.approx((h, a), abs=1e-6)


def test_result_independent_of_partitioning(spark):
    t = Tables(spark, data_dir("sf0.001"))
    m = match_dataset(t.match_events)
    a = sorted(R.elo_prematch_ratings(m).collect())
    b = sorted(R.elo_prematch_ratings(m.repartition(7, "match_id")).collect())
    assert a == b


def test_season_end_ratings_rank_and_regression(spark):
    rows = [
        ("L", "2017-2018", 1, "A", "B", "H", _ts(1)),
        ("L", "2018-2019", 2, "B", "C", "A", _ts(400)),
    ]
    ends = {(r["season"], r["team"]): r for r in R.season_end_ratings(_matches(spark, rows)).collect()}
    a = ends[("2017-2018", "A")]
    b = ends[("2017-2018", "B")]
    mu = (a["rating_end"] + b["rating_end"]) / 2
    assert a["rating_next_start"] == pytest.approx(mu + 0.8 * (a["rating_end"] - mu))
    assert (a["rank"], b["rank"]) == (1, 2)
    assert ends[("2018-2019", "C")]["rating_next_start"] is None
    assert ("2018-2019", "A") in ends


def test_regression_moves_ratings_towards_mean(spark):
    ratings = spark.createDataFrame([("L", "A", 1600.0), ("L", "B", 1500.0)], "league string, team string, rating double")
    moved = {r["team"]: r["rating"] for r in R.elo_season_regression(ratings).collect()}
    assert moved == {"A": pytest.approx(1590), "B": pytest.approx(1510)}


def test_update_moves_points_from_loser_to_winner(spark):
    row = (1, "ENG", "2019-2020", "A", "B", "H", 1500.0, 1500.0)
    schema = "match_id long, league string, season string, home_team string, away_team string, result string, home_elo double, away_elo double"
    rated = spark.createDataFrame([row], schema)
    expected = R.elo_expected(rated).first()
    assert expected.expected_home + expected.expected_away == pytest.approx(1)
    updated = R.elo_update(rated).first()
    assert updated.delta > 0
    assert updated.home_elo_after - 1500 == pytest.approx(1500 - updated.away_elo_after) == pytest.approx(updated.delta)


@pytest.mark.parametrize(
    "gap, expected",
    [
        (0, (0.473137, 0.280000, 0.246863, 2.113554, 3.571429, 4.050827)),
        (100, (0.629077, 0.218064, 0.152859, 1.589631, 4.585805, 6.541983)),
        (-100, (0.362217, 0.218064, 0.419718, 2.760774, 4.585805, 2.382550)),
        (500, (0.925624, 0.080221, -0.005845, 1.080353, 12.465511, -171.082878)),
    ],
)
def test_probabilities_and_fair_odds(spark, gap, expected):
    df = spark.createDataFrame([(1500.0 + gap, 1500.0)], "home_elo double, away_elo double")
    from matchlens.functions import fair_odds, outcome_probability_columns

    probs = outcome_probability_columns(F.col("home_elo"), F.col("away_elo"))
    row = df.select(
        *[probs[c].alias(c) for c in ("p_home", "p_draw", "p_away")],
        *[fair_odds(probs[c]).alias("o" + c) for c in ("p_home", "p_draw", "p_away")],
    ).first()
    assert tuple(row) == pytest.approx(expected, abs=1e-6)


def test_histogram_edges(spark):
    rows = [("L", "S", float(v), 1500.0) for v in (0.0, 10.0)]
    df = spark.createDataFrame(rows, "league string, season string, home_elo double, away_elo double")
    hist = {(r["side"], r["bin"]): r for r in R.rating_histogram(df).collect()}
    assert len(hist) == 60
    assert hist[("home", 0)]["n"] == 1 and hist[("home", 29)]["n"] == 1
    assert sum(r["n"] for (side, _), r in hist.items() if side == "home") == 2
    away = [r for (side, _), r in hist.items() if side == "away" and r["n"] > 0]
    assert [(r["bin"], r["n"]) for r in away] == [(15, 2)]
    assert hist[("away", 0)]["bin_lo"] == pytest.approx(1499.5)
    assert hist[("away", 29)]["bin_hi"] == pytest.approx(1500.5)


def test_probability_summary_quartiles(spark):
    rows = [("L", x, 0.0, 0.0) for x in (1.0, 2.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "league string, p_home double, p_draw double, p_away double")
    r = P.probability_summary(df).first()
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((1.75, 2.5, 3.25))
    assert r["stddev"] == pytest.approx(1.290994, abs=1e-6)
    assert (r["count"], r["min"], r["max"], r["mean"]) == (4, 1.0, 4.0, 2.5)
    single = P.probability_summary(df.limit(1)).first()
    assert single["stddev"] is None or math.isnan(single["stddev"])


def test_resumed_replay_equals_full_replay(spark):
    t = Tables(spark, data_dir("sf0.01"))
    m = match_dataset(t.match_events).cache()
    full = R.resume_replay(m, spark.createDataFrame([], "league string, season string, team string, rating double"))
    full = full.cache()
    seasons = sorted({r["season"] for r in m.select("season").distinct().collect()})
    start = seasons[len(seasons) // 2]
    snaps = full.where((F.col("kind") == "snapshot") & (F.col("season") == start)).select("league", "season", "team", "rating")
    resumed = R.resume_replay(m.where(F.col("season") >= start), snaps).where("kind = 'match'")
    expected = {tuple(r[c] for c in MATCH_KEY): (r["home_elo"], r["away_elo"]) for r in R.elo_prematch_ratings(m).collect()}
    got = resumed.collect()
    assert got and all(r["season"] >= start for r in got)
    for r in got:
        assert (r["home_elo"], r["away_elo"]) == pytest.approx(expected[tuple(r[c] for c in MATCH_KEY)], abs=1e-6)
    assert full.where("kind = 'match'").count() == m.count()


def test_season_tables_match_brute_force(spark):
    t = Tables(spark, data_dir("odd"))
    m = match_dataset(t.match_events).cache()
    pdf = m.select("league", "season", "match_id", "home_team", "away_team", "result").toPandas()
    starts, ends, timeline, seeds = {}, {}, {}, {}
    for league, g in pdf.groupby("league"):
        ratings, season, seq, seen_before = {}, None, 0, set()
        seasons = sorted(g.season.unique())
        for r in g.sort_values(["season", "match_id", "home_team", "away_team"]).itertuples():
            if r.season != season:
                if season is not None:
                    mu = sum(ratings.values()) / len(ratings)
                    for team, v in ratings.items():
                        ends[(league, season, team)] = (v, mu + 0.8 * (v - mu))
                    seen_before = set(ratings)
                    for team in ratings:
                        ratings[team] = mu + 0.8 * (ratings[team] - mu)
                season = r.season
                mean = sum(ratings.values()) / len(ratings) if ratings else 1500.0
                starts[(league, season)] = (len(ratings), mean)
                if season != seasons[0]:
                    in_season = set(g[g.season == season].home_team) | set(g[g.season == season].away_team)
                    for team in in_season - seen_before:
                        seeds[(league, season, team)] = (mean, 1500 - 0.85 * (mean - 1500))
            for team in (r.home_team, r.away_team):
                if team not in ratings:
                    mu = sum(ratings.values()) / len(ratings) if ratings else 1500.0
                    ratings[team] = 1500.0 - 0.85 * (mu - 1500.0)
            rh, ra = ratings[r.home_team], ratings[r.away_team]
            d = 30 * ({"H": 1.0, "A": 0.0}.get(r.result, 0.5) - 1 / (1 + 10 ** ((ra - rh - 80) / 400)))
            ratings[r.home_team] = rh + d
            ratings[r.away_team] = ra - d
            seq += 1
            timeline[(league, seq, "home")] = (r.home_team, rh, ratings[r.home_team])
            timeline[(league, seq, "away")] = (r.away_team, ra, ratings[r.away_team])
        for team, v in ratings.items():
            ends[(league, season, team)] = (v, None)

    got_starts = {(r["league"], r["season"]): (r["known_teams"], r["mean_rating"]) for r in R.league_mean_rating(m).collect()}
    assert got_starts.keys() == starts.keys()
    for k, (n, mean) in starts.items():
        assert got_starts[k][0] == n and got_starts[k][1] == pytest.approx(mean, abs=1e-6)
    got_ends = {(r["league"], r["season"], r["team"]): r for r in R.season_end_ratings(m).collect()}
    assert got_ends.keys() == ends.keys()
    for k, (end, nxt) in ends.items():
        assert got_ends[k]["rating_end"] == pytest.approx(end, abs=1e-6)
        assert (got_ends[k]["rating_next_start"] is None) == (nxt is None)
        if nxt is not None:
            assert got_ends[k]["rating_next_start"] == pytest.approx(nxt, abs=1e-6)
    got_seeds = {(r["league"], r["season"], r["team"]): (r["mean_rating"], r["seed"]) for r in R.elo_seed_teams(m).collect()}
    assert got_seeds.keys() == seeds.keys()
    for k, v in seeds.items():
        assert got_seeds[k] == pytest.approx(v, abs=1e-6)
    got_tl = {(r["league"], r["seq"], r["venue"]): (r["team"], r["rating_before"], r["rating_after"]) for r in R.team_rating_timeline(m).collect()}
    assert got_tl.keys() == timeline.keys()
    for k, (team, before, after) in timeline.items():
        assert got_tl[k][0] == team
        assert got_tl[k][1:] == pytest.approx((before, after), abs=1e-6)


def test_fold_independent_of_batch_size_and_other_leagues(spark):
    t = Tables(spark, data_dir("sf0.01"))
    m = match_dataset(t.match_events).cache()
    base = {tuple(r[c] for c in MATCH_KEY): (r["home_elo"], r["away_elo"]) for r in R.elo_prematch_ratings(m).collect()}
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        small = {tuple(r[c] for c in MATCH_KEY): (r["home_elo"], r["away_elo"]) for r in R.elo_prematch_ratings(m).collect()}
    finally:
        spark.conf.set(key, old)
    assert small == base
    league = sorted(base)[0][0]
    alone = R.elo_prematch_ratings(m.where(F.col("league") == league)).collect()
    assert len(alone) == sum(1 for k in base if k[0] == league)
    for r in alone:
        assert (r["home_elo"], r["away_elo"]) == base[tuple(r[c] for c in MATCH_KEY)]


def test_league_mean_stays_at_initial_rating_without_self_play(spark):
    t = Tables(spark, data_dir("sf0.01"))
    m = match_dataset(t.match_events).where(F.col("home_team") != F.col("away_team"))
    for r in R.elo_final_ratings(m).groupBy("league").agg(F.avg("rating").alias("mean")).collect():
        assert r["mean"] == pytest.approx(1500.0, abs=1e-6)


def test_every_league_replays_in_its_own_task(spark):
    leagues = [f"L{i}" for i in range(16)]
    rows = [(league, "2019-2020", n, "A", "B", "H") for league in leagues for n in range(3)]
    matches = spark.createDataFrame(rows, "league string, season string, match_id long, home_team string, away_team string, result string")
    tasks = R.replay_ratings(matches).select("league", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r["task"] for r in tasks}) == len(leagues)
