"""Events to matches: filters, time parsing, seasons, counters and results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchlens.functions import event_time_ntz, season_of
from matchlens.operators import events as E
from matchlens.operators import matches as M
from matchlens.operators.pricing import negative_probability_matches
from matchlens.schema import MATCH_EVENTS
from matchlens.settings import STATISTICS

T0 = dt.datetime(2020, 1, 1)


def _events(spark, rows):
    """Rows of (match_id, home, away, time text, incident, minute); invented teams."""
    full = [
        (mid, h, a, t, inc, i, minute, "ENG", f"Cup_{mid}_filtered.csv", T0)
        for i, (mid, h, a, t, inc, minute) in enumerate(rows)
    ]
    return spark.createDataFrame(full, MATCH_EVENTS)


def test_time_parse_and_season(spark):
    df = spark.createDataFrame(
        [("02/03/2019 09:41:42",), ("07/31/2020 23:59:59",), ("08/01/2020 00:00:00",), ("02/30/2019 10:00:00",),
         ("2019-03-01 10:00:00",), ("3/1/2019 10:00:00",), ("03/10/2019 02:30:00",), ("12/31/2019 23:59:60",)],
        "t string",
    )
    ts = event_time_ntz(F.col("t"))
    rows = df.select("t", ts.alias("ts"), season_of(ts).alias("s")).collect()
    got = {r["t"]: (r["ts"], r["s"]) for r in rows}
    assert got["02/03/2019 09:41:42"] == (dt.datetime(2019, 2, 3, 9, 41, 42), "2018-2019")
    assert got["07/31/2020 23:59:59"][1] == "2019-2020"
    assert got["08/01/2020 00:00:00"][1] == "2020-2021"
    assert got["03/10/2019 02:30:00"][0] == dt.datetime(2019, 3, 10, 2, 30)
    for bad in ("02/30/2019 10:00:00", "2019-03-01 10:00:00", "3/1/2019 10:00:00", "12/31/2019 23:59:60"):
        assert got[bad] == (None, None)


def test_every_code_counts_once_and_lookalikes_never(spark):
    rows = [(1, "A", "B", "01/05/2020 15:00:00", f"{code}{side}", 10) for _, code in STATISTICS for side in "12"]
    rows += [
        (2, "A", "B", "01/05/2020 15:00:00", inc, 10)
        for inc in ("CONF_GOAL2", "PCR1", "FK2", "goal1", " GOAL1", "TI1\t", None)
    ]
    m = {r["match_id"]: r for r in M.match_dataset(_events(spark, rows)).collect()}
    counters = [c for c in m[1].asDict() if c.startswith(("home_", "away_")) and c not in ("home_team", "away_team")]
    assert len(counters) == 22
    assert all(m[1][c] == 1 for c in counters) and m[1]["result"] == "D"
    assert all(m[2][c] == 0 for c in counters) and m[2]["result"] == "D"


def test_filters_repeats_and_cancelled_matches(spark):
    rows = [
        (1, "A", "B", "01/05/2020 15:00:00", "GOAL1", 10),
        (1, "A", "B", "01/05/2020 15:00:00", "GOAL1", 10),
        (1, "A", "B", "01/05/2020 15:20:00", "Game cancelled", 20),
        (1, "A", "B", "01/05/2020 14:00:00", "GOAL2", 0),
        (1, "A", "B", "01/05/2020 14:00:00", "GOAL2", None),
        (1, None, "B", "01/05/2020 15:00:00", "GOAL2", 10),
        (1, "A", "B", None, "GOAL2", 10),
        (1, "A", "B", "1/5/2020 15:00:00", "GOAL2", 10),
        (3, "A", "B", "01/05/2020 14:00:00", "Kick", 0),
    ]
    ev = _events(spark, rows)
    out = M.match_dataset(ev).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["home_goals"], r["away_goals"], r["result"]) == (2, 0, "H")
    assert r["kickoff_ts"] == dt.datetime(2020, 1, 5, 15, 0)
    assert E.unparsable_in_play(ev).count() == 2


def test_match_across_season_boundary_forms_two_rows(spark):
    rows = [
        (1, "A", "B", "07/31/2020 23:59:59", "GOAL1", 80),
        (1, "A", "B", "08/01/2020 00:00:00", "GOAL2", 81),
    ]
    out = {r["season"]: r for r in M.match_dataset(_events(spark, rows)).collect()}
    assert set(out) == {"2019-2020", "2020-2021"}
    assert out["2019-2020"]["result"] == "H" and out["2020-2021"]["result"] == "A"


def test_validate_events_reason_order(spark):
    rows = [
        (1, None, "B", None, None, None),
        (1, "A", "B", None, "X", 1),
        (1, "A", "B", "13/01/2020 10:00:00", "X", 1),
        (1, "A", "B", "01/13/2020 10:00:00", "X", None),
        (1, "A", "B", "01/13/2020 10:00:00", None, 1),
        (1, "A", "B", "01/13/2020 10:00:00", "X", 1),
        (1, "A", "B", "01/12/2020 10:00:00", "X", 1),
    ]
    reasons = sorted(r["reason"] for r in E.validate_events(_events(spark, rows)).collect())
    assert reasons == ["bad_time", "null_incident", "null_minute", "null_team", "null_time"]


def test_live_scores_follow_time_and_match_final_goals(spark):
    rows = [
        (1, "A", "B", "01/05/2020 15:30:00", "GOAL2", 30),
        (1, "A", "B", "01/05/2020 15:10:00", "GOAL1", 10),
        (1, "A", "B", "01/05/2020 17:10:00", "GOAL1", 88),
        (1, "A", "B", "01/05/2020 17:10:00", "GOAL1", 88),
    ]
    ev = _events(spark, rows)
    goals = M.live_score_changes(ev).orderBy("goal_seq").collect()
    assert [(g["goal_seq"], g["scorer"], g["home_score"], g["away_score"]) for g in goals] == [
        (1, "home", 1, 0),
        (2, "away", 1, 1),
        (3, "home", 2, 1),
        (4, "home", 3, 1),
    ]
    final = M.match_dataset(ev).first()
    assert (final["home_goals"], final["away_goals"]) == (3, 1)


def test_order_matches_numbers_across_seasons(spark):
    rows = [
        (5, "A", "B", "01/05/2020 15:00:00", "X", 1),
        (2, "C", "D", "01/06/2020 15:00:00", "X", 1),
        (9, "A", "B", "05/09/2019 15:00:00", "X", 1),
        (2, "C", "E", "01/06/2020 15:00:00", "X", 1),
    ]
    got = [(r["match_id"], r["away_team"], r["row_number"]) for r in M.order_matches(M.match_dataset(_events(spark, rows))).orderBy("row_number").collect()]
    assert got == [(9, "B", 1), (2, "D", 2), (2, "E", 3), (5, "B", 4)]


def test_season_filter_and_preview(spark):
    dates = ["01/05/2019", "07/31/2019", "08/01/2019", "01/05/2018", "08/02/2018", "09/09/2018", "10/09/2018"]
    matches = M.match_dataset(_events(spark, [(9 - i, "A", "B", f"{d} 15:00:00", "GOAL1", 10) for i, d in enumerate(dates)]))
    assert {r.match_id for r in M.filter_season(matches).collect()} == {9, 8, 5, 4, 3}
    assert {r.match_id for r in M.filter_season(matches, "2019-2020").collect()} == {7}
    assert [r.match_id for r in M.preview_matches(matches).collect()] == [3, 4, 5, 6, 7]


def test_probabilities_of_zero_or_less_are_found(spark):
    # Made-up prices: only the first is sound.
    rows = [(0.5, 0.3, 0.2), (0.0, 0.5, 0.5), (0.9, -0.1, 0.2), (0.7, 0.4, -0.1), (None, None, None)]
    schema = "league string, match_id long, home_team string, away_team string, season string, home_elo double, away_elo double, p_home double, p_draw double, p_away double"
    priced = spark.createDataFrame([("ENG", i, "A", "B", "2018-2019", 1500.0, 1400.0, *p) for i, p in enumerate(rows)], schema)
    found = negative_probability_matches(priced).collect()
    assert {r.match_id for r in found} == {1, 2, 3} and {r.rating_gap for r in found} == {100.0}
