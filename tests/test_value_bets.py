"""Streamed value bets against a replay of the league before every single quote."""

from __future__ import annotations

import math
import os

import pandas as pd
from matchlens.operators.matches import match_dataset
from matchlens.plans.streams import stream_value_bets_job
from matchlens.sources.tables import Tables
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows

SIDES = {"H": "H", "HOME": "H", "D": "D", "DRAW": "D", "A": "A", "AWAY": "A"}


def ratings_before(played: list, match) -> tuple[float, float]:
    """Both ratings of ``match`` after the ``played`` matches, in order of kick-off."""
    ratings: dict[str, float] = {}
    season = None
    for m in [*played, match]:
        mean = sum(ratings.values()) / len(ratings) if ratings else 1500.0
        if m.season != season:
            ratings = {t: mean + 0.8 * (r - mean) for t, r in ratings.items()}
            season = m.season
        for team in (m.home_team, m.away_team):
            if team not in ratings:
                mean = sum(ratings.values()) / len(ratings) if ratings else 1500.0
                ratings[team] = 1500 - 0.85 * (mean - 1500)
        home, away = ratings[m.home_team], ratings[m.away_team]
        if m is match:
            return home, away
        change = 30 * ({"H": 1, "D": 0.5, "A": 0}[m.result] - 1 / (1 + 10 ** ((away - home - 80) / 400)))
        ratings[m.home_team] = home + change
        ratings[m.away_team] = away - change
    raise AssertionError


def test_bets_take_the_first_price_that_beats_what_was_known(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.01"))
    source, state = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "state")
    middle = t.odds_quotes.withColumn("s", F.unix_seconds("received_at")).approxQuantile("s", [0.5], 0.0)[0]
    early = F.unix_seconds("received_at") <= middle
    t.odds_quotes.where(early).write.parquet(os.path.join(source, "part0"))
    first = stream_value_bets_job(spark, data_dir("sf0.01"), state=state, source=os.path.join(source, "*")).toPandas()
    t.odds_quotes.where(~early).write.parquet(os.path.join(source, "part1"))
    found = stream_value_bets_job(spark, data_dir("sf0.01"), state=state, source=os.path.join(source, "*")).toPandas()
    assert 0 < len(first) < len(found)
    assert set(first["quote_id"]) <= set(found["quote_id"])
    again = stream_value_bets_job(spark, data_dir("sf0.01"), state=state, source=os.path.join(source, "*")).toPandas()
    assert_same_rows(again, found)

    matches = match_dataset(t.match_events).toPandas().sort_values(["kickoff_ts", "match_id", "home_team", "away_team"])
    leagues = {lg: list(own.itertuples()) for lg, own in matches.groupby("league")}
    kickoffs = matches.groupby(["league", "match_id"])["kickoff_ts"].min().to_dict()
    quotes = t.odds_quotes.toPandas().drop_duplicates("quote_id").sort_values(["received_at", "quote_id"])
    bets, known = {}, {}
    for q in quotes.itertuples():
        outcome = SIDES.get((q.outcome or "").strip().upper())
        kickoff = kickoffs.get((q.league, q.match_id))
        if outcome is None or not q.odds > 1 or kickoff is None or max(q.quoted_at, q.received_at) > kickoff:
            continue
        for m in leagues[q.league]:
            key = (q.league, q.match_id, m.home_team, m.away_team, m.season, outcome)
            if m.match_id != q.match_id or key in bets:
                continue
            played = [x for x in leagues[q.league] if x.kickoff_ts <= q.received_at - pd.Timedelta(hours=3)]
            place = (m.Index, len(played))
            if place not in known:
                known[place] = ratings_before(played, m)
            home, away = known[place]
            draw = 0.28 * math.exp(-abs(home - away) / 400)
            p_home = 1 / (1 + 10 ** ((away - home - 80) / 400)) - draw / 2
            p = {"H": p_home, "D": draw, "A": 1 - p_home - draw}[outcome]
            if p * q.odds >= 1.10:
                bets[key] = (q.quote_id, q.bookmaker, q.received_at, p, q.odds, m.result, q.odds - 1 if outcome == m.result else -1.0)
    assert_same_rows(found, pd.DataFrame([(*k, *v) for k, v in bets.items()], columns=found.columns))
