"""Prices of matches that have not started yet."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions import ntz_as_utc, season_of, stat_counters
from matchlens.operators.events import with_event_time
from matchlens.operators.matches import match_result
from matchlens.operators.odds import usable_quotes
from matchlens.operators.pricing import outcome_probabilities, probability_of
from matchlens.operators.ratings import LeagueState, league_partitions
from matchlens.schema import MATCH_COLUMNS, MATCH_KEY
from matchlens.settings import DEFAULT_ELO, OUTCOMES, SAFE_BET_THRESHOLD, EloParams

PENDING_KEY = ["league", "match_id", "home_team", "away_team"]
CANCELLED = "Game cancelled"

RATED_SCHEMA = (
    "league string, match_id bigint, home_team string, away_team string, season string, "
    "due_ts timestamp_ntz, home_elo double, away_elo double"
)


def summarize_events(events: DataFrame) -> DataFrame:
    """One pass over all events: per match key, the in-play counters and kick-off, the latest time, and cancellations.

    Both the played and the pending matches follow from this table.
    """
    in_play = F.col("minute") > 0
    return with_event_time(events).groupBy(*MATCH_KEY).agg(
        *stat_counters(F.col("incident"), extra=in_play),
        F.min(F.when(in_play, F.col("event_ts"))).alias("kickoff_ts"),
        F.max("event_ts").alias("last_ts"),
        F.coalesce(F.bool_or(F.col("incident") == CANCELLED), F.lit(False)).alias("cancelled"),
    )


def played_matches(summary: DataFrame) -> DataFrame:
    """The match table, as :func:`matchlens.operators.matches.match_dataset` gives it."""
    played = summary.where("home_team is not null and away_team is not null and kickoff_ts is not null")
    return played.withColumn("result", match_result(F.col("home_goals"), F.col("away_goals"))).select(*MATCH_COLUMNS)


def pending_matches(summary: DataFrame) -> DataFrame:
    """Matches that neither were played nor cancelled, with the latest time they were announced for.

    Spellings of a team are apart here, but a match that was played or
    cancelled under one spelling is pending under none.
    """
    named = F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    settled = (
        summary.groupBy("league", "match_id")
        .agg(F.bool_or(F.col("cancelled") | (named & F.col("kickoff_ts").isNotNull())).alias("settled"))
        .where("settled")
    )
    due = summary.where(named).groupBy(*PENDING_KEY).agg(F.max("last_ts").alias("due_ts")).where("due_ts is not null")
    return due.join(settled, ["league", "match_id"], "left_anti").withColumn("season", season_of(F.col("due_ts")))


def _rate_pending(params: EloParams):
    """Fold that plays the played matches and only looks at the ratings for pending ones."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: LeagueState | None = None
        for b in batches:
            ratings = []
            for lg, ss, home, away, res in zip(b["league"], b["season"], b["home_team"], b["away_team"], b["result"]):
                if state is None or lg != state.league:
                    state = LeagueState(lg, params)
                if res is None:
                    ratings.append(state.ratings_if_played(ss, home, away))
                    continue
                if ss != state.season:
                    state.start_season(ss)
                state.play(home, away, res)
            pending = b[b["result"].isna()]
            yield pending.drop(columns="result").assign(
                home_elo=[h for h, _ in ratings], away_elo=[a for _, a in ratings]
            )

    return fold


def rate_pending_matches(matches: DataFrame, pending: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Both ratings that every pending match would start with, were it the only one played at its time.

    Played and pending matches of a league are replayed together in the order
    of kick-off.  A pending match reads the ratings as they stand, after the
    season change and with newcomers seeded if it needs that, and leaves no trace.
    It may be due before its season starts: the ratings are those of that time.
    """
    columns = ["league", "match_id", "home_team", "away_team", "season"]
    rows = matches.select(*columns, F.col("kickoff_ts").alias("due_ts"), "result").unionByName(
        pending.select(*columns, "due_ts", F.lit(None).cast("string").alias("result"))
    )
    ordered = league_partitions(rows, matches).sortWithinPartitions(
        "league", "due_ts", "match_id", "home_team", "away_team"
    )
    return ordered.mapInPandas(_rate_pending(params), RATED_SCHEMA)


def price_pending_matches(
    rated: DataFrame, quotes: DataFrame, threshold: float = SAFE_BET_THRESHOLD, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Each outcome of the rated pending matches with the best latest odds, and whether it is worth a bet.

    A bookmaker's odds are its last usable quote until the match is due.
    """
    due = rated.select(*PENDING_KEY, ntz_as_utc(F.col("due_ts")).alias("_due"))
    latest = (
        usable_quotes(quotes)
        .join(due, ["league", "match_id"])
        .where(F.col("quoted_at") <= F.col("_due"))
        .groupBy(*PENDING_KEY, "outcome", "bookmaker")
        .agg(F.max(F.struct("quoted_at", "quote_id", "odds")).alias("_q"))
    )
    best = latest.groupBy(*PENDING_KEY, "outcome").agg(
        F.min(F.struct((-F.col("_q.odds")).alias("neg"), "bookmaker")).alias("_b")
    )
    best = best.select(*PENDING_KEY, "outcome", (-F.col("_b.neg")).alias("book_odds"), F.col("_b.bookmaker").alias("bookmaker"))
    priced = outcome_probabilities(rated, params)
    outcomes = priced.withColumn("outcome", F.explode(F.array(*map(F.lit, OUTCOMES))))
    out = outcomes.withColumn("model_p", probability_of(F.col("outcome"))).join(best, [*PENDING_KEY, "outcome"], "left")
    value = F.col("model_p") * F.col("book_odds")
    return out.select(
        *PENDING_KEY, "season", "due_ts", "outcome", "home_elo", "away_elo", "model_p", "bookmaker", "book_odds",
        (value - F.lit(1.0)).alias("edge"), F.coalesce(value >= threshold, F.lit(False)).alias("bet"),
    )
