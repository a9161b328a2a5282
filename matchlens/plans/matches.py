"""Jobs from raw events to the match table, prices and model diagnostics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import events as E
from matchlens.operators import matches as M
from matchlens.operators import pricing as P
from matchlens.operators.incremental import update_match_table
from matchlens.operators.ratings import ORDER_MATCH_ID, elo_prematch_ratings
from matchlens.plans.common import (
    build_match_table,
    build_priced_tables,
    new_run,
    open_tables,
    save,
    select_leagues,
    stored_priced,
)
from matchlens.settings import DEFAULT_ELO, EloParams
from matchlens.workspace import state_folder


def match_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22 counters per match key, before result and kick-off are added."""
    events = open_tables(spark, tables_dir).match_events
    return M.match_stats(E.counted_events(events))


def incident_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-play events with a valid time, each with its 22 counter flags and season."""
    events = open_tables(spark, tables_dir).match_events
    return E.incident_flags(E.counted_events(events)).drop("event_ts")


def outcome_probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home, draw and away probabilities of every rated match row, without odds."""
    events = open_tables(spark, tables_dir).match_events
    matches = save(M.match_dataset(events), os.path.join(new_run(spark, "outcome_probabilities"), "matches"))
    return P.outcome_probabilities(elo_prematch_ratings(matches))


def match_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of every league to the stored match table (unparsable in-play rows set aside)."""
    t = open_tables(spark, tables_dir)
    return build_match_table(t.match_events, new_run(spark, "match_dataset"))


def priced_matches_job(
    spark: SparkSession,
    tables_dir: str,
    leagues: list[str] | None = None,
    order: str = ORDER_MATCH_ID,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """The flagship chain: events to match, rated and priced tables for the chosen leagues."""
    t = open_tables(spark, tables_dir)
    events = select_leagues(t.match_events, leagues)
    _, _, priced = build_priced_tables(spark, events, new_run(spark, "priced_matches"), order, params)
    return priced


def _priced(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return stored_priced(spark, t.match_events, new_run(spark, job))[1]


def distinct_seasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return M.distinct_seasons(M.match_dataset(t.match_events))


def order_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return M.order_matches(M.match_dataset(t.match_events))


def preview_matches_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return M.preview_matches(_priced(spark, tables_dir, "preview_matches"), n)


def filter_season_job(spark: SparkSession, tables_dir: str, season: str = "2018-2019") -> DataFrame:
    return M.filter_season(_priced(spark, tables_dir, "filter_season"), season)


def halftime_fulltime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.halftime_fulltime(open_tables(spark, tables_dir).match_events)


def goal_timing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.goal_timing(open_tables(spark, tables_dir).match_events)


def approx_distinct_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_distinct_matches(open_tables(spark, tables_dir).match_events)


def live_score_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.live_score_changes(open_tables(spark, tables_dir).match_events)


def incremental_match_dataset_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Bring the stored match table up to date; the state folder persists across runs."""
    t = open_tables(spark, tables_dir)
    state = state or os.path.join(state_folder(spark, "incremental_match_dataset", tables_dir), "state")
    return update_match_table(spark, t.match_events, state)


def probability_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.probability_summary(_priced(spark, tables_dir, "probability_summary"))


def negative_probability_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.negative_probability_matches(_priced(spark, tables_dir, "negative_probability_matches"))


def calibration_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.calibration_table(_priced(spark, tables_dir, "calibration_table"))


def probability_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.probability_scores(_priced(spark, tables_dir, "probability_scores"))


def prediction_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prediction_metrics(_priced(spark, tables_dir, "prediction_metrics"))


def upset_matches_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return P.upset_matches(_priced(spark, tables_dir, "upset_matches"), k)
