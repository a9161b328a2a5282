"""Jobs that forecast matches and seasons from what came before them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import calibration as C
from matchlens.operators import goals as G
from matchlens.operators import in_play as I
from matchlens.operators import odds as O
from matchlens.operators import season_forecast as SF
from matchlens.operators import staking as ST
from matchlens.operators.matches import match_dataset
from matchlens.operators.pricing import outcome_probabilities
from matchlens.operators.ratings import ORDER_KICKOFF, attach_ratings, elo_prematch_ratings, elo_seed_teams, season_end_ratings
from matchlens.plans.common import new_run, open_tables, save


def _priced_by_kickoff(events: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The match table, and the same with probabilities from ratings in order of kick-off; both stored."""
    matches = save(match_dataset(events), os.path.join(folder, "matches"))
    rated = attach_ratings(matches, elo_prematch_ratings(matches, ORDER_KICKOFF))
    return matches, save(outcome_probabilities(rated), os.path.join(folder, "priced"))


def price_in_play_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of each outcome by minute and score, from earlier seasons."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "price_in_play")
    goals = save(I.goal_minutes(t.match_events), os.path.join(folder, "goal_minutes"))
    return I.price_in_play(I.match_states(goals))


def calibrate_probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating model's probabilities, corrected by earlier seasons."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "calibrate_probabilities")
    _, priced = _priced_by_kickoff(t.match_events, folder)
    counts = save(C.outcome_counts(priced), os.path.join(folder, "outcome_counts"))
    return C.calibrate_probabilities(priced, counts)


def compare_staking_plans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What four ways of staking would have made of each season's value bets."""
    t = open_tables(spark, tables_dir)
    matches, priced = _priced_by_kickoff(t.match_events, new_run(spark, "compare_staking_plans"))
    return ST.compare_staking_plans(ST.value_bets(priced, O.best_odds(O.closing_odds(t.odds_quotes, matches))))


def predict_goals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected goals and outcome chances from attack and defence values, which are saved."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "predict_goals")
    matches = save(match_dataset(t.match_events), os.path.join(folder, "matches"))
    strengths = save(G.team_strengths(matches), os.path.join(folder, "team_strengths"))
    return G.predict_goals(matches, strengths)


def forecast_season_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected final table of every season, as seen before its first match."""
    t = open_tables(spark, tables_dir)
    folder = new_run(spark, "forecast_season_tables")
    matches = save(match_dataset(t.match_events), os.path.join(folder, "matches"))
    strengths = SF.starting_strengths(save(season_end_ratings(matches), os.path.join(folder, "season_ends")), elo_seed_teams(matches))
    return SF.forecast_season_tables(save(SF.price_fixtures(matches, strengths), os.path.join(folder, "fixtures")))
