"""Jobs over the rating replay."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import ratings as R
from matchlens.operators.matches import match_dataset
from matchlens.operators.tuning import tune_rating_parameters
from matchlens.plans.common import new_run, open_tables, save


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match table, stored first: the replay and what is joined to it read it more than once."""
    matches = match_dataset(open_tables(spark, tables_dir).match_events)
    return save(matches, os.path.join(new_run(spark, "rating_matches"), "matches"))


def elo_prematch_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every league and write the rated match table."""
    rated = R.elo_prematch_ratings(_matches(spark, tables_dir), R.ORDER_MATCH_ID)
    return save(rated, os.path.join(new_run(spark, "elo_prematch_ratings"), "rated"))


def elo_ratings_by_kickoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.elo_prematch_ratings(_matches(spark, tables_dir), R.ORDER_KICKOFF)


def elo_expected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected home and away scores of every rated match row."""
    matches = _matches(spark, tables_dir)
    return R.elo_expected(R.elo_prematch_ratings(matches))


def elo_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = _matches(spark, tables_dir)
    rated = R.attach_ratings(matches, R.elo_prematch_ratings(matches))
    return R.elo_update(rated)


def elo_final_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.elo_final_ratings(_matches(spark, tables_dir))


def season_end_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.season_end_ratings(_matches(spark, tables_dir))


def elo_seed_teams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.elo_seed_teams(_matches(spark, tables_dir))


def league_mean_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.league_mean_rating(_matches(spark, tables_dir))


def team_rating_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.team_rating_timeline(_matches(spark, tables_dir))


def rating_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of stored pre-match ratings (stored first: the ranges, counts and bin grid all read them)."""
    folder = new_run(spark, "rating_histogram")
    rated = save(R.elo_prematch_ratings(_matches(spark, tables_dir)), os.path.join(folder, "rated"))
    return R.rating_histogram(rated)


def approx_rating_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_rating_quantiles(R.elo_prematch_ratings(_matches(spark, tables_dir)))


def tune_rating_parameters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score 125 settings of the rating model per league and choose the best of each."""
    return tune_rating_parameters(_matches(spark, tables_dir))
