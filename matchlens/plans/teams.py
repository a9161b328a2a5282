"""Jobs for team and league analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import teams as T
from matchlens.operators.matches import match_dataset
from matchlens.plans.common import open_tables


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_dataset(open_tables(spark, tables_dir).match_events)


def _team_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.team_matches(_matches(spark, tables_dir))


def team_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _team_rows(spark, tables_dir)


def team_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.team_performance(_team_rows(spark, tables_dir))


def home_away_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.home_away_split(_team_rows(spark, tables_dir))


def team_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.team_form(_team_rows(spark, tables_dir))


def team_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.team_streaks(_team_rows(spark, tables_dir))


def rest_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.rest_days(_team_rows(spark, tables_dir))


def head_to_head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.head_to_head(_matches(spark, tables_dir))


def team_season_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.team_season_stats(_matches(spark, tables_dir))


def league_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.league_trends(_matches(spark, tables_dir))


def seasonal_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.seasonal_patterns(_matches(spark, tables_dir))


def scoreline_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.scoreline_distribution(_matches(spark, tables_dir))
