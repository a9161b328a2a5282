"""Keeping a stored match table current as event rows arrive.

State lives in one folder: numbered versions of the match table and one
commit record per version holding the high-water mark of ``received_at``.
A run reads the last commit, recomputes every match that received rows
after the mark from all of its rows, keeps the other matches as stored,
writes the next version and only then commits it.  A run that stops before
its commit is simply redone; recomputing from all rows of a match never
counts a row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.matches import match_dataset
from matchlens.schema import MATCH_COLUMNS
from matchlens.workspace import path_exists

_COMMIT_SCHEMA = "version bigint, high_water timestamp"


def _last_commit(spark: SparkSession, state: str):
    commits = os.path.join(state, "commits", "*")
    if not path_exists(spark, os.path.dirname(commits)):
        return None
    row = spark.read.schema(_COMMIT_SCHEMA).json(commits).orderBy(F.col("version").desc()).limit(1).collect()
    return row[0] if row else None


def _version_path(state: str, version: int) -> str:
    return os.path.join(state, "versions", f"{version:09d}")


def update_match_table(spark: SparkSession, events: DataFrame, state: str) -> DataFrame:
    """Bring the match table stored under ``state`` up to date with ``events``.

    Returns the new stored table.  On a first run the table is built whole.
    """
    commit = _last_commit(spark, state)
    if commit is None:
        table = match_dataset(events)
        version = 1
        high_water = events.agg(F.max("received_at")).first()[0]
    else:
        previous = spark.read.parquet(_version_path(state, commit["version"]))
        new_rows = events.where(F.col("received_at") > F.lit(commit["high_water"]))
        affected = new_rows.select("league", "match_id").distinct()
        recomputed = match_dataset(events.join(affected, ["league", "match_id"], "left_semi"))
        kept = previous.join(affected, ["league", "match_id"], "left_anti")
        table = kept.select(*MATCH_COLUMNS).unionByName(recomputed)
        version = commit["version"] + 1
        latest = new_rows.agg(F.max("received_at")).first()[0]
        high_water = max(commit["high_water"], latest) if latest is not None else commit["high_water"]
    path = _version_path(state, version)
    table.write.mode("overwrite").parquet(path)
    record = spark.createDataFrame([(version, high_water)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("overwrite").json(os.path.join(state, "commits", f"{version:09d}"))
    return spark.read.parquet(path).select(*MATCH_COLUMNS)
