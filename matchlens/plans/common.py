"""Shared pieces of the runnable jobs: inputs, outputs and the common chain.

A job reads the input tables from one folder, writes the tables it is meant
to produce under a fresh run folder of the workspace (see
:mod:`matchlens.workspace`) and returns the result read back from storage,
which also cuts the lineage of long chains.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.events import unparsable_in_play
from matchlens.operators.matches import match_dataset
from matchlens.operators.pricing import price_matches
from matchlens.operators.ratings import ORDER_MATCH_ID, attach_ratings, elo_prematch_ratings
from matchlens.session import ship_package, unsorted_partitions
from matchlens.settings import DEFAULT_ELO, EloParams
from matchlens.sources.tables import Tables
from matchlens.workspace import path_exists, run_folder

log = logging.getLogger("matchlens")


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    ship_package(spark)
    return Tables(spark, tables_dir)


def save(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and return it read back from storage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    return out


def save_split(tagged: DataFrame, folder: str, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Write rows into a clean and a quarantined table in one pass; return both read back.

    Rows with a null ``reason`` are clean.  One write partitioned by status
    replaces two filtered writes, which would each scan the input again.
    """
    status = F.when(F.col(reason).isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    spark = tagged.sparkSession
    with unsorted_partitions(spark):
        tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(folder)
    clean = spark.read.parquet(os.path.join(folder, "status=clean")) if _has(spark, folder, "clean") else None
    bad = spark.read.parquet(os.path.join(folder, "status=quarantined")) if _has(spark, folder, "quarantined") else None
    columns = tagged.columns
    empty = spark.createDataFrame([], tagged.schema)
    clean = (clean if clean is not None else empty).select(*columns).drop(reason)
    bad = (bad if bad is not None else empty).select(*columns)
    return clean, bad


def _has(spark: SparkSession, folder: str, status: str) -> bool:
    return path_exists(spark, os.path.join(folder, f"status={status}"))


def select_leagues(events: DataFrame, leagues: list[str] | None) -> DataFrame:
    return events if leagues is None else events.where(F.col("league").isin(list(leagues)))


def build_match_table(events: DataFrame, folder: str) -> DataFrame:
    """Write the match table and the set-aside in-play rows whose time does not parse."""
    aside = save(unparsable_in_play(events), os.path.join(folder, "unparsable_events"))
    log.info("set aside %d in-play rows with an unparsable time", aside.count())
    return save(match_dataset(events), os.path.join(folder, "matches"))


def build_priced_tables(
    spark: SparkSession,
    events: DataFrame,
    folder: str,
    order: str = ORDER_MATCH_ID,
    params: EloParams = DEFAULT_ELO,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the match, rated and priced tables; return all three read back."""
    matches = build_match_table(events, folder)
    rated = save(attach_ratings(matches, elo_prematch_ratings(matches, order, params)), os.path.join(folder, "rated"))
    priced = save(price_matches(rated, params), os.path.join(folder, "priced"))
    return matches, rated, priced


def stored_priced(
    spark: SparkSession, events: DataFrame, folder: str, params: EloParams = DEFAULT_ELO
) -> tuple[DataFrame, DataFrame]:
    """Store the match table and the priced table for jobs that build on them.

    The rating fold runs once, inside the priced write; everything read
    afterwards comes from storage, so later stages neither repeat the fold
    nor carry its lineage.
    """
    matches = save(match_dataset(events), os.path.join(folder, "matches"))
    rated = attach_ratings(matches, elo_prematch_ratings(matches, ORDER_MATCH_ID, params))
    priced = save(price_matches(rated, params), os.path.join(folder, "priced"))
    return matches, priced


def new_run(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
