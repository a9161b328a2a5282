"""Runnable streaming jobs over the stored tables.

Each job reads its input table folder as a file stream (new files in the
folder are new data), runs until everything available is processed and
returns the current result table.  Checkpoints and outputs live in the job's
persistent state folder, so a stopped job resumes where its last committed
batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators.matches import match_dataset
from matchlens.operators.odds import match_kickoffs
from matchlens.operators.value_bets import settle_value_bets
from matchlens.plans.common import new_run, open_tables, save
from matchlens.schema import TABLE_SCHEMAS
from matchlens.settings import SAFE_BET_THRESHOLD
from matchlens.sources.tables import table_path
from matchlens.streaming import jobs as S
from matchlens.workspace import is_folder, state_folder


#: Bytes of files that one batch of a stream reads; every batch has costs of its own, however small it is.
BATCH_BYTES = 512 << 20


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, source: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Table ``name`` read as a stream of parquet files.

    ``source`` is a folder that receives new files as data arrives; without
    it, the stored table ``<tables_dir>/<name>.parquet`` is the stream, be it
    a folder of part files or one file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if source is None and is_folder(spark, table_path(tables_dir, name)):
        source = table_path(tables_dir, name)
    if source is not None:
        return reader.parquet(source)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _folders(spark: SparkSession, job: str, state: str | None, source: str) -> tuple[str, str]:
    """Output and checkpoint of ``job``; without ``state``, in the persistent folder for its source."""
    state = state or state_folder(spark, job, source)
    return os.path.join(state, "output"), os.path.join(state, "checkpoint")


def stream_match_stats_job(
    spark: SparkSession, tables_dir: str, state: str | None = None, source: str | None = None
) -> DataFrame:
    open_tables(spark, tables_dir)
    output, checkpoint = _folders(spark, "stream_match_stats", state, source or tables_dir)
    S.run_match_stats(read_table_stream(spark, tables_dir, "match_events", source), output, checkpoint)
    return S.current_matches(spark, output)


def stream_closing_odds_job(
    spark: SparkSession, tables_dir: str, state: str | None = None, source: str | None = None
) -> DataFrame:
    """Log the quotes that arrived, and read the closing odds of all matches known by now from the log."""
    t = open_tables(spark, tables_dir)
    output, checkpoint = _folders(spark, "quote_log", state, source or tables_dir)
    S.run_quote_log(read_table_stream(spark, tables_dir, "odds_quotes", source), output, checkpoint)
    return S.current_closing_odds(spark, output, match_kickoffs(match_dataset(t.match_events)))


def stream_value_bets_job(
    spark: SparkSession, tables_dir: str, state: str | None = None, source: str | None = None, threshold: float = SAFE_BET_THRESHOLD
) -> DataFrame:
    """Log the quotes that arrived, bet on the first one per outcome that beats the rating model, and settle the bets.

    The bets are kept in a table beside the log; each threshold has its own.
    """
    t = open_tables(spark, tables_dir)
    output, checkpoint = _folders(spark, f"value_bets_{threshold}", state, source or tables_dir)
    stream = read_table_stream(spark, tables_dir, "odds_quotes", source)
    S.run_quote_log(stream, output, checkpoint, keep=("received_at",))
    matches = save(match_dataset(t.match_events), os.path.join(new_run(spark, "stream_value_bets"), "matches"))
    return settle_value_bets(S.place_value_bets(spark, output, matches, threshold), matches)


def stream_feed_ingest_job(
    spark: SparkSession, tables_dir: str, state: str | None = None, source: str | None = None
) -> DataFrame:
    open_tables(spark, tables_dir)
    output, checkpoint = _folders(spark, "stream_feed_ingest", state, source or tables_dir)
    S.run_feed_ingest(read_table_stream(spark, tables_dir, "feed_files", source), output, checkpoint)
    return S.current_league_table(spark, output)


def stream_rating_updates_job(
    spark: SparkSession, tables_dir: str, state: str | None = None, source: str | None = None
) -> DataFrame:
    open_tables(spark, tables_dir)
    output, checkpoint = _folders(spark, "stream_rating_updates", state, source or tables_dir)
    S.run_rating_updates(read_table_stream(spark, tables_dir, "match_events", source), output, checkpoint)
    return S.current_ratings(spark, output)
