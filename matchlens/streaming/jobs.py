"""Structured Streaming versions of the ingest, match, odds and rating jobs.

Every query takes a streaming DataFrame (a file folder, a message bus, ...),
keeps its progress in the checkpoint folder and its state in a change log (see
:mod:`matchlens.streaming.changelog`).  No watermark drops data: late rows
update their keys however late they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.events import filter_in_play
from matchlens.operators.matches import match_days, match_result
from matchlens.operators.odds import closing_odds_from_valid, usable_quotes
from matchlens.operators.ratings import resume_replay
from matchlens.operators.value_bets import first_value_bets
from matchlens.schema import COUNTER_COLUMNS, LEAGUE_TABLE_COLUMNS, MATCH_COLUMNS, MATCH_KEY
from matchlens.settings import DEFAULT_ELO, EloParams
from matchlens.sources.match_files import body_digest, delivery_rank, is_match_file, parse_match_files
from matchlens.streaming.changelog import latest_per_key, read_changes, run_until_done, write_batch
from matchlens.workspace import path_exists


def _start(stream: DataFrame, checkpoint: str, sink, output_mode: str = "update", name: str | None = None):
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()


# ----------------------------------------------------------------- match stats
def match_events(events_stream: DataFrame) -> DataFrame:
    """What match rows need of the events; a batch comes to its sink as read, so columns are left out before."""
    return filter_in_play(events_stream).select("league", "match_id", "home_team", "away_team", "event_time", "incident", "minute")


def update_matches(batch: DataFrame, changes: str, batch_id: int) -> None:
    """Add a batch of events to the match rows in the log ``changes``, and log the rows that changed.

    A batch that runs again after a stop starts from the batches before it, so nothing counts twice.
    """
    spark = batch.sparkSession
    days = match_days(batch).withColumn("_changed", F.lit(True))
    if batch_id > 0:
        earlier = read_changes(spark, changes).where(F.col("batch_id") < batch_id)
        days = days.unionByName(latest_per_key(earlier, MATCH_KEY).drop("result").withColumn("_changed", F.lit(False)))
    counters = [F.sum(c).alias(c) for c in COUNTER_COLUMNS]
    matches = days.groupBy(*MATCH_KEY).agg(*counters, F.min("kickoff_ts").alias("kickoff_ts"), F.max("_changed").alias("_changed"))
    result = match_result(F.col("home_goals"), F.col("away_goals"))
    write_batch(matches.where("_changed").withColumn("result", result).select(*MATCH_COLUMNS), changes, batch_id)


def run_match_stats(events_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Maintain match statistics; each batch writes the match rows it changed."""
    changes = os.path.join(output, "changes")

    def sink(batch: DataFrame, batch_id: int) -> None:
        update_matches(batch, changes, batch_id)

    run_until_done(_start(match_events(events_stream), checkpoint, sink, output_mode="append"))


def current_matches(spark: SparkSession, output: str) -> DataFrame:
    changes = read_changes(spark, os.path.join(output, "changes"))
    return latest_per_key(changes, MATCH_KEY).select(*MATCH_COLUMNS)


# ----------------------------------------------------------------- closing odds
def run_quote_log(quotes_stream: DataFrame, output: str, checkpoint: str, keep: tuple[str, ...] = ()) -> None:
    """Store every usable quote as it arrives, whether or not its match is known yet.

    Which quote was a bookmaker's last one before kick-off can only be told once
    the match's events are there, and those come after the quotes.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(output, "quotes"), batch_id)

    run_until_done(_start(usable_quotes(quotes_stream, keep), checkpoint, sink, output_mode="append"))


def current_closing_odds(spark: SparkSession, output: str, kickoffs: DataFrame) -> DataFrame:
    """Each bookmaker's last stored quote until kick-off, for the matches in ``kickoffs`` (league, match_id, kickoff)."""
    quotes = read_changes(spark, os.path.join(output, "quotes")).join(kickoffs, ["league", "match_id"])
    return closing_odds_from_valid(quotes.where(F.col("quoted_at") <= F.col("kickoff")))


# ----------------------------------------------------------------- value bets
def place_value_bets(spark: SparkSession, output: str, matches: DataFrame, threshold: float) -> DataFrame:
    """Choose bets from the quote log for matches known by now, add them to the bet table, and return all of it.

    A bet in the table stays as it is.  New ones go into a folder named by the
    log's newest batch; a run that repeats after a stop, or finds more matches
    but no new quotes, replaces that folder and keeps the bets before it.
    """
    log = read_changes(spark, os.path.join(output, "quotes"))
    newest = log.agg(F.max("batch_id")).first()[0]
    bets = os.path.join(output, "bets")
    chosen = first_value_bets(log.drop("batch_id"), matches, threshold)
    if path_exists(spark, bets):
        placed = read_changes(spark, bets).where(F.col("batch_id") < newest)
        chosen = chosen.join(placed.select(*MATCH_KEY, "outcome"), [*MATCH_KEY, "outcome"], "left_anti")
    write_batch(chosen, bets, newest or 0)
    return read_changes(spark, bets).drop("batch_id")


# ----------------------------------------------------------------- feed ingest
def run_feed_ingest(files_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Parse delivered match files as they arrive and append them by delivery.

    Rows keep their delivery (file, time and a hash of the body) and line
    number, and a log lists every delivery, also one without rows.  Reading
    the table keeps only each file's latest delivery, so a re-delivery
    replaces the rows of the earlier one.
    """
    files = files_stream.where(is_match_file(F.col("file_name"))).withColumn("delivery", body_digest(F.col("body")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = parse_match_files(batch, keep=["league", "received_at", "delivery"], line_number=True)
        write_batch(rows, os.path.join(output, "rows"), batch_id)
        log = batch.select("league", F.col("file_name").alias("source_file"), "received_at", "delivery")
        write_batch(log, os.path.join(output, "deliveries"), batch_id)

    run_until_done(_start(files, checkpoint, sink, output_mode="append"))


def current_league_table(spark: SparkSession, output: str) -> DataFrame:
    rows = read_changes(spark, os.path.join(output, "rows"))
    rank = delivery_rank(F.col("received_at"), F.col("delivery"))
    deliveries = read_changes(spark, os.path.join(output, "deliveries"))
    latest = deliveries.groupBy("league", "source_file").agg(F.max(rank).alias("_d"))
    chosen = latest.select(
        "league", "source_file", F.col("_d.received_at").alias("received_at"), F.col("_d.delivery").alias("delivery")
    )
    kept = rows.join(chosen, ["league", "source_file", "received_at", "delivery"], "left_semi")
    # The same delivery may have been received twice at the same instant; keep one copy of each line.
    kept = kept.dropDuplicates(["league", "source_file", "received_at", "delivery", "line_number"])
    return kept.select(*LEAGUE_TABLE_COLUMNS)


# ----------------------------------------------------------------- ratings
def run_rating_updates(
    events_stream: DataFrame, output: str, checkpoint: str, params: EloParams = DEFAULT_ELO
) -> None:
    """Maintain pre-match ratings as events stream in.

    Each batch updates the match rows it touches.  For every league with a
    changed match, the replay restarts at the latest stored season-start
    snapshot not after the earliest changed season (or at the league's first
    match), so a late event revises its match and every later rating of its
    league without replaying the seasons before it.  The replay writes the
    rated rows of every season it covered and the snapshots of the seasons
    it started.
    """
    spark = events_stream.sparkSession
    match_changes = os.path.join(output, "match_changes")
    replays = os.path.join(output, "replays")

    def sink(batch: DataFrame, batch_id: int) -> None:
        update_matches(batch, match_changes, batch_id)
        changed = read_changes(spark, match_changes).where(F.col("batch_id") == batch_id)
        firsts = changed.groupBy("league").agg(F.min("season").alias("season")).collect()
        earliest = {r["league"]: r["season"] for r in firsts}
        if not earliest:
            return
        snapshots = _current(spark, replays, "snapshot", before=batch_id)
        stored = {}
        if snapshots is not None:
            for r in snapshots.select("league", "season").distinct().collect():
                stored.setdefault(r["league"], []).append(r["season"])
        starts = []
        for league, changed in earliest.items():
            usable = [s for s in stored.get(league, []) if s <= changed]
            starts.append((league, max(usable) if usable else None))
        start = F.broadcast(spark.createDataFrame(starts, "league string, start string"))
        matches = latest_per_key(read_changes(spark, match_changes), MATCH_KEY).join(start, "league")
        matches = matches.where(F.col("start").isNull() | (F.col("season") >= F.col("start")))
        if snapshots is None:
            seed = spark.createDataFrame([], "league string, season string, team string, rating double")
        else:
            seed = snapshots.join(start, "league").where(F.col("season") == F.col("start"))
        write_batch(resume_replay(matches, seed, params), replays, batch_id)

    run_until_done(_start(match_events(events_stream), checkpoint, sink, output_mode="append"))


def _current(spark: SparkSession, replays: str, kind: str, before: int | None = None) -> DataFrame | None:
    """Rows of ``kind`` from the newest replay batch of each (league, season).

    A batch that runs again after a stop passes its own id as ``before``, so it
    never reads the rows that it is about to replace.
    """
    if not path_exists(spark, replays):
        return None
    rows = read_changes(spark, replays).where(F.col("kind") == kind)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.groupBy("league", "season").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["league", "season", "batch_id"], "left_semi")


def current_ratings(spark: SparkSession, output: str) -> DataFrame:
    """The rated rows of each league and season from its newest replay."""
    rows = _current(spark, os.path.join(output, "replays"), "match")
    return rows.select(*MATCH_KEY, "home_elo", "away_elo")
