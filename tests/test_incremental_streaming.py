"""Incremental match table and streaming jobs: final results equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from matchlens.operators import odds as O
from matchlens.operators.matches import match_dataset, match_days
from matchlens.operators.ratings import elo_prematch_ratings
from matchlens.plans.matches import incremental_match_dataset_job
from matchlens.plans.streams import (
    stream_closing_odds_job,
    stream_feed_ingest_job,
    stream_match_stats_job,
    stream_rating_updates_job,
)
from matchlens.operators.feeds import merge_league_files
from matchlens.schema import FEED_FILES, MATCH_EVENTS, MATCH_KEY
from matchlens.sources.tables import Tables
from matchlens.streaming.changelog import latest_per_key, read_changes
from matchlens.streaming.jobs import update_matches

from conftest import data_dir


def _split_by_arrival(df, column, parts):
    """Cut a table into ``parts`` slices by arrival time (the order a feed delivers it)."""
    ts = F.unix_micros(F.col(column)) / 1e6
    qs = df.withColumn("_t", ts).approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + [q for q in qs] + [None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > lo)
        if hi is not None:
            cond = cond & (ts <= hi)
        out.append(df.where(cond))
    return out


def _write_tables(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_incremental_updates_equal_a_full_rebuild(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    events = t.match_events.withColumn("_t", F.unix_micros("received_at") / 1e6)
    cut = events.approxQuantile("_t", [0.6], 0.0)[0]
    first = os.path.join(scratch_dir, "first")
    _write_tables(first, match_events=t.match_events.where(F.unix_micros("received_at") / 1e6 <= cut))
    state = os.path.join(scratch_dir, "state")
    built = incremental_match_dataset_job(spark, first, state=state)
    assert_same_rows(built.toPandas(), match_dataset(Tables(spark, first).match_events).toPandas())
    full = data_dir("sf0.001")
    updated = incremental_match_dataset_job(spark, full, state=state)
    expected = match_dataset(t.match_events).toPandas()
    assert_same_rows(updated.toPandas(), expected)
    again = incremental_match_dataset_job(spark, full, state=state)
    assert_same_rows(again.toPandas(), expected)


def _arrivals(spark, scratch_dir, table, column, parts=4):
    t = Tables(spark, data_dir("sf0.001"))
    slices = _split_by_arrival(t.read(table), column, parts)
    src = os.path.join(scratch_dir, f"{table}_arrivals")
    return t, slices, src


def test_match_stats_stream_resumes_after_a_stop(spark, scratch_dir):
    t, slices, src = _arrivals(spark, scratch_dir, "match_events", "received_at")
    state = os.path.join(scratch_dir, "stream_state")
    for i, part in enumerate(slices[:2]):
        part.write.parquet(os.path.join(src, f"part{i}"))
    stream_match_stats_job(spark, "unused", state=state, source=os.path.join(src, "*"))
    for i, part in enumerate(slices[2:], start=2):
        part.write.parquet(os.path.join(src, f"part{i}"))
    result = stream_match_stats_job(spark, "unused", state=state, source=os.path.join(src, "*"))
    assert_same_rows(result.toPandas(), match_dataset(t.match_events).toPandas())


def test_rating_stream_revises_later_ratings(spark, scratch_dir):
    t, slices, src = _arrivals(spark, scratch_dir, "match_events", "received_at", parts=3)
    state = os.path.join(scratch_dir, "rating_state")
    slices[0].write.parquet(os.path.join(src, "part0"))
    stream_rating_updates_job(spark, "unused", state=state, source=os.path.join(src, "*"))
    for i, part in enumerate(slices[1:], start=1):
        part.write.parquet(os.path.join(src, f"part{i}"))
    result = stream_rating_updates_job(spark, "unused", state=state, source=os.path.join(src, "*"))
    expected = elo_prematch_ratings(match_dataset(t.match_events))
    assert_same_rows(result.toPandas(), expected.toPandas())


def test_closing_odds_stream_equals_batch(spark, scratch_dir):
    t, slices, src = _arrivals(spark, scratch_dir, "odds_quotes", "received_at", parts=3)
    tables = os.path.join(scratch_dir, "tables")
    # Half of the matches are played after their quotes were read.
    _write_tables(tables, match_events=t.match_events.where("match_id % 2 = 0"))
    state = os.path.join(scratch_dir, "odds_state")
    slices[0].write.parquet(os.path.join(src, "part0"))
    stream_closing_odds_job(spark, tables, state=state, source=os.path.join(src, "*"))
    tables = os.path.join(scratch_dir, "later_tables")
    _write_tables(tables, match_events=t.match_events)
    for i, part in enumerate(slices[1:], start=1):
        part.write.parquet(os.path.join(src, f"part{i}"))
    result = stream_closing_odds_job(spark, tables, state=state, source=os.path.join(src, "*"))
    expected = O.closing_odds(t.odds_quotes, match_dataset(t.match_events))
    assert_same_rows(result.toPandas(), expected.toPandas())


def test_feed_ingest_stream_equals_merge(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.01"))
    files = t.feed_files
    slices = _split_by_arrival(files, "received_at", 2)
    src = os.path.join(scratch_dir, "feed_arrivals")
    state = os.path.join(scratch_dir, "feed_state")
    slices[0].write.parquet(os.path.join(src, "part0"))
    stream_feed_ingest_job(spark, "unused", state=state, source=os.path.join(src, "*"))
    slices[1].write.parquet(os.path.join(src, "part1"))
    result = stream_feed_ingest_job(spark, "unused", state=state, source=os.path.join(src, "*"))
    expected = merge_league_files(files, None)
    assert_same_rows(result.toPandas(), expected.toPandas())


def test_feed_ingest_follows_header_only_and_simultaneous_deliveries(spark, scratch_dir):
    # Invented match files.
    header = "RBallID,HomeTeam,AwayTeam,Timestamp,Incident,IncidentNumber,Minute\n"
    line = "7,Alpha,Beta,01/05/2020 15:00:00,GOAL1,0,{}\n"
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rounds = [
        [("emptied.csv", "ENG", t0, header + line.format(1)), ("tied.csv", "ENG", t0, header + line.format(2))],
        [("emptied.csv", "ENG", t1, header), ("tied.csv", "ENG", t0, header + line.format(3) + line.format(4))],
    ]
    src, state = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "state")
    for i, files in enumerate(rounds):
        spark.createDataFrame(files, FEED_FILES).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        result = stream_feed_ingest_job(spark, "unused", state=state, source=os.path.join(src, "*"))
    expected = merge_league_files(spark.createDataFrame(rounds[0] + rounds[1], FEED_FILES), None)
    assert {r["source_file"] for r in expected.collect()} == {"tied.csv"}
    assert_same_rows(result.toPandas(), expected.toPandas())


def test_streams_read_a_folder_of_parts_and_resume_without_arguments(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    for name in ("match_events", "odds_quotes", "feed_files"):
        t.read(name).repartition(2).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    matches = match_dataset(t.match_events)
    expected = {
        stream_match_stats_job: matches,
        stream_closing_odds_job: O.closing_odds(t.odds_quotes, matches),
        stream_feed_ingest_job: merge_league_files(t.feed_files, None),
        stream_rating_updates_job: elo_prematch_ratings(matches),
    }
    for job, batch in expected.items():
        rows = batch.toPandas()
        assert_same_rows(job(spark, scratch_dir).toPandas(), rows)
        assert_same_rows(job(spark, scratch_dir).toPandas(), rows)


def made_up_match(spark, times: list[str], incident: str = "GOAL1"):
    """One invented match with an event at each of ``times``."""
    at = dt.datetime(2021, 1, 1)
    return spark.createDataFrame([(7, "Alpha", "Beta", t, incident, i, 5, "ENG", "7.csv", at) for i, t in enumerate(times)], MATCH_EVENTS)


def test_batches_add_up_to_the_match_table(spark, scratch_dir):
    # Two seasons, and invented times that name no real date or time of day.
    first = made_up_match(spark, ["07/31/2020 23:59:59", "08/01/2020 00:00:00", "02/30/2020 10:00:00", "07/31/2020 24:00:00"])
    second = made_up_match(spark, ["07/31/2020 22:10:05", "07/30/2020 23:00:00", "07/31/2020 22:10:60", "2020-07-31 22:00:00"], "GOAL2")
    changes = os.path.join(scratch_dir, "changes")
    update_matches(first, changes, 0)
    update_matches(second, changes, 1)
    # A batch runs again after a stop.
    update_matches(second, changes, 1)
    assert spark.read.parquet(os.path.join(changes, "batch_id=1")).count() == 1
    found = latest_per_key(read_changes(spark, changes), MATCH_KEY).toPandas()
    assert_same_rows(found, match_dataset(first.union(second)).toPandas())


def test_streamed_events_are_grouped_before_their_dates_are_parsed(spark, scratch_dir):
    source, state = os.path.join(scratch_dir, "match_events.parquet"), os.path.join(scratch_dir, "state")
    events = made_up_match(spark, ["07/31/2020 23:59:59"])
    events.write.parquet(source)
    assert stream_rating_updates_job(spark, scratch_dir, state=state).count() == 1
    # The log of changed matches is the only state: no files for every shuffle partition and batch.
    assert not os.path.exists(os.path.join(state, "checkpoint", "state"))
    plan = match_days(events)._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.lower().split("aggregate [")
    assert "make_timestamp" in after and "make_timestamp" not in before
