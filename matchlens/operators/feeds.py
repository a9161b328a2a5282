"""Delivered feed files: merging into league tables, refreshing, auditing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.events import with_event_time
from matchlens.schema import EVENT_COLUMNS, LEAGUE_TABLE_COLUMNS
from matchlens.settings import DEFAULT_LEAGUES, STANDARD_HEADER
from matchlens.sources.league_tables import MissingLeagueData
from matchlens.sources.match_files import (
    data_line_count,
    header_line,
    is_match_file,
    latest_deliveries,
    parse_match_files,
)


def leagues_delivered(feed_files: DataFrame) -> list[str]:
    """The leagues that have a match file."""
    files = feed_files.where(is_match_file(F.col("file_name")) & F.col("league").isNotNull())
    return [r["league"] for r in files.select("league").distinct().collect()]


def check_leagues_delivered(feed_files: DataFrame, leagues: Iterable[str]) -> None:
    """Fail before anything is written when a requested league has no match file.

    Only the set of leagues that do have files reaches the driver; it is at
    most as large as the league list.
    """
    leagues = list(leagues)
    present = leagues_delivered(feed_files.where(F.col("league").isin(leagues)))
    missing = [lg for lg in leagues if lg not in present]
    if missing:
        raise MissingLeagueData(f"no .csv match files for leagues: {', '.join(missing)}")


def merge_league_files(feed_files: DataFrame, leagues: Iterable[str] | None = DEFAULT_LEAGUES) -> DataFrame:
    """The combined event table of the requested leagues from their latest file deliveries.

    ``leagues=None`` takes every league present.  The presence check is the
    caller's (see :func:`check_leagues_delivered`) so that it can run before
    any write.
    """
    files = feed_files.where(is_match_file(F.col("file_name")))
    if leagues is not None:
        files = files.where(F.col("league").isin(list(leagues)))
    latest = latest_deliveries(files)
    return parse_match_files(latest, keep=["league"]).select(*LEAGUE_TABLE_COLUMNS)


def delivered_events(feed_files: DataFrame) -> DataFrame:
    """Rows of the latest delivery of every match file, in the event table layout.

    A delivered row's ``received_at`` is its file's delivery time.
    """
    latest = latest_deliveries(feed_files.where(is_match_file(F.col("file_name"))))
    parsed = parse_match_files(latest, keep=["league", "received_at"])
    return parsed.select(*EVENT_COLUMNS)


def refreshed_events(stored: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The event table after applying every delivery.

    A delivered file replaces all stored rows with the same league and
    source file (a header-only file just removes them); stored rows of files
    not delivered are kept as they are, repeats included.  Applying the same
    deliveries again gives the same table.
    """
    delivered = delivered_events(feed_files)
    latest = (
        feed_files.where(is_match_file(F.col("file_name")))
        .select("league", F.col("file_name").alias("source_file"))
        .distinct()
    )
    kept = stored.join(latest, ["league", "source_file"], "left_anti")
    return kept.select(*EVENT_COLUMNS).unionByName(delivered)


def redelivered_matches(stored: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Matches (league, match_id) whose events a delivery adds, changes or removes."""
    files = feed_files.where(is_match_file(F.col("file_name"))).select("league", F.col("file_name").alias("source_file"))
    replaced = stored.select("league", "source_file", "match_id").join(files.distinct(), ["league", "source_file"], "left_semi")
    delivered = delivered_events(feed_files).select("league", "match_id")
    return replaced.select("league", "match_id").union(delivered).where("match_id is not null").distinct()


def feed_file_audit(feed_files: DataFrame, events: DataFrame) -> DataFrame:
    """Per league: files, match files, re-deliveries, odd headers, empty files, data lines."""
    csv = is_match_file(F.col("file_name"))
    per_league = feed_files.groupBy("league").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(csv).alias("csv_files"),
        F.count_if(~csv).alias("other_files"),
        F.count_if(csv & (header_line(F.col("body")) != F.lit(STANDARD_HEADER))).alias("nonstandard_header"),
        F.count_if(csv & (data_line_count(F.col("body")) == 0)).alias("header_only"),
        F.sum(F.when(csv, data_line_count(F.col("body"))).otherwise(F.lit(0))).cast("bigint").alias("data_lines"),
    )
    names = feed_files.where(csv).groupBy("league", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    known = (
        events.select("league", F.col("source_file").alias("file_name"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    redelivered = (
        names.join(known, ["league", "file_name"], "left")
        .where((F.col("_n") > 1) | F.col("_known").isNotNull())
        .groupBy("league")
        .agg(F.count(F.lit(1)).alias("redelivered"))
    )
    out = per_league.join(redelivered, "league", "left")
    return out.select(
        "league",
        "files",
        "csv_files",
        "other_files",
        F.coalesce(F.col("redelivered"), F.lit(0)).cast("bigint").alias("redelivered"),
        "nonstandard_header",
        "header_only",
        "data_lines",
    )


def league_coverage(leagues: DataFrame, events: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per listed league: rows, matches, seasons, kick-off range and match files.

    One pass over the events: every row is grouped under its match key, with
    the season left null for rows that count in no match (before kick-off,
    unparsable time, missing team), so the same groups give the row count and
    the match rows.  The per-league results are tiny; the league list is the
    preserved side of the joins.
    """
    counted = (
        (F.col("minute") > 0)
        & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & F.col("event_ts").isNotNull()
    )
    keyed = with_event_time(events).withColumn("season", F.when(counted, F.col("season")))
    per_key = keyed.groupBy("league", "match_id", "home_team", "away_team", "season").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.when(counted, F.col("event_ts"))).alias("_kickoff")
    )
    is_match = F.col("season").isNotNull()
    ev = per_key.groupBy("league").agg(
        F.sum("_rows").alias("event_rows"),
        F.count_if(is_match).alias("matches"),
        F.count_distinct(F.when(is_match, F.col("season"))).alias("seasons"),
        F.min("_kickoff").alias("first_kickoff"),
        F.max("_kickoff").alias("last_kickoff"),
    )
    ff = feed_files.groupBy("league").agg(F.count_if(is_match_file(F.col("file_name"))).alias("csv_files"))
    out = leagues.select("league", "competition").join(ev, "league", "left").join(ff, "league", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "league",
        "competition",
        F.coalesce("event_rows", zero).alias("event_rows"),
        F.coalesce("matches", zero).alias("matches"),
        F.coalesce("seasons", zero).alias("seasons"),
        "first_kickoff",
        "last_kickoff",
        F.coalesce("csv_files", zero).alias("csv_files"),
    )
