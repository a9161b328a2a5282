"""Declared schemas of the input tables and column lists of derived tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from matchlens.settings import STAT_NAMES


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MATCH_EVENTS = _struct(
    ("match_id", LongType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("event_time", StringType()),
    ("incident", StringType()),
    ("incident_number", LongType()),
    ("minute", IntegerType()),
    ("league", StringType()),
    ("source_file", StringType()),
    ("received_at", TimestampType()),
)

FEED_FILES = _struct(
    ("file_name", StringType()),
    ("league", StringType()),
    ("received_at", TimestampType()),
    ("body", StringType()),
)

ODDS_QUOTES = _struct(
    ("quote_id", LongType()),
    ("bookmaker", StringType()),
    ("league", StringType()),
    ("match_id", LongType()),
    ("outcome", StringType()),
    ("odds", DoubleType()),
    ("quoted_at", TimestampType()),
    ("received_at", TimestampType()),
)

BET_LEDGER = _struct(
    ("bet_id", LongType()),
    ("account", StringType()),
    ("placed_at", TimestampType()),
    ("league", StringType()),
    ("match_id", LongType()),
    ("bookmaker", StringType()),
    ("outcome", StringType()),
    ("stake", DoubleType()),
    ("odds_taken", DoubleType()),
    ("status", StringType()),
)

LEAGUES = _struct(
    ("league", StringType()),
    ("competition", StringType()),
    ("country", StringType()),
    ("tier", IntegerType()),
    ("teams_per_season", IntegerType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "match_events": MATCH_EVENTS,
    "feed_files": FEED_FILES,
    "odds_quotes": ODDS_QUOTES,
    "bet_ledger": BET_LEDGER,
    "leagues": LEAGUES,
}

EVENT_COLUMNS: list[str] = [f.name for f in MATCH_EVENTS.fields]

# Columns of a combined league event table built from delivered files.
LEAGUE_TABLE_COLUMNS: list[str] = [
    "league",
    "source_file",
    "match_id",
    "home_team",
    "away_team",
    "event_time",
    "incident",
    "incident_number",
    "minute",
]

# A match row is identified by all five parts: the season belongs to each event,
# so a match played across the season boundary forms two rows.
MATCH_KEY: list[str] = ["league", "match_id", "home_team", "away_team", "season"]

COUNTER_COLUMNS: list[str] = [f"{side}_{stat}" for stat in STAT_NAMES for side in ("home", "away")]

MATCH_COLUMNS: list[str] = MATCH_KEY + COUNTER_COLUMNS + ["result", "kickoff_ts"]

RATING_COLUMNS: list[str] = ["home_elo", "away_elo"]

PRICE_COLUMNS: list[str] = ["p_home", "p_draw", "p_away", "odds_home", "odds_draw", "odds_away"]

PRICED_COLUMNS: list[str] = MATCH_COLUMNS + RATING_COLUMNS + PRICE_COLUMNS
