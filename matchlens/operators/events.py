"""Event-level operators: in-play selection, validation and feed quality.

Everything here is a narrow projection or one aggregation; the large event
table is scanned once per operator and shuffled at most once.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions import (
    counted_code,
    event_time_ntz,
    event_time_utc,
    normalized_code,
    season_of,
    seconds_between,
    time_in_layout,
)
from matchlens.schema import EVENT_COLUMNS, MATCH_EVENTS
from matchlens.settings import DEFAULT_ELO, EVENT_TIME_LAYOUTS, STATISTICS

LATE_SECONDS = 3600
#: Rows that a task holds when equal rows are brought together.
TASK_ROWS = 250_000


def filter_in_play(events: DataFrame) -> DataFrame:
    """Events with minute above 0; a null minute drops out."""
    return events.where(F.col("minute") > 0)


def parse_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts``: the event time text read as wall clock, null when invalid."""
    return events.withColumn("event_ts", event_time_ntz(F.col("event_time")))


def assign_season(df: DataFrame, ts: str = "event_ts", start_month: int = DEFAULT_ELO.season_start_month) -> DataFrame:
    """Add ``season``: ``Y-(Y+1)`` for a time from the start month of year Y on, else ``(Y-1)-Y``."""
    return df.withColumn("season", season_of(F.col(ts), start_month))


def with_event_time(events: DataFrame, start_month: int = DEFAULT_ELO.season_start_month) -> DataFrame:
    """Add ``event_ts`` (wall clock, null when the text is invalid) and ``season``."""
    return assign_season(parse_event_time(events), "event_ts", start_month)


def incident_flags(events: DataFrame) -> DataFrame:
    """Add one 0/1 column per counter: 1 when the incident is exactly that counter's code.

    A null or unknown incident gives zeros everywhere.
    """
    incident = F.col("incident")
    flags = {
        f"{side}_{name}": incident.eqNullSafe(F.lit(code + digit)).cast("int")
        for name, code in STATISTICS
        for side, digit in (("home", "1"), ("away", "2"))
    }
    return events.withColumns(flags)


def counted_events(events: DataFrame, start_month: int = DEFAULT_ELO.season_start_month) -> DataFrame:
    """In-play events whose time parses: the rows that feed every match statistic."""
    return with_event_time(filter_in_play(events), start_month).where(F.col("event_ts").isNotNull())


def unparsable_in_play(events: DataFrame) -> DataFrame:
    """In-play events set aside because their time does not parse."""
    return with_event_time(filter_in_play(events)).where(F.col("event_ts").isNull()).select(*EVENT_COLUMNS)


def keyed_events(events: DataFrame) -> DataFrame:
    """Counted events with every match key part present."""
    return counted_events(events).where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())


# Checks applied to every event row, in order; the first failing one is the reason.
def rejection_reason() -> Column:
    valid_time = event_time_ntz(F.col("event_time")).isNotNull()
    return (
        F.when(F.col("home_team").isNull() | F.col("away_team").isNull(), F.lit("null_team"))
        .when(F.col("event_time").isNull(), F.lit("null_time"))
        .when(~valid_time, F.lit("bad_time"))
        .when(F.col("minute").isNull(), F.lit("null_minute"))
        .when(F.col("incident").isNull(), F.lit("null_incident"))
    )


def tag_events(events: DataFrame) -> DataFrame:
    """Every event row with ``reason``: its first failing check, null when it passes all."""
    return events.select(*EVENT_COLUMNS, rejection_reason().alias("reason"))


def validate_events(events: DataFrame) -> DataFrame:
    """Quarantined event rows with the first failing check as ``reason``."""
    return tag_events(events).where(F.col("reason").isNotNull())


def dealt(events: DataFrame, *key: str) -> DataFrame:
    """``events`` dealt to tasks by ``key``, about ``TASK_ROWS`` each.

    An aggregation of mostly distinct rows holds all rows of a task in memory.
    Files are small for their rows, so a task that reads them has far too many.
    """
    return events.repartition(events.count() // TASK_ROWS + 1, *key)


def duplicate_events(events: DataFrame) -> DataFrame:
    """Rows occurring more than once (all ten columns equal, null equal to null)."""
    counted = dealt(events, *EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def row_digest() -> Column:
    """SHA-256 of all ten columns; each value carries its length, and null differs from every text."""
    parts = []
    for field in MATCH_EVENTS.fields:
        value = F.unix_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def event_quality_report(events: DataFrame) -> DataFrame:
    """Per league, counts of rows with each data-quality problem.

    Every row is reduced to a digest and one number, whose bits say which
    problems it has, before equal rows are brought together to be counted.
    """
    valid_utc = event_time_utc(F.col("event_time"))
    incident = F.col("incident")
    problems = {
        "null_team": F.col("home_team").isNull() | F.col("away_team").isNull(),
        "null_time": F.col("event_time").isNull(),
        "null_minute": F.col("minute").isNull(),
        "null_incident": incident.isNull(),
        "bad_time": F.col("event_time").isNotNull() & valid_utc.isNull(),
        "code_variants": incident.isNotNull() & ~counted_code(incident) & counted_code(normalized_code(incident)),
        "pre_match_rows": F.col("minute") == 0,
        "late_rows": seconds_between(valid_utc, F.col("received_at")) > LATE_SECONDS,
    }
    bits = sum((F.when(found, F.lit(1 << i)).otherwise(F.lit(0)) for i, found in enumerate(problems.values())), F.lit(0))
    rows = events.select("league", row_digest().alias("digest"), bits.alias("problems"))
    distinct = dealt(rows, "digest").groupBy("league", "digest", "problems").agg(F.count("*").alias("n"))
    count = lambda i: F.sum(F.when(F.col("problems").bitwiseAND(F.lit(1 << i)) > 0, F.col("n")).otherwise(F.lit(0)))
    return distinct.groupBy("league").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count("*")).alias("repeated_rows"),
        *[count(i).alias(name) for i, name in enumerate(problems)],
    )


def feed_arrival_monitor(events: DataFrame) -> DataFrame:
    """Hourly arrivals per league with late and invalid-time rows."""
    valid_utc = event_time_utc(F.col("event_time"))
    seconds = F.unix_seconds("received_at")
    # Whole hours since the epoch are UTC hours, whatever the session's time zone.
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    return events.groupBy("league", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("match_id").alias("matches"),
        F.count_if(seconds_between(valid_utc, F.col("received_at")) > LATE_SECONDS).alias("late_rows"),
        F.count_if(valid_utc.isNull()).alias("invalid_time_rows"),
    )


def approx_event_latency(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99% quantiles of arrival delay per league.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy), so a hot league never needs its delays in one place.
    """
    delay = seconds_between(event_time_utc(F.col("event_time")), F.col("received_at"))
    d = events.select("league", delay.alias("delay")).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("league").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "league",
        "rows",
        F.col("_q")[0].cast("double").alias("q50"),
        F.col("_q")[1].cast("double").alias("q90"),
        F.col("_q")[2].cast("double").alias("q99"),
    )


def top_incidents(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent incident codes per league.

    The code vocabulary per league is small, so the count is exact: a
    partial-combined aggregation, then a ranking over each league's distinct
    codes only.
    """
    counts = (
        events.where(F.col("incident").isNotNull())
        .groupBy("league", "incident")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    w = Window.partitionBy("league").orderBy(F.col("est_count").desc(), F.col("incident"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("league", "rank", "incident", "est_count")


def team_name_variants(events: DataFrame) -> DataFrame:
    """Team names that differ only in case, outer white space or Unicode form.

    Names are counted in the JVM first; only the distinct (league, name)
    pairs go through the small Python helper that applies NFC normalization,
    which Spark has no built-in for.
    """
    names = events.select(
        "league", F.explode(F.array("home_team", "away_team")).alias("raw_name")
    ).where(F.col("raw_name").isNotNull())
    counts = names.groupBy("league", "raw_name").agg(F.count(F.lit(1)).alias("rows"))
    with_canon = counts.withColumn("canonical", canonical_name(F.col("raw_name")))
    w = Window.partitionBy("league", "canonical")
    out = with_canon.withColumn("variants", F.count(F.lit(1)).over(w))
    return out.where(F.col("variants") >= 2).select("league", "raw_name", "canonical", "rows", "variants")


def team_spellings(events: DataFrame) -> DataFrame:
    """The commonest spelling of every team name that is not spelled so itself: (league, raw_name, spelling).

    Spellings belong together if they have the same canonical form; the one on
    most rows of the league counts, on a tie the smallest by code point.
    """
    names = events.select("league", F.explode(F.array("home_team", "away_team")).alias("raw_name"))
    counts = names.where("raw_name is not null").groupBy("league", "raw_name").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("canonical", canonical_name(F.col("raw_name")))
    commonest = F.min(F.struct((-F.col("rows")).alias("n"), F.col("raw_name").alias("spelling")))
    chosen = counts.withColumn("best", commonest.over(Window.partitionBy("league", "canonical")))
    return chosen.select("league", "raw_name", "best.spelling").where("raw_name != spelling")


def repair_events(events: DataFrame, spellings: DataFrame) -> DataFrame:
    """Distinct event rows with one spelling per team, times read in any known layout, and clean incident codes.

    ``spellings`` comes from :func:`team_spellings`.  What cannot be read stays:
    a time becomes null, an unknown incident keeps its text, and no row is dropped.
    """
    code = normalized_code(F.col("incident"))
    out = dealt(events.select(*EVENT_COLUMNS), *EVENT_COLUMNS).distinct().withColumns({
        "event_ts": F.coalesce(*[time_in_layout(F.col("event_time"), layout) for layout in EVENT_TIME_LAYOUTS]),
        "incident": F.when(counted_code(code), code).otherwise(F.col("incident")),
    })
    for side in ("home_team", "away_team"):
        names = spellings.select("league", F.col("raw_name").alias(side), F.col("spelling").alias("_spelling"))
        out = out.join(names, ["league", side], "left").withColumn(side, F.coalesce("_spelling", side)).drop("_spelling")
    return out.select(*["event_ts" if c == "event_time" else c for c in EVENT_COLUMNS])


@F.pandas_udf(T.StringType())
def canonical_name(names):
    """NFC form, trimmed of outer white space, lower-cased."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())
