"""From events to the match table, and views of the match table.

``match_dataset`` is the one large reduction: in-play events are filtered and
projected in one codegen stage, partially aggregated per task (so a hot match
is combined before it is shuffled), shuffled once on the match key and
finally aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import has_time_of_day, second_of_day, stat_counters
from matchlens.operators.events import counted_events, filter_in_play, keyed_events, with_event_time
from matchlens.operators.running import running_sums
from matchlens.schema import COUNTER_COLUMNS, MATCH_COLUMNS, MATCH_KEY


def match_result(home_goals: Column, away_goals: Column) -> Column:
    """H if the home side scored more, A if fewer, otherwise D."""
    return F.when(home_goals > away_goals, F.lit("H")).when(home_goals < away_goals, F.lit("A")).otherwise(F.lit("D"))


def match_stats(keyed: DataFrame) -> DataFrame:
    """The 22 counters per match key over events that already carry ``season``.

    Rows with a null key part are dropped, as grouping on them would form
    rows for no real match.
    """
    present = F.lit(True)
    for c in MATCH_KEY:
        present = present & F.col(c).isNotNull()
    return keyed.where(present).groupBy(*MATCH_KEY).agg(*stat_counters(F.col("incident")))


def match_dataset(events: DataFrame) -> DataFrame:
    """One row per match key with 22 counters, the result and kick-off time.

    Every league is handled in the same plan.  Repeated rows count each time
    and cancelled matches still count; names compare exactly.

    The event time is parsed once, in the projection before the partial
    aggregation.  A row whose time does not parse has a null season, so it
    can only land in a group whose every row has a null time; those groups
    are the ones with a null kick-off and are dropped after the aggregation.
    Filtering on the parsed time before aggregating would make the optimizer
    evaluate the parse twice per row (in the filter and in the projection).
    """
    in_play = filter_in_play(events).where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    agg = (
        with_event_time(in_play)
        .groupBy(*MATCH_KEY)
        .agg(*stat_counters(F.col("incident")), F.min("event_ts").alias("kickoff_ts"))
        .where(F.col("kickoff_ts").isNotNull())
    )
    return agg.withColumn("result", match_result(F.col("home_goals"), F.col("away_goals"))).select(*MATCH_COLUMNS)


def match_days(events: DataFrame) -> DataFrame:
    """The 22 counters per match key and calendar day, with the day's first event time as ``kickoff_ts``.

    Counts the same events as :func:`match_dataset`, whose rows are the sums
    over a match's days.  Events are grouped by the text of their date, so a
    date is parsed once a day and match, not once an event.  The first time is
    a number, as a smallest text would make Spark sort the events.
    """
    time = F.col("event_time")
    in_play = filter_in_play(events).where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    days = (
        in_play.where(has_time_of_day(time))
        .groupBy("league", "match_id", "home_team", "away_team", F.substring(time, 1, 10).alias("_day"))
        .agg(*stat_counters(F.col("incident")), F.min(second_of_day(time)).alias("_second"))
    )
    days = with_event_time(days.withColumn("event_time", F.concat("_day", F.lit(" 00:00:00"))))
    kickoff = F.col("event_ts") + F.make_dt_interval(secs=F.col("_second"))
    # A filter on the date alone would move before the aggregation, and parse it for every event.
    return days.select(*MATCH_KEY, *COUNTER_COLUMNS, kickoff.alias("kickoff_ts")).where(F.col("kickoff_ts").isNotNull())


def distinct_seasons(matches: DataFrame) -> DataFrame:
    """Seasons per league in chronological order with their match rows."""
    per = matches.groupBy("league", "season").agg(F.count(F.lit(1)).alias("matches"))
    w = Window.partitionBy("league").orderBy("season")
    return per.select("league", "season", F.row_number().over(w).cast("int").alias("season_index"), "matches")


def replay_position(matches: DataFrame, order: list[str] | None = None, id_bucket: int = 1000) -> DataFrame:
    """Add ``row_number``: the 1-based position within the league in replay order.

    A league-wide numbering is a prefix sum.  Rows are counted per bucket of
    (season, match_id // id_bucket), which follows the replay order, the
    bucket counts are turned into offsets, and rows are numbered within their
    bucket only, so no window ever holds a whole league or season.
    """
    order = order or ["match_id", "home_team", "away_team"]
    bucket = F.struct(F.col("season"), F.floor(F.col("match_id") / F.lit(id_bucket)).alias("b"))
    ordered = [F.col("season"), *[F.col(c) for c in order]]
    numbered = running_sums(matches, ["league"], ordered, bucket, {"row_number": F.lit(1).cast("bigint")})
    return numbered


def order_matches(matches: DataFrame) -> DataFrame:
    """Match keys numbered in the order the rating replay visits them."""
    return replay_position(matches.select(*MATCH_KEY)).select(*MATCH_KEY, "row_number")


def preview_matches(matches: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in match-key order (planned as a distributed top-n)."""
    return matches.orderBy(*MATCH_KEY).limit(n)


def filter_season(matches: DataFrame, season: str = "2018-2019") -> DataFrame:
    """Rows of one season; apply after ratings, which depend on earlier seasons."""
    return matches.where(F.col("season") == F.lit(season))


def halftime_fulltime(events: DataFrame) -> DataFrame:
    """Matches per league by half-time and full-time result.

    Half-time and full-time goals come from the same aggregation over the
    events, so no join back to the match table is needed.
    """
    incident = F.col("incident")
    first_half = F.col("minute").between(1, 45)
    in_play = filter_in_play(events).where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    per_match = (
        with_event_time(in_play)
        .groupBy(*MATCH_KEY)
        .agg(
            F.count_if(incident == "GOAL1").alias("hg"),
            F.count_if(incident == "GOAL2").alias("ag"),
            F.count_if((incident == "GOAL1") & first_half).alias("hth"),
            F.count_if((incident == "GOAL2") & first_half).alias("hta"),
            F.min("event_ts").alias("_kickoff"),
        )
        .where(F.col("_kickoff").isNotNull())
    )
    return per_match.groupBy(
        "league",
        match_result(F.col("hth"), F.col("hta")).alias("ht_result"),
        match_result(F.col("hg"), F.col("ag")).alias("ft_result"),
    ).agg(F.count(F.lit(1)).alias("matches"))


def goal_timing(events: DataFrame) -> DataFrame:
    """Goals per league, side and fifteen-minute band of the match minute."""
    goals = counted_events(events).where(F.col("incident").isin("GOAL1", "GOAL2"))
    m = F.col("minute")
    band = F.when(m > 90, F.lit("91+"))
    for lo in (76, 61, 46, 31, 16, 1):
        band = band.when(m >= lo, F.lit(f"{lo}-{lo + 14}"))
    side = F.when(F.col("incident") == "GOAL1", F.lit("home")).otherwise(F.lit("away"))
    return goals.groupBy("league", side.alias("side"), band.alias("band")).agg(F.count(F.lit(1)).alias("goals"))


def approx_distinct_matches(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct matches per league and season by HyperLogLog++, with exact event counts."""
    return counted_events(events).groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("match_id", rsd).alias("est_matches"),
    )


def live_score_changes(events: DataFrame) -> DataFrame:
    """The running score after every goal event, per match key.

    A running count is a prefix sum.  To keep a hot match (a test feed can
    hold a large share of all rows) from landing in one window, goals are
    first counted per (match key, hour), those few buckets are turned into
    offsets, and the running count is taken within each hour only.
    """
    goals = keyed_events(events).where(F.col("incident").isin("GOAL1", "GOAL2"))
    goals = goals.select(
        *MATCH_KEY,
        "event_ts",
        "minute",
        "incident",
        "incident_number",
        F.date_trunc("hour", F.col("event_ts")).alias("_bucket"),
        (F.col("incident") == "GOAL1").cast("int").alias("_h"),
        (F.col("incident") == "GOAL2").cast("int").alias("_a"),
    )
    order = ["event_ts", "incident_number", "incident"]
    totals = goals.groupBy(*MATCH_KEY, "_bucket").agg(
        F.sum("_h").alias("_bh"), F.sum("_a").alias("_ba"), F.count(F.lit(1)).alias("_bn")
    )
    before = Window.partitionBy(*MATCH_KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *MATCH_KEY,
        "_bucket",
        F.coalesce(F.sum("_bh").over(before), F.lit(0)).alias("_oh"),
        F.coalesce(F.sum("_ba").over(before), F.lit(0)).alias("_oa"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
    )
    upto = (
        Window.partitionBy(*MATCH_KEY, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = goals.join(offsets, [*MATCH_KEY, "_bucket"])
    return joined.select(
        *MATCH_KEY,
        (F.col("_on") + F.row_number().over(upto)).cast("int").alias("goal_seq"),
        "event_ts",
        "minute",
        F.when(F.col("_h") == 1, F.lit("home")).otherwise(F.lit("away")).alias("scorer"),
        (F.col("_oh") + F.sum("_h").over(upto)).cast("bigint").alias("home_score"),
        (F.col("_oa") + F.sum("_a").over(upto)).cast("bigint").alias("away_score"),
    )
