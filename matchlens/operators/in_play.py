"""Outcome chances during a match, by minute and score, learned from earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.events import keyed_events
from matchlens.operators.matches import match_result
from matchlens.schema import MATCH_KEY

LAST_MINUTE = 95
#: Seasons that must lie before one for its matches to be priced.
EARLIER_SEASONS = 2


def goal_minutes(events: DataFrame) -> DataFrame:
    """Home and away goals per match row and minute; a match without goals has rows with zeros."""
    return keyed_events(events).groupBy(*MATCH_KEY, "minute").agg(
        F.count_if(F.col("incident") == "GOAL1").alias("home_goals"),
        F.count_if(F.col("incident") == "GOAL2").alias("away_goals"),
    )


def match_states(goals: DataFrame, last_minute: int = LAST_MINUTE) -> DataFrame:
    """Match rows per season, minute, lead of the home side and final result.

    A match changes its state only with a goal, so each goal takes the match
    out of one lead and puts it into another, and running totals of these
    changes count the matches at every minute.  No match is spread over minutes.
    """
    match = Window.partitionBy(*MATCH_KEY)
    so_far = match.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gain = F.col("home_goals") - F.col("away_goals")
    timeline = goals.select(
        "season",
        "minute",
        gain.alias("gain"),
        F.sum(gain).over(so_far).alias("lead"),
        match_result(F.sum("home_goals").over(match), F.sum("away_goals").over(match)).alias("result"),
        (F.row_number().over(match.orderBy("minute")) == 1).alias("first"),
    )
    change = lambda minute, lead, n: F.struct(minute.alias("minute"), lead.alias("lead"), F.lit(n).alias("n"))
    start = F.when(F.col("first"), F.array(change(F.lit(1), F.lit(0).cast("long"), 1)))
    goal = F.when(
        F.col("gain") != 0,
        F.array(change(F.col("minute"), F.col("lead") - F.col("gain"), -1), change(F.col("minute"), F.col("lead"), 1)),
    )
    none = F.array().cast("array<struct<minute: int, lead: bigint, n: int>>")
    changes = timeline.select("season", "result", F.inline(F.concat(F.coalesce(start, none), F.coalesce(goal, none))))
    series = ["season", "result", "lead"]
    sums = changes.where(F.col("minute") <= last_minute).groupBy(*series, "minute").agg(F.sum("n").alias("n"))
    by_minute = Window.partitionBy(*series).orderBy("minute")
    spans = sums.select(
        *series,
        "minute",
        F.sum("n").over(by_minute).alias("matches"),
        F.coalesce(F.lead("minute").over(by_minute) - 1, F.lit(last_minute)).alias("until"),
    )
    return spans.where("matches > 0").select(*series, F.explode(F.sequence("minute", "until")).alias("minute"), "matches")


def price_in_play(states: DataFrame) -> DataFrame:
    """How matches ended that once stood so, per season, minute and lead, and how well that foretold the season.

    ``states`` comes from :func:`match_states`.  A season is priced from all
    earlier ones, and left out with fewer than ``EARLIER_SEASONS`` of them.
    """
    ended = {o: F.sum(F.when(F.col("result") == o, F.col("matches")).otherwise(0)).alias(o) for o in "HDA"}
    counts = states.groupBy("season", "minute", "lead").agg(F.sum("matches").alias("matches"), *ended.values())
    before = Window.partitionBy("minute", "lead").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.withColumns({f"past_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("matches", "H", "D", "A")})
    share = lambda o: F.when(F.col("past_matches") > 0, F.col(f"past_{o}") / F.col("past_matches"))
    priced = earlier.withColumns({"p_home": share("H"), "p_draw": share("D"), "p_away": share("A")})
    squares = F.col("p_home") ** 2 + F.col("p_draw") ** 2 + F.col("p_away") ** 2
    hit = (F.col("H") * F.col("p_home") + F.col("D") * F.col("p_draw") + F.col("A") * F.col("p_away")) / F.col("matches")
    seasons = counts.select("season").distinct()
    numbered = seasons.withColumn("earlier", F.row_number().over(Window.orderBy("season")) - 1)
    return priced.join(F.broadcast(numbered.where(F.col("earlier") >= EARLIER_SEASONS)), "season").select(
        "season",
        "minute",
        "lead",
        "matches",
        F.col("past_matches").alias("earlier_matches"),
        "p_home",
        "p_draw",
        "p_away",
        (squares + 1 - 2 * hit).alias("brier"),
    )
