"""Periods in which the bookmakers' best current odds together guaranteed a profit.

A match's quotes are swept in the order of time while every bookmaker's current
price is held.  So that a match with very many quotes is not one task's work,
its time is cut into days: each day starts from the prices that were current
when it began, and periods that continue over midnight are joined at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.settings import OUTCOMES

MATCH = ["league", "match_id"]
#: A sum of inverse odds counts as below 1 from this margin on.
MARGIN = 1e-9
PIECES = "league string, match_id bigint, starts_at timestamp, ends_at timestamp, best_return double"


def daily_prices(valid: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Valid quotes by day, each day preceded by the prices that were current when it began.

    Adds ``day`` and ``until``, the time of the next day's first quote or the kick-off.
    """
    quotes = valid.withColumn("day", F.date_trunc("day", "quoted_at"))
    book = [*MATCH, "bookmaker", "outcome"]
    last = quotes.groupBy(*book, "day").agg(F.max(F.struct("quoted_at", "quote_id", "odds")).alias("last"))
    days = quotes.groupBy(*MATCH, "day").agg(F.min("quoted_at").alias("begins"))
    following = F.lead("begins").over(Window.partitionBy(*MATCH).orderBy("day"))
    days = days.join(kickoffs, MATCH).select(*MATCH, "day", "begins", F.coalesce(following, "kickoff").alias("until"))
    # One row per day and price series of a match: both are few, however many quotes there are.
    every_day = days.join(last.select(*book).distinct(), MATCH).join(last, [*book, "day"], "left")
    before = Window.partitionBy(*book).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = every_day.withColumn("carried", F.last("last", ignorenulls=True).over(before)).where("carried is not null")
    columns = [*book, "day", "until", "at", "quote_id", "odds"]
    carried = carried.select(*book, "day", "until", F.col("begins").alias("at"), F.lit(None).cast("long").alias("quote_id"), "carried.odds")
    new = quotes.join(days, [*MATCH, "day"]).withColumn("at", F.col("quoted_at"))
    return carried.select(*columns).union(new.select(*columns))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Periods open to arbitrage in every day of every match; rows come by day and time, carried prices first."""
    key = time = until = None
    prices: dict[str, dict[str, float]] = {}
    opened, best = None, 0.0
    out: list[tuple] = []

    def settle(now) -> None:
        """Look at the prices after all changes of one time, and open, continue or close the period."""
        nonlocal opened, best
        total = sum(1.0 / max(p.values()) for p in prices.values()) if all(prices.values()) else 2.0
        if total < 1.0 - MARGIN and now < until:
            opened, best = (now, 1.0 / total - 1.0) if opened is None else (opened, max(best, 1.0 / total - 1.0))
        elif opened is not None:
            close(now)

    def close(now) -> None:
        nonlocal opened
        if opened is not None and opened < now:
            out.append((key[0], key[1], opened, now, best))
        opened = None

    for b in batches:
        rows = zip(b["league"], b["match_id"], b["day"], b["at"], b["until"], b["bookmaker"], b["outcome"], b["odds"])
        for league, match_id, day, at, ends, bookmaker, outcome, odds in rows:
            if (league, match_id, day) != key:
                if key is not None:
                    settle(time)
                    close(until)
                key, until, prices = (league, match_id, day), ends, {o: {} for o in OUTCOMES}
            elif at != time:
                settle(time)
            time = at
            prices[outcome][bookmaker] = odds
        yield pd.DataFrame(out, columns=["league", "match_id", "starts_at", "ends_at", "best_return"])
        out = []
    if key is not None:
        settle(time)
        close(until)
        yield pd.DataFrame(out, columns=["league", "match_id", "starts_at", "ends_at", "best_return"])


def arbitrage_windows(valid: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Longest unbroken periods before kick-off in which best odds on all outcomes sum to less than certainty.

    ``valid`` holds usable quotes until kick-off, ``kickoffs`` (league, match_id,
    kickoff) the matches.  A bookmaker's price is its latest quote, on a tie the
    one with the largest id.  Price changes that leave a match open don't split a period.
    """
    days = daily_prices(valid, kickoffs).repartition(*MATCH, "day")
    swept = days.sortWithinPartitions(*MATCH, "day", "at", F.col("quote_id").asc_nulls_first()).mapInPandas(_sweep, PIECES)
    order = Window.partitionBy(*MATCH).orderBy("starts_at")
    fresh = F.coalesce(F.lag("ends_at").over(order) < F.col("starts_at"), F.lit(True))
    numbered = swept.withColumn("_fresh", fresh.cast("int")).withColumn("_period", F.sum("_fresh").over(order))
    return numbered.groupBy(*MATCH, "_period").agg(
        F.min("starts_at").alias("starts_at"), F.max("ends_at").alias("ends_at"), F.max("best_return").alias("best_return")
    ).drop("_period")
