"""Bets on the first price that beats the rating model, using only results known when the price arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.odds import match_kickoffs
from matchlens.operators.pending import rate_pending_matches
from matchlens.operators.pricing import outcome_probabilities, probability_of
from matchlens.schema import MATCH_KEY
from matchlens.settings import SAFE_BET_THRESHOLD

#: A result is known this long after kick-off.
RESULT_SECONDS = 3 * 3600


def first_value_bets(quotes: DataFrame, matches: DataFrame, threshold: float = SAFE_BET_THRESHOLD) -> DataFrame:
    """Per match row and outcome, the earliest quote whose odds times the model's probability reach ``threshold``.

    ``quotes`` are usable quotes with received_at; those quoted or received
    after kick-off are left out.  ``matches`` is the stored match table.  The
    ratings are those after every match that kicked off three hours before the
    quote arrived; they are looked up once per match row and second.
    """
    on_time = quotes.join(match_kickoffs(matches), ["league", "match_id"])
    on_time = on_time.where((F.col("quoted_at") <= F.col("kickoff")) & (F.col("received_at") <= F.col("kickoff"))).drop("kickoff")
    # Half a second past the last kick-off that counts, so that this one is played before.
    seconds = F.unix_seconds("received_at") - RESULT_SECONDS + 0.5
    known_until = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    offers = on_time.withColumn("due_ts", known_until).join(matches.select(*MATCH_KEY), ["league", "match_id"])
    rated = rate_pending_matches(matches, offers.select(*MATCH_KEY, "due_ts").distinct())
    priced = outcome_probabilities(rated).select(*MATCH_KEY, "due_ts", "p_home", "p_draw", "p_away")
    value = offers.join(priced, [*MATCH_KEY, "due_ts"]).withColumn("model_p", probability_of(F.col("outcome")))
    first = F.min(F.struct("received_at", "quote_id", "bookmaker", "model_p", "odds")).alias("bet")
    bets = value.where(F.col("model_p") * F.col("odds") >= threshold).groupBy(*MATCH_KEY, "outcome").agg(first)
    return bets.select(
        *MATCH_KEY, "outcome", "bet.quote_id", "bet.bookmaker", F.col("bet.received_at").alias("placed_at"), "bet.model_p", F.col("bet.odds").alias("book_odds")
    )


def settle_value_bets(bets: DataFrame, matches: DataFrame) -> DataFrame:
    """The bets with the result of their match row and the profit of a unit stake."""
    won = F.col("outcome") == F.col("result")
    settled = bets.join(matches.select(*MATCH_KEY, "result"), MATCH_KEY)
    return settled.select(*bets.columns, "result", F.when(won, F.col("book_odds") - 1).otherwise(-1.0).alias("profit"))
