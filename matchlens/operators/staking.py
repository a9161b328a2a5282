"""Replaying value bets with a real bankroll under several staking plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.pricing import probability_of
from matchlens.schema import MATCH_KEY
from matchlens.settings import OUTCOMES, SAFE_BET_THRESHOLD

START_BANKROLL = 1000.0
FLAT_STAKE = 10.0
#: A bankroll below this is lost, and betting ends.
LEAST_BANKROLL = 0.01


def value_bets(priced: DataFrame, best: DataFrame, threshold: float = SAFE_BET_THRESHOLD) -> DataFrame:
    """Outcomes whose probability times best odds reaches ``threshold``: the match row with outcome, p, odds and won."""
    rows = priced.select(*MATCH_KEY, "kickoff_ts", "result", "p_home", "p_draw", "p_away", F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
    offers = best.select("league", "match_id", "outcome", F.col("book_odds").alias("odds"))
    rows = rows.withColumn("p", probability_of(F.col("outcome"))).join(offers, ["league", "match_id", "outcome"])
    won = F.col("outcome") == F.col("result")
    return rows.where(F.col("p") * F.col("odds") >= threshold).select(*MATCH_KEY, "kickoff_ts", "outcome", "p", "odds", won.alias("won"))


def compare_staking_plans(bets: DataFrame) -> DataFrame:
    """Final bankroll and worst fall per league, season and staking plan.

    Every plan stakes an amount, a share of the bankroll, or both, so the bets
    of one kick-off time add up to four numbers before the replay: amount and
    share staked, and what each returns.  The replay then steps through the
    kick-off times of one league's season.
    """
    kelly = (F.col("p") * F.col("odds") - 1) / (F.col("odds") - 1)
    plans = {"flat": (F.lit(FLAT_STAKE), F.lit(0.0)), "percent": (F.lit(0.0), F.lit(0.01)), "kelly": (F.lit(0.0), kelly), "half_kelly": (F.lit(0.0), kelly / 2)}
    staked = bets.select(
        "league", "season", "kickoff_ts", F.when(F.col("won"), F.col("odds") - 1).otherwise(-1.0).alias("gain"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("plan"), a.alias("amount"), s.alias("share")) for n, (a, s) in plans.items()])),
    )
    rounds = staked.groupBy("league", "season", "plan", "kickoff_ts").agg(
        F.count("*").alias("bets"), F.sum("amount").alias("amount"), F.sum("share").alias("share"),
        F.sum(F.col("amount") * F.col("gain")).alias("amount_gain"), F.sum(F.col("share") * F.col("gain")).alias("share_gain"),
    )
    seasons = rounds.groupBy("league", "season", "plan").agg(
        F.sort_array(F.collect_list(F.struct("kickoff_ts", "bets", "amount", "share", "amount_gain", "share_gain"))).alias("rounds")
    )
    start = F.struct(
        F.lit(0).cast("long").alias("bets"), F.lit(0.0).alias("staked"), F.lit(START_BANKROLL).alias("bankroll"),
        F.lit(START_BANKROLL).alias("peak"), F.lit(0.0).alias("max_drawdown"),
    )

    def settle(state, r):
        bankroll = state["bankroll"]
        wanted = r["amount"] + r["share"] * bankroll
        part = F.when(wanted > bankroll, bankroll / wanted).otherwise(F.lit(1.0))
        left = bankroll + part * (r["amount_gain"] + r["share_gain"] * bankroll)
        left = F.when(left < LEAST_BANKROLL, F.lit(0.0)).otherwise(left)
        peak = F.greatest(state["peak"], left)
        after = F.struct(
            (state["bets"] + r["bets"]).alias("bets"), (state["staked"] + part * wanted).alias("staked"), left.alias("bankroll"),
            peak.alias("peak"), F.greatest(state["max_drawdown"], 1 - left / peak).alias("max_drawdown"),
        )
        return F.when(bankroll > 0, after).otherwise(state)

    return seasons.select("league", "season", "plan", F.reduce("rounds", start, settle).alias("end")).select(
        "league", "season", "plan", "end.bets", "end.staked", F.col("end.bankroll").alias("final_bankroll"), "end.max_drawdown"
    )
