"""Settling bets and measuring returns.

Running profit per league or account uses the two-level running totals of
:mod:`matchlens.operators.running`, bucketed by day, because a few accounts
place most bets and a league-wide window would sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions import ntz_as_utc
from matchlens.operators.pricing import probability_of, with_prediction
from matchlens.operators.running import running_max, running_sums
from matchlens.schema import MATCH_KEY
from matchlens.settings import OUTCOMES, SAFE_BET_THRESHOLD

SETTLE_ORDER = [*MATCH_KEY[1:], "bookmaker", "outcome"]


def settle_safe_bets(safe_detail: DataFrame) -> DataFrame:
    """Unit stake on every value-rule safe bet, with running profit per league."""
    bets = safe_detail.where(F.col("rule") == "value")
    won = F.col("outcome") == F.col("result")
    bets = bets.select(
        *MATCH_KEY,
        "bookmaker",
        "outcome",
        "kickoff_ts",
        "result",
        "book_odds",
        won.alias("won"),
        F.when(won, F.col("book_odds") - F.lit(1.0)).otherwise(F.lit(-1.0)).alias("profit"),
    )
    order = [F.col("kickoff_ts"), *[F.col(c) for c in SETTLE_ORDER]]
    return running_sums(
        bets, ["league"], order, F.date_trunc("day", F.col("kickoff_ts")), {"running_profit": F.col("profit")}
    )


def bet_performance(settled: DataFrame) -> DataFrame:
    """Per league and season: bets, wins, hit rate, profit, ROI and running profit at season end."""
    order = F.struct("kickoff_ts", *SETTLE_ORDER)
    return settled.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if("won").alias("wins"),
        F.avg(F.col("won").cast("double")).alias("hit_rate"),
        F.sum("profit").alias("profit"),
        F.avg("profit").alias("roi"),
        F.max_by("running_profit", order).alias("final_running_profit"),
    )


def settle_ledger_bets(ledger: DataFrame, matches: DataFrame) -> DataFrame:
    """Settle every ledger bet against the match table.

    The first rule that applies: cancelled or void, invalid, unknown_match,
    late, unresolved (match rows disagree on the result), won, lost.
    """
    per_match = matches.groupBy("league", "match_id").agg(
        ntz_as_utc(F.min("kickoff_ts")).alias("_kickoff"),
        F.count_distinct("result").alias("_results"),
        F.min("result").alias("_result"),
    )
    j = ledger.join(per_match, ["league", "match_id"], "left")
    status = F.col("status")
    settlement = (
        F.when(status.isin("cancelled", "void"), status)
        .when(
            F.col("stake").isNull() | (F.col("stake") <= 0) | (F.col("odds_taken") <= 1),
            F.lit("invalid"),
        )
        .when(F.col("_kickoff").isNull(), F.lit("unknown_match"))
        .when(F.col("placed_at") > F.col("_kickoff"), F.lit("late"))
        .when(F.col("_results") > 1, F.lit("unresolved"))
        .when(F.col("outcome") == F.col("_result"), F.lit("won"))
        .otherwise(F.lit("lost"))
    )
    j = j.withColumn("settlement", settlement)
    s = F.col("settlement")
    profit = (
        F.when(s == "won", F.col("stake") * (F.col("odds_taken") - F.lit(1.0)))
        .when(s == "lost", -F.col("stake"))
        .when(s.isin("cancelled", "void", "late"), F.lit(0.0))
    )
    return j.select(
        "bet_id",
        "account",
        "league",
        "match_id",
        "bookmaker",
        "outcome",
        "stake",
        "odds_taken",
        "placed_at",
        F.when(s.isin("won", "lost"), F.col("_result")).alias("result"),
        "settlement",
        profit.alias("profit"),
    )


def settlement_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bets whose result, settlement or profit differs between two settled ledgers, with both values."""
    values = ["result", "settlement", "profit"]
    pairs = old.select("bet_id", "account", "league", "match_id", *[F.col(c).alias(f"old_{c}") for c in values]).join(
        new.select("bet_id", *[F.col(c).alias(f"new_{c}") for c in values]), "bet_id"
    )
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.coalesce("new_profit", F.lit(0.0)) - F.coalesce("old_profit", F.lit(0.0))
    both = [f"{age}_{c}" for c in values for age in ("old", "new")]
    return pairs.where(~same).select("bet_id", "account", "league", "match_id", *both, change.alias("profit_change"))


def account_bankroll(settled: DataFrame) -> DataFrame:
    """Running profit, stake, peak and drawdown per account over its won and lost bets."""
    bets = settled.where(F.col("settlement").isin("won", "lost")).select(
        "account", "bet_id", "placed_at", "profit", "stake"
    )
    order = [F.col("placed_at"), F.col("bet_id")]
    day = F.date_trunc("day", F.col("placed_at"))
    run = running_sums(
        bets,
        ["account"],
        order,
        day,
        {"seq": F.lit(1).cast("bigint"), "running_profit": F.col("profit"), "running_staked": F.col("stake")},
    )
    run = running_max(run, ["account"], order, day, "running_profit", "_peak")
    peak = F.greatest(F.col("_peak"), F.lit(0.0))
    return run.select(
        "account",
        "seq",
        "bet_id",
        "placed_at",
        "profit",
        "running_profit",
        "running_staked",
        peak.alias("peak"),
        (peak - F.col("running_profit")).alias("drawdown"),
    )


def roi_by_bookmaker(settled: DataFrame) -> DataFrame:
    """Stakes, profit and return per bookmaker and league from won and lost bets."""
    s = F.col("settlement")
    decided = s.isin("won", "lost")
    out = settled.groupBy("bookmaker", "league").agg(
        F.count_if(decided).alias("bets"),
        F.count_if(s == "won").alias("wins"),
        F.sum(F.when(decided, F.col("stake"))).alias("staked"),
        F.sum(F.when(decided, F.col("profit"))).alias("profit"),
        F.count_if(s.isin("late", "void", "cancelled")).alias("late_or_void"),
    )
    out = out.where(F.col("bets") > 0)
    return out.select(
        "bookmaker",
        "league",
        "bets",
        "wins",
        "staked",
        "profit",
        (F.col("profit") / F.col("staked")).alias("roi"),
        "late_or_void",
    )


def bet_on_predictions(
    predictions: DataFrame, best: DataFrame, matches: DataFrame, threshold: float = SAFE_BET_THRESHOLD
) -> DataFrame:
    """A unit stake on every outcome whose probability times best odds reaches ``threshold``, settled.

    ``predictions`` has one row per match row; one row per outcome comes back,
    also without a bet or odds.
    """
    kickoffs = matches.select(*MATCH_KEY, "kickoff_ts")
    rows = predictions.join(kickoffs, MATCH_KEY).withColumn("outcome", F.explode(F.array(*map(F.lit, OUTCOMES))))
    rows = rows.withColumn("p", probability_of(F.col("outcome"))).join(
        best.select("league", "match_id", "outcome", "bookmaker", "book_odds"), ["league", "match_id", "outcome"], "left"
    )
    bet = F.coalesce(F.col("p") * F.col("book_odds") >= threshold, F.lit(False))
    won = F.col("outcome") == F.col("result")
    return rows.withColumn("bet", bet).select(
        *MATCH_KEY, "outcome", "kickoff_ts", "result", "p", "bookmaker", "book_odds", "bet",
        F.when(~F.col("bet"), 0.0).when(won, F.col("book_odds") - 1.0).otherwise(-1.0).alias("profit"),
    )


def season_report(settled: DataFrame) -> DataFrame:
    """Bets, wins, profit and return per season of settled unit stakes."""
    return settled.where("bet").groupBy("season").agg(
        F.count("*").alias("bets"), F.count_if(F.col("profit") > 0).alias("wins"),
        F.sum("profit").alias("profit"), F.avg("profit").alias("roi"),
    )


def performance_consistency(priced: DataFrame, settled_safe: DataFrame) -> DataFrame:
    """Accuracy and return by league and season, per league and overall.

    Slices are reduced to one row per (league, season) first; the league and
    total rows, the spread of accuracies and the worst slice are computed on
    those few rows.
    """
    pred = with_prediction(priced)
    acc = pred.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("predicted") == F.col("result")).alias("_correct"),
    )
    bets = settled_safe.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("_bets"), F.sum("profit").alias("_profit")
    )
    seasons = acc.join(bets, ["league", "season"], "left").select(
        "league",
        "season",
        "matches",
        "_correct",
        F.coalesce(F.col("_bets"), F.lit(0)).alias("_bets"),
        F.col("_profit"),
        (F.col("_correct") / F.col("matches")).alias("accuracy"),
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "league",
            "season",
            "matches",
            "accuracy",
            F.col("_bets").cast("bigint").alias("bets"),
            F.when(F.col("_bets") > 0, F.coalesce(F.col("_profit"), F.lit(0.0))).alias("profit"),
            F.when(F.col("_bets") > 0, F.col("_profit") / F.col("_bets")).alias("roi"),
            "spread",
            "worst",
        )

    season_rows = seasons.withColumn("spread", F.lit(None).cast("double")).withColumn(
        "worst", F.lit(None).cast("string")
    )
    league_rows = seasons.groupBy("league").agg(
        F.sum("matches").alias("matches"),
        F.sum("_correct").alias("_correct"),
        F.sum("_bets").alias("_bets"),
        F.sum("_profit").alias("_profit"),
        F.stddev_samp("accuracy").alias("spread"),
        F.min(F.struct("accuracy", "season")).getField("season").alias("worst"),
    )
    league_rows = league_rows.withColumn("accuracy", F.col("_correct") / F.col("matches")).withColumn(
        "season", F.lit(None).cast("string")
    )
    total = league_rows.agg(
        F.sum("matches").alias("matches"),
        F.sum("_correct").alias("_correct"),
        F.sum("_bets").alias("_bets"),
        F.sum("_profit").alias("_profit"),
        F.stddev_samp("accuracy").alias("spread"),
        F.min(F.struct("accuracy", "league")).getField("league").alias("worst"),
    )
    total = total.withColumn("accuracy", F.col("_correct") / F.col("matches")).withColumns(
        {"league": F.lit(None).cast("string"), "season": F.lit(None).cast("string")}
    )
    out = finish(season_rows).unionByName(finish(league_rows)).unionByName(finish(total))
    return out.withColumn("matches", F.col("matches").cast("bigint"))


def closing_line_value(settled: DataFrame, best: DataFrame) -> DataFrame:
    """Odds taken on each ledger bet against the best closing odds of its outcome.

    ``clv = odds_taken / best_closing_odds - 1``: positive when the bet beat
    the market's final price.  Bets whose outcome has no closing price keep
    a null value.
    """
    closing = best.select("league", "match_id", "outcome", F.col("book_odds").alias("best_closing_odds"))
    joined = settled.join(closing, ["league", "match_id", "outcome"], "left")
    return joined.select(
        "bet_id",
        "account",
        "league",
        "match_id",
        "bookmaker",
        "outcome",
        "settlement",
        "odds_taken",
        "best_closing_odds",
        (F.col("odds_taken") / F.col("best_closing_odds") - F.lit(1.0)).alias("clv"),
    )
