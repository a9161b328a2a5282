"""How far an account's profit could have swung, had its bets fallen differently.

Trials draw as many bets as an account has, at random and with replacement.
The work of an account is its bets times the trials, so its trials are cut into
blocks of bounded work, which Spark deals out.  A block's random numbers follow
from the account's name and the block's number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With this many trials, a share of them is within 0.03 of the true probability at more than five standard deviations.
TRIALS = 8192
#: Draws that one block makes, and that a task holds in memory at a time.
BLOCK_DRAWS, HELD_DRAWS = 50_000_000, 2_000_000
#: Amounts that differ by less are equal.
EQUAL = 1e-6


def draw_trials(profits: np.ndarray, trials: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Profit and largest drawdown of ``trials`` random orders of bets drawn from ``profits``."""
    total, peak, drawdown = np.zeros(trials), np.zeros(trials), np.zeros(trials)
    width = max(1, HELD_DRAWS // trials)
    for done in range(0, len(profits), width):
        drawn = profits[rng.integers(0, len(profits), (trials, min(width, len(profits) - done)))]
        running = total[:, None] + np.cumsum(drawn, axis=1)
        peaks = np.maximum(np.maximum.accumulate(running, axis=1), peak[:, None])
        drawdown = np.maximum(drawdown, (peaks - running).max(axis=1))
        total, peak = running[:, -1], peaks[:, -1]
    return total, drawdown


def _run_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for account, block, trials, amounts, counts in zip(b["account"], b["block"], b["trials"], b["amounts"], b["counts"]):
            rng = np.random.default_rng([zlib.crc32(account.encode("utf-8")), block])
            profits = np.repeat(np.asarray(amounts), np.asarray(counts))
            out.append((account, *draw_trials(profits, trials, rng)))
        yield pd.DataFrame(out, columns=["account", "profits", "drawdowns"])


def _quantile(values: str, q: float):
    """The smallest value that a share ``q`` of all values does not exceed."""
    ordered = F.array_sort(values)
    return F.get(ordered, F.ceil(F.size(ordered) * F.lit(q)).cast("int") - 1)


def stress_test_accounts(settled: DataFrame, trials: int = TRIALS) -> DataFrame:
    """Chance of a loss, and quantiles of profit and drawdown, over random redraws of each account's bets.

    ``settled`` is the settled ledger; won and lost bets count.  An account's
    different profits, with how often each occurred, are held by a task.
    """
    bets = settled.where(F.col("settlement").isin("won", "lost")).select("account", "profit")
    amounts = bets.groupBy("account", "profit").agg(F.count("*").alias("n"))
    accounts = amounts.groupBy("account").agg(
        F.sum("n").alias("bets"), F.sort_array(F.collect_list(F.struct("profit", "n"))).alias("amounts")
    )
    blocks = F.least(F.lit(trials), F.ceil(F.col("bets") * trials / BLOCK_DRAWS)).cast("int")
    dealt = accounts.withColumn("blocks", blocks).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    share = F.floor(F.lit(trials) / F.col("blocks")) + (F.col("block") < F.lit(trials) % F.col("blocks")).cast("int")
    drawn = (
        dealt.select("account", "block", share.cast("int").alias("trials"), F.col("amounts.profit").alias("amounts"), F.col("amounts.n").alias("counts"))
        .repartition("account", "block")
        .mapInPandas(_run_blocks, "account string, profits array<double>, drawdowns array<double>")
    )
    results = drawn.groupBy("account").agg(
        F.flatten(F.collect_list("profits")).alias("profits"), F.flatten(F.collect_list("drawdowns")).alias("drawdowns")
    )
    actual = accounts.select(
        F.col("account").alias("_account"), "bets", F.reduce("amounts", F.lit(0.0), lambda s, a: s + a["profit"] * a["n"]).alias("profit")
    )
    losses = F.size(F.filter("profits", lambda p: p < -EQUAL))
    return results.join(actual, F.col("account") == F.col("_account")).select(
        "account",
        "bets",
        "profit",
        (losses / F.size("profits")).alias("loss_chance"),
        _quantile("profits", 0.05).alias("profit_q05"),
        _quantile("profits", 0.50).alias("profit_q50"),
        _quantile("profits", 0.95).alias("profit_q95"),
        _quantile("drawdowns", 0.95).alias("drawdown_q95"),
    )
