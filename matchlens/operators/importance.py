"""Which features the trained outcome models rely on, found by exchanging one feature's values at random."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.learning import FEATURE_COLUMNS, FittedModel
from matchlens.operators.pricing import probability_of
from matchlens.operators.running import running_sums
from matchlens.schema import MATCH_KEY

EXCHANGES = 5
#: Losses are rounded so that the order in which rows are added up cannot change a rank.
DECIMALS = 12


def log_loss():
    """Loss of one prediction; a probability of 0 counts as 1e-15."""
    return -F.log(F.greatest(probability_of(F.col("result")), F.lit(1e-15)))


def exchanged_rows(holdout: DataFrame, exchanges: int = EXCHANGES) -> DataFrame:
    """Every holdout row once per feature and exchange, with that ``feature`` taken from another row.

    The rows are put in ``exchanges + 1`` random orders, which follow from the
    match keys.  A row gives its values to the row that has its place in the
    first order, so each value is used exactly once per exchange.  Rows are
    numbered by ranges of their random number; no task holds them all.
    """
    orders = holdout.select(*MATCH_KEY, "result", *FEATURE_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(exchanges))).alias("exchange"))
    orders = orders.withColumn("draw", F.xxhash64("exchange", *MATCH_KEY))
    placed = running_sums(
        orders, ["exchange"], [F.col("draw"), *map(F.col, MATCH_KEY)], F.shiftright("draw", 54), {"place": F.lit(1).cast("bigint")}
    )
    givers = placed.where("exchange > 0").select("exchange", "place", F.struct(*FEATURE_COLUMNS).alias("given"))
    rows = placed.where("exchange = 0").drop("exchange", "draw").join(givers, "place")
    rows = rows.withColumn("feature", F.explode(F.array(*map(F.lit, FEATURE_COLUMNS))))
    return rows.select(
        "feature", "exchange", *MATCH_KEY, "result",
        *[F.when(F.col("feature") == c, F.col("given")[c]).otherwise(F.col(c)).alias(c) for c in FEATURE_COLUMNS],
    )


def rank_model_features(models: list[FittedModel], predictions: DataFrame, exchanged: DataFrame) -> DataFrame:
    """How much each model's log loss grows when one feature's values are exchanged.

    ``predictions`` are the models' own for the holdout, ``exchanged`` is the
    stored result of :func:`exchanged_rows`.
    """
    base = predictions.groupBy("model").agg(F.round(F.avg(log_loss()), DECIMALS).alias("base_log_loss"))
    scored = [m.predict(exchanged, ["feature", *MATCH_KEY]).withColumn("model", F.lit(m.name)) for m in models]
    losses = reduce(DataFrame.unionByName, scored).groupBy("model", "feature").agg(F.round(F.avg(log_loss()), DECIMALS).alias("shuffled_log_loss"))
    growth = F.round(F.col("shuffled_log_loss") - F.col("base_log_loss"), DECIMALS)
    by_growth = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    return losses.join(base, "model").withColumn("importance", growth).select(
        "model", "feature", "base_log_loss", "shuffled_log_loss", "importance", F.row_number().over(by_growth).alias("rank")
    )
