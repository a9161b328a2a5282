"""Outcome probabilities, fair odds and diagnostics of the rating model.

All arithmetic is native column expressions; the only Python on executors
in the whole chain is the rating fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import fair_odds, outcome_probability_columns, predicted_outcome
from matchlens.schema import MATCH_KEY, PRICED_COLUMNS
from matchlens.settings import DEFAULT_ELO, OUTCOMES, EloParams


def outcome_probabilities(rated: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Add ``p_home``, ``p_draw`` and ``p_away`` from ``home_elo`` and ``away_elo``."""
    return rated.withColumns(outcome_probability_columns(F.col("home_elo"), F.col("away_elo"), params))


def price_matches(rated: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Add the three outcome probabilities and their fair odds (no margin)."""
    out = outcome_probabilities(rated, params)
    out = out.withColumns(
        {
            "odds_home": fair_odds(F.col("p_home")),
            "odds_draw": fair_odds(F.col("p_draw")),
            "odds_away": fair_odds(F.col("p_away")),
        }
    )
    return out.select(*PRICED_COLUMNS)


def probability_of(outcome: Column) -> Column:
    """The model probability of ``outcome`` (H, D or A) on a priced row."""
    return (
        F.when(outcome == "H", F.col("p_home"))
        .when(outcome == "D", F.col("p_draw"))
        .when(outcome == "A", F.col("p_away"))
    )


def with_prediction(priced: DataFrame) -> DataFrame:
    return priced.withColumn("predicted", predicted_outcome(F.col("p_home"), F.col("p_draw"), F.col("p_away")))


def exact_quantiles(values: DataFrame, group: list[str], value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position (n-1)q of the sorted values.

    Distributed: values are reduced to (value, multiplicity) per group with a
    map-side combine, and the rank arithmetic runs over the distinct values
    only, so no group's raw values are ever gathered into one array.
    """
    counted = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*group)
    ranked = counted.select(
        *group,
        value,
        (F.sum("_c").over(w) - F.col("_c")).alias("_first"),
        (F.sum("_c").over(w) - 1).alias("_last"),
        F.sum("_c").over(total).alias("_n"),
    )
    aggs = []
    for i, q in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(q)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        at_lo = (F.col("_first") <= lo) & (lo <= F.col("_last"))
        at_hi = (F.col("_first") <= hi) & (hi <= F.col("_last"))
        aggs.append(F.max(F.when(at_lo, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(at_hi, F.col(value))).alias(f"_hi{i}"))
        aggs.append(F.max(pos - lo).alias(f"_f{i}"))
    picked = ranked.groupBy(*group).agg(*aggs)
    cols = [
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
        for i in range(len(probs))
    ]
    return picked.select(*group, *cols)


def probability_summary(priced: DataFrame) -> DataFrame:
    """Per league: count, mean, sample stddev, min, quartiles and max of p_home + p_draw + p_away."""
    x = priced.select("league", (F.col("p_home") + F.col("p_draw") + F.col("p_away")).alias("x"))
    moments = x.groupBy("league").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    quartiles = exact_quantiles(x, ["league"], "x", [0.25, 0.5, 0.75]).select(
        "league", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    return moments.join(quartiles, "league").select(
        "league", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


def negative_probability_matches(priced: DataFrame) -> DataFrame:
    """Priced rows where some outcome probability is zero or negative."""
    bad = (F.col("p_home") <= 0) | (F.col("p_draw") <= 0) | (F.col("p_away") <= 0)
    return priced.where(bad).select(
        *MATCH_KEY,
        "home_elo",
        "away_elo",
        (F.col("home_elo") - F.col("away_elo")).alias("rating_gap"),
        "p_home",
        "p_draw",
        "p_away",
    )


def _outcome_pairs(priced: DataFrame) -> DataFrame:
    pairs = F.array(
        F.struct(F.lit("H").alias("outcome"), F.col("p_home").alias("p")),
        F.struct(F.lit("D").alias("outcome"), F.col("p_draw").alias("p")),
        F.struct(F.lit("A").alias("outcome"), F.col("p_away").alias("p")),
    )
    return priced.select(*MATCH_KEY, "result", F.inline(pairs))


def calibration_table(priced: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted against observed frequency in ``bins`` probability bins per league and outcome."""
    pairs = _outcome_pairs(priced)
    b = F.least(F.greatest(F.floor(F.col("p") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (
        pairs.withColumn("bin", b)
        .groupBy("league", "outcome", "bin")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg("p").alias("mean_p"),
            F.avg((F.col("outcome") == F.col("result")).cast("double")).alias("observed"),
        )
    )


def probability_scores(priced: DataFrame) -> DataFrame:
    """Mean Brier score and log loss per league and season."""
    y = {o: (F.col("result") == o).cast("double") for o in OUTCOMES}
    brier = (
        F.pow(F.col("p_home") - y["H"], 2) + F.pow(F.col("p_draw") - y["D"], 2) + F.pow(F.col("p_away") - y["A"], 2)
    )
    p_result = probability_of(F.col("result"))
    log_loss = F.when(p_result > 0, -F.log(p_result))
    return priced.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(brier).alias("brier"),
        F.count(log_loss).alias("scored_matches"),
        F.avg(log_loss).alias("log_loss"),
    )


def classification_counts(predictions: DataFrame, group: list[str]) -> DataFrame:
    """Predicted, actual and correct counts per outcome, precision, recall and accuracy.

    ``predictions`` needs ``predicted`` and ``result``; one row per group and
    outcome H, D, A (an outcome never predicted nor observed still appears).
    """
    per = predictions.groupBy(*group).agg(
        *[F.count_if(F.col("predicted") == o).alias(f"_p{o}") for o in OUTCOMES],
        *[F.count_if(F.col("result") == o).alias(f"_a{o}") for o in OUTCOMES],
        *[F.count_if((F.col("predicted") == o) & (F.col("result") == o)).alias(f"_c{o}") for o in OUTCOMES],
        F.avg((F.col("predicted") == F.col("result")).cast("double")).alias("accuracy"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(o).alias("outcome"),
                F.col(f"_p{o}").alias("predicted_n"),
                F.col(f"_a{o}").alias("actual_n"),
                F.col(f"_c{o}").alias("correct_n"),
            )
            for o in OUTCOMES
        ]
    )
    out = per.select(*group, "accuracy", F.inline(rows))
    return out.select(
        *group,
        "outcome",
        "predicted_n",
        "actual_n",
        "correct_n",
        F.when(F.col("predicted_n") > 0, F.col("correct_n") / F.col("predicted_n")).alias("precision"),
        F.when(F.col("actual_n") > 0, F.col("correct_n") / F.col("actual_n")).alias("recall"),
        "accuracy",
    )


def prediction_metrics(priced: DataFrame) -> DataFrame:
    """Accuracy, precision and recall of the most likely outcome per league, season and outcome."""
    return classification_counts(with_prediction(priced), ["league", "season"])


def upset_matches(priced: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` results the model found least likely (a distributed top-k)."""
    p_result = probability_of(F.col("result"))
    order = [F.col("p_result"), *[F.col(c) for c in MATCH_KEY]]
    top = (
        priced.select(*MATCH_KEY, "result", p_result.alias("p_result"), "home_elo", "away_elo")
        .orderBy(*order)
        .limit(k)
    )
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        *MATCH_KEY,
        "result",
        "p_result",
        "home_elo",
        "away_elo",
    )
