"""Correcting the rating model's probabilities by how often such outcomes came true before."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.schema import MATCH_KEY
from matchlens.settings import OUTCOMES

EARLIER_SEASONS = 2
PROBABILITIES = {"H": "p_home", "D": "p_draw", "A": "p_away"}
CALIBRATED_COLUMNS = [*MATCH_KEY, "outcome", "result", "raw_p", "p"]


def outcome_counts(priced: DataFrame) -> DataFrame:
    """Per season, outcome and probability (six decimals): match rows, and the share that ended so."""
    rows = priced.select("season", F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.round(p, 6).alias("raw_p"), (F.col("result") == o).cast("long").alias("y"))
        for o, p in PROBABILITIES.items()
    ])))
    return rows.groupBy("season", "outcome", "raw_p").agg(F.count("*").alias("n"), F.sum("y").alias("hits"))


def fit_curve(counts: DataFrame, season: str, outcome: str) -> IsotonicRegressionModel:
    """The never-falling curve through what came true before ``season``.

    Rows are summed per probability first, so the fit sees at most one row for
    each of the probabilities that six decimals can tell apart.
    """
    past = counts.where((F.col("season") < season) & (F.col("outcome") == outcome)).groupBy("raw_p").agg(
        F.sum("n").cast("double").alias("n"), (F.sum("hits") / F.sum("n")).alias("share")
    )
    curve = IsotonicRegression(featuresCol="raw_p", labelCol="share", weightCol="n", predictionCol="p")
    return curve.fit(past)


def calibrate_probabilities(priced: DataFrame, counts: DataFrame) -> DataFrame:
    """Each match row's three probabilities as they came true in all earlier seasons, adding up to 1.

    ``counts`` is the stored result of :func:`outcome_counts`.  Seasons with
    fewer than ``EARLIER_SEASONS`` before them are left out.
    """
    seasons = [r["season"] for r in counts.select("season").distinct().orderBy("season").collect()]
    outputs = []
    for season in seasons[EARLIER_SEASONS:]:
        rows = priced.where(F.col("season") == season).select(
            *MATCH_KEY, "result", *[F.round(p, 6).alias(f"raw_{o}") for o, p in PROBABILITIES.items()]
        )
        for o in OUTCOMES:
            curve = fit_curve(counts, season, o)
            rows = curve.setFeaturesCol(f"raw_{o}").setPredictionCol(f"curve_{o}").transform(rows)
        outputs.append(rows)
    if not outputs:
        nothing = priced.where(F.lit(False)).select(*MATCH_KEY, "result")
        return nothing.withColumns({"outcome": F.lit("H"), "raw_p": F.lit(0.0), "p": F.lit(0.0)}).select(*CALIBRATED_COLUMNS)
    total = F.col("curve_H") + F.col("curve_D") + F.col("curve_A")
    share = lambda o: F.when(total > 0, F.col(f"curve_{o}") / total).otherwise(F.lit(1 / 3))
    each = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(f"raw_{o}").alias("raw_p"), share(o).alias("p")) for o in OUTCOMES])
    return reduce(DataFrame.unionByName, outputs).select(*MATCH_KEY, "result", F.inline(each)).select(*CALIBRATED_COLUMNS)
