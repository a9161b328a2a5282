"""Attack and defence of every team, learned from goals, and the outcomes that they foretell."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.schema import MATCH_KEY

STRENGTH_SCHEMA = "league string, season string, team string, attack double, defence double, home_constant double, away_constant double"
#: The fit ends when no derivative is larger.
GRADIENT_LIMIT = 1e-9


def fit_strengths(home: np.ndarray, away: np.ndarray, n: np.ndarray, home_goals: np.ndarray, away_goals: np.ndarray, teams: int) -> np.ndarray:
    """The values that maximise the penalised Poisson likelihood: two constants, then attacks, then defences.

    Each row sums ``n`` matches of one pair of teams.  Newton steps are solved
    by conjugate gradients, which need products with the matrix of second
    derivatives only, so memory follows the pairs and not the square of the teams.
    """
    side = np.repeat([0, 1], len(home))
    scorer, opponent = 2 + np.concatenate([home, away]), 2 + teams + np.concatenate([away, home])
    n, goals = np.concatenate([n, n]), np.concatenate([home_goals, away_goals])
    size = 2 + 2 * teams
    apply = lambda v: v[side] + v[scorer] - v[opponent]
    gather = lambda r: np.bincount(side, r, size) + np.bincount(scorer, r, size) - np.bincount(opponent, r, size)

    def loss(v: np.ndarray) -> float:
        logs = apply(v)
        with np.errstate(over="ignore"):
            return float(np.sum(n * np.exp(logs) - goals * logs) + v @ v / 2)

    values = np.zeros(size)
    for _ in range(200):
        rates = n * np.exp(apply(values))
        gradient = gather(rates - goals) + values
        if np.abs(gradient).max() <= GRADIENT_LIMIT * (1 + goals.sum()):
            break
        step, left = np.zeros(size), -gradient
        scale = np.bincount(side, rates, size) + np.bincount(scorer, rates, size) + np.bincount(opponent, rates, size) + 1
        direction = left / scale
        fit = left @ direction
        limit = 1e-12 * np.abs(gradient).max()
        for _ in range(10 * size):
            curved = gather(rates * apply(direction)) + direction
            length = fit / (direction @ curved)
            step, left = step + length * direction, left - length * curved
            if np.abs(left).max() <= limit:
                break
            fit, before = left @ (left / scale), fit
            direction = left / scale + fit / before * direction
        now, part = loss(values), 1.0
        while part > 1e-6 and not loss(values + part * step) <= now + 1e-12 * abs(now):
            part /= 2
        values = values + part * step
    return values


def _fit_season(pairs: pd.DataFrame) -> pd.DataFrame:
    pairs = pairs.sort_values(["home_team", "away_team"])
    numbers, names = pd.factorize(pd.concat([pairs["home_team"], pairs["away_team"]]), sort=True)
    columns = [pairs[c].to_numpy(float) for c in ("n", "home_goals", "away_goals")]
    values = fit_strengths(numbers[: len(pairs)], numbers[len(pairs) :], *columns, len(names))
    return pd.DataFrame({
        "league": pairs["league"].iloc[0], "season": pairs["season"].iloc[0], "team": names,
        "attack": values[2 : 2 + len(names)], "defence": values[2 + len(names) :],
        "home_constant": values[0], "away_constant": values[1],
    })


def team_strengths(matches: DataFrame) -> DataFrame:
    """Every known team's attack and defence before each season after a league's first.

    Matches are summed per pair of teams and season before they meet the
    seasons that learn from them; a task holds the pairs of one league.
    """
    pairs = matches.groupBy("league", F.col("season").alias("played"), "home_team", "away_team").agg(
        F.count("*").alias("n"), F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals")
    )
    known = pairs.join(matches.select("league", "season").distinct(), "league").where(F.col("played") < F.col("season"))
    known = known.groupBy("league", "season", "home_team", "away_team").agg(*[F.sum(c).alias(c) for c in ("n", "home_goals", "away_goals")])
    return known.groupBy("league", "season").applyInPandas(_fit_season, STRENGTH_SCHEMA)


def more_or_equal(home_mean: Column, away_mean: Column) -> Column:
    """Chances that the first of two independent Poisson counts is larger, and that both are equal.

    Sums over all counts up to ten standard deviations and twenty above the
    larger mean.  Chances grow from their logarithms, so no mean is too large.
    """
    top = F.greatest(home_mean, away_mean)
    counts = F.sequence(F.lit(0), F.ceil(top + 10 * F.sqrt(top) + 20).cast("int"))
    zero = F.lit(0.0)
    start = F.struct(
        (-home_mean).alias("home_log"), (-away_mean).alias("away_log"), zero.alias("away_below"), zero.alias("more"), zero.alias("equal")
    )

    def add(s, k):
        # Logarithms of the chances of k + 1 follow from those of k.
        home, away = F.exp(s["home_log"]), F.exp(s["away_log"])
        return F.struct(
            (s["home_log"] + F.log(home_mean) - F.log(k + 1.0)).alias("home_log"),
            (s["away_log"] + F.log(away_mean) - F.log(k + 1.0)).alias("away_log"),
            (s["away_below"] + away).alias("away_below"),
            (s["more"] + home * s["away_below"]).alias("more"),
            (s["equal"] + home * away).alias("equal"),
        )

    return F.reduce(counts, start, add, lambda s: F.struct(s["more"].alias("more"), s["equal"].alias("equal")))


def predict_goals(matches: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected goals of both sides and outcome chances of every match row after its league's first season.

    ``strengths`` is the stored result of :func:`team_strengths`; a team that
    it does not know has an average attack and defence.
    """
    constants = strengths.groupBy("league", "season").agg(F.first("home_constant").alias("ch"), F.first("away_constant").alias("ca"))
    rows = matches.select(*MATCH_KEY).join(constants, ["league", "season"])
    for side in ("home", "away"):
        own = strengths.select("league", "season", F.col("team").alias(f"{side}_team"), F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence"))
        rows = rows.join(own, ["league", "season", f"{side}_team"], "left")
    value = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    rows = rows.select(
        *MATCH_KEY,
        F.exp(F.col("ch") + value("home_attack") - value("away_defence")).alias("home_xg"),
        F.exp(F.col("ca") + value("away_attack") - value("home_defence")).alias("away_xg"),
    )
    chances = rows.withColumn("c", more_or_equal(F.col("home_xg"), F.col("away_xg")))
    return chances.select(
        *MATCH_KEY, "home_xg", "away_xg", F.col("c.more").alias("p_home"), F.col("c.equal").alias("p_draw"),
        F.greatest(1 - F.col("c.more") - F.col("c.equal"), F.lit(0.0)).alias("p_away"),
    )
