"""Choosing the constants of the rating model by how well they predicted past results.

One replay carries every setting: a team's rating is a row of numbers, one per
setting, and each match updates the two rows at once.  A league is read once,
however many settings are tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.ratings import ORDER_KICKOFF, sorted_for_replay
from matchlens.settings import DEFAULT_ELO, OUTCOMES, EloParams

K_VALUES = (10, 20, 30, 40, 50)
HOME_ADVANTAGES = (40, 60, 80, 100, 120)
REGRESSION_PERCENTS = (0, 10, 20, 30, 40)

SCORE_SCHEMA = "league string, season string, setting int, matches bigint, brier_sum double"


class SettingRatings:
    """Ratings of one league's teams under every setting: a row per team, a column per setting."""

    def __init__(self, league: str, settings: np.ndarray, params: EloParams):
        self.league, self.params = league, params
        self.k, self.home_advantage, percent = settings.T.astype(float)
        self.keep = 1.0 - percent / 100.0
        self.rows: dict[str, int] = {}
        self.ratings = np.zeros((32, len(settings)))
        self.season: str | None = None
        self.start_scores()

    def start_scores(self) -> None:
        self.matches, self.brier_sum = 0, np.zeros(len(self.k))

    def known(self) -> np.ndarray:
        return self.ratings[: len(self.rows)]

    def start_season(self, season: str) -> None:
        if self.rows:
            mean = self.known().mean(axis=0)
            self.known()[:] = mean + self.keep * (self.known() - mean)
        self.season = season

    def row(self, team: str) -> int:
        """The team's row; a newcomer gets one, seeded from the league mean."""
        if team not in self.rows:
            initial = self.params.initial
            mean = self.known().mean(axis=0) if self.rows else initial
            n = len(self.rows)
            if n == len(self.ratings):
                self.ratings = np.concatenate([self.ratings, np.zeros_like(self.ratings)])
            self.ratings[n] = initial - self.params.promoted_adjustment * (mean - initial)
            self.rows[team] = n
        return self.rows[team]

    def play(self, home: str, away: str, result: str) -> None:
        """Score every setting's probabilities on the match, then update its ratings."""
        h, a, p = self.row(home), self.row(away), self.params
        home_elo, away_elo = self.ratings[h].copy(), self.ratings[a].copy()
        expected = 1.0 / (1.0 + 10.0 ** ((away_elo - (home_elo + self.home_advantage)) / p.scale))
        draw = p.draw_base * np.exp(-np.abs(home_elo - away_elo) / p.draw_scale)
        win = expected - draw / 2.0
        for outcome, probability in zip(OUTCOMES, (win, draw, 1.0 - win - draw), strict=True):
            self.brier_sum += (probability - (outcome == result)) ** 2
        self.matches += 1
        change = self.k * ({"H": 1.0, "A": 0.0}.get(result, 0.5) - expected)
        self.ratings[h] = home_elo + change
        self.ratings[a] = away_elo - change


def _score_settings(settings: np.ndarray, params: EloParams):
    def scores(state: SettingRatings) -> pd.DataFrame:
        return pd.DataFrame({
            "league": state.league, "season": state.season, "setting": np.arange(len(settings), dtype="int32"),
            "matches": state.matches, "brier_sum": state.brier_sum,
        })

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: SettingRatings | None = None
        for b in batches:
            for lg, ss, home, away, res in zip(b["league"], b["season"], b["home_team"], b["away_team"], b["result"]):
                if state is None or lg != state.league or ss != state.season:
                    if state is not None:
                        yield scores(state)
                    if state is None or lg != state.league:
                        state = SettingRatings(lg, settings, params)
                    state.start_season(ss)
                    state.start_scores()
                state.play(home, away, res)
        if state is not None:
            yield scores(state)

    return fold


def tune_rating_parameters(
    matches: DataFrame,
    k_values: tuple[int, ...] = K_VALUES,
    home_advantages: tuple[int, ...] = HOME_ADVANTAGES,
    regression_percents: tuple[int, ...] = REGRESSION_PERCENTS,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Mean Brier score of every combination of settings per league, and the best one.

    The choice looks at all seasons but a league's latest, which is only scored
    to check it.  A league with a single season has no choice.
    """
    settings = np.array(list(product(k_values, home_advantages, regression_percents)))
    scores = sorted_for_replay(matches, ORDER_KICKOFF).mapInPandas(_score_settings(settings, params), SCORE_SCHEMA)
    latest = scores.withColumn("_latest", F.max("season").over(Window.partitionBy("league")))
    held_out = F.col("season") == F.col("_latest")

    def mean_brier(rows) -> F.Column:
        return F.try_divide(F.sum(F.when(rows, F.col("brier_sum"))), F.sum(F.when(rows, F.col("matches"))))

    per_setting = latest.groupBy("league", "setting").agg(
        mean_brier(~held_out).alias("tuning_brier"), mean_brier(held_out).alias("holdout_brier")
    )
    best = F.min(F.when(F.col("tuning_brier").isNotNull(), F.struct("tuning_brier", "setting"))).over(Window.partitionBy("league"))
    names = F.array(*[F.array(*[F.lit(int(v)) for v in row]) for row in settings])
    value = F.get(names, F.col("setting"))
    return per_setting.select(
        "league",
        value[0].alias("k"),
        value[1].alias("home_advantage"),
        value[2].alias("regression_percent"),
        "tuning_brier",
        "holdout_brier",
        F.coalesce(best["setting"] == F.col("setting"), F.lit(False)).alias("chosen"),
    )
