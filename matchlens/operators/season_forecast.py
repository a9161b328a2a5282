"""Final tables of whole seasons, forecast from the ratings that teams start with."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import outcome_probability_columns
from matchlens.settings import DEFAULT_ELO, EloParams

#: Seasons played at random for each forecast: a title chance is then within 0.03 at six standard deviations.
TRIALS = 10000
#: Random seasons that one block plays; blocks are dealt out to tasks.
BLOCK_TRIALS = 500


def starting_strengths(season_ends: DataFrame, seeds: DataFrame) -> DataFrame:
    """(league, season, team, strength) before a season's first match.

    ``season_ends`` comes from ``season_end_ratings``, ``seeds`` from
    ``elo_seed_teams``.  A known team starts from the season before, a newcomer
    from its seed.
    """
    seasons = season_ends.select("league", "season").distinct()
    following = seasons.withColumn("next", F.lead("season").over(Window.partitionBy("league").orderBy("season")))
    known = season_ends.join(following, ["league", "season"]).where("next is not null")
    known = known.select("league", F.col("next").alias("season"), "team", F.col("rating_next_start").alias("strength"))
    return known.unionByName(seeds.select("league", "season", "team", F.col("seed").alias("strength")))


def price_fixtures(matches: DataFrame, strengths: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Match rows between two different teams with p_home, p_draw and p_away from the starting strengths.

    A negative probability becomes 0, and the other two add up to 1.
    """
    rows = matches.where("home_team != away_team").select("league", "season", "match_id", "home_team", "away_team", "result")
    for side in ("home", "away"):
        own = strengths.select("league", "season", F.col("team").alias(f"{side}_team"), F.col("strength").alias(f"{side}_strength"))
        rows = rows.join(own, ["league", "season", f"{side}_team"])
    names = ("p_home", "p_draw", "p_away")
    rows = rows.withColumns(outcome_probability_columns(F.col("home_strength"), F.col("away_strength"), params))
    rows = rows.withColumns({p: F.greatest(F.col(p), F.lit(0.0)) for p in names})
    total = sum((F.col(p) for p in names), F.lit(0.0))
    return rows.withColumns({p: F.col(p) / total for p in names})


def play_seasons(home: np.ndarray, away: np.ndarray, chances: np.ndarray, teams: int, trials: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Titles won and positions reached by every team, summed over ``trials`` random seasons."""
    points = np.zeros((trials, teams), np.int64)
    for h, a, (p_home, p_draw) in zip(home, away, chances):
        drawn = rng.random(trials)
        won, level = drawn < p_home, (drawn >= p_home) & (drawn < p_home + p_draw)
        points[:, h] += 3 * won + level
        points[:, a] += 3 * ~(won | level) + level
    titles, positions = np.zeros(teams), np.zeros(teams)
    for own in points:
        # Teams that have each number of points, and those that have more.
        level = np.bincount(own)
        more = teams - np.cumsum(level)
        positions += 1 + more[own] + (level[own] - 1) / 2
        titles += (own == own.max()) / level[-1]
    return titles, positions


def _run_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for row in b.itertuples():
            home, away, p_home, p_draw = (np.array([f[c] for f in row.fixtures]) for c in ("home_team", "away_team", "p_home", "p_draw"))
            names, numbers = np.unique(np.concatenate([home, away]), return_inverse=True)
            rng = np.random.default_rng([zlib.crc32(f"{row.league}\n{row.season}".encode()), row.block])
            chances = np.column_stack([p_home, p_draw])
            titles, positions = play_seasons(numbers[: len(home)], numbers[len(home) :], chances, len(names), BLOCK_TRIALS, rng)
            yield pd.DataFrame({"league": row.league, "season": row.season, "team": names, "titles": titles, "positions": positions})


def forecast_season_tables(fixtures: DataFrame, trials: int = TRIALS) -> DataFrame:
    """Points won, points expected, title chance and mean position of every team of a season.

    ``fixtures`` is the stored result of :func:`price_fixtures`.  Expected
    points are exact; title and position come from ``trials`` random seasons,
    played in blocks whose random numbers follow from league, season and block.
    A block holds the fixtures of one league's season.
    """
    key = ["league", "season", "team"]
    side = lambda team, won, p: F.struct(
        F.col(team).alias("team"), F.when(F.col("result") == won, 3).when(F.col("result") == "D", 1).otherwise(0).alias("points"),
        (3 * F.col(p) + F.col("p_draw")).alias("expected"),
    )
    sides = fixtures.select("league", "season", F.inline(F.array(side("home_team", "H", "p_home"), side("away_team", "A", "p_away"))))
    table = sides.groupBy(*key).agg(
        F.count("*").alias("matches"), F.sum("points").cast("long").alias("points"), F.sum("expected").alias("expected_points")
    )
    seasons = fixtures.groupBy("league", "season").agg(
        F.sort_array(F.collect_list(F.struct("match_id", "home_team", "away_team", "p_home", "p_draw"))).alias("fixtures")
    )
    blocks = -(-trials // BLOCK_TRIALS)
    dealt = seasons.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition("league", "season", "block")
    played = dealt.mapInPandas(_run_blocks, "league string, season string, team string, titles double, positions double")
    n = blocks * BLOCK_TRIALS
    chances = played.groupBy(*key).agg((F.sum("titles") / n).alias("title_chance"), (F.sum("positions") / n).alias("mean_position"))
    return table.join(chances, key).select(*key, "matches", "points", "expected_points", "title_chance", "mean_position")
