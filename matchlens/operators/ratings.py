"""Elo rating replay and the tables derived from it.

The rating recurrence is sequential within a league: each match needs both
teams' ratings as left by every earlier match, and a season change moves
every known team towards the league mean.  No window function can express
it, so it runs as a fold:

* the match table is narrowed to the six columns the fold reads,
* shuffled so that each league has a partition of its own (leagues replay
  in parallel, each one in order),
* sorted within partitions by league and replay order,
* streamed through ``mapInPandas`` Arrow batch by Arrow batch.

The fold holds one float per team of the current league and never
materializes a league: memory is bounded by the number of teams, not by the
number of matches.  State survives batch boundaries and resets when the
league changes, since a partition may hold several leagues.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import expected_home_score
from matchlens.schema import MATCH_KEY
from matchlens.settings import DEFAULT_ELO, EloParams

ORDER_MATCH_ID = "match_id"
ORDER_KICKOFF = "kickoff"

REPLAY_SCHEMA = (
    "league string, season string, match_id bigint, home_team string, away_team string, "
    "seq bigint, home_elo double, away_elo double, home_after double, away_after double"
)

STATE_SCHEMA = (
    "kind string, league string, season string, team string, rating double, "
    "rating_next double, known_teams bigint, mean_rating double"
)


def _replay_order(order: str) -> list[str]:
    if order == ORDER_MATCH_ID:
        return ["league", "season", "match_id", "home_team", "away_team"]
    if order == ORDER_KICKOFF:
        return ["league", "season", "kickoff_ts", "match_id", "home_team", "away_team"]
    raise ValueError(f"unknown rating order {order!r}; use 'match_id' or 'kickoff'")


def sorted_for_replay(matches: DataFrame, order: str) -> DataFrame:
    """The columns a replay reads, each league in a partition of its own and in replay order."""
    cols = ["league", "season", "match_id", "home_team", "away_team", "result"]
    if order == ORDER_KICKOFF:
        cols.append("kickoff_ts")
    return league_partitions(matches.select(*cols), matches).sortWithinPartitions(*_replay_order(order))


def league_partitions(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Deal ``rows`` out so that every league of ``matches`` has a partition of its own.

    Reads the leagues first, so ``matches`` should be a stored table.
    """
    leagues = [r["league"] for r in matches.select("league").distinct().collect()]
    if len(leagues) < 2:
        return rows.repartition(1)
    number = F.array_position(F.array(*[F.lit(league) for league in leagues]), F.col("league")) - 1
    return rows.repartitionById(len(leagues), F.coalesce(number, F.lit(0)).cast("int"))


class LeagueState:
    """Ratings of the teams seen so far in one league."""

    def __init__(self, league: str, params: EloParams):
        self.league = league
        self.params = params
        self.ratings: dict[str, float] = {}
        self.season: str | None = None
        self.seq = 0

    def mean(self) -> float:
        r = self.ratings
        return sum(r.values()) / len(r) if r else self.params.initial

    def start_season(self, season: str) -> None:
        if self.ratings:
            mu = self.mean()
            keep = self.params.keep
            for team, rating in self.ratings.items():
                self.ratings[team] = mu + keep * (rating - mu)
        self.season = season

    def seed(self, team: str) -> None:
        if team not in self.ratings:
            p = self.params
            self.ratings[team] = p.initial - p.promoted_adjustment * (self.mean() - p.initial)

    def play(self, home: str, away: str, result: str) -> tuple[float, float]:
        """Seed unseen teams, return both pre-match ratings and store the update."""
        self.seed(home)
        self.seed(away)
        p = self.params
        rh = self.ratings[home]
        ra = self.ratings[away]
        expected = 1.0 / (1.0 + 10.0 ** ((ra - (rh + p.home_advantage)) / p.scale))
        score = 1.0 if result == "H" else 0.0 if result == "A" else 0.5
        delta = p.k * (score - expected)
        self.ratings[home] = rh + delta
        self.ratings[away] = ra - delta
        self.seq += 1
        return rh, ra


    def ratings_if_played(self, season: str, home: str, away: str) -> tuple[float, float]:
        """Both ratings that a match would start with now; nothing is stored."""
        look = LeagueState(self.league, self.params)
        look.ratings, look.season = self.ratings, self.season
        if season != self.season or home not in self.ratings or away not in self.ratings:
            look.ratings = dict(self.ratings)
            if season != self.season:
                look.start_season(season)
            look.seed(home)
            look.seed(away)
        return look.ratings[home], look.ratings[away]


def _replay_matches(params: EloParams):
    """Fold emitting both pre-match and stored post-match ratings per match row."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: LeagueState | None = None
        for b in batches:
            out_seq, out_h, out_a, out_ha, out_aa = [], [], [], [], []
            for lg, ss, home, away, res in zip(b["league"], b["season"], b["home_team"], b["away_team"], b["result"]):
                if state is None or lg != state.league:
                    state = LeagueState(lg, params)
                if ss != state.season:
                    state.start_season(ss)
                rh, ra = state.play(home, away, res)
                out_seq.append(state.seq)
                out_h.append(rh)
                out_a.append(ra)
                out_ha.append(state.ratings[home])
                out_aa.append(state.ratings[away])
            yield pd.DataFrame(
                {
                    "league": b["league"],
                    "season": b["season"],
                    "match_id": b["match_id"],
                    "home_team": b["home_team"],
                    "away_team": b["away_team"],
                    "seq": pd.Series(out_seq, dtype="int64"),
                    "home_elo": pd.Series(out_h, dtype="float64"),
                    "away_elo": pd.Series(out_a, dtype="float64"),
                    "home_after": pd.Series(out_ha, dtype="float64"),
                    "away_after": pd.Series(out_aa, dtype="float64"),
                }
            )

    return fold


def _replay_states(params: EloParams):
    """Fold emitting league state snapshots instead of match rows.

    kinds: ``season_start`` (known teams and mean after regression),
    ``season_end`` (each known team after the season's last match, with its
    rating after the next season's regression, or null after the last
    season) and ``final`` (each team after the league's last match).
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        state: LeagueState | None = None

        def close_season(last: bool) -> None:
            if state is None or state.season is None:
                return
            mu = state.mean()
            keep = params.keep
            for team, rating in state.ratings.items():
                nxt = None if last else mu + keep * (rating - mu)
                rows.append(("season_end", state.league, state.season, team, rating, nxt, None, None))
            if last:
                for team, rating in state.ratings.items():
                    rows.append(("final", state.league, None, team, rating, None, None, None))

        for b in batches:
            for lg, ss, home, away, res in zip(b["league"], b["season"], b["home_team"], b["away_team"], b["result"]):
                if state is None or lg != state.league:
                    close_season(last=True)
                    state = LeagueState(lg, params)
                if ss != state.season:
                    close_season(last=False)
                    known = len(state.ratings)
                    state.start_season(ss)
                    rows.append(("season_start", lg, ss, None, None, None, known, state.mean()))
                state.play(home, away, res)
            if rows:
                yield pd.DataFrame(rows, columns=_STATE_COLUMNS)
                rows = []
        close_season(last=True)
        if rows:
            yield pd.DataFrame(rows, columns=_STATE_COLUMNS)

    return fold


_STATE_COLUMNS = ["kind", "league", "season", "team", "rating", "rating_next", "known_teams", "mean_rating"]


RESUME_SCHEMA = (
    "kind string, league string, season string, match_id bigint, home_team string, away_team string, "
    "home_elo double, away_elo double, team string, rating double"
)


def _resume_fold(params: EloParams):
    """Fold over snapshot rows (first) and match rows of each league.

    Snapshot rows load the ratings every known team had at the start of the
    first replayed season, after that season's regression; the replay then
    continues exactly as if it had run from the league's first match.  At
    every later season start the fold emits the new snapshot.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: LeagueState | None = None
        for b in batches:
            out = []
            cols = zip(b["league"], b["season"], b["_part"], b["match_id"], b["home_team"], b["away_team"],
                       b["result"], b["team"], b["rating"])
            for lg, ss, part, mid, home, away, res, team, rating in cols:
                if state is None or lg != state.league:
                    state = LeagueState(lg, params)
                if part == 0:
                    state.ratings[team] = float(rating)
                    state.season = ss
                    continue
                if ss != state.season:
                    had_teams = bool(state.ratings)
                    state.start_season(ss)
                    if had_teams:
                        for t, r in state.ratings.items():
                            out.append(("snapshot", lg, ss, None, None, None, None, None, t, r))
                rh, ra = state.play(home, away, res)
                out.append(("match", lg, ss, int(mid), home, away, rh, ra, None, None))
            if out:
                yield pd.DataFrame(out, columns=_RESUME_COLUMNS)

    return fold


_RESUME_COLUMNS = [
    "kind", "league", "season", "match_id", "home_team", "away_team", "home_elo", "away_elo", "team", "rating"
]


def resume_replay(matches: DataFrame, snapshots: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Replay leagues in match-id order starting from stored season-start ratings.

    ``matches`` holds, per league, every match row from the first season to
    replay on; ``snapshots`` (league, season, team, rating) holds the ratings
    at the start of that season, after regression, and is empty for a league
    replayed from its beginning.  Emits ``match`` rows with both pre-match
    ratings and ``snapshot`` rows for every later season start, so the next
    replay of the league can start there.
    """
    m = matches.select(
        "league", "season", F.lit(1).alias("_part"), "match_id", "home_team", "away_team", "result",
        F.lit(None).cast("string").alias("team"), F.lit(None).cast("double").alias("rating"),
    )
    s = snapshots.select(
        "league", "season", F.lit(0).alias("_part"), F.lit(None).cast("bigint").alias("match_id"),
        F.lit(None).cast("string").alias("home_team"), F.lit(None).cast("string").alias("away_team"),
        F.lit(None).cast("string").alias("result"), "team", "rating",
    )
    ordered = league_partitions(m.unionByName(s), matches).sortWithinPartitions(
        "league", "season", "_part", "match_id", "home_team", "away_team", "team"
    )
    return ordered.mapInPandas(_resume_fold(params), RESUME_SCHEMA)


def replay_ratings(matches: DataFrame, order: str = ORDER_MATCH_ID, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Replay every league; one row per match row with ``seq``, pre- and post-match ratings.

    ``home_after``/``away_after`` are the ratings stored for each team after
    the match (for a team playing itself, both are the away write).
    """
    return sorted_for_replay(matches, order).mapInPandas(_replay_matches(params), REPLAY_SCHEMA)


def replay_states(matches: DataFrame, order: str = ORDER_MATCH_ID, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Replay every league and emit its season and final state snapshots."""
    return sorted_for_replay(matches, order).mapInPandas(_replay_states(params), STATE_SCHEMA)


def elo_prematch_ratings(matches: DataFrame, order: str = ORDER_MATCH_ID, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Both teams' ratings as they stood before each match row."""
    return replay_ratings(matches, order, params).select(*MATCH_KEY, "home_elo", "away_elo")


def attach_ratings(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Put each match row's two pre-match ratings on it, joined by the whole match key."""
    return matches.join(ratings.select(*MATCH_KEY, "home_elo", "away_elo"), MATCH_KEY, "left")


def elo_expected(fixtures: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Add ``expected_home`` and ``expected_away`` scores to rows with ``home_elo`` and ``away_elo``."""
    expected = expected_home_score(F.col("home_elo"), F.col("away_elo"), params)
    with_home = fixtures.withColumn("expected_home", expected)
    return with_home.withColumn("expected_away", F.lit(1.0) - F.col("expected_home"))


def elo_season_regression(ratings: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Move every team of a ``(league, team, rating)`` table towards its league mean.

    ``mean + keep * (rating - mean)``; the window holds one league's teams.
    """
    mu = F.avg("rating").over(Window.partitionBy("league"))
    return ratings.withColumn("rating", mu + F.lit(params.keep) * (F.col("rating") - mu))


def elo_update(rated: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Expected score, rating change and post-match ratings of each rated match row."""
    expected = expected_home_score(F.col("home_elo"), F.col("away_elo"), params)
    score = F.when(F.col("result") == "H", F.lit(1.0)).when(F.col("result") == "A", F.lit(0.0)).otherwise(F.lit(0.5))
    out = rated.withColumn("expected_home", expected).withColumn(
        "delta", F.lit(params.k) * (score - F.col("expected_home"))
    )
    return out.select(
        *MATCH_KEY,
        "result",
        "home_elo",
        "away_elo",
        "expected_home",
        "delta",
        (F.col("home_elo") + F.col("delta")).alias("home_elo_after"),
        (F.col("away_elo") - F.col("delta")).alias("away_elo_after"),
    )


def elo_final_ratings(matches: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Every team's rating after its league's last replayed match."""
    states = replay_states(matches, ORDER_MATCH_ID, params)
    return states.where(F.col("kind") == "final").select("league", "team", "rating")


def season_end_ratings(matches: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Each known team at every season end, after next-season regression, with its rank."""
    states = replay_states(matches, ORDER_MATCH_ID, params).where(F.col("kind") == "season_end")
    w = Window.partitionBy("league", "season").orderBy(F.col("rating").desc())
    return states.select(
        "league",
        "season",
        "team",
        F.col("rating").alias("rating_end"),
        F.col("rating_next").alias("rating_next_start"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def league_mean_rating(matches: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Known teams and their mean rating at the start of each season."""
    states = replay_states(matches, ORDER_MATCH_ID, params).where(F.col("kind") == "season_start")
    return states.select("league", "season", "known_teams", "mean_rating")


def elo_seed_teams(matches: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Seed rating of every team entering a league after its first season.

    Newcomers are found with Spark (first season a team appears in, home or
    away); the season-start mean comes from the replay.
    """
    teams = matches.select("league", "season", F.explode(F.array("home_team", "away_team")).alias("team"))
    first = teams.groupBy("league", "team").agg(F.min("season").alias("season"))
    league_first = matches.groupBy("league").agg(F.min("season").alias("_first"))
    newcomers = first.join(league_first, "league").where(F.col("season") > F.col("_first")).drop("_first")
    means = league_mean_rating(matches, params)
    seeded = newcomers.join(means, ["league", "season"])
    seed = F.lit(params.initial) - F.lit(params.promoted_adjustment) * (F.col("mean_rating") - F.lit(params.initial))
    return seeded.select("league", "season", "team", "mean_rating", seed.alias("seed"))


def team_rating_timeline(matches: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Two rows per match row: each side's rating before and after, in replay order."""
    replay = replay_ratings(matches, ORDER_MATCH_ID, params)
    sides = F.array(
        F.struct(
            F.lit("home").alias("venue"),
            F.col("home_team").alias("team"),
            F.col("away_team").alias("opponent"),
            F.col("home_elo").alias("rating_before"),
            F.col("home_after").alias("rating_after"),
        ),
        F.struct(
            F.lit("away").alias("venue"),
            F.col("away_team").alias("team"),
            F.col("home_team").alias("opponent"),
            F.col("away_elo").alias("rating_before"),
            F.col("away_after").alias("rating_after"),
        ),
    )
    return replay.select("league", "season", "match_id", "seq", F.inline(sides))


def rating_histogram(rated: DataFrame, bins: int = 30) -> DataFrame:
    """Per league, season and side: counts in ``bins`` equal-width rating bins.

    Ranges come from one small aggregation; a constant series is widened by
    0.5 on each side, the maximum falls in the last bin, and the bin grid is
    generated per series so empty bins appear with count 0.
    """
    values = rated.select(
        "league",
        "season",
        F.inline(
            F.array(
                F.struct(F.lit("home").alias("side"), F.col("home_elo").alias("rating")),
                F.struct(F.lit("away").alias("side"), F.col("away_elo").alias("rating")),
            )
        ),
    )
    series = ["league", "season", "side"]
    ranges = values.groupBy(*series).agg(F.min("rating").alias("_lo"), F.max("rating").alias("_hi"))
    equal = F.col("_lo") == F.col("_hi")
    ranges = ranges.select(
        *series,
        F.when(equal, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(equal, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    idx = F.floor((F.col("rating") - F.col("_lo")) / F.col("_w")).cast("int")
    counts = (
        values.join(ranges, series)
        .select(*series, F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)).alias("bin"))
        .groupBy(*series, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = ranges.select(*series, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*series, "bin"], "left")
    return out.select(
        *series,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def approx_rating_quantiles(rated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of pooled pre-match ratings per league and season."""
    values = rated.select("league", "season", F.explode(F.array("home_elo", "away_elo")).alias("r"))
    q = F.percentile_approx("r", [0.25, 0.5, 0.75], accuracy)
    return values.groupBy("league", "season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "league",
        "season",
        "n",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )
