"""Team and league analytics over the match table.

Per-team windows are partitioned by (league, team) or (league, season, team):
a window never spans more than one team's matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.running import running_sums
from matchlens.settings import STAT_NAMES

TEAM_KEY = ["league", "match_id", "season", "venue", "team", "opponent"]


def _side(venue: str, stats: bool) -> Column:
    home = venue == "home"
    us, them = ("home", "away") if home else ("away", "home")
    fields = [
        F.lit(venue).alias("venue"),
        F.col(f"{us}_team").alias("team"),
        F.col(f"{them}_team").alias("opponent"),
    ]
    for s in STAT_NAMES if stats else ("goals",):
        fields.append(F.col(f"{us}_{s}").alias(f"{s}_for"))
        fields.append(F.col(f"{them}_{s}").alias(f"{s}_against"))
    return F.struct(*fields)


def split_sides(matches: DataFrame, carry: list[str], stats: bool = False) -> DataFrame:
    """One row per side of each match row, in a single pass (no union, no second scan)."""
    return matches.select(*carry, F.inline(F.array(_side("home", stats), _side("away", stats))))


def team_matches(matches: DataFrame) -> DataFrame:
    """Two rows per match row with goals for and against, outcome and points."""
    sides = split_sides(matches, ["league", "match_id", "season", "kickoff_ts"])
    gf, ga = F.col("goals_for"), F.col("goals_against")
    outcome = F.when(gf > ga, F.lit("W")).when(gf < ga, F.lit("L")).otherwise(F.lit("D"))
    points = F.when(gf > ga, F.lit(3)).when(gf < ga, F.lit(0)).otherwise(F.lit(1))
    return sides.select(
        *TEAM_KEY, "kickoff_ts", "goals_for", "goals_against", outcome.alias("outcome"), points.alias("points")
    )


def team_order(*extra: str) -> list[Column]:
    """A team's matches in time: kick-off, match id, home side first, then the rest of the key."""
    return [
        F.col("kickoff_ts"),
        F.col("match_id"),
        F.when(F.col("venue") == "home", F.lit(0)).otherwise(F.lit(1)),
        *[F.col(c) for c in extra],
    ]


def team_performance(team_rows: DataFrame) -> DataFrame:
    """Season league table per team with rank by points, goal difference, goals."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = team_rows.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("outcome") == "W").alias("won"),
        F.count_if(F.col("outcome") == "D").alias("drawn"),
        F.count_if(F.col("outcome") == "L").alias("lost"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
        F.sum(F.col("points")).cast("bigint").alias("points"),
    )
    table = table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "win_rate", F.col("won") / F.col("played")
    )
    w = Window.partitionBy("league", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc()
    )
    return table.select(
        "league",
        "season",
        "team",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        "win_rate",
        F.rank().over(w).cast("int").alias("rank"),
    )


def home_away_split(team_rows: DataFrame) -> DataFrame:
    """Win rate, points per match and goal difference per team, season and venue."""
    return team_rows.groupBy("league", "season", "team", "venue").agg(
        F.count(F.lit(1)).alias("played"),
        F.avg((F.col("outcome") == "W").cast("double")).alias("win_rate"),
        F.avg(F.col("points").cast("double")).alias("points_per_match"),
        F.sum(F.col("goals_for") - F.col("goals_against")).cast("bigint").alias("goal_difference"),
    )


def team_sequence(team_rows: DataFrame) -> DataFrame:
    """Add ``_seq``: each row's 1-based position in its team's history within the league.

    A team's history grows with the data, so it is never put into one
    window: rows are counted per (team, month of kick-off) and the month
    totals turned into offsets (see :func:`running_sums`).
    """
    order = team_order("season", "opponent")
    month = F.date_trunc("month", F.col("kickoff_ts"))
    return running_sums(team_rows, ["league", "team"], order, month, {"_seq": F.lit(1).cast("bigint")})


def previous_rows(sequenced: DataFrame, n: int, values: dict[str, Column]) -> DataFrame:
    """Aggregates over each row's previous ``n`` rows of the same team.

    Every row is offered to the ``n`` rows after it by an equi-join key
    ``(league, team, _seq + k)``, ``k = 1..n``: a bounded fan-out instead of
    a window over the team's whole history.  ``values`` are aggregate
    expressions over the offered rows; the result is keyed by
    ``(league, team, _seq)`` of the receiving row and holds ``_n``, the
    number of previous rows found.
    """
    offered = sequenced.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k")).withColumn(
        "_seq", F.col("_seq") + F.col("_k")
    )
    return offered.groupBy("league", "team", "_seq").agg(
        F.count(F.lit(1)).alias("_n"), *[v.alias(k) for k, v in values.items()]
    )


def team_form(team_rows: DataFrame, n: int = 5) -> DataFrame:
    """Points and goal difference over each team's previous ``n`` matches (never the current one)."""
    sequenced = team_sequence(team_rows)
    prev = previous_rows(
        sequenced,
        n,
        {"_points": F.sum("points"), "_gd": F.sum(F.col("goals_for") - F.col("goals_against"))},
    )
    out = sequenced.join(prev, ["league", "team", "_seq"], "left")
    return out.select(
        *TEAM_KEY,
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("form_matches"),
        F.coalesce(F.col("_points"), F.lit(0)).cast("bigint").alias("form_points"),
        F.coalesce(F.col("_gd"), F.lit(0)).cast("bigint").alias("form_goal_difference"),
    )


def team_streaks(team_rows: DataFrame) -> DataFrame:
    """Longest winning and unbeaten runs per team and season.

    Gaps and islands: a running count of rows that break a run labels each
    run (counted per month and offset, never in one window per team); runs
    are then measured with plain aggregations.
    """
    part = ["league", "season", "team"]
    o = F.col("outcome")
    labelled = running_sums(
        team_rows,
        part,
        team_order("opponent"),
        F.date_trunc("month", F.col("kickoff_ts")),
        {"_win_run": (o != "W").cast("int"), "_unbeaten_run": (o == "L").cast("int")},
    )
    wins = (
        labelled.where(o == "W")
        .groupBy(*part, "_win_run")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy(*part)
        .agg(F.max("_len").alias("_w"))
    )
    unbeaten = (
        labelled.where(o != "L")
        .groupBy(*part, "_unbeaten_run")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy(*part)
        .agg(F.max("_len").alias("_u"))
    )
    played = team_rows.groupBy(*part).agg(F.count(F.lit(1)).alias("played"))
    out = played.join(wins, part, "left").join(unbeaten, part, "left")
    return out.select(
        *part,
        "played",
        F.coalesce(F.col("_w"), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.coalesce(F.col("_u"), F.lit(0)).cast("int").alias("longest_unbeaten"),
    )


def rest_days(team_rows: DataFrame) -> DataFrame:
    """Days since the team's previous match row (null on its first).

    The previous row is found by joining on the team's sequence number minus
    one, not by a window over the team's history.
    """
    sequenced = team_sequence(team_rows)
    prev = sequenced.select(
        "league", "team", (F.col("_seq") + 1).alias("_seq"), F.col("kickoff_ts").alias("_prev")
    )
    out = sequenced.join(prev, ["league", "team", "_seq"], "left")
    days = F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("kickoff_ts")) / F.lit(86_400_000_000.0)
    return out.select(*TEAM_KEY, "kickoff_ts", days.alias("rest_days"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """All-time record of each unordered pair of teams in a league."""
    m = matches.where(F.col("home_team") != F.col("away_team"))
    a = F.least("home_team", "away_team")
    a_home = F.col("home_team") == a
    r = F.col("result")
    return (
        m.select(
            "league",
            a.alias("team_a"),
            F.greatest("home_team", "away_team").alias("team_b"),
            ((a_home & (r == "H")) | (~a_home & (r == "A"))).alias("_aw"),
            ((a_home & (r == "A")) | (~a_home & (r == "H"))).alias("_bw"),
            (r == "D").alias("_d"),
            F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals")).alias("_ga"),
            F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals")).alias("_gb"),
        )
        .groupBy("league", "team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if("_aw").alias("team_a_wins"),
            F.count_if("_bw").alias("team_b_wins"),
            F.count_if("_d").alias("draws"),
            F.sum("_ga").cast("bigint").alias("team_a_goals"),
            F.sum("_gb").cast("bigint").alias("team_b_goals"),
        )
    )


def team_season_stats(matches: DataFrame) -> DataFrame:
    """Totals of the eleven statistics per team and season, for and against."""
    sides = split_sides(matches, ["league", "season"], stats=True)
    aggs = [F.count(F.lit(1)).alias("matches")]
    for s in STAT_NAMES:
        aggs.append(F.sum(f"{s}_for").cast("bigint").alias(f"{s}_for"))
        aggs.append(F.sum(f"{s}_against").cast("bigint").alias(f"{s}_against"))
    return sides.groupBy("league", "season", "team").agg(*aggs)


def _result_shares() -> list[Column]:
    total = F.col("home_goals") + F.col("away_goals")
    return [
        F.count(F.lit(1)).alias("matches"),
        F.avg(total.cast("double")).alias("goals_per_match"),
        F.avg((F.col("result") == "H").cast("double")).alias("home_share"),
        F.avg((F.col("result") == "D").cast("double")).alias("draw_share"),
        F.avg((F.col("result") == "A").cast("double")).alias("away_share"),
    ]


def league_trends(matches: DataFrame) -> DataFrame:
    """Per league and season: goals and result shares, and the change on the previous season."""
    per = matches.groupBy("league", "season").agg(*_result_shares())
    w = Window.partitionBy("league").orderBy("season")
    return per.select(
        "*",
        (F.col("goals_per_match") - F.lag("goals_per_match").over(w)).alias("goals_change"),
        (F.col("home_share") - F.lag("home_share").over(w)).alias("home_share_change"),
    )


def seasonal_patterns(matches: DataFrame) -> DataFrame:
    """Goals and result shares by league and calendar month of kick-off."""
    return matches.groupBy("league", F.month("kickoff_ts").alias("month")).agg(*_result_shares())


def scoreline_distribution(matches: DataFrame) -> DataFrame:
    """How often each final score occurs per league and season, with its share."""
    per = matches.groupBy("league", "season", "home_goals", "away_goals").agg(F.count(F.lit(1)).alias("matches"))
    w = Window.partitionBy("league", "season")
    return per.withColumn("share", F.col("matches") / F.sum("matches").over(w))
