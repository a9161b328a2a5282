"""Rating arithmetic as column expressions (no Python on executors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens.settings import DEFAULT_ELO, EloParams


def expected_home_score(home_elo: Column, away_elo: Column, params: EloParams = DEFAULT_ELO) -> Column:
    """Expected home score ``1 / (1 + 10^((away - home - advantage) / scale))``."""
    exponent = (away_elo - (home_elo + F.lit(params.home_advantage))) / F.lit(params.scale)
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), exponent))


def outcome_probability_columns(
    home_elo: Column, away_elo: Column, params: EloParams = DEFAULT_ELO
) -> dict[str, Column]:
    """Home, draw and away probabilities.

    Home advantage enters the expected score but not the draw term, and
    nothing is clipped: for large rating gaps a probability turns negative.
    """
    expected = expected_home_score(home_elo, away_elo, params)
    p_draw = F.lit(params.draw_base) * F.exp(-F.abs(home_elo - away_elo) / F.lit(params.draw_scale))
    p_home = expected - p_draw / F.lit(2.0)
    p_away = F.lit(1.0) - p_home - p_draw
    return {"p_home": p_home, "p_draw": p_draw, "p_away": p_away}


def fair_odds(p: Column) -> Column:
    """Decimal odds without margin, ``1 / p``; null when ``p`` is exactly zero."""
    return F.when(p != F.lit(0.0), F.lit(1.0) / p)


def predicted_outcome(p_home: Column, p_draw: Column, p_away: Column) -> Column:
    """Most probable outcome; ties go to H, then D, then A."""
    return (
        F.when((p_home >= p_draw) & (p_home >= p_away), F.lit("H"))
        .when(p_draw >= p_away, F.lit("D"))
        .otherwise(F.lit("A"))
    )
