"""Column expressions shared by the operators; all run inside the JVM."""

from matchlens.functions.incidents import counted_code, normalized_code, stat_counters
from matchlens.functions.probability import (
    expected_home_score,
    fair_odds,
    outcome_probability_columns,
    predicted_outcome,
)
from matchlens.functions.text import trim_space
from matchlens.functions.timeparse import (
    event_time_ntz,
    event_time_utc,
    has_time_of_day,
    ntz_as_utc,
    season_of,
    second_of_day,
    seconds_between,
    time_in_layout,
)

__all__ = [
    "counted_code",
    "event_time_ntz",
    "event_time_utc",
    "expected_home_score",
    "fair_odds",
    "has_time_of_day",
    "normalized_code",
    "ntz_as_utc",
    "outcome_probability_columns",
    "predicted_outcome",
    "season_of",
    "second_of_day",
    "seconds_between",
    "stat_counters",
    "time_in_layout",
    "trim_space",
]
