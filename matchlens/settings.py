"""Constants and tunable parameters shared by every job.

Everything a user may want to change (rating constants, betting threshold,
default leagues) lives in frozen dataclasses so a job run is fully described
by its arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eleven counted match statistics: (output name, incident code prefix).
# A code followed by 1 belongs to the home side, followed by 2 to the away side.
STATISTICS: tuple[tuple[str, str], ...] = (
    ("goals", "GOAL"),
    ("corners", "CR"),
    ("shots_on_target", "SHG"),
    ("fouls", "F"),
    ("offsides", "O"),
    ("penalties", "PEN"),
    ("shots_blocked", "BLOCKED"),
    ("goal_kicks", "GK"),
    ("shots_off_target", "SHB"),
    ("throw_ins", "TI"),
    ("shots_woodwork", "SHW"),
)

STAT_NAMES: tuple[str, ...] = tuple(name for name, _ in STATISTICS)

# Every incident code that is counted, e.g. GOAL1, GOAL2, CR1, ...
COUNTED_CODES: tuple[str, ...] = tuple(f"{code}{side}" for _, code in STATISTICS for side in ("1", "2"))

# Leagues merged when the caller does not name any.
DEFAULT_LEAGUES: tuple[str, ...] = ("ENG", "FRA", "SPA")

# Header names of a delivered match file, mapped to our column names and types.
FEED_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("RBallID", "match_id", "bigint"),
    ("HomeTeam", "home_team", "string"),
    ("AwayTeam", "away_team", "string"),
    ("Timestamp", "event_time", "string"),
    ("Incident", "incident", "string"),
    ("IncidentNumber", "incident_number", "bigint"),
    ("Minute", "minute", "int"),
)
STANDARD_HEADER = ",".join(header for header, _, _ in FEED_COLUMNS)

# Text layout of an event time: month-first wall clock, no zone.
EVENT_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"

# Layouts that event times are written in, in the order in which repairs try them.
EVENT_TIME_LAYOUTS: tuple[str, ...] = (
    EVENT_TIME_FORMAT,
    "dd/MM/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "MM-dd-yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
)

OUTCOMES: tuple[str, ...] = ("H", "D", "A")


@dataclass(frozen=True)
class EloParams:
    """Parameters of the rating replay and of the outcome probabilities."""

    initial: float = 1500.0
    k: float = 30.0
    home_advantage: float = 80.0
    regression_factor: float = 0.2
    promoted_adjustment: float = 0.85
    scale: float = 400.0
    draw_base: float = 0.28
    draw_scale: float = 400.0
    season_start_month: int = 8

    @property
    def keep(self) -> float:
        """Share of a rating's distance from the mean kept over a season change."""
        return 1.0 - self.regression_factor


DEFAULT_ELO = EloParams()

# Betting rule threshold: a bet needs a 10% edge.
SAFE_BET_THRESHOLD = 1.10
