"""Event time parsing and calendar helpers.

Event times are wall-clock text ``MM/dd/yyyy HH:mm:ss`` without a zone.  The
parse is strict: the text must have exactly that layout and name a real
calendar date and time.  Fields are cut out by position and assembled with
``try_make_timestamp_ntz`` so the result never depends on the session time
zone (``to_timestamp`` would shift wall-clock times that fall into a daylight
saving gap) and an impossible date gives null instead of an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAYOUT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_REAL_TIME_OF_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _fields(text: Column) -> list[Column]:
    return [
        F.substring(text, 7, 4).cast("int"),
        F.substring(text, 1, 2).cast("int"),
        F.substring(text, 4, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.substring(text, 18, 2).cast("int"),
    ]


def _well_formed(text: Column) -> Column:
    # make_timestamp accepts second 60 as a roll-over; a real time never has it.
    return text.rlike(_LAYOUT) & (F.substring(text, 18, 2).cast("int") < 60)


def event_time_ntz(text: Column) -> Column:
    """Parse event time text to a TIMESTAMP_NTZ (wall clock); null when invalid."""
    return F.when(_well_formed(text), F.try_make_timestamp_ntz(*_fields(text)))


def has_time_of_day(text: Column) -> Column:
    """True when event time text has the layout and a real time of day, so that it is invalid only if its date is."""
    return text.rlike(_REAL_TIME_OF_DAY)


def second_of_day(text: Column) -> Column:
    """Seconds since midnight of event time text with a real time of day."""
    hour, minute, second = _fields(text)[3:]
    return hour * 3600 + minute * 60 + second


def event_time_utc(text: Column) -> Column:
    """Parse event time text as a UTC instant (TIMESTAMP); null when invalid."""
    return F.when(_well_formed(text), F.try_make_timestamp(*_fields(text), F.lit("UTC")))


def ntz_as_utc(ts: Column) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as a UTC instant."""
    return F.make_timestamp(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.extract(F.lit("SECOND"), ts),
        F.lit("UTC"),
    )


def season_of(ts: Column, start_month: int = 8) -> Column:
    """Season label ``Y-(Y+1)``; a season starts on the first of ``start_month``."""
    first_year = F.year(ts) - (F.month(ts) < start_month).cast("int")
    return F.concat(first_year.cast("string"), F.lit("-"), (first_year + 1).cast("string"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double; both must be TIMESTAMP (instants)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def time_in_layout(text: Column, layout: str) -> Column:
    """Parse text of exactly one numeric layout, such as ``yyyy-MM-dd HH:mm:ss``, to a wall-clock time.

    Null unless every digit is there and the text names a real date and time;
    a layout without seconds means second 0.
    """
    digits = re.sub("[yMdHms]", "[0-9]", layout)

    def field(letter: str) -> Column:
        size = layout.count(letter)
        return F.substring(text, layout.index(letter) + 1, size).cast("int") if size else F.lit(0)

    year, month, day, hour, minute, second = map(field, "yMdHms")
    return F.when(
        text.rlike(f"^{digits}\\z") & (second < 60), F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    )
