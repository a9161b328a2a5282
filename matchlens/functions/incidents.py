"""Incident codes: exact matching for the counters, normalization for audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens.functions.text import trim_space
from matchlens.settings import COUNTED_CODES, STATISTICS


def stat_counters(incident: Column, extra: Column | None = None) -> list[Column]:
    """The 22 home/away counters as aggregate expressions.

    A code matches exactly (case and white space matter); a null incident
    counts nowhere.  ``count_if`` yields 0 for a group with no match, where a
    ``sum`` over null comparisons would give null.
    """
    out = []
    for name, code in STATISTICS:
        for side, digit in (("home", "1"), ("away", "2")):
            cond = incident == F.lit(code + digit)
            if extra is not None:
                cond = cond & extra
            out.append(F.count_if(cond).alias(f"{side}_{name}"))
    return out


def counted_code(incident: Column) -> Column:
    """True when the incident is exactly one of the counted codes."""
    return incident.isin(*COUNTED_CODES)


def normalized_code(incident: Column) -> Column:
    """Incident trimmed of outer white space and upper-cased."""
    return F.upper(trim_space(incident))
