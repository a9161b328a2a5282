"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (space, tab, no-break space, ...).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space; Spark's ``trim`` only drops spaces."""
    return F.regexp_replace(c, _OUTER_SPACE, "")
