"""Delivered per-match CSV files: parsing and selecting deliveries.

A match file is comma-separated text with one header row and double-quoted
strings.  Files do not agree on column order and some lack columns, so every
data line is matched to its own file's header by name.  The whole parse runs
in the JVM: the body is split into lines, each line into an array of its
fields, however many, and each output column picks the field at the position
its header name holds in that file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.settings import FEED_COLUMNS

# A comma and the field after it: quoted, with inner quotes doubled, or bare.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def is_match_file(file_name: Column) -> Column:
    """A match file name ends in ``.csv`` (exact case); others are notes."""
    return file_name.endswith(".csv")


def body_digest(body: Column) -> Column:
    """Tells the deliveries of one file apart."""
    return F.sha2(body, 256)


def delivery_rank(received_at: Column, digest: Column) -> Column:
    """The delivery of a file that ranks highest counts: the latest, and on a tie the larger digest."""
    return F.struct(received_at.alias("received_at"), digest.alias("delivery"))


def latest_deliveries(files: DataFrame) -> DataFrame:
    """Keep only the latest delivery of each (league, file_name), by :func:`delivery_rank`."""
    rank = delivery_rank(F.col("received_at"), body_digest(F.col("body")))
    return files.groupBy("league", "file_name").agg(
        F.max("received_at").alias("received_at"), F.max_by("body", rank).alias("body")
    )


def _header_names(body: Column) -> Column:
    header = F.substring_index(body, "\n", 1)
    return F.transform(F.split(header, ","), lambda h: F.regexp_replace(h, '"', ""))


def _fields(line: Column) -> Column:
    """The fields of a CSV line without their outer quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(
        fields, lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )


def _checked_integer(text: Column, column: str, dtype: str) -> Column:
    """Cast to an integer type, failing the job on a non-integer value."""
    cast = text.try_cast(dtype)
    return F.when(
        text.isNotNull() & cast.isNull(),
        F.raise_error(F.concat(F.lit(f"non-integer value in {column}: "), text)),
    ).otherwise(cast)


def parse_match_files(files: DataFrame, keep: list[str] | None = None, line_number: bool = False) -> DataFrame:
    """One row per data line of every file, columns aligned by header name.

    ``files`` needs ``file_name`` and ``body``; the columns named in ``keep``
    (for example ``league`` and ``received_at``) are carried onto every row.
    A missing column or an empty field gives null; values are not trimmed.
    Output: the kept columns, ``source_file``, then the seven event columns,
    and with ``line_number`` the 1-based data line of the row in its file.
    """
    keep = list(keep or [])
    lines = F.split(F.col("body"), "\n")
    staged = files.select(
        *keep,
        F.col("file_name").alias("source_file"),
        _header_names(F.col("body")).alias("_names"),
        F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda x: x != "").alias("_lines"),
    )
    exploded = staged.select(*keep, "source_file", "_names", F.posexplode("_lines").alias("_pos", "_line"))
    parsed = exploded.select(
        *keep,
        "source_file",
        "_names",
        (F.col("_pos") + 1).alias("line_number"),
        _fields(F.col("_line")).alias("_fields"),
    )
    out = [F.col(c) for c in keep] + [F.col("source_file")]
    for header, name, dtype in FEED_COLUMNS:
        raw = F.get("_fields", F.array_position(F.col("_names"), header) - 1)
        raw = F.when(raw != "", raw)
        value = raw if dtype == "string" else _checked_integer(raw, header, dtype)
        out.append(value.alias(name))
    if line_number:
        out.append(F.col("line_number"))
    return parsed.select(*out)


def header_line(body: Column) -> Column:
    """The header line of a file body with quotes removed."""
    return F.regexp_replace(F.substring_index(body, "\n", 1), '"', "")


def data_line_count(body: Column) -> Column:
    """Number of non-empty lines after the header."""
    lines = F.split(body, "\n")
    return F.size(F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda x: x != ""))
