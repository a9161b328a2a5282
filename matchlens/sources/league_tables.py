"""Combined league event tables: folder scans, partitioned writes and CSV export."""

from __future__ import annotations

import csv
import json
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchlens.schema import LEAGUE_TABLE_COLUMNS
from matchlens.session import unsorted_partitions
from matchlens.settings import DEFAULT_LEAGUES, FEED_COLUMNS
from matchlens.sources.match_files import parse_match_files
from matchlens.workspace import path_exists

_COMMIT_SCHEMA = "version bigint, columns string, runs array<struct<league: string, run: string>>"


class MissingLeagueData(FileNotFoundError):
    """A requested league has no match file; nothing was written."""


def scan_match_files(spark: SparkSession, root: str, leagues: Iterable[str]) -> DataFrame:
    """Read ``<root>/<league>/*.csv`` match files into one event table.

    One distributed scan over all leagues: every file becomes one row holding
    its whole text, and the bodies are parsed by header name, so files with
    reordered or missing columns line up.  The league comes from the folder.
    Raises :class:`MissingLeagueData` when a requested league folder holds no
    ``.csv`` file, before anything is written.
    """
    leagues = list(leagues)
    paths = [f"{root.rstrip('/')}/{league}" for league in leagues]
    files = (
        spark.read.option("pathGlobFilter", "*.csv")
        .text(paths, wholetext=True)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("_name"),
        )
    )
    files = files.select(
        "body",
        # File names in metadata are percent-encoded; keep '+' literal.
        F.url_decode(F.regexp_replace("_name", r"\+", "%2B")).alias("file_name"),
        F.element_at(F.split("_path", "/"), -2).alias("league"),
    )
    present = {r["league"] for r in files.select("league").distinct().collect()}
    missing = [lg for lg in leagues if lg not in present]
    if missing:
        raise MissingLeagueData(f"no match files for leagues: {', '.join(missing)}")
    return parse_match_files(files, keep=["league"]).select(*LEAGUE_TABLE_COLUMNS)


def _last_commit(spark: SparkSession, path: str) -> Row | None:
    commits = os.path.join(path, "commits")
    if not path_exists(spark, commits):
        return None
    return spark.read.schema(_COMMIT_SCHEMA).json(commits).orderBy(F.col("version").desc()).limit(1).first()


def league_table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a write to the league table at ``path`` has been committed."""
    return _last_commit(spark, path) is not None


def write_league_table(events: DataFrame, path: str, leagues: Iterable[str] | None = None) -> str:
    """Replace ``leagues`` (default: those in ``events``) in the league table at ``path``.

    The rows go to a new folder, partitioned by league.  A commit record then
    names the folder that holds each league, so readers see all of a write or
    nothing of it, a write that stops early can be repeated, and a league
    without rows in ``events`` becomes empty.  Other leagues stay as they are.
    One job may write at a time.  Replaced folders are kept.
    """
    spark = events.sparkSession
    run = uuid.uuid4().hex
    with unsorted_partitions(spark):
        events.write.partitionBy("league").parquet(os.path.join(path, "data", f"run={run}"))
    if leagues is None:
        written = spark.read.schema(events.schema).parquet(os.path.join(path, "data", f"run={run}"))
        leagues = [r["league"] for r in written.select("league").distinct().collect()]
    last = _last_commit(spark, path)
    runs = {r["league"]: r["run"] for r in last["runs"]} if last else {}
    runs.update(dict.fromkeys(leagues, run))
    record = (last["version"] + 1 if last else 1, events.schema.json(), list(runs.items()))
    spark.createDataFrame([record], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(os.path.join(path, "commits"))
    return path


def read_league_table(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of the league table at ``path``; a filter on league prunes folders."""
    last = _last_commit(spark, path)
    if last is None:
        raise FileNotFoundError(f"no committed league table at {path}")
    schema = StructType.fromJson(json.loads(last["columns"]))
    rows = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(os.path.join(path, "data"))
    current = F.lit(False)
    for league, run in last["runs"]:
        current = current | (F.col("league").eqNullSafe(F.lit(league)) & (F.col("run") == run))
    return rows.where(current).select(*schema.names)


def union_match_files(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of event frames aligned by column name; a missing column becomes null."""
    frames = list(frames)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def merge_leagues(
    spark: SparkSession, root: str, output: str, leagues: Iterable[str] = DEFAULT_LEAGUES
) -> str:
    """Merge ``<root>/<league>/*.csv`` match files into the league table at ``output``.

    Every requested league is checked before anything is written, then one
    job scans all folders and writes; only the requested leagues are replaced.
    """
    leagues = list(leagues)
    return write_league_table(scan_match_files(spark, root, leagues), output, leagues)


def csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all CSV files under ``path`` with ``source_name``, aligned by column name though files differ in column order.

    Headers come from one scan of the files' first blocks; files with the same
    header are then read together.
    """
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    first = lines.select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    headers = first.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    alike = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    if not alike:
        raise FileNotFoundError(f"no CSV file with a header at {path}")

    def rows(header: str, files: list[str]) -> DataFrame:
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        schema = StructType([StructField(name.strip(), StringType()) for name in names])
        read = spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("escape", '"').csv(path)
        if len(alike) > 1:
            read = read.where(F.col("_metadata.file_path").isin(files))
        return read.select("*", F.col("_metadata.file_name").alias("source_name"))

    return union_match_files(rows(*group) for group in alike)


def scan_league_tables(
    spark: SparkSession, path: str, leagues: Iterable[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Load combined league tables, optionally only some leagues.

    ``fmt="parquet"`` reads a table that :func:`write_league_table` wrote (the
    filter prunes partitions).  ``fmt="csv"`` reads CSV with a header row: either folders
    partitioned by league (as :func:`export_league_csv` writes them) or
    ``<league>_combined.csv`` files, whose league is taken from the file
    name.  Columns are matched by name, original header names or ours.
    """
    if fmt == "parquet":
        df = read_league_table(spark, path)
    elif fmt == "csv":
        raw = csv_by_header(spark, path)
        from_name = F.regexp_extract("source_name", r"^(.*)_combined\.csv$", 1)
        league = F.nullif(from_name, F.lit(""))
        if "league" in raw.columns:
            league = F.coalesce(F.col("league").cast("string"), league)

        def column(header: str, name: str, dtype: str):
            for c in (header, name):
                if c in raw.columns:
                    return F.col(c).cast(dtype)
            return F.lit(None).cast(dtype)

        source = column("source_file", "source_file", "string")
        cols = [column(header, name, dtype).alias(name) for header, name, dtype in FEED_COLUMNS]
        df = raw.select(league.alias("league"), source.alias("source_file"), *cols)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    if leagues is not None:
        df = df.where(F.col("league").isin(list(leagues)))
    return df.select(*LEAGUE_TABLE_COLUMNS)


def export_league_csv(events: DataFrame, path: str, single_file: bool = False) -> str:
    """Export to the new folder ``path`` with the original header names, one folder per league.

    With ``single_file`` each league is one file in file order (sorted by
    source file and line); otherwise each task writes its own part.
    """
    renamed = events.select(
        "league",
        *[F.col(name).alias(header) for header, name, _ in FEED_COLUMNS],
        F.col("source_file").alias("_file"),
        F.col("incident_number").alias("_line"),
    )
    if single_file:
        renamed = renamed.repartition("league").sortWithinPartitions("league", "_file", "_line")
    out = renamed.drop("_file", "_line")
    (
        out.write.option("header", True)
        .option("escape", '"')
        # Values are exported exactly; the CSV writer trims white space by default.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("league")
        .csv(path)
    )
    return path
