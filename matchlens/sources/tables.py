"""Reading the stored input tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlens.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    The schema is declared rather than inferred, so a file with a drifting
    type fails loudly instead of silently changing downstream plans.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def match_events(self) -> DataFrame:
        return self.read("match_events")

    @property
    def feed_files(self) -> DataFrame:
        return self.read("feed_files")

    @property
    def odds_quotes(self) -> DataFrame:
        return self.read("odds_quotes")

    @property
    def bet_ledger(self) -> DataFrame:
        return self.read("bet_ledger")

    @property
    def leagues(self) -> DataFrame:
        return self.read("leagues")
