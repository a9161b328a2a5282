"""Change-log tables written by streaming queries.

Each micro-batch writes the rows it changed into its own folder named by
the batch id, with overwrite.  A batch that is replayed after a restart
rewrites the same folder with the same rows, so the sink is exactly-once
together with the query checkpoint.  The current table is the newest row
of every key across batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows; the folder name carries the batch id."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{BATCH_COLUMN}={batch_id}"))


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All batches of a change log, with ``batch_id`` as a column."""
    return spark.read.parquet(folder)


def latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """The row of the newest batch for every key."""
    w = Window.partitionBy(*key).orderBy(F.col(BATCH_COLUMN).desc())
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH_COLUMN)


def run_until_done(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
