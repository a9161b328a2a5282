"""Reading corpus tables and storing intermediate results of the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from matchlens.session import session_setting
from matchlens.sources.tables import table_path
from matchlens.workspace import run_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Bytes of values that every executor may hold for a join.
BROADCAST_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one corpus table with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back.

    What follows starts from the stored rows: nothing before them is computed
    twice, a lost executor costs only the tasks it was running, and the
    shuffle files of the write go as soon as it ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    with session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def value_bytes(value: Column, kind: DataType) -> Column:
    """Bytes that a value takes; numbers and places of strings and arrays count as eight."""
    if isinstance(kind, StringType | BinaryType):
        return F.octet_length(value) + 8
    if isinstance(kind, StructType):
        return sum((F.coalesce(value_bytes(value[f.name], f.dataType), F.lit(8)) for f in kind.fields), F.lit(0))
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, StringType | BinaryType | StructType | ArrayType):
            item = lambda v: F.coalesce(value_bytes(v, kind.elementType), F.lit(8)).cast("long")
            return F.reduce(value, F.lit(8).cast("long"), lambda n, v: n + item(v))
        return F.size(value) * 8 + 8
    return F.lit(8)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table for a broadcast join if its values take ``BROADCAST_BYTES`` at most.

    A larger table comes back as it is, and the join shuffles.
    """
    row = df.select(F.struct("*").alias("row"))
    size = row.agg(F.sum(value_bytes(F.col("row"), row.schema["row"].dataType).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that takes many times the memory of its text."""
    for batch in batches:
        for lo in range(0, len(batch), rows):
            yield batch.slice(lo, rows)


def without_repeated_rows(documents: DataFrame, job: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of those that share both id and text; only texts that occur so are shuffled."""
    key = [F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text")]
    counts = documents.where(F.col(id_col).isNotNull()).groupBy(*key).count()
    repeated = stored(counts.where("count > 1").select("_id").distinct(), job)
    if repeated.isEmpty():
        return documents
    same_id = documents[id_col] == repeated["_id"]
    repeated = broadcast_if_small(repeated)
    once = documents.join(repeated, same_id, "left_semi").dropDuplicates([id_col, text_col])
    return documents.join(repeated, same_id, "left_anti").union(once)
