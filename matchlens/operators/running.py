"""Running totals that do not put a whole partition into one window.

A cumulative sum over a partition ordered by time is a prefix sum.  Done as
one window it sorts and buffers the whole partition in one task, which for
a hot key (one betting account, one league) is a large share of the data.
Here the order is cut into buckets that follow the first order key (for
example the day of a timestamp):

1. totals per (partition, bucket) - a partially combined aggregation,
2. offsets per bucket - a window over bucket totals only,
3. the running value within each bucket, plus its offset.

The bucket expression must be monotone in the ordering, so that every row of
an earlier bucket comes before every row of a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame,
    partition: list[str],
    order: list[Column],
    bucket: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Add one cumulative-sum column per entry of ``sums`` (row included)."""
    names = list(sums)
    staged = df.withColumn("_bucket", bucket).withColumns({f"_v_{n}": e for n, e in sums.items()})
    totals = staged.groupBy(*partition, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    upto = (
        Window.partitionBy(*partition, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = staged.join(offsets, [*partition, "_bucket"])
    out = joined.withColumns({n: F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(upto) for n in names})
    return out.drop("_bucket", *[f"_v_{n}" for n in names], *[f"_o_{n}" for n in names])


def running_max(
    df: DataFrame,
    partition: list[str],
    order: list[Column],
    bucket: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value`` (row included) as ``name``."""
    staged = df.withColumn("_bucket", bucket)
    totals = staged.groupBy(*partition, "_bucket").agg(F.max(value).alias("_t"))
    before = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "_bucket", F.max("_t").over(before).alias("_o"))
    upto = (
        Window.partitionBy(*partition, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = staged.join(offsets, [*partition, "_bucket"])
    out = joined.withColumn(name, F.greatest(F.col("_o"), F.max(value).over(upto)))
    return out.drop("_bucket", "_o")
