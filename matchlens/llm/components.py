"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.tables import stored


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """The smallest node that every node of ``edges`` (a, b: long) is connected with.

    Alternates two steps until nothing changes.  Large-star links every larger
    neighbour of a node to the smallest node around it; small-star does the
    same with the node and its smaller neighbours.  Both only aggregate and
    join on nodes, keep the number of edges linear and end in stars, so the
    rounds grow with the logarithm of the longest path.  Rows with a null and
    loops are left out.  Returns (node, component), components' own smallest
    nodes included; an empty input gives an empty table.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job
    )
    before = None
    while (state := _state(edges)) != before:
        before = state
        if not state[0]:
            break
        edges = stored(_small_star(_large_star(edges)), job)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
    moved = edges.join(smallest, F.col("a") == F.col("n")).where("b != m").select("b", "m")
    return smallest.select(F.col("n").alias("a"), F.col("m").alias("b")).union(moved).distinct()
