"""Ranked search by weighted terms: the best documents of every query, with bounds that spare most comparisons.

A document is a vector of impacts, one for each term that some query holds, and
its score is the inner product with the query's vector of repeats.  Documents
are taken in the order of their vectors' lengths, in buckets.  By the
Cauchy-Schwarz inequality a bucket whose longest vector is too short cannot
hold a better document than those found; inside a bucket, the largest value of
every coordinate bounds what a document can reach.  What survives both is
scored in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm import kernels
from matchlens.llm.tables import read_corpus_table, stored
from matchlens.session import ship_package

JOB = "lexical_search"
#: Characters of query texts that are searched for at a time; more queries take further passes.
BLOCK_CHARACTERS = 2_000_000
#: Vectors of similar length that are bounded together.
BUCKET = 256
#: Share of the longest vectors that is searched first, for scores that the rest must reach.
LONGEST = 0.02
#: Coordinates of a query that are added up before the rest is bounded.
LEADING = 8

# Constants of the impact of a term that stands tf times among a document's n terms.
SATURATION, LENGTH_PERCENT, SCALE = 12, 25, 1_000_000_000


@dataclass(frozen=True)
class Queries:
    """Sparse vectors of queries over a common, sorted vocabulary of term hashes."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        hashes = []
        for lo, hi, data, offsets in kernels.text_slices(texts):
            words, first = kernels.word_hashes(data, offsets, kernels.WORD_BYTES)
            hashes += [np.unique(words[first[i] : first[i + 1]], return_counts=True) for i in range(hi - lo)]
        vocabulary = np.unique(np.concatenate([h for h, _ in hashes])) if hashes else np.zeros(0, np.uint64)
        return cls(vocabulary, [np.searchsorted(vocabulary, h) for h, _ in hashes], [n for _, n in hashes])


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms of every document (id, text), and how often it holds those of ``vocabulary``.

    Returns (id, n, terms: places in the vocabulary, counts).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, len(vocabulary))
        for batch in batches:
            lengths, sizes, terms, counts = [], [], [], []
            for lo, hi, data, offsets in kernels.text_slices(batch["text"]):
                words, first = kernels.word_hashes(data, offsets, kernels.WORD_BYTES)
                at = np.minimum(np.searchsorted(vocabulary, words), size - 1)
                known = np.flatnonzero(vocabulary[at] == words) if len(vocabulary) else np.zeros(0, np.int64)
                rows = np.repeat(np.arange(hi - lo), np.diff(first))
                entries, n = np.unique(rows[known] * size + at[known], return_counts=True)
                lengths.append(np.diff(first))
                sizes.append(np.bincount(entries // size, minlength=hi - lo))
                terms.append(entries % size)
                counts.append(n)
            if not lengths:
                continue
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            yield pa.record_batch({
                "id": batch["id"], "n": np.concatenate(lengths),
                "terms": pa.ListArray.from_arrays(offsets, np.concatenate(terms).astype(np.int32)),
                "counts": pa.ListArray.from_arrays(offsets, np.concatenate(counts).astype(np.int32)),
            })

    return documents.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def impact_vectors(counted: DataFrame, vocabulary_size: int) -> DataFrame:
    """Impacts of the counted terms: (id, length of the vector, terms, impacts).

    Rare terms weigh more, and a term counts for less in a longer document.
    """
    total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, all_terms = int(total[0]), int(total[1] or 0)
    held = np.zeros(vocabulary_size, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = (np.asarray(batch[c].flatten()) for c in ("terms", "counts"))
            sizes = np.asarray(batch["terms"].value_lengths()).astype(np.int64)
            share = 100 - LENGTH_PERCENT + LENGTH_PERCENT * np.asarray(batch["n"]) * documents // max(1, all_terms)
            counts = counts.astype(np.int64)
            impacts = weights[terms] * (SCALE * counts // (1000 * counts + SATURATION * np.repeat(share, sizes)))
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            squares = np.concatenate([[0.0], np.cumsum(impacts.astype(float) ** 2)])
            # Rounded up, so that sums in floating point never make a vector too short.
            length = np.sqrt((squares[offsets[1:]] - squares[offsets[:-1]]).clip(0) + 1e-9 * squares[-1])
            yield pa.record_batch({
                "id": batch["id"], "length": length, "terms": batch["terms"],
                "impacts": pa.ListArray.from_arrays(offsets.astype(np.int32), impacts),
            })

    return counted.where(F.size("terms") > 0).mapInArrow(weigh, "id long, length double, terms array<int>, impacts array<long>")


class BestDocuments:
    """The best documents found so far for every query."""

    def __init__(self, queries: int, k: int, least: np.ndarray) -> None:
        self.k, self.least = k, least.copy()
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[query] = max(self.least[query], self.scores[query][-1])


def search_bucket(best: BestDocuments, queries: Queries, lengths: np.ndarray, bucket: pa.RecordBatch) -> bool:
    """Add the documents of one bucket, longest vector first; False if no query can gain from it."""
    open_queries = np.flatnonzero(lengths * bucket["length"][0].as_py() >= best.least)
    if not len(open_queries):
        return False
    ids, terms, impacts = np.asarray(bucket["id"]), *(np.asarray(bucket[c].flatten()) for c in ("terms", "impacts"))
    held, places = np.unique(terms, return_inverse=True)
    # The last row stands for terms that no document here holds.
    matrix = np.zeros((len(held) + 1, len(ids)), np.int64)
    matrix[places, np.repeat(np.arange(len(ids)), np.asarray(bucket["terms"].value_lengths()))] = impacts
    row_of = np.full(len(queries.vocabulary), len(held))
    row_of[held] = np.arange(len(held))
    largest = matrix.max(axis=1)
    for q in open_queries:
        rows, repeats, least = row_of[queries.terms[q]], queries.repeats[q], best.least[q]
        bounds = repeats * largest[rows]
        if bounds.sum() < least:
            continue
        order = np.argsort(-bounds)
        lead = order[:LEADING]
        reach = repeats[lead] @ matrix[rows[lead]] + bounds[order[LEADING:]].sum()
        left = np.flatnonzero(reach >= least)
        if len(left):
            scores = repeats @ matrix[rows[:, None], left]
            good = scores >= least
            if good.any():
                best.add(q, scores[good], ids[left[good]])
    return True


def search(vectors: DataFrame, queries: Queries, k: int, least: np.ndarray) -> DataFrame:
    """Up to ``k`` documents a task for every query, with scores of ``least`` or more: (query, id, score)."""
    lengths = np.array([np.sqrt((r.astype(float) ** 2).sum()) for r in queries.repeats])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(lengths), k, least)
        for batch in batches:
            ordered = batch.take(pa.array(np.argsort(-np.asarray(batch["length"]), kind="stable")))
            for lo in range(0, len(ordered), BUCKET):
                if not search_bucket(best, queries, lengths, ordered.slice(lo, BUCKET)):
                    break
        sizes = [len(s) for s in best.scores]
        if sum(sizes):
            yield pa.record_batch({
                "query": np.repeat(np.arange(len(sizes)), sizes), "id": np.concatenate(best.ids), "score": np.concatenate(best.scores)
            })

    return vectors.mapInArrow(find, "query long, id long, score long")


def best_documents(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(texts: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The best documents (query: place in ``items``, id, score, rank) of one block of queries."""
    queries = Queries.of(items["text"])
    counted = stored(count_terms(texts, queries.vocabulary), JOB)
    vectors = stored(impact_vectors(counted, len(queries.vocabulary)), JOB)
    cut = vectors.agg(F.percentile_approx("length", 1 - LONGEST)).first()[0] or 0.0
    least = np.ones(len(items), np.int64)
    first = stored(best_documents(search(vectors.where(F.col("length") >= cut), queries, k, least), k), JOB)
    for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
        least[query] = score
    rest = search(vectors.where(F.col("length") < cut), queries, k, least)
    return best_documents(first.drop("rank").union(rest), k)


def ranked_search(
    documents: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: (item, rank, id, score).

    Terms are runs of ASCII letters, digits and characters beyond ASCII,
    compared without the case of A to Z.  A document's score adds up, over the
    item's terms with repeats, a weight that falls with the number of documents
    holding the term times an impact that grows with its share of the document.
    Equal scores are ranked by id.

    Every row of ``documents`` is a document; rows without an id are left out,
    and a null text has no terms.  Repeated rows of ``items`` count as one;
    items that share an id but not a text are ranked apart.  An item without
    terms, or without a document that holds one, has no rows.
    """
    ship_package(documents.sparkSession)
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    )
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    asked = stored(asked.where("text is not null").distinct(), JOB)
    characters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-characters // BLOCK_CHARACTERS) or 1
    spark, out = documents.sparkSession, None
    for block in range(blocks):
        # A block holds a bounded number of characters, whatever the number of items.
        chosen = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        numbers = chosen.select(["item"]).append_column("number", pa.array(np.arange(len(chosen))))
        ids = spark.createDataFrame(numbers)
        found = search_block(texts, chosen, k).join(F.broadcast(ids), F.col("query") == F.col("number"))
        out = found if out is None else out.union(found)
    return out.select(F.col("item").alias(item_col), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    documents, benchmark = (read_corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return ranked_search(documents, benchmark)
