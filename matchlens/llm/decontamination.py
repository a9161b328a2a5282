"""Finding benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import kernels
from matchlens.llm.tables import broadcast_if_small, read_corpus_table, stored
from matchlens.session import ship_package

JOB = "decontamination"
#: Words hashed together into one fingerprint.
GRAM_WORDS = 5
#: Words from which a whole item is reason to drop a document; shorter ones are common phrases.
LEAST_ITEM_WORDS = 6


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """The distinct hashes that are smallest in some run of ``window`` consecutive ones."""
    if len(grams) < window:
        return grams[:0]
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, window).min(axis=1))


def item_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of every text; words are ASCII letters, digits and non-ASCII characters."""
    for lo, hi, data, offsets in kernels.text_slices(texts):
        words, first = kernels.word_hashes(data, offsets, kernels.WORD_BYTES)
        for i in range(hi - lo):
            yield words[first[i] : first[i + 1]]


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    span_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    least_words: int = 1,
) -> DataFrame:
    """Find every run of ``span_words`` words that a document shares with a benchmark item.

    Of each ``span_words - 4`` consecutive five-word hashes, both sides keep
    the smallest, so any shared run of ``span_words`` words leaves a common
    fingerprint.  Joining fingerprints gives candidate pairs, and each is then
    compared on all its words.  An item with fewer words is searched as a whole,
    and one of fewer than ``least_words`` not at all.

    Words are compared without the case of A to Z.  Returns (id, n_words,
    hits: starts and ends of the shared word runs, items: ids of the items
    found, sorted as strings).  A null or empty text has no words and no hits;
    repeated rows and rows without an id are judged each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    window = span_words - GRAM_WORDS + 1
    items = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text")
    )

    def item_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch["item"], item_words(batch["text"]), strict=True):
                short = least_words <= len(words) < span_words
                prints = kernels.gram_hashes(words, len(words)) if short else winnow(kernels.gram_hashes(words, GRAM_WORDS), window)
                n = len(prints)
                yield pa.record_batch({
                    "fingerprint": prints.view(np.int64), "words": np.full(n, len(words) if short else 0, np.int32),
                    "item": pa.array([item.as_py()] * n, pa.string()),
                })

    wanted = stored(items.mapInArrow(item_fingerprints, "fingerprint long, words int, item string"), JOB)
    short_lengths = [r.words for r in wanted.where("words > 0").select("words").distinct().collect()]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                np.unique(np.concatenate([winnow(kernels.gram_hashes(w, GRAM_WORDS), window), *(kernels.gram_hashes(w, n) for n in short_lengths)]))
                for w in item_words(batch["text"])
            ]
            if found:
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.record_batch({"id": batch["id"].take(pa.array(rows)), "found": np.concatenate(found).view(np.int64)})

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    keys = wanted.select("fingerprint", "item").distinct()
    pairs = stored(
        texts.where("id is not null")
        .mapInArrow(fingerprints, f"id {id_type}, found long")
        .join(broadcast_if_small(keys), F.col("found") == F.col("fingerprint"))
        .select("id", "item")
        .distinct(),
        JOB,
    )
    candidates = stored(
        pairs.join(items.select(F.col("item").alias("i"), F.col("text").alias("item_text")).distinct(), F.col("item") == F.col("i"))
        .groupBy(F.col("id").alias("candidate"))
        .agg(F.collect_list(F.struct("item", "item_text")).alias("items")),
        JOB,
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, items = [], [], []
            for words, near in zip(item_words(batch["text"]), batch["items"].to_pylist(), strict=True):
                hit, names = shared_runs(words, near or [], span_words, least_words)
                counts.append(len(words))
                hits.append(hit)
                items.append(sorted(names))
            yield pa.record_batch({
                "id": batch["id"], "n_words": pa.array(counts, pa.int64()),
                "hits": pa.array(hits, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                "items": pa.array(items, pa.list_(pa.string())),
            })

    return (
        texts.join(broadcast_if_small(candidates), F.col("id") == F.col("candidate"), "left")
        .select("id", "text", "items")
        .mapInArrow(compare, f"id {id_type}, n_words long, hits array<struct<start: long, end: long>>, items array<string>")
        .withColumnRenamed("id", id_col)
    )


def shared_runs(words: np.ndarray, items: list[dict], span_words: int, least_words: int) -> tuple[list[dict], set[str]]:
    """Runs of ``words`` that are covered by windows of the items, and the items that have such a window."""
    edges = np.zeros(len(words) + 1, np.int64)
    names = set()
    for item, wanted in zip(items, item_words(pa.array([i["item_text"] for i in items], pa.string())), strict=True):
        if len(wanted) < least_words:
            continue
        size = min(span_words, len(wanted))
        at = np.flatnonzero(np.isin(kernels.gram_hashes(words, size), kernels.gram_hashes(wanted, size)))
        if len(at):
            names.add(item["item"])
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
    covered = np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8)
    turns = np.flatnonzero(np.diff(covered))
    return [{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2], strict=True)], names


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no run of ten words, and no whole item of six to nine, with the benchmark.

    Items of fewer words are too common as phrases to drop a document for.
    Rows without an id stay; rows that share an id stay or go together.
    """
    overlap = benchmark_overlap(documents.where("doc_id is not null"), benchmark, least_words=LEAST_ITEM_WORDS)
    hit = stored(overlap.where(F.size("hits") > 0).select("doc_id").distinct(), JOB)
    return documents.join(broadcast_if_small(hit), documents["doc_id"] == hit["doc_id"], "left_anti")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its words that stand in benchmark passages, and a digest of the items found."""
    overlap = benchmark_overlap(
        read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark")
    )
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return overlap.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
