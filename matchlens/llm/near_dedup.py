"""Near-duplicate documents: MinHash with banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import kernels
from matchlens.llm.similar import Similarity, bucket_links, lists, similar_components
from matchlens.llm.tables import broadcast_if_small, read_corpus_table, stored, without_repeated_rows
from matchlens.session import ship_package

JOB = "near_duplicates"
BANDS, ROWS = 20, 5


def near_duplicate_components(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space and compared without the case of
    A to Z.  A text with fewer words than a shingle is one shingle.  Documents
    with equal sets are grouped first, and one of each group goes on to the
    search, so a text copied a million times is compared once.

    Returns (id, n_shingles, component_id, kept): the smallest id that a
    document is connected with through similar pairs, and whether that is its
    own.  A null, empty or blank text has no shingles and is linked with
    nothing.  Rows without an id are left out; rows that share an id are one
    document for the links of either.
    """
    ship_package(documents.sparkSession)
    similarity = Similarity(kernels.word_shingles, shingle_words, percent, BANDS, ROWS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = similarity.signatures(batch["text"])
            n = len(batch)
            size, total, mixed = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            for i, shingles in enumerate(similarity.sets(batch["text"])):
                size[i], total[i], mixed[i] = len(shingles), shingles.sum(), kernels.mix(shingles).sum()
            bands = similarity.band_keys(signatures).view(np.int64)
            yield pa.record_batch({
                "id": batch["id"], "n_shingles": size, "total": total.view(np.int64), "mixed": mixed.view(np.int64),
                "sketch": lists(similarity.sketches(signatures).view(np.int64)), "bands": lists(bands),
            })

    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    )
    described = stored(
        texts.mapInArrow(describe, "id long, n_shingles long, total long, mixed long, sketch array<long>, bands array<long>"), JOB
    )
    same_set = ["n_shingles", "total", "mixed"]
    firsts = stored(described.where("n_shingles > 0").groupBy(same_set).agg(F.min("id").alias("first")), JOB)
    signed = described.join(firsts.select("first"), F.col("id") == F.col("first"), "left_semi")
    signed = signed.select("id", F.col("n_shingles").alias("size"), "sketch", "bands")
    links = bucket_links(signed, iter, similarity, firsts.count())
    components = similar_components(links, texts, similarity, JOB)
    return (
        described.join(firsts, same_set, "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select("id", "n_shingles", F.coalesce("component", "first", "id").alias("component_id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without an id, or whose text has no words, are kept.  Of rows
    that share both id and text, one stays; rows that share only an id stay or
    go together.
    """
    documents = without_repeated_rows(documents, JOB)
    dropped = stored(near_duplicate_components(documents).where("not kept").select("doc_id").distinct(), JOB)
    return documents.join(broadcast_if_small(dropped), documents["doc_id"] == dropped["doc_id"], "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles at a similarity of 0.85."""
    return near_duplicate_components(read_corpus_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
