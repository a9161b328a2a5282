"""Removal of repeated and nearly repeated lines across a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import kernels
from matchlens.llm.similar import Similarity, bucket_links, lists, similar_components
from matchlens.llm.tables import broadcast_if_small, in_pieces, read_corpus_table, stored
from matchlens.session import ship_package

JOB = "repeated_lines"
#: Four-character shingles with a Jaccard similarity of 0.8 or more; a pair at
#: the threshold shares a bucket with a probability of 0.999.  One changed
#: character alters up to four shingles, which lines of 39 characters or more
#: bear; still shorter shingles are so few that long, unrelated lines share most.
#: A shared bucket means that four minima of the sketches agree already, so three
#: deviations lose one pair at the threshold in a thousand.
LINES = Similarity(kernels.character_shingles, 4, 80, bands=13, rows=4, deviations=3)


def text_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Lines that hold a word: row of the text, number of the line in it, line, and its key.

    Lines with equal words, without the case of A to Z, have the same key.
    """
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    counts = pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), counts)
    numbers = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = lines.flatten()
    keys = np.zeros(len(flat), np.uint64)
    for lo, hi, data, offsets in kernels.text_slices(flat):
        words, first = kernels.word_hashes(data, offsets, ~kernels.WHITE_SPACE)
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * kernels.powers(kernels.MULTIPLIER, len(words)), out=sums[1:])
        keys[lo:hi] = kernels.slice_hashes(sums, first[:-1], first[1:]) * (np.diff(first) > 0)
    held = np.flatnonzero(keys)
    return rows[held], numbers[held], flat.take(pa.array(held)), keys[held].view(np.int64)


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to remove so that one line of every group of similar lines stays.

    Lines are similar if their sets of four-character shingles have a Jaccard
    similarity of 0.8 or more, or their words are equal; groups are connected
    through similar pairs.  The line that stays is the first one of the
    document with the smallest id.  Lines without a word are not compared.

    Returns (id, text_key: hash of the text, removed: sorted numbers of its
    lines, from 0) for texts that lose a line.  Rows that share an id are
    documents of their own if their texts differ, and one document if they are
    equal.  Rows without an id or text are left out.
    """
    ship_package(documents.sparkSession)
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    )
    texts = texts.withColumn("text_key", F.xxhash64("text"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            rows, numbers, _, keys = text_lines(batch["text"])
            rows = pa.array(rows)
            yield pa.record_batch({"line": keys, "id": batch["id"].take(rows), "text_key": batch["text_key"].take(rows), "number": numbers})

    def signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            _, _, lines, keys = text_lines(batch["text"])
            keys, first = np.unique(keys, return_index=True)
            signatures, sizes = LINES.signatures_and_sizes(lines.take(pa.array(first)))
            bands = LINES.band_keys(signatures).view(np.int64)
            yield pa.record_batch({"id": keys, "size": sizes, "sketch": lists(LINES.sketches(signatures)), "bands": lists(bands)})

    def linked_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            rows, numbers, lines, keys = text_lines(batch["text"])
            firsts = {(i, n) for i, found in enumerate(batch["numbers"].to_pylist()) for n in found}
            at = pa.array([j for j, place in enumerate(zip(rows.tolist(), numbers.tolist(), strict=True)) if place in firsts], pa.int64())
            yield pa.record_batch({"id": pa.array(keys).take(at), "text": lines.take(at)})

    occurrences = stored(texts.mapInArrow(places, "line long, id long, text_key long, number long"), JOB)
    lines = stored(
        occurrences.groupBy("line").agg(
            F.min(F.struct("id", "text_key", "number")).alias("first"), F.count_distinct("id", "text_key", "number").alias("n")
        ),
        JOB,
    )
    links = stored(bucket_links(texts, signed_lines, LINES, occurrences.count()).distinct(), JOB)
    ends = stored(links.select(F.explode(F.array("a", "b")).alias("end")).distinct(), JOB)
    wanted = stored(
        lines.join(broadcast_if_small(ends), F.col("line") == F.col("end")).groupBy("first.id", "first.text_key")
        .agg(F.collect_list("first.number").alias("numbers")).withColumnsRenamed({"id": "holder", "text_key": "holder_key"}),
        JOB,
    )
    here = (F.col("id") == F.col("holder")) & (F.col("text_key") == F.col("holder_key"))
    linked = texts.join(broadcast_if_small(wanted), here).select("text", "numbers")
    components = stored(similar_components(links, linked.mapInArrow(linked_lines, "id long, text string"), LINES, JOB), JOB)

    grouped = lines.join(broadcast_if_small(components), F.col("line") == F.col("node"), "left").select(
        "line", "first", "n", F.col("component").alias("root")
    )
    stays = grouped.where("root is not null").groupBy(F.col("root").alias("r")).agg(F.min("first").alias("stays"))
    repeated = stored(
        grouped.where("root is not null or n > 1")
        .join(stays, F.col("root") == F.col("r"), "left")
        .select(F.col("line").alias("repeated"), F.coalesce("stays", "first").alias("stays")),
        JOB,
    )
    return (
        occurrences.join(broadcast_if_small(repeated), F.col("line") == F.col("repeated"))
        .where(F.struct("id", "text_key", "number") != F.col("stays"))
        .groupBy("id", "text_key")
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )


def drop_repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = "removed_lines"
) -> DataFrame:
    """Documents without the lines that :func:`repeated_lines` names.

    Adds the number of lines taken out as ``count_col``, in the place of a
    column of that name, unless it is None.  Every row stays, with all its other
    columns; a text whose lines all stand elsewhere becomes empty, and a null
    text stays null.
    """
    removed = stored(repeated_lines(documents, id_col, text_col), JOB)
    rows = documents.select(F.struct("*").alias("row"), F.split(text_col, "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size("lines").cast("long") - 1), F.col("removed"))
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i.cast("int"))), "\n")
    same = (F.col(f"row.{id_col}") == F.col("id")) & (F.xxhash64(f"row.{text_col}") == F.col("text_key"))
    joined = rows.join(broadcast_if_small(removed), same, "left")
    shortened = F.when(F.col("removed").isNull(), F.col("row")).otherwise(F.col("row").withField(text_col, text))
    count = [] if count_col is None else [F.coalesce(F.size("removed"), F.lit(0)).alias(count_col)]
    others = [c for c in documents.columns if c != count_col]
    return joined.select(shortened.alias("row"), *count).select(*[F.col("row")[c].alias(c) for c in others], *([count_col] if count else []))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with one line left of every group of similar lines."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    return drop_repeated_lines(documents.select("doc_id", "text"))
