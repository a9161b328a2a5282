"""Removal of passages that stand earlier in a corpus, found by sorting positions by ever longer prefixes.

As in the construction of a suffix array by prefix doubling, Spark sorts
positions by pairs of ranks, of the bytes at a position and of those after
them, and positions whose pair is unique need no further turn.  Ranks are
fingerprints, which tasks compute from the text, so that positions need not be
brought back in text order between the turns.

The first turn looks at few positions.  Of every ``length`` bytes it takes the
grams with the smallest fingerprint, so equal strings are represented by equal
grams at the same place in them.  Strings around a gram that all stand earlier
are settled together.  The second turn sorts single positions, and only those
whose gram stands in different surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import kernels
from matchlens.llm.tables import broadcast_if_small, read_corpus_table, stored
from matchlens.session import ship_package

JOB = "repeated_passages"
LENGTH, GRAM = 100, 32
#: Bits for a place in a text; a text has fewer bytes than that.
PLACE_BITS = np.uint64(31)
#: Positions that a task looks through at a time.
CHUNK = 1_000_000
#: Positions: rank of their first bytes, rank of what follows, document, first and last start of the strings
#: they stand for, and whether it is known already that all of these stand earlier.
POSITIONS = "rank long, next_rank long, id long, first long, last long, earlier boolean"


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - size + width], values[size - width :])


def positions(ids: np.ndarray, ranks: np.ndarray, next_ranks: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """Positions to sort, after a look at those at hand.

    All but the first of equal ones are known to stand earlier.  They are dealt
    out by a number of their own, so that a frequent passage does not send all
    its places to one task.
    """
    order = np.lexsort((first, ids, next_ranks, ranks))
    ids, ranks, next_ranks, first, last = (a[order] for a in (ids, ranks, next_ranks, first, last))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (ranks[1:] == ranks[:-1]) & (next_ranks[1:] == next_ranks[:-1])
    own = kernels.mix(ids.astype(np.uint64) * kernels.STEP + first.astype(np.uint64))
    return pa.record_batch({
        "rank": np.where(again, own, ranks).view(np.int64), "next_rank": np.where(again, 0, next_ranks).view(np.int64),
        "id": ids, "first": first, "last": last, "earlier": again,
    })


def in_chunks(parts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Positions of many slices of text together."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= CHUNK:
            yield positions(*(np.concatenate(p) for p in zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield positions(*(np.concatenate(p) for p in zip(*held, strict=True)))


def sparse_positions(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Grams of every text (id, text), each for the strings of ``length`` bytes that it represents."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids = np.asarray(batch["id"])
            for lo, _, data, offsets in kernels.text_slices(batch["text"]):
                if len(data) < length:
                    continue
                sums, scale = kernels.prefix_hashes(data, kernels.BYTE_VALUES), kernels.powers(kernels.INVERSE, len(data) + 1)
                grams = kernels.mix((sums[gram:] - sums[:-gram]) * scale[: len(data) - gram + 1])
                # A gram's place in the low bits tells where the minimum stands; of equal grams, the first one counts.
                placed = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
                chosen = (sliding_minimum(placed, length - gram + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
                starts = np.flatnonzero(np.arange(len(chosen)) + length <= offsets[rows + 1])
                if not len(starts):
                    continue
                chosen = chosen[starts]
                cuts = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (np.diff(starts) != 1)]))
                first, last = starts[cuts], starts[np.append(cuts[1:], len(starts)) - 1]
                around = kernels.mix((sums[last + length] - sums[first]) * scale[first] + (chosen[cuts] - first).astype(np.uint64))
                row, at = rows[first], offsets[rows[first]]
                yield ids[lo + row], grams[chosen[cuts]], around, first - at, last - at

    return texts.mapInArrow(lambda batches: in_chunks(select(batches)), POSITIONS)


def rerank(sparse: DataFrame) -> DataFrame:
    """Sort positions by their pairs of ranks: (id, first, last, earlier).

    Keeps the positions whose pair stands earlier in the corpus, and, with
    ``earlier`` false, the first ones of pairs that share their first rank only.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = next_rank = None
        held = None  # The first position of the current rank, while no other pair with that rank was seen.
        for batch in batches:
            if not len(batch):
                continue
            ranks, next_ranks = np.asarray(batch["rank"]), np.asarray(batch["next_rank"])
            known = np.asarray(batch["earlier"].to_numpy(zero_copy_only=False))
            same_rank = np.concatenate([[rank == ranks[0]], ranks[1:] == ranks[:-1]])
            same_pair = same_rank & np.concatenate([[next_rank == next_ranks[0]], next_ranks[1:] == next_ranks[:-1]])
            pairs = np.flatnonzero(~same_pair & ~known)
            shares = same_rank[pairs]
            if len(pairs):
                if held is not None and shares[0]:
                    yield held
                held = None if shares[-1] else batch.slice(pairs[-1], 1).drop_columns(["rank", "next_rank"])
                shares = shares | np.append(shares[1:], False)
            keep = same_pair | known
            earlier = pa.array(keep)
            keep[pairs[shares]] = True
            out = batch.drop_columns(["rank", "next_rank", "earlier"]).append_column("earlier", earlier)
            yield out.filter(pa.array(keep))
            rank, next_rank = ranks[-1], next_ranks[-1]

    ordered = sparse.repartition("rank").sortWithinPartitions("rank", "next_rank", "id", "first")
    return ordered.mapInArrow(settle, "id long, first long, last long, earlier boolean")


def single_positions(texts: DataFrame, length: int) -> DataFrame:
    """Every start between ``firsts`` and ``lasts`` of the texts (id, text, firsts, lasts), with the ranks of both halves."""
    half = length // 2

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            places = zip(batch["id"].to_pylist(), batch["firsts"], batch["lasts"], strict=True)
            for (row, _, data, offsets), (id_, firsts, lasts) in zip(kernels.text_slices(batch["text"], 0), places, strict=True):
                firsts, sizes = np.asarray(firsts.values), np.asarray(lasts.values) - np.asarray(firsts.values) + 1
                starts = np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                sums = kernels.prefix_hashes(data, kernels.BYTE_VALUES)
                ranks = kernels.slice_hashes(sums, starts, starts + half)
                # Half of the second rank's bits are enough to tell pairs apart.
                rest = kernels.slice_hashes(sums, starts + half, starts + length) >> np.uint64(32)
                yield np.full(len(starts), id_), ranks, rest, starts, starts

    return texts.mapInArrow(lambda batches: in_chunks(select(batches)), POSITIONS)


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Bytes of every text (id, text) that a string of ``length`` bytes standing earlier covers: (holder, spans).

    Spans (start, end) are in order and do not touch.
    """
    found = stored(rerank(sparse_positions(texts, length, gram)), JOB)
    open_places = stored(
        found.where("not earlier").groupBy(F.col("id").alias("holder"))
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("places"))
        .select("holder", F.col("places.first").alias("firsts"), F.col("places.last").alias("lasts")),
        JOB,
    )
    left = texts.join(broadcast_if_small(open_places), F.col("id") == F.col("holder")).select("id", "text", "firsts", "lasts")
    single = rerank(single_positions(left, length)).where("earlier")
    # Starts and ends of a text fit 31 bits each, so a place is one number.
    place = F.shiftleft("first", 32) + F.col("last")
    places = found.where("earlier").union(single).groupBy("id").agg(F.collect_list(place).alias("places"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for row in batch["places"]:
                packed = np.sort(np.asarray(row.values))
                starts, ends = packed >> 32, np.maximum.accumulate((packed & 0xFFFFFFFF) + length)
                cuts = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
                ends = ends[np.append(cuts[1:], len(starts)) - 1]
                spans.append([{"start": a, "end": b} for a, b in zip(starts[cuts].tolist(), ends.tolist(), strict=True)])
            kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            yield pa.record_batch({"holder": batch["id"], "spans": pa.array(spans, kind)})

    return places.mapInArrow(merge, "holder long, spans array<struct<start: long, end: long>>")


def drop_repeated_passages(
    documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the bytes of every string of ``length`` bytes that also starts earlier in the corpus.

    Texts are compared as UTF-8 bytes, in the order of their ids; a string may
    overlap its earlier place, and none crosses from one text into the next.

    Returns (id, n_bytes, removed: spans of bytes, kept: what is left, as
    bytes, since a span may start or end inside a character).  A null text
    counts as empty.  Rows without an id are left out; ids must be unique.
    """
    ship_package(documents.sparkSession)
    gram = min(GRAM, max(1, length // 3))
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    spans = stored(repeated_spans(texts, length, gram), JOB)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, removed in zip(batch["text"].cast(pa.binary()), batch["removed"].to_pylist(), strict=True):
                text, at, parts = text.as_py(), 0, []
                for span in removed:
                    parts.append(text[at : span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, text[at:]]))
            yield batch.drop_columns(["text"]).append_column("kept", pa.array(kept, pa.binary()))

    joined = texts.join(broadcast_if_small(spans), F.col("id") == F.col("holder"), "left").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), "text", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("removed")
    )
    out = joined.select("id", "n_bytes", "removed", "text").mapInArrow(
        cut, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return out.withColumnRenamed("id", id_col)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands earlier in passages of 100 bytes, and a checksum of the rest."""
    found = drop_repeated_passages(read_corpus_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        F.reduce("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
