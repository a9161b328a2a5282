"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.tables import read_corpus_table
from matchlens.llm.tokens import PieceEncoder
from matchlens.session import ship_package

#: What a cut costs, in padded positions: between documents, after a sentence or line, anywhere else.
DOCUMENT_CUT, SENTENCE_CUT, HARD_CUT = 0, 4, 16
#: Tokens without a document or sentence end after which a cut is allowed anyway.
HARD_STEP = 32
#: Texts are encoded and packed in runs of about this many characters.
RUN_CHARACTERS = 1_000_000
#: Sequences at the end of a run that are packed again together with the next run.
HELD_SEQUENCES = 4


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Indices of the cuts that split a stream into windows of at most ``length`` at the least cost.

    ``places`` are the allowed cuts in ascending order, from the start of the
    stream to its end, no two further apart than ``length``.  The cost is the
    padding of every window plus ``costs`` of every cut.  With f(i) the least
    cost up to cut i, f(i) = length - place(i) + cost(i) + min(f(j) + place(j))
    over the cuts j in reach; a queue that only keeps candidates smaller than
    all later ones has that minimum in front, so each cut enters and leaves once.
    """
    at, extra = places.tolist(), costs.tolist()
    origin = [0] * len(at)
    queue = deque([(at[0], at[0], 0)])
    for i in range(1, len(at)):
        here = at[i]
        while here - queue[0][1] > length:
            queue.popleft()
        least, _, origin[i] = queue[0]
        value = least + length + extra[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, i))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(origin[cuts[-1]])
    return cuts[::-1]


@dataclass
class Stream:
    """Tokens in order, the documents they come from, and where they may be cut."""

    ids: list[np.ndarray] = field(default_factory=list)
    #: Per stretch of one document: id, tokens of the document before it, tokens in it, tokens of the document.
    stretches: list[tuple] = field(default_factory=list)
    places: list[np.ndarray] = field(default_factory=list)
    costs: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def add(self, doc_id, ids: np.ndarray, ends: np.ndarray, length: int) -> None:
        places = np.append(ends[ends < len(ids)], len(ids))
        costs = np.full(len(places), SENTENCE_CUT)
        costs[-1] = DOCUMENT_CUT
        gaps = np.diff(places, prepend=0)
        step = min(HARD_STEP, length)
        if gaps.max() > step:
            hard = np.concatenate([np.arange(p - g + step, p, step) for p, g in zip(places, gaps, strict=True) if g > step])
            places, costs = np.append(places, hard), np.append(costs, np.full(len(hard), HARD_CUT))
            order = np.argsort(places, kind="stable")
            places, costs = places[order], costs[order]
        self.ids.append(ids)
        self.stretches.append((doc_id, 0, len(ids), len(ids)))
        self.places.append(places + self.size)
        self.costs.append(costs)
        self.size += len(ids)

    def pack(self, length: int, last: bool) -> Iterator[list[tuple]]:
        """Pieces of each finished sequence; what is held stays in the stream."""
        if not self.size:
            return
        ids = np.concatenate(self.ids)
        places = np.concatenate([[0], *self.places])
        costs = np.concatenate([[0], *self.costs])
        cuts = best_cuts(places, costs, length)
        if not last:
            cuts = cuts[: max(1, len(cuts) - HELD_SEQUENCES)]
        begins = np.cumsum([0, *(s[2] for s in self.stretches)])
        for lo, hi in zip(places[cuts[:-1]], places[cuts[1:]], strict=True):
            yield [
                (doc, before + a - b, a - lo, ids[a:e], total)
                for (doc, before, n, total), b in self._within(begins, lo, hi)
                if (a := max(lo, b)) < (e := min(hi, b + n))
            ]
        end, cut = places[cuts[-1]], cuts[-1]
        rest = [(doc, before + max(0, end - b), n - max(0, end - b), total) for (doc, before, n, total), b in self._within(begins, end, self.size)]
        self.ids, self.stretches, self.size = [ids[end:]], rest, self.size - end
        self.places, self.costs = [places[cut + 1 :] - end], [costs[cut + 1 :]]

    def _within(self, begins: np.ndarray, lo: int, hi: int) -> list[tuple]:
        first, stop = np.searchsorted(begins, lo, side="right") - 1, np.searchsorted(begins, hi)
        return [(self.stretches[k], begins[k]) for k in range(first, min(stop, len(self.stretches)))]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    ranks: str,
    length: int = 2048,
    end_token: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut the documents' token streams into sequences of at most ``length`` tokens.

    Every document is encoded, closed with ``end_token`` and appended to the
    stream of its input partition, in order.  Dynamic programming chooses the
    cuts: it weighs the padding of every sequence against cuts inside
    documents, preferring document ends, then sentence ends.  Only the last
    sequence of a partition may be far from full.

    Returns one row per piece: id, start (the document's tokens before it),
    length, tokens (unsigned 32-bit ids, little-endian), doc_tokens,
    sequence_id and offset in the sequence.  A null or empty text is its end
    token alone; a null id stays null, repeated rows are packed each.
    ``tokenizer`` and ``ranks`` are files of one vocabulary that the driver reads.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as definition, open(ranks, "rb") as table:
        files = spark.sparkContext.broadcast((definition.read(), table.read()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream = PieceEncoder(*files.value), Stream()
        number = TaskContext.get().partitionId() << 40

        def finished(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            for pieces in stream.pack(length, last):
                rows += [(d, s, len(ids), ids.astype("<u4").tobytes(), t, number, o) for d, s, o, ids, t in pieces]
                number += 1
            if rows:
                yield pa.record_batch([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*rows, strict=True))], names=names)

        names = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            doc_ids, texts = batch["id"].to_pylist(), batch["text"]
            lo = 0
            while lo < len(doc_ids):
                run, characters = [], 0
                while lo + len(run) < len(doc_ids) and characters < RUN_CHARACTERS:
                    run.append(texts[lo + len(run)].as_py() or "")
                    characters += len(run[-1])
                for doc_id, (ids, ends) in zip(doc_ids[lo : lo + len(run)], encoder.encode(run), strict=True):
                    stream.add(doc_id, np.append(ids, np.uint32(end_token)), ends, length)
                lo += len(run)
                yield from finished(last=False)
        yield from finished(last=True)

    schema = "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "byte_bpe_50k.tiktoken")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of every piece."""
    pieces = pack_documents(read_corpus_table(spark, tables_dir, "documents"), *tokenizer_files())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
