"""Texts with a high Jaccard similarity of their shingle sets, found by MinHash.

The search has three steps.  Banding puts texts with equal groups of hash
minima into one bucket.  All texts of a bucket whose sketches are alike come
into one family, by a link from each to the family's first text, so a bucket
has fewer links than texts.  Texts of a family that share a bucket are compared
exactly, on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm import kernels
from matchlens.llm.components import connected_components
from matchlens.llm.tables import broadcast_if_small, stored
from matchlens.session import ship_package

#: Shingles that one task compares at a time; a larger family is dealt out in parts.
BLOCK_SHINGLES = 1_500_000
#: Bucket members that one group of rows holds, and how they are packed.
PART_MEMBERS = 2_000_000
MEMBER = np.dtype([("key", "<u4"), ("id", "<i8"), ("level", "u1"), ("sketch", "u1", (3, 6))])
#: Minima of a signature in its sketch, with three bits of each.
SKETCHED = 48
#: Levels of set size, one for every eighth of a doubling.
LEVELS = 8
#: Members of a bucket before it that each one is compared with first.
NEIGHBOURS = 8
#: Members that are compared at a time, and with how many others; the result fits a core's cache.
ROWS, COLUMNS = 64, 1024


@dataclass(frozen=True)
class Similarity:
    """What counts as similar, and how texts are hashed.

    A pair of similarity s shares a bucket with probability
    1 - (1 - s**rows)**bands.
    """

    shingles: Callable
    size: int
    percent: int
    bands: int
    rows: int
    #: Standard deviations that the sketches of a pair at the threshold may differ by beyond the mean.
    deviations: int = 4

    @property
    def multipliers(self) -> np.ndarray:
        odd = np.random.default_rng(7).integers(0, 2**31, self.bands * self.rows, dtype=np.uint64) * 2 + 1
        return odd.astype(np.uint32)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """A row of hash minima for every text."""
        parts = [kernels.minima(h, rows, self.multipliers) for _, _, h, rows in self.shingles(texts, self.size)]
        return np.concatenate(parts) if parts else np.zeros((0, self.bands * self.rows), np.uint32)

    def signatures_and_sizes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A row of hash minima and the size of the shingle set for every text."""
        parts, sizes = [np.zeros((0, self.bands * self.rows), np.uint32)], [np.zeros(0, np.int64)]
        for _, _, hashes, rows in self.shingles(texts, self.size):
            parts.append(kernels.minima(hashes, rows, self.multipliers))
            sizes.append(kernels.set_sizes(hashes, rows))
        return np.concatenate(parts), np.concatenate(sizes)

    def shingles_and_signatures(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Both for texts that are held together, hashed once; shingles come as they stand in the text."""
        shingles, parts = [], [np.zeros((0, self.bands * self.rows), np.uint32)]
        for lo, hi, hashes, rows in self.shingles(texts, self.size):
            shingles += [hashes[rows[i] : rows[i + 1]] for i in range(hi - lo)]
            parts.append(kernels.minima(hashes, rows, self.multipliers))
        return shingles, np.concatenate(parts)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The shingle set of every text, sorted."""
        for lo, hi, hashes, rows in self.shingles(texts, self.size):
            for i in range(hi - lo):
                yield np.unique(hashes[rows[i] : rows[i + 1]])

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """One bucket key per text and band."""
        keys = np.zeros((len(signatures), self.bands), np.uint64)
        for i in range(self.rows):
            keys = keys * np.uint64(kernels.MULTIPLIER) + signatures[:, i :: self.rows]
        return kernels.mix(keys + np.arange(self.bands, dtype=np.uint64) * kernels.STEP)

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """The three lowest bits of ``SKETCHED`` minima of each text; a number holds the same bit of all."""
        bits = (signatures[:, None, :SKETCHED] >> np.arange(3, dtype=np.uint32)[:, None]) & 1
        packed = np.packbits(bits.astype(bool), axis=2, bitorder="little")
        return widened(packed)

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sketches, a column each, differ in few enough minima for the similarity that is asked for."""
        differing = (a[0] ^ b[0]) | (a[1] ^ b[1]) | (a[2] ^ b[2])
        # Minima that differ still agree in all bits once in eight times.
        n, share = min(SKETCHED, self.bands * self.rows), (1 - self.percent / 100) * 7 / 8
        return np.bitwise_count(differing) <= int(n * share + self.deviations * np.sqrt(n * share * (1 - share)))

    @property
    def reach(self) -> int:
        """Levels that the sizes of two similar sets are apart at most."""
        return int(np.ceil(LEVELS * np.log2(100 / self.percent)))


def widened(packed: np.ndarray) -> np.ndarray:
    """Rows of three numbers from rows of three times up to eight bytes."""
    out = np.zeros((len(packed), 3, 8), np.uint8)
    out[:, :, : packed.shape[2]] = packed
    return out.view("<u8")[:, :, 0]


def lists(rows: np.ndarray) -> pa.ListArray:
    """A list for every row of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def bucket_links(rows: DataFrame, sign: Callable, similarity: Similarity, texts: int) -> DataFrame:
    """Links (a, b) that connect all texts which share a bucket and have sketches that are alike.

    ``sign`` turns Arrow batches of ``rows`` into batches with the ``id``, ``size`` (of the shingle set), ``sketch`` and
    ``bands`` (a bucket key per band) of about ``texts`` texts.  Members of many buckets travel in one packed row, which
    takes far less room than a row each.
    """
    parts = texts * similarity.bands // PART_MEMBERS + int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sign(batches):
            keys = np.asarray(batch["bands"].flatten()).view(np.uint64)
            part = ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            texts = np.empty(len(batch), MEMBER)
            texts["id"] = np.asarray(batch["id"])
            texts["level"] = LEVELS * np.log2(np.maximum(np.asarray(batch["size"]), 1))
            texts["sketch"] = np.asarray(batch["sketch"].flatten()).astype("<i8").view(np.uint8).reshape(-1, 3, 8)[:, :, :6]
            members = np.repeat(texts, similarity.bands)
            members["key"] = keys & np.uint64(0xFFFFFFFF)
            found, counts = np.unique(part, return_counts=True)
            ends = (np.cumsum([0, *counts]) * MEMBER.itemsize).astype(np.int32)
            data = pa.py_buffer(members[np.argsort(part, kind="stable")].tobytes())
            yield pa.record_batch({
                "part": found, "members": pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), data])
            })

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            packed = table["members"].to_pylist()
            members = np.frombuffer(b"".join(packed), MEMBER)
            part = np.repeat(np.asarray(table["part"]), [len(m) // MEMBER.itemsize for m in packed])
            keys = (part.astype(np.uint64) << np.uint64(32)) | members["key"]
            shared = in_company(keys, np.argsort(keys))
            keys, members = keys[shared], members[shared]
            order = np.lexsort((members["id"], members["level"], keys))
            keys, members = keys[order], members[order]
            # A text that stands in many places comes more than once.
            again = (keys[1:] == keys[:-1]) & (members[1:] == members[:-1])
            once = np.flatnonzero(np.concatenate([[True], ~again])[: len(keys)])
            once = in_company(keys, once)
            if len(once):
                keys, members = keys[once], members[once]
                roots = connect_alike(keys, members["level"], widened(members["sketch"]).T.copy(), similarity)
                linked = roots != np.arange(len(roots))
                yield pa.record_batch({"a": members["id"][linked], "b": members["id"][roots[linked]]})

    dealt = rows.mapInArrow(deal, "part long, members binary")
    return dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(link, "a long, b long")


class Forest:
    """Families of numbered members; the root of each is its smallest member."""

    def __init__(self, members: int):
        self.roots = np.arange(members)

    def add(self, links: np.ndarray) -> None:
        """Join the members of each column of ``links``."""
        while True:
            ends = self.roots[links]
            apart = ends[0] != ends[1]
            if not apart.any():
                return
            links, ends = links[:, apart], ends[:, apart]
            # Every root goes to one smaller root at a time, so no circle comes up.
            larger, first = np.unique(ends.max(axis=0), return_index=True)
            self.roots[larger] = ends.min(axis=0)[first]
            while (up := self.roots[self.roots]).tobytes() != self.roots.tobytes():
                self.roots = up


def connect_alike(keys: np.ndarray, levels: np.ndarray, sketches: np.ndarray, similarity: Similarity) -> np.ndarray:
    """For every member, the first one of its family: those that pairs of one key with alike sketches connect.

    Members come sorted by key and level.  Each is compared with its neighbours first, which brings a group of near
    copies together in a few turns.  Then every member outside the largest family of its bucket is compared with all
    members of the bucket whose sets are not too large or small to be similar.
    """
    forest = Forest(len(keys))
    for lag in range(1, NEIGHBOURS + 1):
        later = np.flatnonzero(keys[lag:] == keys[:-lag]) + lag
        later = later[forest.roots[later] != forest.roots[later - lag]]
        later = later[similarity.alike(sketches[:, later], sketches[:, later - lag])]
        forest.add(np.stack([later, later - lag]))

    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(starts, len(keys)))
    family = np.bincount(forest.roots, minlength=len(keys))[forest.roots] * len(keys) + forest.roots
    largest = family == np.repeat(np.maximum.reduceat(family, starts), counts)
    unsettled = np.repeat(counts > NEIGHBOURS + 1, counts)
    places = np.repeat(np.arange(len(starts)), counts) * 512 + levels
    rest = np.flatnonzero(unsettled & ~largest)
    for others in (rest, np.flatnonzero(unsettled & largest)):
        los = np.arange(len(rest)) if others is rest else np.searchsorted(places[others], places[rest] - similarity.reach)
        his = np.searchsorted(places[others], places[rest] + similarity.reach, side="right")
        found, held = [], 0
        for i in range(0, len(rest), ROWS):
            rows = rest[i : i + ROWS]
            hi = his[i + len(rows) - 1]
            for j in range(los[i], hi, COLUMNS):
                columns = others[j : min(j + COLUMNS, hi)]
                a, b = np.nonzero(similarity.alike(sketches[:, rows, None], sketches[:, None, columns]))
                a, b = rows[a], columns[b]
                new = (keys[a] == keys[b]) & (forest.roots[a] != forest.roots[b])
                found.append(np.stack([a[new], b[new]]))
                held += len(found[-1][0])
                if held > len(keys):
                    forest.add(np.concatenate(found, axis=1))
                    found, held = [], 0
        if held:
            forest.add(np.concatenate(found, axis=1))
    return forest.roots


def in_company(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The places in ``order``, which sorts ``keys``, whose key occurs more than once."""
    same = keys[order[1:]] == keys[order[:-1]]
    return order[np.concatenate([[False], same])[: len(order)] | np.concatenate([same, [False]])[: len(order)]]


def similar_components(links: DataFrame, texts: DataFrame, similarity: Similarity, job: str) -> DataFrame:
    """Components (node, component) of the pairs that are similar on their full sets.

    ``links`` (a, b) are candidate links, ``texts`` (id, text) holds the text
    of every linked id, once.  A family with more shingles than
    ``BLOCK_SHINGLES`` is dealt into parts, and every pair of parts is compared.
    """
    spark = links.sparkSession
    ship_package(spark)
    families = connected_components(links, job)
    members = stored(
        texts.join(broadcast_if_small(families), F.col("id") == F.col("node")).select(F.col("component").alias("family"), "id", "text"), job
    )
    # A shingle starts at a character at most, so the length bounds the size of the set.
    sizes = members.groupBy("family").agg(F.sum(F.length("text")).alias("chars"))
    per_part = BLOCK_SHINGLES * (6 if similarity.shingles is kernels.word_shingles else 1)
    parts = sizes.select("family", F.ceil(F.col("chars") / (per_part / 2)).alias("parts")).select(
        F.col("family").alias("f"), F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: (j != part) | (F.col("parts") == 1))
    blocks = members.join(parts, F.col("family") == F.col("f")).select(
        "family", "id", "text", part.alias("part"), F.explode(others).alias("other")
    )
    key = F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            ids, blocks = np.asarray(table["id"]), np.asarray(table["block"])
            roots = link_similar(blocks, *similarity.shingles_and_signatures(table["text"]), similarity)
            linked = roots != np.arange(len(roots))
            yield pa.record_batch({"a": ids[linked], "b": ids[roots[linked]]})

    similar = (
        blocks.select(key.alias("block"), "id", "text")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(compare, "a long, b long")
    )
    return connected_components(similar, job)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows, cut only where the integer column ``key`` changes.

    Small groups come many at a time, so that their texts are hashed together.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.asarray(batch[key])
        if held and held[-1][key][-1].as_py() != int(keys[0]):
            yield pa.Table.from_batches(held)
            held = []
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(changes):
            yield pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
            held, batch = [], batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def common_count(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def link_similar(groups: np.ndarray, shingles: list[np.ndarray], signatures: np.ndarray, similarity: Similarity) -> np.ndarray:
    """For every text, the position of one text of its group that it is connected with through similar pairs.

    Compares texts that share a bucket, neighbours first, then ever more distant
    ones.  Texts that are connected already are not compared again, so a bucket
    of many copies is settled in a few turns.  Signatures come first, and only
    pairs that seem alike are compared on their full sets.
    """
    roots, sizes = np.arange(len(shingles)), np.array([len(s) for s in shingles])
    share = similarity.percent / 100
    # Four standard deviations of the estimate below the threshold.
    least = share - 4 * np.sqrt(share * (1 - share) / signatures.shape[1])
    sets: dict[int, np.ndarray] = {}
    compared: set[tuple[int, int]] = set()

    def set_of(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = np.unique(shingles[i])
        return sets[i]

    def root_of(i: int) -> int:
        while roots[i] != i:
            i = int(roots[i])
        return i

    keys = similarity.band_keys(signatures) ^ kernels.mix(groups.view(np.uint64))[:, None]
    for key in keys.T:
        order, lag = np.argsort(key, kind="stable"), 1
        order = order[sizes[order] > 0]
        while len(order) > lag:
            starts = np.flatnonzero(np.concatenate([[True], key[order[1:]] != key[order[:-1]]]))
            counts = np.diff(np.append(starts, len(order)))
            found = roots[order]
            still_apart = np.minimum.reduceat(found, starts) != np.maximum.reduceat(found, starts)
            order = order[np.repeat((counts > lag) & still_apart, counts)]
            later, earlier = order[lag:], order[:-lag]
            near = (key[later] == key[earlier]) & (roots[later] != roots[earlier])
            later, earlier = later[near], earlier[near]
            alike = (signatures[later] == signatures[earlier]).mean(axis=1) >= least
            for i, j in zip(later[alike].tolist(), earlier[alike].tolist(), strict=True):
                a, b = root_of(i), root_of(j)
                if a == b or (i, j) in compared or (j, i) in compared:
                    continue
                compared.add((i, j))
                common = common_count(set_of(i), set_of(j))
                if 100 * common >= similarity.percent * (len(sets[i]) + len(sets[j]) - common):
                    roots[max(a, b)] = min(a, b)
            while (roots[roots] != roots).any():
                roots = roots[roots]
            lag += 1
    return roots
