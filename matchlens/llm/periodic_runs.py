"""Words that repeat with a period: every run of a text, found with a suffix automaton.

The automaton's suffix links form a tree in which the path from a prefix to
the root holds all suffixes of that prefix.  Each node is coloured with the
place where its strings ended last.  Appending a word recolours the path of
the new prefix; a link-cut tree keeps paths of one colour together, so the path
is met as a few segments.  A segment whose colour lies ``p`` words back, and
whose longest string has ``p`` words or more, is a square of period ``p``,
which is then extended to its run.

Runs only stand where stretches of words repeat at short distances.  Those
places are found first, for whole batches at a time, and only they go through
an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm import kernels
from matchlens.session import ship_package

RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Longest string and suffix link of every state, and the state of every prefix."""
    longest, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        moves.append({})
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at >= 0:
            to = moves[at][word]
            if longest[to] != longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[to])
                moves.append(dict(moves[to]))
                link[to] = copy
                old, to = to, copy
                while at >= 0 and moves[at].get(word) == old:
                    moves[at][word] = copy
                    at = link[at]
            link[state] = to
        prefixes.append(state)
        last = state
    return longest, link, prefixes


class LastEnds:
    """The suffix links as a link-cut tree whose paths have the colour of the prefix that ended there last.

    A path is a splay tree ordered by depth, and its root carries the colour.
    """

    def __init__(self, link: list[int]) -> None:
        self.up = list(link)
        self.left = [-1] * len(link)
        self.right = [-1] * len(link)
        self.colour = [-1] * len(link)

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, left, right, colour = self.up, self.left, self.right, self.colour
        while True:
            p = up[x]
            if p < 0:
                return
            on_left = left[p] == x
            if not on_left and right[p] != x:
                return
            g = up[p]
            if g >= 0 and (left[g] == p or right[g] == p):
                colour[x] = colour[g]
                if (left[g] == p) == on_left:
                    self.rotate(p, g)
                else:
                    self.rotate(x, p)
                    p = g
            else:
                colour[x] = colour[p]
            self.rotate(x, p)

    def rotate(self, x: int, p: int) -> None:
        """Lift ``x`` over its parent ``p``."""
        up, left, right = self.up, self.left, self.right
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child >= 0:
            up[child] = p
        up[p] = x
        up[x] = g
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    def recolour(self, state: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``state`` to the root; yields the deepest state and old colour of every segment."""
        below, at = -1, state
        while at >= 0:
            self.splay(at)
            old = self.colour[at]
            if old >= 0:
                yield at, old
            cut = self.right[at]
            if cut >= 0:
                self.colour[cut] = old
            self.right[at] = below
            below, at = at, self.up[at]
        self.colour[below] = colour


def squares(words: list) -> Iterator[tuple[int, int]]:
    """End and period of squares; every run has one at each place from its second period's end on."""
    longest, link, prefixes = suffix_automaton(words)
    ends = LastEnds(link)
    for i, state in enumerate(prefixes):
        for deepest, last in ends.recolour(state, i):
            if i - last <= longest[deepest]:
                yield i, i - last


def equal_from(words: np.ndarray, at: int, period: int, step: int) -> int:
    """First place from ``at`` on, in the direction of ``step``, whose word differs from the one a period before it."""
    size = 32
    while True:
        if step > 0:
            hi = min(len(words), at + size)
            differ = np.flatnonzero(words[at:hi] != words[at - period : hi - period])
            if len(differ) or hi == len(words):
                return at + int(differ[0]) if len(differ) else hi
            at = hi
        else:
            lo = max(period - 1, at - size)
            differ = np.flatnonzero(words[lo + 1 : at + 1] != words[lo + 1 - period : at + 1 - period])
            if len(differ) or lo == period - 1:
                return lo + 1 + int(differ[-1]) if len(differ) else lo
            at = lo
        size *= 2


def runs_between(words: np.ndarray, lo: int, hi: int, least: int, times: int) -> set[tuple[int, int, int]]:
    """Start, length and period of the runs that lie in words ``lo`` to ``hi``."""
    runs, covered = set(), {}
    for end, period in squares(words[lo:hi].tolist()):
        end += lo
        if covered.get(period, -1) >= end:
            continue
        stop = equal_from(words, end + 1, period, 1) if end + 1 < len(words) else len(words)
        start = equal_from(words, end, period, -1) + 1 - period
        covered[period] = stop - 1
        if stop - start >= max(least, times * period):
            runs.add((start, stop - start, period))
    return runs


def repeating_places(words: np.ndarray, first: np.ndarray, least: int, times: int) -> np.ndarray:
    """Stretches (row, start, end) of words that hold every run of every row.

    After its first period, a run repeats grams of words that stood at most one
    period before.  A run of length n so gives a stretch of repeated grams, each
    at a distance of n / ``times`` at most; other stretches are left out.
    """
    size = max(1, least * (times - 1) // times // 2)
    grams = kernels.gram_hashes(words, size)
    if not len(grams):
        return np.zeros((0, 3), np.int64)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(grams)]
    whole = np.arange(len(grams)) + size <= first[rows + 1]
    keys = kernels.mix(grams + rows.astype(np.uint64) * kernels.STEP)
    order = np.argsort(keys, kind="stable")
    order = order[whole[order]]
    again = keys[order[1:]] == keys[order[:-1]]
    distance = np.zeros(len(grams) + 1, np.int64)
    distance[order[1:][again]] = (order[1:] - order[:-1])[again]
    # Leaving places out shortens stretches, which can leave out more; any number of turns keeps all runs.
    for _ in range(4):
        inside = distance > 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        ends = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1
        longest = np.where(ends - starts + size > least * (times - 1) // times, (ends - starts + size - 1) // (times - 1), 0)
        far = np.zeros(len(distance), np.int64)
        far[inside] = np.repeat(longest, ends - starts)
        if not (distance > far).any():
            break
        distance[distance > far] = 0
    starts, ends, longest = (a[longest > 0] for a in (starts, ends, longest))
    row = rows[starts]
    return np.stack([row, np.maximum(first[row], starts - longest), ends + size - 1], axis=1)


def periodic_runs(
    documents: DataFrame, least: int = 24, times: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Runs of every text: longest stretches whose words equal those a period before them.

    Words are separated by ASCII white space and compared exactly.  A run has
    ``least`` words or more and holds its smallest period ``times`` times or more.

    Returns (id, runs: start, length and period in words, by start and period,
    text: the words that are left when every run keeps its first period only,
    joined by spaces).  A null, empty or blank text has no runs and leaves an
    empty text.  Rows are independent: equal rows have equal results, and a
    null id stays null.
    """
    ship_package(documents.sparkSession)
    id_type = documents.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for lo, hi, data, offsets in kernels.text_slices(batch["text"]):
                words, first = kernels.word_hashes(data, offsets, ~kernels.WHITE_SPACE, kernels.BYTE_VALUES)
                found: dict[int, set] = {}
                for row, start, end in repeating_places(words, first, least, times).tolist():
                    own = words[first[row] : first[row + 1]]
                    found.setdefault(row, set()).update(
                        runs_between(own, start - first[row], end - first[row], least, times)
                    )
                for row in range(hi - lo):
                    kept = data[offsets[row] : offsets[row + 1]].tobytes().split()
                    if found.get(row):
                        stays = np.ones(len(kept), dtype=bool)
                        for start, length, period in found[row]:
                            stays[start + period : start + length] = False
                        kept = [kept[i] for i in np.flatnonzero(stays)]
                    texts.append(b" ".join(kept))
                    runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in sorted(found.get(row, ()), key=lambda r: (r[0], r[2]))])
            kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))
            yield pa.record_batch({
                "id": batch["id"], "runs": pa.array(runs, kind), "text": pa.array(texts, pa.binary()).cast(pa.string())
            })

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(find, f"id {id_type}, runs {RUNS}, text string")
    return found.select(F.col("id").alias(id_col), "runs", F.col("text").alias(text_col))
