"""Array kernels on text: words, shingles and their hashes for whole batches.

A batch of texts is one byte array with row offsets, as Arrow stores it, and
is hashed without a Python loop over words.  A hash is a polynomial in an odd
multiplier over random 64-bit values of the bytes, taken modulo 2**64, so the
hash of any slice is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text hashed at a time; arrays of this many hashes fit a core's cache.
SLICE_BYTES = 1 << 17
#: Powers kept for all slices; longer texts get their own.
KEPT_POWERS = 1 << 20

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that separate words made of anything but ASCII white space.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that belong to words made of ASCII letters, digits and non-ASCII characters.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
LOWER_VALUES = BYTE_VALUES[LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_power_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; a table for ordinary slices is kept."""
    if n > KEPT_POWERS:
        return _powers(base, n)
    if base not in _power_tables:
        _power_tables[base] = _powers(base, KEPT_POWERS)
    return _power_tables[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * STEP
    h = (h ^ (h >> np.uint64(29))) * np.uint64(MULTIPLIER)
    return h ^ (h >> np.uint64(32))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, end row, bytes, row offsets).

    Nulls are empty texts.  A run holds about ``max_bytes``; a longer text is a
    run of its own, whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(off, off[lo] + max_bytes, side="right")) - 1)
        hi = min(hi, n)
        yield lo, hi, raw[off[lo] : off[hi]], off[lo : hi + 1] - off[lo]
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of word bytes; no run crosses a row."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    first[full] = inside[full]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, side="right") - 1


def prefix_hashes(data: np.ndarray, values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """Prefix sums whose differences hash any slice.

    ASCII capitals count as small letters unless ``values`` is ``BYTE_VALUES``.
    """
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers(MULTIPLIER, len(data)), out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, values: np.ndarray = LOWER_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the index of the first word of each row (one more at the end)."""
    starts, ends, rows = word_spans(data, offsets, is_word)
    first = np.searchsorted(rows, np.arange(len(offsets)))
    return slice_hashes(prefix_hashes(data, values), starts, ends), first


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, by its first word."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out = out * np.uint64(MULTIPLIER) + words[i : i + n]
    return mix(out)


def windows(first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``k`` units in every row whose units start at ``first``.

    A shorter row, unless empty, is one window.  Returns each window's first
    and end unit, and the index of the first window of each row.
    """
    lengths = np.diff(first)
    sizes = np.minimum(lengths, k)
    counts = np.where(lengths > 0, lengths - sizes + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], counts)
    return starts, starts + np.repeat(sizes, counts), offsets


def word_shingles(texts: pa.Array, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Shingles of ``k`` white-space separated words: (first row, end row, hashes, row offsets)."""
    for lo, hi, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets, ~WHITE_SPACE)
        sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * powers(MULTIPLIER, len(words)), out=sums[1:])
        starts, ends, rows = windows(first, k)
        yield lo, hi, slice_hashes(sums, starts, ends), rows


def character_shingles(texts: pa.Array, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Shingles of ``k`` characters: (first row, end row, hashes, row offsets)."""
    for lo, hi, data, offsets in text_slices(texts):
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        starts, ends, rows = windows(np.searchsorted(chars, offsets), k)
        sums, scale = prefix_hashes(data)[np.append(chars, len(data))], powers(INVERSE, len(data) + 1)[chars]
        n = max(0, len(chars) - k + 1)
        every = mix((sums[k:] - sums[:n]) * scale[:n])
        hashes = every[np.minimum(starts, n - 1)] if n else np.zeros(len(starts), np.uint64)
        short = np.flatnonzero(ends - starts < k)
        hashes[short] = mix((sums[ends[short]] - sums[starts[short]]) * scale[starts[short]])
        yield lo, hi, hashes, rows


def set_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of different hashes in every row."""
    rows = len(offsets) - 1
    low = np.uint64(64 - rows.bit_length())
    of_row = np.repeat(np.arange(rows, dtype=np.uint64) << low, np.diff(offsets))
    marked = np.sort((hashes >> (np.uint64(64) - low)) | of_row)
    first = np.concatenate([[True], marked[1:] != marked[:-1]])[: len(marked)]
    return np.bincount((marked[first] >> low).astype(np.int64), minlength=rows)


def minima(hashes: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Smallest value of every universal hash in every row; a row per row, all ones for an empty one."""
    out = np.full((len(offsets) - 1, len(multipliers)), 0xFFFFFFFF, dtype=np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for j, a in enumerate(multipliers):
            out[full, j] = np.minimum.reduceat(short * a, offsets[full])
    return out
