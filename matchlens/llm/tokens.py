"""Fast token ids of a byte-level BPE tokenizer.

Such a tokenizer first splits a text into words, numbers, punctuation and
white space, and encodes each piece by itself.  Corpora repeat most pieces,
so here the split is done on arrays and each distinct piece is encoded once.
Texts with characters outside the scripts whose classes are tabulated below,
or with a special token's string, go through the tokenizer whole.
"""

from __future__ import annotations

import base64
import unicodedata

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from matchlens.llm import kernels

LETTER, NUMBER, SPACE, OTHER, UNKNOWN = range(5)
#: Latin, Greek, Cyrillic and Armenian, and general punctuation.
TABULATED = [(0, 0x590), (0x2010, 0x2060)]
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x2028, 0x2029, 0x202F, 0x205F]
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
#: Characters that end a sentence or line: of Latin, Arabic, Urdu, Hindi, Chinese and Japanese.
SENTENCE_ENDS = np.array([ord(c) for c in "\n.!?\u061f\u06d4\u0964\u3002\uff01\uff1f\uff61"], np.uint32)
#: Pieces kept between batches; a full store starts anew.
KEPT_PIECES = 800_000


def _classes() -> np.ndarray:
    table = np.full(0x2061, UNKNOWN, dtype=np.uint8)
    for lo, hi in TABULATED:
        for c in range(lo, hi):
            kind = unicodedata.category(chr(c))
            table[c] = {"L": LETTER, "N": NUMBER}.get(kind[0], OTHER if kind != "Cn" else UNKNOWN)
    table[SPACES] = SPACE
    return table


CLASSES = _classes()
CHARACTER_VALUES = kernels.mix(np.arange(1, 0x2062, dtype=np.uint64))


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start; ``first`` holds the first character of every text that has one."""
    kinds = CLASSES[codes]
    starts = np.ones(len(codes), dtype=bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    opens = np.zeros(len(codes) + 1, dtype=bool)
    opens[first] = True
    starts |= opens[:-1]
    # The last white space before anything else stands alone; a blank joins what follows.
    after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~opens[1:-1]) + 1
    starts[after - 1] = True
    starts[after] = codes[after - 1] != 0x20
    quotes = np.flatnonzero((codes == 0x27) & starts)
    for ending in CONTRACTIONS if len(quotes) else ():
        at = quotes[quotes + len(ending) < len(codes)]
        for i, letter in enumerate(ending, 1):
            at = at[(codes[at + i] == ord(letter)) & ~opens[at + i]]
        starts[at + 1] = False
        end = at + 1 + len(ending)
        end = end[end < len(codes)]
        # White space after a contraction has its starts already; anything else starts here.
        starts[end[kinds[end] != SPACE]] = True
    return np.flatnonzero(starts)


def sentence_ends(codes: np.ndarray, offsets: list[tuple[int, int]]) -> np.ndarray:
    """Numbers of tokens after which a sentence or line ends, from the characters that each token covers."""
    ends = np.array([end for _, end in offsets], np.int64)
    closing = np.append(np.isin(codes, SENTENCE_ENDS), False)
    # The tokens of one character share its place, and only the last of several marks ends the sentence.
    last = np.append(ends[1:] != ends[:-1], True)
    return np.flatnonzero(last & closing[ends - 1] & ~closing[ends]) + 1


class PieceEncoder:
    """Token ids of texts, and the positions where their sentences end.

    ``definition`` is the tokenizer's JSON file and ``ranks`` the same
    vocabulary as a rank file, whose encoder is faster on single pieces.
    """

    def __init__(self, definition: bytes, ranks: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        # The pieces are split already; the pattern takes each whole.
        self.pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.pool = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        encoded = [self.pieces.encode_ordinary(piece) for piece in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        n, used = len(self.known), self.ends[len(self.known)]
        while used + lengths.sum() > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while n + len(pieces) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.pool[used : used + lengths.sum()] = np.concatenate([np.array(x, np.uint32) for x in encoded])
        self.ends[n + 1 : n + 1 + len(pieces)] = used + np.cumsum(lengths)
        self.known.update(zip(hashes, range(n, n + len(pieces)), strict=True))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and the numbers of ids after which a sentence or line ends."""
        out: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))] * len(texts)
        plain, parts = [], []
        for i, text in enumerate(texts):
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            if len(codes) and (
                codes.max() >= len(CLASSES) or (CLASSES[codes] == UNKNOWN).any() or any(s in text for s in self.special)
            ):
                encoding = self.tokenizer.encode(text, add_special_tokens=False)
                out[i] = np.array(encoding.ids, np.uint32), sentence_ends(codes, encoding.offsets)
            elif len(codes):
                plain.append(i)
                parts.append(codes)
        if not plain:
            return out
        codes = np.concatenate(parts)
        first = np.cumsum([0, *map(len, parts)])
        starts = piece_starts(codes, first[:-1])
        ends = np.append(starts[1:], len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(CHARACTER_VALUES[codes] * kernels.powers(kernels.MULTIPLIER, len(codes)), out=sums[1:])
        numbers, distinct = pd.factorize(kernels.slice_hashes(sums, starts, ends))
        if len(self.known) + len(distinct) > KEPT_PIECES:
            self._forget()
        distinct = distinct.tolist()
        slots = [self.known.get(h, -1) for h in distinct]
        new = [i for i, slot in enumerate(slots) if slot < 0]
        if new:
            at = np.zeros(len(distinct), np.int64)
            at[numbers[::-1]] = np.arange(len(numbers))[::-1]
            whole = "".join(texts[i] for i in plain)
            self._learn([distinct[i] for i in new], [whole[starts[j] : ends[j]] for j in at[new]])
            slots = [self.known[h] for h in distinct]
        slots = np.array(slots, np.int64)[numbers]
        begin, lengths = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        after = np.cumsum(lengths)
        ids = self.pool[np.arange(after[-1]) + np.repeat(begin - after + lengths, lengths)]
        last = codes[ends - 1]
        closes = (last == 0x0A) | (last == 0x2E) | (last == 0x21) | (last == 0x3F)
        of_text = np.searchsorted(starts, first)
        bounds = np.concatenate([[0], after])[of_text]
        for k, i in enumerate(plain):
            lo, hi = of_text[k], of_text[k + 1]
            out[i] = ids[bounds[k] : bounds[k + 1]], after[lo:hi][closes[lo:hi]] - bounds[k]
        return out
