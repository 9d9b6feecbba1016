"""Texts as NumPy arrays of code points, for work on many words at once.

A task joins some texts into one array of code points, finds the places where
words or tokenizer pieces begin with a few array comparisons, and gives each
one a 64-bit hash from prefix sums.  No Python object is made per word.
"""

from __future__ import annotations

import functools
import hashlib
import unicodedata
from collections.abc import Iterator

import numpy as np

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# Code points with the Unicode property White_Space.
WHITE_SPACE = [9, 10, 11, 12, 13, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
CHUNK_CHARS = 1 << 20
LONG_SPAN = 32  # characters from which a stretch of text gets a cryptographic hash


@functools.cache
def class_table() -> np.ndarray:
    """The class (other, letter, number, space) of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(0x110000)), dtype=np.uint8, count=0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    up, down = (np.full(n, b, dtype=np.uint64) for b in (BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, at least ``n`` of each."""
    return _powers(1 << max(21, int(n).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """``h`` such that ``span_hashes`` gives the hash of any stretch of ``codes``."""
    up, _ = powers(len(codes) + 1)
    h = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=h[1:])
    return h


def span_hashes(h: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``codes[start:end]`` that depend on the content alone."""
    _, down = powers(len(h))
    return mix((h[ends] - h[starts]) * down[starts])


def text_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``codes[start:end]`` that tell different texts apart.

    Some long texts have equal sums of powers modulo 2**64 whatever the base, so stretches
    above ``LONG_SPAN`` characters, few in most texts, are hashed by BLAKE2.
    """
    hashes = span_hashes(prefix_hashes(codes), starts, ends)
    for k in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        digest = hashlib.blake2b(codes[starts[k]:ends[k]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def cut_points(text: str, size: int = CHUNK_CHARS) -> list[int]:
    """Where a long text may be cut without cutting a word or a tokenizer piece.

    A cut comes before a single blank between two characters that are not
    white space.  A stretch without such a place stays whole.
    """
    cuts, at = [0], size
    while at < len(text) - 2:
        at = text.find(" ", at)
        if at < 0 or at > len(text) - 2:
            break
        if not text[at - 1].isspace() and not text[at + 1].isspace():
            cuts.append(at)
            at += size
        else:
            at += 1
    return [*cuts, len(text)]


def chunks(texts: list[str], size: int = CHUNK_CHARS) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts joined to strings of about ``size`` characters.

    Gives the joined string, the offset at which each part begins (and the
    end), and the row of ``texts`` that each part belongs to.  A text longer
    than ``size`` is spread over several strings.
    """
    parts, rows, length = [], [], 0
    for row, text in enumerate(texts):
        cuts = cut_points(text, size) if len(text) > size else (0, len(text))
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = text if b - a == len(text) else text[a:b]
            if length and length + len(part) > size:
                yield _joined(parts, rows)
                parts, rows, length = [], [], 0
            parts.append(part)
            rows.append(row)
            length += len(part)
    if parts:
        yield _joined(parts, rows)


def _joined(parts: list[str], rows: list[int]) -> tuple[str, np.ndarray, np.ndarray]:
    offsets = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return "".join(parts), offsets, np.array(rows, dtype=np.int64)


def word_spans(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters and digits; parts are kept apart."""
    kind = class_table()[codes]
    inside = (kind == LETTER) | (kind == NUMBER)
    edge = np.zeros(len(codes) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    if len(at) < 2:
        return at[:0], at[:0]
    word = inside[at[:-1]]
    return at[:-1][word], at[1:][word]


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces begin that byte-level BPE vocabularies encode separately.

    The pieces are the matches of the split pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kind = class_table()[codes]
    space = kind == SPACE
    first = np.zeros(n + 1, dtype=bool)  # of a part
    first[offsets] = True
    begin = np.ones(n, dtype=bool)
    # A character begins a piece where the class changes, unless a blank joins it.
    begin[1:] = kind[1:] != kind[:-1]
    begin[1:] &= ~((codes[:-1] == 32) & ~space[1:])
    # The last character of white space before a word stands alone or joins the word.
    last_space = space.copy()
    last_space[:-1] &= ~space[1:]
    last_space &= ~first[1:]
    begin |= last_space
    begin |= first[:-1]
    # Contractions, where an apostrophe begins a piece.
    marks = np.flatnonzero((codes == 39) & begin)
    if len(marks):
        ends = offsets[np.searchsorted(offsets, marks, side="right")]
        one = codes[np.minimum(marks + 1, n - 1)]
        two = codes[np.minimum(marks + 2, n - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (marks + 1 < ends)
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                | (one == ord("l")) & (two == ord("l"))) & (marks + 2 < ends)
        for found, size in ((short, 2), (long, 3)):
            for k in range(1, size):
                begin[marks[found] + k] = False
            after = marks[found] + size
            # What follows a contraction begins a piece, also inside a run of letters.
            after = after[after < n]
            begin[after] = True
    return np.flatnonzero(begin)


class HashIndex:
    """Row numbers by 64-bit hash, looked up for whole arrays at once."""

    def __init__(self, bits: int = 16):
        self.bits = bits
        self.keys = np.zeros(1 << bits, dtype=np.uint64)  # 0: free
        self.rows = np.zeros(1 << bits, dtype=np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where it is unknown."""
        keys = np.where(keys == 0, np.uint64(1), keys)
        mask = (1 << self.bits) - 1
        slot = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        seen = self.keys[slot]
        out = np.where(seen == keys, self.rows[slot], -1).astype(np.int32)
        open_ = np.flatnonzero((seen != keys) & (seen != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & mask
            seen = self.keys[slot[open_]]
            hit = seen == keys[open_]
            out[open_[hit]] = self.rows[slot[open_[hit]]]
            open_ = open_[~hit & (seen != 0)]
        return out

    def add(self, keys: np.ndarray, rows: np.ndarray) -> None:
        """Add distinct keys that are not yet known."""
        while (self.size + len(keys)) * 2 > len(self.keys):
            used = self.keys != 0
            old = self.keys[used], self.rows[used]
            self.__init__(self.bits + 1)
            self._place(*old)
        self._place(np.where(keys == 0, np.uint64(1), keys), np.asarray(rows, dtype=np.int32))

    def _place(self, keys: np.ndarray, rows: np.ndarray) -> None:
        mask = (1 << self.bits) - 1
        self.size += len(keys)
        slot = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(keys):
            free = self.keys[slot] == 0
            # Of several keys for one free slot, the one written last stays.
            self.keys[slot[free]] = keys[free]
            placed = free & (self.keys[slot] == keys)
            self.rows[slot[placed]] = rows[placed]
            keys, rows, slot = keys[~placed], rows[~placed], (slot[~placed] + 1) & mask


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of many stretches, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
