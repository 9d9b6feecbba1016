"""An adaptive range coder for token ids.

A block of ids is cut into lanes of equal length, and one array step codes one
id of every lane.  Three adaptive predictions drive it: the id that last
followed the two ids before (order 2), the id that last followed the one before
(order 1), and the frequencies of all ids so far (order 0).  A small mixer
combines how often each of them was right lately into the probability that the
predicted id comes next; an id that was not predicted is coded by its order-0
frequency.  All arithmetic is on integers, so every machine decodes alike.
A block resets the model and carries a checksum, so it is read on its own.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

MAGIC = b"TIDB"
HEADER = struct.Struct("<4sIIIIQ")  # magic, checksum, lanes, steps, alphabet, ids
LANES, LANE_IDS = 4096, 256
TOTAL_BITS = 24  # of order-0 frequencies
GAIN = 16  # what an id adds to its order-0 count
PERIOD = 16  # steps between updates of the frequencies and the mixer
PAIR_BITS = 20
SHIFT, TOP = np.uint64(16), np.uint64(1 << 48)
LOWEST = np.uint64(1 << 44)  # a range below this is widened

# ln(p / (1 - p)) of p / 4096 and its inverse, both in 1 / 256.
STRETCH = np.array([round(256 * math.log((i + 0.5) / (4095.5 - i))) for i in range(4096)])
SQUASH = np.array([round(65536 / (1 + math.exp(-x / 256))) for x in range(-2047, 2048)])
SURE_BITS = 4  # of how often in a row a context was right
MOST_SURE = (1 << SURE_BITS) - 1


def _levels(counts: np.ndarray) -> np.ndarray:
    """Order-0 counts by size: the levels begin at 1, 2, 3, 4, 6, 8, 12, ..., at most 31."""
    half, power = np.frexp(counts.astype(np.float32))
    return np.clip(2 * power - 3 + (half >= 0.75), 0, 31).astype(np.int32)


class CorruptBlock(ValueError):
    """A block whose checksum or layout is wrong."""


class _Model:
    """What the ids coded so far say about the next id of each lane.

    A prediction's state is how often in a row it was right in its context (order 2
    and 1) or how frequent the predicted id is (order 0).  The mixed probability is
    tabulated for all combinations of states, and the table, like the frequencies,
    is brought up to date every ``PERIOD`` steps.
    """

    SHAPE = (2, 16, 16, 32)  # do both contexts agree; order 2; order 1; order 0

    def __init__(self, lanes: int, alphabet: int):
        self.one = np.zeros(lanes, dtype=np.int64)  # the id before, and the one before that
        self.two = np.zeros(lanes, dtype=np.int64)
        # What followed a context last, and in the lowest bits how often in a row it did.
        self.after1 = np.zeros(alphabet, dtype=np.int32)
        self.after2 = np.zeros(1 << PAIR_BITS, dtype=np.int32)
        self.counts = np.ones(alphabet, dtype=np.int64)
        self.seen = [np.full((2, n), 4, dtype=np.int64) for n in self.SHAPE[1:]]
        self.hits = [np.ones((2, n), dtype=np.int64) for n in self.SHAPE[1:]]
        self.weights = np.full((2, 3), 1 << 14, dtype=np.int64)  # in 1 / 65536
        self.recent: list[np.ndarray] = []
        self.states: list[np.ndarray] = []
        self.right: list[np.ndarray] = []
        self.step = 0
        self.rebuild()

    def rebuild(self) -> None:
        if self.recent:
            self.counts += GAIN * np.bincount(np.concatenate(self.recent),
                                              minlength=len(self.counts))
            self.learn()
        while self.counts.sum() >= 1 << TOTAL_BITS:
            self.counts = (self.counts + 1) >> 1
        ends = np.cumsum(self.counts)
        scaled = (ends << TOTAL_BITS) // ends[-1]
        self.bounds = np.concatenate([[0], scaled]).astype(np.uint32)
        self.level = _levels(self.counts)
        self.inputs = []
        for k, (hits, seen) in enumerate(zip(self.hits, self.seen)):
            shape = [2, 1, 1, 1]
            shape[k + 1] = -1
            self.inputs.append(STRETCH[(hits << 12) // seen].reshape(shape))
        total = sum(self.weights[:, k].reshape(2, 1, 1, 1) * x for k, x in enumerate(self.inputs))
        self.table = np.clip(SQUASH[np.clip(total >> 14, -2047, 2047) + 2047], 64, 65472).ravel()
        self.chances = self.table.astype(np.uint64)

    def learn(self) -> None:
        """Fit the rates and the mixer's weights to the steps since the last time."""
        states, right = np.concatenate(self.states), np.concatenate(self.right)
        size = len(self.table)
        seen = np.bincount(states, minlength=size).reshape(self.SHAPE)
        hits = np.bincount(states[right], minlength=size).reshape(self.SHAPE)
        error = (hits << 16) - seen * self.table.reshape(self.SHAPE)
        for k, x in enumerate(self.inputs):
            others = tuple(axis for axis in (1, 2, 3) if axis != k + 1)
            self.seen[k] += seen.sum(axis=others)
            self.hits[k] += hits.sum(axis=others)
            slope = (error * x).sum(axis=(1, 2, 3)) // np.maximum(1, seen.sum(axis=(1, 2, 3)))
            self.weights[:, k] += slope >> 9
            if int(self.seen[k].max()) > 1 << 20:
                self.seen[k] = (self.seen[k] >> 1) + 2
                self.hits[k] = (self.hits[k] >> 1) + 1
        np.clip(self.weights, -(1 << 17), 1 << 17, out=self.weights)
        self.recent, self.states, self.right = [], [], []

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest next id of each lane, and its probability in 1 / 65536."""
        self.slot = (self.two * 0x2F0B4C47 + self.one * 0x9E3779B1 >> 7) & (1 << PAIR_BITS) - 1
        self.known2, self.known1 = self.after2.take(self.slot), self.after1.take(self.one)
        second, first = self.known2 >> SURE_BITS, self.known1 >> SURE_BITS
        conf2, conf1 = self.known2 & MOST_SURE, self.known1 & MOST_SURE
        self.guess = np.where(conf2 > 0, second, first)
        self.state = (((second == first) * np.int32(16) + conf2) * 16 + conf1) * 32 + self.level.take(self.guess)
        return self.guess, self.chances.take(self.state)

    def update(self, ids: np.ndarray, hit: np.ndarray) -> None:
        fresh = (ids << SURE_BITS).astype(np.int32)
        for after, at, known in ((self.after1, self.one, self.known1), (self.after2, self.slot, self.known2)):
            more = np.minimum(known + 1, fresh | MOST_SURE)  # within the same id
            after[at] = np.where((known ^ fresh) <= MOST_SURE, more, fresh | 1)
        self.two, self.one = self.one, ids
        self.recent.append(ids)
        self.states.append(self.state)
        self.right.append(hit)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % PERIOD == 0:
            self.rebuild()


class _Ranges:
    """The interval of each lane, and what happens when its first 16 bits are settled."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.width = np.full(lanes, 2**64 - 1, dtype=np.uint64)

    def split(self, chance: np.ndarray) -> np.ndarray:
        """The part of each interval that belongs to a right guess."""
        return (self.width >> SHIFT) * chance

    def narrow(self, part: np.ndarray, missed: np.ndarray) -> np.ndarray:
        """Take the part of a right guess, or in the ``missed`` lanes the rest; gives the unit
        of order-0 frequencies there."""
        own = part[missed]
        unit = (self.width[missed] - own) >> np.uint64(TOTAL_BITS)
        self.low[missed] += own
        self.width = part
        return unit

    def narrow_to(self, lanes: np.ndarray, unit: np.ndarray, start: np.ndarray, end: np.ndarray):
        """Take the part of an id by its order-0 frequency."""
        self.low[lanes] += unit * start
        self.width[lanes] = unit * (end - start)

    def shift(self, moved) -> None:
        """Drop settled bits lane by lane; ``moved`` is told the lanes before each shift."""
        low, width, lanes = self.low, self.width, None
        while True:
            settled = (low ^ (low + width)) < TOP
            small = width < LOWEST
            if small.any():
                # The interval is small but straddles a boundary: keep the part below it.
                cut = np.flatnonzero(small & ~settled)
                width[cut] = (~low[cut] + np.uint64(1)) & (LOWEST - np.uint64(1))
                settled |= small
            at = np.flatnonzero(settled)
            if lanes is not None:
                self.low[lanes], self.width[lanes] = low, width
                at = lanes[at]
            if not len(at):
                return
            moved(at)
            lanes, low, width = at, self.low[at] << SHIFT, self.width[at] << SHIFT


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block of ids from 0 to 2**22."""
    n = len(ids)
    lanes = max(1, min(LANES, n // LANE_IDS))
    steps = -(-n // lanes)
    alphabet = int(ids.max()) + 1 if n else 1
    table = np.zeros(lanes * steps, dtype=np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model, ranges = _Model(lanes, alphabet), _Ranges(lanes)
    owners, words = [], []

    def write(at):
        owners.append(at.astype(np.int16))
        words.append((ranges.low[at] >> np.uint64(48)).astype(np.uint16))

    for now in table:
        guess, chance = model.predict()
        hit = now == guess
        rest = np.flatnonzero(~hit)
        unit, missed = ranges.narrow(ranges.split(chance), rest), now[rest]
        ranges.narrow_to(rest, unit, model.bounds[missed], model.bounds[missed + 1])
        ranges.shift(write)
        model.update(now, hit)
    last = (ranges.low + np.uint64(2**32 - 1)) >> np.uint64(32)  # two words that lie inside
    for part in (last >> SHIFT, last & np.uint64(65535)):
        owners.append(np.arange(lanes, dtype=np.int16))
        words.append(part.astype(np.uint16))
    owner = np.concatenate(owners)
    stream = np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u2").tobytes()
    sizes = np.bincount(owner, minlength=lanes).astype("<u4").tobytes()
    head = HEADER.pack(MAGIC, 0, lanes, steps, alphabet, n)
    check = zlib.crc32(stream, zlib.crc32(sizes, zlib.crc32(head)))
    return HEADER.pack(MAGIC, check, lanes, steps, alphabet, n) + sizes + stream


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block; raises ``CorruptBlock`` if any of its bytes changed."""
    if len(data) < HEADER.size:
        raise CorruptBlock("a block is shorter than its header")
    magic, check, lanes, steps, alphabet, n = HEADER.unpack_from(data)
    body = memoryview(data)[HEADER.size:]
    head = HEADER.pack(magic, 0, lanes, steps, alphabet, n)
    if magic != MAGIC or zlib.crc32(body, zlib.crc32(head)) != check:
        raise CorruptBlock("a block does not match its checksum")
    ends = np.cumsum(np.frombuffer(body[:4 * lanes], dtype="<u4").astype(np.int64))
    words = np.frombuffer(body[4 * lanes:], dtype="<u2").astype(np.uint64)
    words = np.append(words, np.uint64(0))  # read past the end of a lane
    at = np.append(0, ends[:-1])
    code = np.zeros(lanes, dtype=np.uint64)
    model, ranges = _Model(lanes, alphabet), _Ranges(lanes)

    def read(lanes_):
        from_ = at[lanes_]
        got = words[np.where(from_ < ends[lanes_], from_, len(words) - 1)]
        code[lanes_] = code[lanes_] << SHIFT | got
        at[lanes_] = from_ + 1

    for _ in range(4):
        read(np.arange(lanes))
    table = np.zeros((steps, lanes), dtype=np.int32)
    for step in range(steps):
        guess, chance = model.predict()
        part, above = ranges.split(chance), code - ranges.low
        hit = above < part
        rest = np.flatnonzero(~hit)
        value = above[rest] - part[rest]
        unit = ranges.narrow(part, rest)
        value = np.minimum(value // unit, (1 << TOTAL_BITS) - 1).astype(np.uint32)
        missed = np.searchsorted(model.bounds, value, side="right") - 1
        now = guess.astype(np.int64)
        now[rest] = missed
        ranges.narrow_to(rest, unit, model.bounds[missed], model.bounds[missed + 1])
        ranges.shift(read)
        table[step] = now
        model.update(now, hit)
    return table.T.reshape(-1)[:n]
