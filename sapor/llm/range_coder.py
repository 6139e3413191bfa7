"""An adaptive range coder for token ids.

Ids are predicted from the last two ids (order 2), the last one (order 1) and
how frequent they are (order 0). How far orders 2 and 1 are trusted is learned
from how often they were right at their present confidence; the mix gives the
probabilities for arithmetic coding. Every block starts afresh and has a
checksum, so blocks are coded and read independently.

A block is cut into lanes that are coded side by side, one array operation for
a step of all lanes, and that share what the model has learned.
"""

import struct
import zlib

import numpy as np

BLOCK = 1 << 20
LANES = 2048
#: Bits of the totals that the probabilities of a choice between orders, and of an id, are fractions of.
CHOICE_BITS, ID_BITS = 16, 22
CONFIDENT = 7
LOW = np.uint64((1 << 31) - 1)
U = np.uint64


class Model:
    """Predictions for the next id of each lane."""

    def __init__(self, lanes: int, size: int):
        self.size = size
        self.before = np.zeros(lanes, np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.guess = [np.zeros(size, np.int64), np.zeros(1 << 18, np.int64)]
        self.trust = [np.zeros(size, np.int64), np.zeros(1 << 18, np.int64)]
        self.seen = np.ones(((CONFIDENT + 1) ** 2, 3), np.int64)
        self.counts = np.zeros(size, np.int64)
        self.recent: list[np.ndarray] = []
        self.wait = 1
        self.renew()

    def renew(self) -> None:
        """Turns the counts of ids into probabilities, none of them 0."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent = []
        total = max(1, int(self.counts.sum()))
        share = 1 + self.counts * ((1 << ID_BITS) - self.size) // total
        self.starts = np.concatenate([[0], share.cumsum()])

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first ``n`` lanes: the ids that orders 1 and 2 expect, and where each choice's interval starts.

        The choices are: neither is right, order 1 is, order 2 is.
        """
        self.at = [self.last[:n], (self.last[:n] * 0x9E3779B1 + self.before[:n] * 0x85EBCA6B >> 7) & ((1 << 18) - 1)]
        self.trusted = [trust.take(at) for trust, at in zip(self.trust, self.at, strict=True)]
        self.context = self.trusted[0] * (CONFIDENT + 1) + self.trusted[1]
        share = 1 + self.seen * ((1 << CHOICE_BITS) - 3) // self.seen.sum(axis=1, keepdims=True)
        starts = np.zeros((len(share), 4), np.int64)
        np.cumsum(share, axis=1, out=starts[:, 1:])
        self.expected = [guess.take(at) for guess, at in zip(self.guess, self.at, strict=True)]
        return *self.expected, starts.take(self.context, axis=0)

    def update(self, ids: np.ndarray, choice: np.ndarray) -> None:
        self.seen += np.bincount(self.context * 3 + choice, minlength=self.seen.size).reshape(-1, 3)
        for k, (at, expected, trusted) in enumerate(zip(self.at, self.expected, self.trusted, strict=True)):
            right = expected == ids
            self.trust[k][at] = np.where(right, np.minimum(trusted + 1, CONFIDENT), trusted >> 1)
            self.guess[k][at] = np.where(right | (trusted > 1), expected, ids)
        self.before[: len(ids)] = self.last[: len(ids)]
        self.last[: len(ids)] = ids
        self.recent.append(ids)
        if len(self.recent) == self.wait:
            self.wait = min(32, 2 * self.wait)
            self.renew()


def lane_sizes(n: int) -> np.ndarray:
    """How many of ``n`` ids each lane has; longer lanes come first."""
    lanes = max(1, min(LANES, n // 256))
    return n // lanes + (np.arange(lanes) < n % lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """A block of up to ``BLOCK`` ids (0 to 2^21 - 1)."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids):
        return struct.pack("<III", 0, 0, 0)
    size = int(ids.max()) + 1
    if size > 1 << (ID_BITS - 1):
        raise ValueError("ids of 2^21 and more are not supported")
    sizes = lane_sizes(len(ids))
    first, lanes = sizes.cumsum() - sizes, len(sizes)
    model = Model(lanes, size)
    low, width = np.zeros(lanes, U), np.full(lanes, (1 << 63) - 1, U)
    words, used = np.zeros((lanes, int(sizes[0]) * 2 + 4), U), np.zeros(lanes, np.int64)

    def put(which: np.ndarray, start: np.ndarray, share: np.ndarray, bits: int) -> None:
        unit = width[which] >> U(bits)
        low[which] += unit * start.astype(U)
        width[which] = unit * share.astype(U)
        full = which[width[which] <= LOW]
        words[full, used[full]] = low[full] >> U(31)  # 32 bits, and above them a carry to the word before
        used[full] += 1
        low[full] = (low[full] & LOW) << U(32)
        width[full] <<= U(32)

    every = np.arange(lanes)
    for step in range(int(sizes[0])):
        n = lanes if step < sizes[-1] else int((sizes > step).sum())
        now = ids[first[:n] + step].astype(np.int64)
        one, two, starts = model.predict(n)
        choice = np.where(two == now, 2, np.where(one == now, 1, 0))
        begin = starts[every[:n], choice]
        put(every[:n], begin, starts[every[:n], choice + 1] - begin, CHOICE_BITS)
        rest = np.flatnonzero(choice == 0)
        begin = model.starts[now[rest]]
        put(rest, begin, model.starts[now[rest] + 1] - begin, ID_BITS)
        model.update(now, choice)
    words[every, used] = low >> U(31)
    words[every, used + 1] = (low & LOW) << U(1)
    used += 2
    for k in range(int(used.max()) - 1, 0, -1):
        words[:, k - 1] += words[:, k] >> U(32)
    data = (words & U(0xFFFFFFFF)).astype("<u4")[np.arange(words.shape[1]) < used[:, None]]
    return struct.pack("<III", len(ids), size, zlib.crc32(ids)) + used.astype("<u4").tobytes() + data.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; a checksum that doesn't match is an error."""
    total, size, checksum = struct.unpack_from("<III", block)
    ids = np.zeros(total, "<u4")
    if not total:
        return ids
    sizes = lane_sizes(total)
    first, lanes = sizes.cumsum() - sizes, len(sizes)
    used = np.frombuffer(block, "<u4", lanes, 12).astype(np.int64)
    words = np.zeros((lanes, int(used.max()) + 2), U)
    words[np.arange(words.shape[1]) < used[:, None]] = np.frombuffer(block, "<u4", offset=12 + 4 * lanes)
    value = words[:, 0] << U(31) | words[:, 1] >> U(1)
    words[:, :-1] = (words[:, :-1] & U(1)) << U(31) | words[:, 1:] >> U(1)  # later words follow at an offset of a bit
    model, width, at = Model(lanes, size), np.full(lanes, (1 << 63) - 1, U), np.ones(lanes, np.int64)

    def fraction(which: np.ndarray, bits: int) -> np.ndarray:
        return np.minimum(value[which] // (width[which] >> U(bits)), U((1 << bits) - 1)).astype(np.int64)

    def take(which: np.ndarray, start: np.ndarray, share: np.ndarray, bits: int) -> None:
        unit = width[which] >> U(bits)
        value[which] -= unit * start.astype(U)
        width[which] = unit * share.astype(U)
        empty = which[width[which] <= LOW]
        value[empty] = value[empty] << U(32) | words[empty, np.minimum(at[empty], words.shape[1] - 1)]
        at[empty] += 1
        width[empty] <<= U(32)

    every = np.arange(lanes)
    for step in range(int(sizes[0])):
        n = lanes if step < sizes[-1] else int((sizes > step).sum())
        one, two, starts = model.predict(n)
        where = fraction(every[:n], CHOICE_BITS)
        choice = (where >= starts[:, 1]).astype(np.int64) + (where >= starts[:, 2])
        begin = starts[every[:n], choice]
        take(every[:n], begin, starts[every[:n], choice + 1] - begin, CHOICE_BITS)
        now = np.where(choice == 2, two, one)
        rest = np.flatnonzero(choice == 0)
        found = np.searchsorted(model.starts, fraction(rest, ID_BITS), side="right") - 1
        now[rest] = found = np.minimum(found, size - 1)  # beyond the last id only in a damaged block
        take(rest, model.starts[found], model.starts[found + 1] - model.starts[found], ID_BITS)
        ids[first[:n] + step] = now
        model.update(now, choice)
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block doesn't match its checksum")
    return ids
