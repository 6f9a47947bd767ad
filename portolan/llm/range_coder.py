"""Adaptive context-mixing range coder for token ids, many blocks at a time.

The ids are cut into blocks that are coded apart, each from reset state and with its own
checksum. Within a block, the id after the last two ids and the id after the last one are
predicted from what followed them before; adaptive weights, kept by how reliable the two
predictions have been, share the code range among them and the order-0 distribution of the
ids, which is counted beforehand and stored in front, with a checksum too. All blocks advance together, one id
at a time, as numpy lanes.
"""

from __future__ import annotations

import zlib

import numpy as np

_LANES, _LONGEST, _SHORTEST = 4096, 1024, 128
_PAIR_SLOTS, _SINGLE_SLOTS = 1024, 512
_ONE32, _LOW32, _S12, _S16, _S32 = (np.uint64(x) for x in (1 << 32, (1 << 32) - 1, 12, 16, 32))


class _Model:
    """Predictions and weights of every lane, reset."""

    def __init__(self, lanes: int):
        self.pairs, self.singles = np.zeros(lanes * _PAIR_SLOTS, np.int32), np.zeros(lanes * _SINGLE_SLOTS, np.int32)
        self.pair_weight, self.single_weight = np.full(lanes * 32, 1024, np.int32), np.full(lanes * 32, 1024, np.int32)
        self.lane = np.arange(lanes)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def predict(self, n: int) -> None:
        """For the first ``n`` lanes: the two predicted ids and their shares of 4096."""
        lane, last = self.lane[:n], self.last[:n]
        self.at_pair = lane * _PAIR_SLOTS + ((last * 40503 + self.before[:n] * 30011) >> 5 & _PAIR_SLOTS - 1)
        self.at_single = lane * _SINGLE_SLOTS + (last & _SINGLE_SLOTS - 1)
        self.pair, self.single = self.pairs[self.at_pair], self.singles[self.at_single]
        self.by_pair, self.by_single = self.pair & 0xFFFF, self.single & 0xFFFF
        self.context = lane * 32 + (self.pair >> 16) * 8 + (self.single >> 16) * 2 + (self.by_pair == self.by_single)
        self.pair_now, self.single_now = self.pair_weight[self.context], self.single_weight[self.context]
        self.pair_share = np.maximum(self.pair_now, 1)
        self.single_share = np.maximum((4096 - self.pair_share) * self.single_now >> 12, 1)

    def learn(self, ids: np.ndarray, pair_hit: np.ndarray, single_hit: np.ndarray) -> None:
        """Move the weights towards what was right, and remember what followed."""
        n = len(ids)
        self.pair_weight[self.context] = self.pair_now + ((pair_hit * 4096 - self.pair_now) >> 5)
        self.single_weight[self.context] = self.single_now + ((single_hit * 4096 - self.single_now) >> 5) * ~pair_hit
        for table, at, held, guess in (
            (self.pairs, self.at_pair, self.pair, self.by_pair),
            (self.singles, self.at_single, self.single, self.by_single),
        ):
            surer = np.minimum(held + 65536, guess + 3 * 65536)
            table[at] = np.where(guess == ids, surer, np.where(held > 65535, held - 65536, ids))
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _narrow(low, span, model, pair_hit, single_hit, start0, size0):
    """The part of each lane's range that stands for its id."""
    both = model.pair_share + model.single_share
    start = np.where(pair_hit, 0, np.where(single_hit, model.pair_share, both)).astype(np.uint64)
    size = np.where(pair_hit, model.pair_share, np.where(single_hit, model.single_share, 4096 - both)).astype(np.uint64)
    unit = span >> _S12
    low, span = low + unit * start, unit * size
    unit = span >> _S16
    return low + unit * start0, unit * size0


def _settle(low, span):
    """Ranges below 32 bits whose leading word is settled, cut at the next word's start where it isn't."""
    at = np.flatnonzero(span < _ONE32)
    start, size = low[at], span[at]
    return at, start, np.where((start ^ (start + size)) < _ONE32, size, (~start + np.uint64(1)) & _LOW32)


def _order0(ids: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each id's share of 65536; the entry after the last id stands for the whole."""
    size = np.zeros(65537, np.uint64)
    size[ids] = shares
    start = np.concatenate([[0], np.cumsum(size)[:-1]]).astype(np.uint64)
    start[65536], size[65536] = 0, 65536
    return start, size


def _lanes(total: int, block: int) -> np.ndarray:
    lengths = np.full(-(-total // block), block)
    if total % block:
        lengths[-1] = total % block
    return lengths


def encode_ids(ids: np.ndarray) -> bytes:
    """Code ids from 0 to 65535. Any number of them, none included."""
    total = len(ids)
    if not total:
        return _sealed(np.zeros(3, "<u4").tobytes())
    counts = np.bincount(ids, minlength=65536)
    present = np.flatnonzero(counts)
    shares = 1 + counts[present] * (65536 - len(present)) // total
    shares[np.argmax(shares)] += 65536 - shares.sum()
    start0, size0 = _order0(present, shares)
    block = min(_LONGEST, max(_SHORTEST, -(-total // _LANES)))
    lengths = _lanes(total, block)
    lanes = np.zeros((len(lengths), block), np.int64)
    lanes.ravel()[:total] = ids
    model, used = _Model(len(lengths)), np.zeros(len(lengths), np.int64)
    low, span = np.zeros(len(lengths), np.uint64), np.full(len(lengths), 0xFFFFFFFFFFFFFFFF, np.uint64)
    out = np.zeros((len(lengths), block + 2), "<u4")
    for step in range(block):
        n = len(lengths) - (step >= lengths[-1])
        if not n:
            break
        x = lanes[:n, step]
        model.predict(n)
        pair_hit = x == model.by_pair
        single_hit = (x == model.by_single) & ~pair_hit
        y = np.where(pair_hit | single_hit, 65536, x)
        low[:n], span[:n] = _narrow(low[:n], span[:n], model, pair_hit, single_hit, start0[y], size0[y])
        at, start, size = _settle(low[:n], span[:n])
        out[at, used[at]] = start >> _S32
        used[at] += 1
        low[at], span[at] = start << _S32, size << _S32
        model.learn(x, pair_hit, single_hit)
    every = np.arange(len(lengths))
    out[every, used], out[every, used + 1] = low >> _S32, low & _LOW32
    used += 2
    blocks = [row[:n].tobytes() for row, n in zip(out, used)]
    head = np.array([total, block, len(present)], "<u4").tobytes()
    table = present.astype("<u2").tobytes() + (shares - 1).astype("<u2").tobytes()
    sums = np.array([zlib.crc32(b) for b in blocks], "<u4").tobytes()
    return _sealed(b"".join([head, table, used.astype("<u4").tobytes(), sums])) + b"".join(blocks)


def _sealed(front: bytes) -> bytes:
    """What stands before the blocks, led by its length and a checksum of both."""
    length = np.array([len(front)], "<u4").tobytes()
    return length + np.array([zlib.crc32(length + front)], "<u4").tobytes() + front


def _opened(data: bytes) -> tuple[bytes, int]:
    """What ``_sealed`` was given, and where the blocks start."""
    end = 8 + int.from_bytes(data[:4], "little")
    if len(data) < 8 or zlib.crc32(data[:4] + data[8:end]) != int.from_bytes(data[4:8], "little"):
        raise ValueError("the front of a token file is damaged")
    return data[8:end], end


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` was given; ``ValueError`` if any byte is damaged."""
    front, at = _opened(data)
    total, block, present = np.frombuffer(front, "<u4", 3).astype(np.int64)
    if not total:
        return np.zeros(0, np.int64)
    table = np.frombuffer(front, "<u2", 2 * present, 12).astype(np.int64)
    start0, size0 = _order0(table[:present], table[present:] + 1)
    slot = np.repeat(table[:present], table[present:] + 1)
    lengths = _lanes(total, block)
    used, sums = np.frombuffer(front, "<u4", 2 * len(lengths), 12 + 4 * present).astype(np.int64).reshape(2, -1)
    words = np.zeros((len(lengths), used.max() + 1), np.uint64)
    for lane, (n, checksum) in enumerate(zip(used, sums)):
        coded = data[at : at + 4 * n]
        if zlib.crc32(coded) != checksum:
            raise ValueError(f"block {lane} of a token file is damaged")
        words[lane, :n] = np.frombuffer(coded, "<u4")
        at += 4 * n
    model, read = _Model(len(lengths)), np.full(len(lengths), 2)
    low, span = np.zeros(len(lengths), np.uint64), np.full(len(lengths), 0xFFFFFFFFFFFFFFFF, np.uint64)
    code = words[:, 0] << _S32 | words[:, 1]
    found = np.zeros((len(lengths), block), np.int64)
    for step in range(block):
        n = len(lengths) - (step >= lengths[-1])
        if not n:
            break
        model.predict(n)
        place = ((code[:n] - low[:n]) // (span[:n] >> _S12)).astype(np.int64)
        pair_hit = place < model.pair_share
        both = model.pair_share + model.single_share
        single_hit = (place < both) & ~pair_hit
        miss = np.flatnonzero(place >= both)
        unit = span[miss] >> _S12
        rest = unit * (4096 - both[miss]).astype(np.uint64)
        inner = (code[miss] - low[miss] - unit * both[miss].astype(np.uint64)) // (rest >> _S16)
        x = np.where(pair_hit, model.by_pair, model.by_single).astype(np.int64)
        x[miss] = slot[inner.astype(np.int64)]
        y = np.full(n, 65536)
        y[miss] = x[miss]
        low[:n], span[:n] = _narrow(low[:n], span[:n], model, pair_hit, single_hit, start0[y], size0[y])
        at, start, size = _settle(low[:n], span[:n])
        code[at] = code[at] << _S32 | words[at, read[at]]
        read[at] += 1
        low[at], span[at] = start << _S32, size << _S32
        model.learn(x, pair_hit, single_hit)
        found[:n, step] = x
    return found.ravel()[:total]
