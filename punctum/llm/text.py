"""Array-wise handling of many texts at once: bytes, words, lines and their hashes.

Texts of one Arrow batch are looked at as one flat array of UTF-8 bytes.  Words and
lines are spans of that array, so that splitting, counting and hashing them are array
operations instead of loops over texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space that separates words: tab, line feed, vertical tab, form feed,
#: carriage return and blank.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LANE_MASK = np.array([0] + [(1 << (8 * n)) - 1 for n in range(1, 9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def flat_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each text starts and ends.

    A null text counts as empty.  ``lower`` turns A-Z into a-z.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return (_LOWER[flat] if lower else flat), offsets - offsets[0]


def _edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside``, broken at the borders of texts."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(inside))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more at the end)."""
    starts, ends = _edges(~SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all non-empty lines, and the index of each text's first line."""
    starts, ends = _edges(data != 10, offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes (uint64), from eight bytes at a time."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    size = ends - starts
    per = (size + 7) >> 3
    first = np.cumsum(per) - per
    if len(first) == int(per.sum()):  # no span is longer than one lane
        mixed = _mixed(lanes[starts] & _LANE_MASK[size]) * _ODD
    else:
        lane = np.arange(int(per.sum())) - np.repeat(first, per)
        left = np.minimum(np.repeat(size, per) - 8 * lane, 8)
        value = _mixed(lanes[np.repeat(starts, per) + 8 * lane] & _LANE_MASK[left])
        factors = _mixed((np.arange(int(per.max()), dtype=np.uint64) + np.uint64(1)) * _ODD) | np.uint64(1)
        factors[0] = _ODD
        mixed = np.add.reduceat(value * factors[lane], first)
    return _mixed(mixed + size.astype(np.uint64) * _MIX)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct hash, and for every hash the number of the distinct one that it equals."""
    which = np.asarray(pa.array(hashes).dictionary_encode().indices)
    where = np.empty(int(which.max(initial=-1)) + 1, np.int64)
    where[which] = np.arange(len(which))
    return where, which


class RememberedIds:
    """The token ids of pieces of text, kept from batch to batch, as words come again and again.

    With more than ``limit`` pieces, memory starts anew.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.count = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def look_up(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
                ) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` those of each piece begin, and how many it has.

        ``encode`` gets the places of pieces not met before, and returns ids, where those of each piece
        begin among them, and how many each has.
        """
        if len(self.hashes) > self.limit:
            self._forget()
        hashes, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = (np.append(self.hashes, np.uint64(0))[at] != hashes) | (at == len(self.hashes))
        if new.any():
            ids, begin, count = encode(where[new])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.begin = np.insert(self.begin, at[new], begin + len(self.ids))
            self.count = np.insert(self.count, at[new], count)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at = np.searchsorted(self.hashes, hashes)
        return self.begin[at][which].astype(np.int64), self.count[at][which].astype(np.int64)


def _mixed(value: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64-bit values."""
    value = value ^ (value >> np.uint64(32))
    value = value * _MIX
    value ^= value >> np.uint64(29)
    value *= _ODD
    value ^= value >> np.uint64(32)
    return value


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of all spans, one after the other."""
    total = int(sizes.sum())
    if not total:
        return values[:0]
    return values[np.arange(total) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``; zero for an empty range."""
    run = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return run[first[1:]] - run[first[:-1]]
