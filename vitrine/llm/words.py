"""Words of whole text columns as numpy arrays, for use inside Arrow tasks.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Those
separators never occur inside a multi-byte UTF-8 character, so the work is done on the UTF-8
bytes that Arrow holds, without a Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = (9, 10, 11, 12, 13, 32)
CHUNK_BYTES = 1 << 20
# An odd multiplier and its inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


# A random 64-bit value for each byte, and the same with A-Z read as a-z.
_BYTES = mix64(np.arange(1, 257, dtype=np.uint64))
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False


@dataclass
class Words:
    """The words of a column: ``first[r]`` to ``first[r + 1]`` are those of row ``r``."""

    data: np.ndarray    # UTF-8 bytes of all rows
    rows: np.ndarray    # byte offset of each row, and the end
    first: np.ndarray   # index of each row's first word, and the number of words
    start: np.ndarray   # byte offset of each word
    end: np.ndarray     # byte offset after each word
    hash: np.ndarray    # 64-bit hash of each word

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offset in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[rows[0]:rows[-1]], rows - rows[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every row; ``lower`` hashes A-Z as a-z."""
    data, rows = text_bytes(column)
    values, starts, ends, hashes = _LOWER if lower else _BYTES, [], [], []
    power, inverse = powers(_BASE, CHUNK_BYTES + 1), powers(_INVERSE, CHUNK_BYTES + 1)
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    at = 0
    while at < len(data):
        stop = min(at + CHUNK_BYTES, len(data))
        while stop < len(data) and _IS_WORD[data[stop]] and not edge[stop]:
            ahead = ~_IS_WORD[data[stop:stop + 4096]] | edge[stop:stop + 4096][:len(data) - stop]
            stop += int(ahead.argmax()) if ahead.any() else len(ahead)
        part, cut = data[at:stop], edge[at:stop + 1]
        if len(part) >= len(power):
            power, inverse = powers(_BASE, len(part) + 1), powers(_INVERSE, len(part) + 1)
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = _IS_WORD[part]
        start = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[:-1]))
        end = np.flatnonzero(word[:-1] & (~word[1:] | cut))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * power[:len(part)], out=total[1:])
        hashes.append(mix64((total[end] - total[start]) * inverse[start]))
        starts.append(start + at)
        ends.append(end + at)
        at = stop
    start = np.concatenate(starts) if starts else np.empty(0, np.int64)
    end = np.concatenate(ends) if ends else np.empty(0, np.int64)
    found = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    return Words(data, rows, np.searchsorted(start, rows), start, end, found)


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by the index of its first word.

    Runs are taken over the whole array; callers leave out those that cross a row's end.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix64(hashes, seed + 1) * powers(_BASE, len(hashes)), out=total[1:])
    return mix64((total[size:] - total[:count]) * powers(_INVERSE, count), seed)


def pieces(column: pa.Array, max_bytes: int = 8 << 20) -> list[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each (a longer single row stands alone)."""
    _, rows = text_bytes(column)
    out, begin = [], 0
    while begin < len(rows) - 1:
        end = int(np.searchsorted(rows, rows[begin] + max_bytes, side="right")) - 1
        end = max(end, begin + 1)
        out.append((begin, end))
        begin = end
    return out
