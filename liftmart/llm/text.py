"""Texts of an Arrow batch as one byte array, and words and hashes over it.

A *word* is a run of bytes other than space and the ASCII controls 9 to 13.
All hashes are 64-bit and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts worked on at once; a longer text is still taken whole.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins and the last one ends. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def slices(data: np.ndarray, bounds: np.ndarray, most: int = 1 << 20, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes, ``most`` texts each: first and last text (exclusive), their bytes and bounds."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, first + most)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def strings(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The reverse of ``utf8``: an Arrow column of ``pa.string()`` or ``pa.binary()``."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data.tobytes())])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end (exclusive), and the number of words before each text and in all."""
    inside = ~SPACE[data]
    begins, lasts = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(bounds))
    begins[bounds[full]] = inside[bounds[full]]
    lasts[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(lasts) + 1, np.searchsorted(starts, bounds)


def mixed(keys: np.ndarray) -> np.ndarray:
    """The keys with every bit depending on every other; no two keys become equal."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class RangeHash:
    """Hashes of any byte ranges of ``data``: equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.shifts = powers(INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shifts[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position that has so many after it."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.shifts[:count])


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` word hashes from each position that has so many after it."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for j in range(length):
        out = out * np.uint64(BASE) + hashes[j : j + count]
    return mixed(out)


def whole_runs(before: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``runs``, whether the run lies in one text; ``before`` as ``words`` gives it."""
    count = max(0, int(before[-1]) - length + 1)
    ends = np.repeat(before[1:], np.diff(before))[:count]
    return np.arange(count) + length <= ends


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a range of ``length`` that begins at one of ``starts``."""
    edges = np.bincount(starts, minlength=total + 1) - np.bincount(starts + length, minlength=total + 1)[: total + 1]
    return np.cumsum(edges[:total]) > 0


def shingles(hashes: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words in one text, and its text; a shorter text's words are one run."""
    whole = np.flatnonzero(whole_runs(before, size))
    counts = np.diff(before)
    text = np.repeat(np.arange(len(counts)), counts)
    keys, texts = [runs(hashes, size)[whole]], [text[whole]]
    for short in range(1, size):
        at = np.flatnonzero(counts == short)
        run = np.full(len(at), short, np.uint64)
        for j in range(short):
            run = run * np.uint64(BASE) + hashes[before[at] + j]
        keys.append(mixed(run))
        texts.append(at)
    texts = np.concatenate(texts)
    order = np.argsort(texts, kind="stable")
    return np.concatenate(keys)[order], texts[order]
