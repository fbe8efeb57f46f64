"""Whole batches of texts as numpy arrays: characters, words and hashed features.

Texts come from Arrow columns without a Python object per word, and every
function works on all texts of a batch at once.  Hashes depend on the text
alone, never on its neighbours in a batch or on the worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once (a longer text is taken alone), which bounds a worker's memory.
CHUNK_BYTES = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that part words: white space, or all ASCII signs but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BASE = 0x100000001B3


def slices(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of rows with up to ``most`` in sum, one row at least."""
    ends, at = np.cumsum(lengths), 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield slice(at, to)
        at = to


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Row range, UTF-8 bytes and text boundaries (one more than rows) of each chunk; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    for rows in slices(np.asarray(pc.binary_length(texts)), most):
        part = texts[rows]
        _, offsets, data = part.buffers()
        bounds = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        yield rows, data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * ODD
    return hashes ^ (hashes >> np.uint64(29))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` and its inverse to the powers from 0 to ``size``."""
    each = (np.full(size + 1, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    found = []
    for factors in each:
        factors[0] = 1
        found.append(np.multiply.accumulate(factors, out=factors))
    return tuple(found)


#: Kept by a worker for chunks of the usual size; a longer text has powers of its own, freed with it.
usual_powers = lru_cache(maxsize=1)(powers)


class Ranges:
    """Hashes of any byte ranges of a chunk, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        upward, self._inverses = usual_powers(CHUNK_BYTES) if len(data) <= CHUNK_BYTES else powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * upward[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class Words(Ranges):
    """The words of a chunk: start and end bytes, owning text, and their hashes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = WHITE_SPACE):
        super().__init__(data)
        self.data, self.bounds = data, bounds
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = gaps[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        inside = ~gap
        self.starts = np.flatnonzero(inside[1:-1] & (gap[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (gap[2:] | edge[1:])) + 1
        #: Index of each text's first word, and one past the last word of all.
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(bounds) - 1), self.counts)

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, whose values start at ``first[i]`` and end at ``first[i + 1]``."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
