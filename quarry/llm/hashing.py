"""Vectorised 64-bit hashes of words, word runs and byte runs of Arrow text.

Spark hands whole texts to Python as Arrow buffers. These helpers hash every word
or every run of bytes of such a buffer with a few NumPy passes, so that no
Python object is made per word. Hashes are polynomial prefix sums modulo 2**64
over tables drawn from a fixed seed: equal content has equal hashes in every task,
and a run's hash does not depend on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
# The bytes between words: space and 0x09-0x0D.
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Roller:
    """Hashes of arbitrary runs of a sequence, from one pass of prefix sums."""

    def __init__(self, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.table = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(rng.integers(1 << 40, 1 << 62)) * 8 + 5
        self._up = np.ones(1, dtype=np.uint64)
        self._down = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, 1 << 16)
            for name, base in (("_up", self.base), ("_down", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base & _MASK, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self._up, self._down

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums of ``values`` (bytes or 64-bit hashes), one longer than them."""
        up, _ = self._powers(len(values) + 1)
        weighed = self.table[values] if values.dtype == np.uint8 else values * np.uint64(0x9E3779B97F4A7C15)
        weighed = weighed * up[: len(values)]
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(weighed, out=out[1:])
        return out

    def runs(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each run ``[start, end)``; equal runs have equal hashes."""
        _, down = self._powers(len(sums))
        return mix((sums[ends] - sums[starts]) * down[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its ``n + 1`` offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(batches, column: str, most_bytes: int = 4 << 20, most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``most_bytes`` in each.

    A single longer text makes a slice of its own; texts are never cut.
    """
    for batch in batches:
        _, ends = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(int(np.searchsorted(ends, ends[at] + most_bytes, side="right")) - 1, at + 1)
            to = min(to, at + most_rows)
            yield batch.slice(at, to - at)
            at = to
        # Workers outlive their tasks: what one batch needed isn't kept from the next stage.
        pa.default_memory_pool().release_unused()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text.

    A word is a run of bytes other than space and 0x09-0x0D within one text.
    """
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _IS_SPACE[data]
    first = ~gap[1:-1] & gap[:-2]
    last = ~gap[1:-1] & gap[2:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cut = cuts[~gap[1:-1][cuts] & ~gap[1:-1][cuts - 1]]
    first[cut] = True
    last[cut - 1] = True
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, stops, np.searchsorted(starts, ends)
