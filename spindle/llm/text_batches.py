"""Arrow batches of documents as NumPy arrays: bytes, words and their hashes.

Operators that look at every word or byte work on slices of bounded size, so a
task's memory doesn't follow the number of rows in a batch.  A single document
longer than the bound is a slice of its own.

Hashes are 64-bit and equal in every process: a prefix sum of table values times
powers of an odd base gives the hash of any substring in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text in a slice.
SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Space, tab, newline, vertical tab, form feed and carriage return part words.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    step = base
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(step)])
        step = step * step % (1 << 64)
    return out[:n]


_cache: dict[str, np.ndarray] = {"up": _powers(_BASE, 1 << 12), "down": _powers(_INVERSE, 1 << 12)}


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_cache["up"]) >= n:
        return _cache["up"], _cache["down"]
    up, down = _powers(_BASE, n), _powers(_INVERSE, n)
    if n <= 2 * SLICE_BYTES:  # those of one very long text are not kept
        _cache["up"], _cache["down"] = up, down
    return up, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class RunHashes:
    """Hashes of runs of ``values`` (unsigned 64-bit), each from its start to its end."""

    def __init__(self, values: np.ndarray):
        up, self.down = _grown(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


class Slice:
    """Some documents of a batch: ``data`` holds their bytes back to back, ``at`` where each begins."""

    def __init__(self, data: np.ndarray, at: np.ndarray, first: int):
        self.data, self.at, self.first = data, at, first
        self.n = len(at) - 1

    def byte_values(self) -> np.ndarray:
        return _TABLE[self.data]

    def words(self, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the index of its document; runs without white space are words."""
        solid = ~_SPACE[self.data if data is None else data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        cuts = self.at[1:-1][(self.at[1:-1] > 0) & (self.at[1:-1] < len(solid))]
        begins[cuts] = solid[cuts]
        ends[cuts - 1] = solid[cuts - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(self.at, starts, "right") - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of up to ``limit`` bytes; a null text is an empty one."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last


def counts_by(index: np.ndarray, n: int) -> np.ndarray:
    """How often each of 0 to ``n`` - 1 occurs."""
    return np.bincount(index, minlength=n).astype(np.int64)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the given ranges."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's bigint."""
    return x.view(np.int64)
