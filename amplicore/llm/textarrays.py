"""Words and rolling hashes of whole Arrow text columns as NumPy arrays.

A text column is one UTF-8 buffer with offsets, so tokenising and hashing a
batch takes a few array operations and no Python objects per word. Hashes
are polynomials over random byte values modulo 2**64 with an odd base: the
hash of any slice follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed in chunks of about this many bytes, which stay in the CPU cache.
CHUNK_BYTES = 1 << 18

_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWERED_VALUES = _BYTE_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later chunks."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES * 2), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


class SliceHashes:
    """Hashes of arbitrary slices of one byte array; ``fold_case`` lower-cases A-Z first."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        values = (_LOWERED_VALUES if fold_case else _BYTE_VALUES)[data]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(data)), out=self.sums[1:])
        self.shift = _power(_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


def chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) of consecutive whole texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        row = upto


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every whitespace-separated word, and the first word of each text.

    Words never span texts. The third array has one entry per text and a last
    one with the number of words.
    """
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | first[:-1]))
    end = np.flatnonzero(inside & (~after | first[1:])) + 1
    return start, end, np.searchsorted(start, offsets)


def by_range(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """The range, out of ``n_ranges`` equal ones, that each 64-bit hash falls in."""
    return (((keys >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)).astype(np.int64)


def packed(keys: np.ndarray, columns: dict[str, np.ndarray], n_ranges: int) -> pa.RecordBatch:
    """One row per hash range that occurs: ``part`` and every column as packed bytes, sorted by key."""
    order = np.argsort(keys, kind="stable")
    part = by_range(keys[order], n_ranges)
    cut = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(cut[1:], len(part))
    out = {"part": pa.array(part[cut], pa.int64())}
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(cut, ends)], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def unpacked(blobs, dtype) -> np.ndarray:
    """The packed values of several rows as one array."""
    return np.frombuffer(b"".join(blobs), dtype)


def range_count(df) -> int:
    """Hash ranges for an exchange of packed values: four per input partition, so groups keep their size as data grows."""
    return 4 * max(2, df.rdd.getNumPartitions())
