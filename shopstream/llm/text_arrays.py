"""Whole Arrow batches of text as flat arrays: words, lines and shingles without a loop per row.

A word is a longest run of bytes other than the space and the control characters
9 to 13.  Hashes depend only on the bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KEYS = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, name: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most about ``most`` bytes of text each, or one row."""
    column = batch.column(batch.schema.get_field_index(name))
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the number of words before it (and a last total)."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the non-empty, ordered, disjoint byte spans."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
    values = data[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(values * _KEYS[within & 1023], before) + lengths.astype(np.uint64))


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 48-bit hash and count of each distinct run of ``width`` words, by row and hash.

    A text of fewer words is one shorter run; a text without words has none.
    """
    data, offsets = flat(column)
    starts, ends, bounds = words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = span_hashes(data, starts, ends)
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][row] - np.arange(len(starts))
    total = np.zeros(len(starts), np.uint64)
    for j in range(width):
        part = hashes[j:] * _KEYS[j]
        total[: len(part)] += np.where(left[: len(part)] > j, part, np.uint64(0))
    whole = (left >= width) | (left == counts[row])
    keys = np.sort((row[whole].astype(np.uint64) << np.uint64(48)) | (mix(total[whole]) >> np.uint64(16)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    found = keys[first]
    return (found >> np.uint64(48)).astype(np.int64), found & np.uint64(2**48 - 1), np.diff(np.append(first, len(keys)))
