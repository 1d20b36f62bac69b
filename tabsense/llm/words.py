"""Reading text columns inside Arrow tasks, and fingerprints of stretches of text.

A word, throughout this package, is a run of bytes other than space and the
control characters 9 to 13; ``bytes.split`` cuts at exactly those bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The texts of a column as UTF-8 bytes, without decoding them."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that the Python objects made from a batch of long texts stay few."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def portions(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Smaller batches, each with at most ``most_bytes`` of text in ``column`` or a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + most_bytes, "right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, one for each number."""
    numbers = (numbers + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(31)


def fingerprints(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, the 64-bit fingerprints of all stretches of so many symbols."""
    levels = [mixed(symbols)]
    size = 1
    while 2 * size <= min(longest, len(symbols)):
        last = levels[-1]
        levels.append(mixed(last[:-size] * np.uint64(0xD6E8FEB86659FD93) ^ last[size:]))
        size *= 2
    return levels


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    width = min(width, len(values))
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])
