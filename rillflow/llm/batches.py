"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts are handled in runs of about this many bytes, whatever the batch holds.
RUN_BYTES = 8 << 20


def text_runs(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece stay near ``limit`` bytes; one longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes.astype(np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            yield batch.slice(start, stop - start)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | dict], schema: StructType | str,
              column: str = "text") -> DataFrame:
    """Apply ``function`` to bounded runs of rows; it returns the new columns of each run."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, column):
            yield pa.RecordBatch.from_pydict(function(run))

    return df.mapInArrow(each, schema)


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text: runs of anything but space, tab, line feed, vertical tab, form feed and return."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hashes(items: list[bytes]) -> np.ndarray:
    """64-bit hashes of byte strings."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


#: Odd multipliers that make a window's hash depend on the order of its words.
_ORDER = np.array([int.from_bytes(xxhash.xxh3_128_digest(b"%d" % i)[:8], "big") | 1 for i in range(64)], np.uint64)


def window_hashes(hashed: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each window of ``size`` consecutive items; empty if there are fewer items."""
    n = len(hashed) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashed[:n] * _ORDER[0]
    for i in range(1, size):
        out += hashed[i:i + n] * _ORDER[i]
    return out ^ (out >> np.uint64(29))
