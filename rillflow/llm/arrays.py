"""Sorted arrays of 64-bit keys, counted by Spark and stored as plain files that workers map into memory.

Keys must be spread evenly over all 64-bit numbers, as hashes are.  Their leading
bits name a shard, so shards are equally large, and one follows the other in order.
Every task first counts the keys of its own texts, so a frequent key crosses the
network once per task.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

#: Columns in which counted keys travel: one row per task's share of a shard.
SHARE = "shard int, keys binary, counts binary"


def share_rows(keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Cut sorted keys into one row per shard."""
    shards = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    present, starts = np.unique(shards, return_index=True)
    edges = zip(starts, [*starts[1:], len(keys)])
    parts = [(keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for a, b in edges]
    return pa.RecordBatch.from_pydict({
        "shard": pa.array(present, pa.int32()), "keys": pa.array([k for k, _ in parts], pa.binary()),
        "counts": pa.array([c for _, c in parts], pa.binary())})


def merged(shares: pa.Table, values: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys of a shard and the sums of their counts; ``values`` counts for each key."""
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in shares.column("keys").to_pylist()])
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in shares.column("counts").to_pylist()]).reshape(-1, values)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts, axis=0)


def store(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array below a folder that all machines share; a repeated task replaces the file as a whole."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(array))
    files.move(draft, f"{path}/{name}")


def load(folder: str, name: str, kind: type) -> np.ndarray:
    """Map a stored array into memory; a file in a remote store is first copied to a nameless local file."""
    files, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if not files.get_file_info(path).size:
        return np.empty(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.TemporaryFile() as own, files.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            own.write(block)
        own.flush()
        return np.memmap(own, kind, "r")


class Shards:
    """Stored arrays of all shards, mapped when first needed."""

    def __init__(self, folder: str, bits: int, sizes: list[int] = ()):
        self.folder, self.bits = folder, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.open: dict[tuple[str, int], np.ndarray] = {}

    def array(self, name: str, shard: int, kind: type) -> np.ndarray:
        if (name, shard) not in self.open:
            self.open[name, shard] = load(self.folder, f"{name}-{shard}", kind)
        return self.open[name, shard]

    def parts(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The shards that sorted keys fall into, with the keys' places."""
        shards = (sorted_keys >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(sorted_keys), np.int64)
        present, starts = np.unique(shards, return_index=True)
        for shard, a, b in zip(present.tolist(), starts, [*starts[1:], len(sorted_keys)]):
            yield shard, slice(a, b)

    def find(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Place of each key in the order of all stored keys, or -1."""
        out = np.full(len(sorted_keys), -1, np.int64)
        for shard, part in self.parts(sorted_keys):
            stored = self.array("keys", shard, np.uint64)
            if len(stored):
                at = np.minimum(np.searchsorted(stored, sorted_keys[part]), len(stored) - 1)
                out[part] = np.where(stored[at] == sorted_keys[part], at + self.starts[shard], -1)
        return out

    def counts(self, sorted_keys: np.ndarray) -> np.ndarray:
        """The stored 32-bit count of each key, zero for those that are not stored."""
        out = np.zeros(len(sorted_keys), np.int64)
        for shard, part in self.parts(sorted_keys):
            stored = self.array("keys", shard, np.uint64)
            if len(stored):
                at = np.minimum(np.searchsorted(stored, sorted_keys[part]), len(stored) - 1)
                out[part] = np.where(stored[at] == sorted_keys[part], self.array("counts", shard, np.uint32)[at], 0)
        return out

    def values(self, name: str, places: np.ndarray, kind: type, width: int = 1) -> np.ndarray:
        """Stored values at places as ``find`` gives them, zero where there is none."""
        out = np.zeros((len(places), width), kind)
        shards = np.searchsorted(self.starts, places, "right") - 1
        for shard in np.unique(shards[places >= 0]).tolist():
            here = np.flatnonzero((shards == shard) & (places >= 0))
            out[here] = self.array(name, shard, kind).reshape(-1, width)[places[here] - self.starts[shard]]
        return out if width > 1 else out[:, 0]
