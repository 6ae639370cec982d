"""Removal of passages of 50 bytes or more that an earlier document already has.

The suffixes of all texts are ordered only as far as 50 bytes, by radix passes from a
coarse digit to finer ones, and a suffix leaves as soon as it is alone in its group:

1. The first digit of a suffix is the smallest fingerprint of the 20-byte strings
   within its 50 bytes.  Neighbouring suffixes mostly share it, so they travel as one
   stretch, about one for every 16 bytes of text.
2. The second digit is the whole stretch.  Stretches that are equal in several
   documents need nothing more: only the smallest document keeps its bytes.
3. Where stretches differ although their first digits agree, as at the ends of a
   repeated passage, each suffix gets its full 50 bytes as last digit.

What is left in a common group are exactly the repeated 50-byte strings.  Each pass
sorts the shards of one digit as separate groups and stores the smallest document of
every repeated string as sorted arrays, which tasks map into memory to treat their own
texts.  Texts are never shuffled, and a passage that is in a third of all documents
reaches a shard once per task's piece of text.

Strings are compared by 64-bit hashes together with their digit.  Null counts as
empty.  Matches never cross documents or count within one; rows with equal ids are
one document in this respect.  Ids that are null come after all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.arrays import Shards, store
from rillflow.llm.batches import text_runs
from rillflow.session import scratch_path

LENGTH = 50
PART = 20
#: Suffixes whose 50 bytes have one 20-byte string in common: at most so many in a row.
REACH = LENGTH - PART + 1
PIECE_BYTES = 1 << 20
#: Bytes of text for which each pass has one shard.
SHARD_BYTES = 16 << 20
_RANDOM = np.random.default_rng(20).integers(0, 1 << 63, 300, np.uint64)
_BYTES, _ODD = _RANDOM[:256] * np.uint64(2) + (_RANDOM[:256] >> np.uint64(62)), _RANDOM[256:] * np.uint64(2) + np.uint64(1)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[20]
    x = (x ^ (x >> np.uint64(29))) * _ODD[21]
    return x ^ (x >> np.uint64(32))


def _joined(left: np.ndarray, right: np.ndarray, step: int, odd: int) -> np.ndarray:
    """Hashes of strings made of a left part and a right part ``step`` bytes further on."""
    n = len(right) - step
    return left[:n] * _ODD[odd] + right[step:]


class Stretches:
    """The suffixes of a piece of texts, in stretches that share their first digit."""

    def __init__(self, texts: list[str | None], docs: np.ndarray):
        raw = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
        self.sizes = np.array([len(x) for x in raw], np.int64)
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.ends = np.cumsum(self.sizes)
        empty = np.empty(0, np.int64)
        self.first = self.last = self.doc = empty
        self.digit = self.whole = self.strings = np.empty(0, np.uint64)
        n = len(self.bytes) - LENGTH + 1
        if n <= 0:
            return
        one = _BYTES[self.bytes]
        two = _joined(one, one, 1, 0)
        four = _joined(two, two, 2, 1)
        eight = _joined(four, four, 4, 2)
        sixteen = _joined(eight, eight, 8, 3)
        part = _joined(sixteen, four, 16, 4)
        part ^= part >> np.uint64(31)
        part *= _ODD[5]
        long = _joined(sixteen, sixteen, 16, 6)
        long ^= long >> np.uint64(31)
        self.strings = long[:n] * _ODD[7] + sixteen[32:32 + n] * _ODD[8] + two[48:48 + n]

        low = part
        for step in (1, 2, 4, 8):
            low = np.minimum(low[:-step], low[step:])
        low = np.minimum(low[:n], low[REACH - 16:REACH - 16 + n])

        begin = np.concatenate([[True], low[1:] != low[:-1]])
        starts = self.ends - self.sizes
        begin[starts[starts < n]] = True
        # A suffix with less than 50 bytes before the end of its text belongs to no stretch.
        cut = np.maximum(self.ends - LENGTH + 1, starts)
        begin[cut[cut < n]] = True
        first = np.flatnonzero(begin)
        last = np.concatenate([first[1:], [n]]) - 1
        owner = np.searchsorted(self.ends, first, "right")
        valid = first + LENGTH <= self.ends[owner]
        first, last, owner = first[valid], last[valid], owner[valid]
        # Repetitive text has long stretches; they are cut so that two strings cover each.
        pieces = (last - first) // REACH + 1
        if len(pieces) and pieces.max() > 1:
            which = np.repeat(np.arange(len(first)), pieces)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, last, owner = first[which] + nth * REACH, np.minimum(last[which], first[which] + nth * REACH + REACH - 1), owner[which]
        self.first, self.last, self.doc = first, last, docs[owner]
        self.digit = _spread(low[first])
        self.whole = _spread(self.strings[first] * _ODD[9] + self.strings[last] * _ODD[10] + (last - first).astype(np.uint64))

    def keys(self, bits: int) -> np.ndarray:
        """Hash of each whole stretch, led by the shard of its first digit."""
        return (self.digit & _lead(bits)) | (self.whole & ~_lead(bits))

    def suffixes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all suffixes of the chosen stretches, and the stretch of each."""
        counts = self.last[chosen] - self.first[chosen] + 1
        which = np.repeat(chosen, counts)
        return self.first[which] + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts), which


def _lead(bits: int) -> np.uint64:
    return np.uint64(((1 << bits) - 1) << (64 - bits))


SHARE = "shard int, digits binary, keys binary, docs binary, many binary"


def _shares(digits: np.ndarray, keys: np.ndarray, docs: np.ndarray, bits: int) -> pa.RecordBatch | None:
    """One row per shard with each key's smallest document and whether it has several."""
    if not len(keys):
        return None
    order = np.lexsort((docs, keys))
    digits, keys, docs = digits[order], keys[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    many = docs[np.concatenate([starts[1:], [len(keys)]]) - 1] != docs[starts]
    digits, keys, docs = digits[starts], keys[starts], docs[starts]
    shards, begin = np.unique((keys & _lead(bits)) >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.int64), return_index=True)
    spans = list(zip(begin, [*begin[1:], len(keys)]))
    column = lambda values: pa.array([pack(values[a:b]) for a, b in spans], pa.binary())
    # Bytes of equal weight stand together, which compresses well for ids.
    pack = lambda values: np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return pa.RecordBatch.from_pydict({"shard": pa.array(shards.astype(np.int32)), "digits": column(digits), "keys": column(keys),
                                       "docs": column(docs), "many": column(many)})


def _gathered(shares: pa.Table, name: str, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(size, -1).T).view(kind)[:, 0] for x in shares.column(name).to_pylist()])


def _store_repeated(folder: str) -> Callable[[tuple, pa.Table], pa.Table]:
    """Sort a shard; store the keys whose digit several documents have, each with its smallest document.

    ``split`` marks keys that share their digit with other keys.
    """

    def sort(key: tuple, shares: pa.Table) -> pa.Table:
        digits, keys, docs, many = (_gathered(shares, n, k) for n, k in (("digits", np.uint32), ("keys", np.uint64), ("docs", np.int64), ("many", np.bool_)))
        order = np.lexsort((docs, keys, digits))
        digits, keys, docs, many = digits[order], keys[order], docs[order], many[order]
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (digits[1:] != digits[:-1])]))
        ends = np.concatenate([starts[1:], [len(keys)]])
        many = np.logical_or.reduceat(many, starts) | (docs[ends - 1] != docs[starts])
        digits, keys, docs = digits[starts], keys[starts], docs[starts]
        _, group, sizes = np.unique(digits, return_inverse=True, return_counts=True)
        split = sizes[group] > 1
        keep = many | split
        order = np.argsort(keys[keep], kind="stable")
        shard = key[0].as_py()
        for name, values in (("keys", keys), ("docs", docs), ("split", split.astype(np.uint8))):
            store(folder, f"{name}-{shard}", values[keep][order])
        return pa.table({"stored": pa.array([int(keep.sum())], pa.int64())})

    return sort


class Repeated:
    """Stored keys with their smallest document."""

    def __init__(self, folder: str, bits: int):
        self.shards = Shards(folder, bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest document of each key, or the largest number if it is not stored, and whether its digit is split."""
        distinct, which = np.unique(keys, return_inverse=True)
        docs, split = np.full(len(distinct), np.iinfo(np.int64).max), np.zeros(len(distinct), bool)
        for shard, part in self.shards.parts(distinct):
            stored = self.shards.array("keys", shard, np.uint64)
            if len(stored):
                at = np.minimum(np.searchsorted(stored, distinct[part]), len(stored) - 1)
                same = stored[at] == distinct[part]
                docs[part] = np.where(same, self.shards.array("docs", shard, np.int64)[at], docs[part])
                split[part] = same & (self.shards.array("split", shard, np.uint8)[at] > 0)
        return docs[which], split[which]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Stretches]]:
    for run in text_runs(batches, limit=PIECE_BYTES):
        docs = run.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        yield run, Stretches(run.column("text").to_pylist(), docs)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_bytes``, removed ``spans`` (start and length in bytes) and ``kept`` bytes."""
    folder = scratch_path(docs.sparkSession, "passages")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(0, int(np.ceil(np.log2(max(1, size / SHARD_BYTES)))))
    opened: dict[str, Repeated] = {}

    def repeated(name: str) -> Repeated:
        return opened.setdefault(name, Repeated(f"{folder}/{name}", bits))

    def by_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, s in _pieces(batches):
            rows = _shares((s.digit & np.uint64(0xFFFFFFFF)).astype(np.uint32), s.keys(bits), s.doc, bits)
            if rows is not None:
                yield rows

    def unsettled(s: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """Smallest document of each stretch, and the stretches whose own document that is though others share the digit."""
        least, split = repeated("stretches").find(s.keys(bits))
        return least, np.flatnonzero(split & (least == s.doc))

    def by_string(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, s in _pieces(batches):
            places, which = s.suffixes(unsettled(s)[1])
            keys = _spread(s.strings[places])
            rows = _shares(np.zeros(len(keys), np.uint32) + (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), keys, s.doc[which], bits)
            if rows is not None:
                yield rows

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, s in _pieces(batches):
            least, open_ones = unsettled(s)
            covered = np.zeros(len(s.bytes) + 1, np.int32)
            gone = np.flatnonzero(least < s.doc)
            np.add.at(covered, s.first[gone], 1)
            np.add.at(covered, s.last[gone] + LENGTH, -1)
            places, which = s.suffixes(open_ones)
            found = places[repeated("strings").find(_spread(s.strings[places]))[0] < s.doc[which]] if len(places) else places
            np.add.at(covered, found, 1)
            np.add.at(covered, found + LENGTH, -1)
            removed = np.cumsum(covered[:-1]) > 0
            spans, kept = [], []
            for start, end in zip((s.ends - s.sizes).tolist(), s.ends.tolist()):
                own = removed[start:end]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).reshape(-1, 2)
                spans.append([{"start": int(a), "length": int(b - a)} for a, b in edges])
                kept.append(s.bytes[start:end][~own].tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": run.column("doc_id"), "n_bytes": pa.array(s.sizes), "kept": pa.array(kept, pa.binary()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))})

    for name, digits in (("stretches", by_stretch), ("strings", by_string)):
        texts.mapInArrow(digits, SHARE).groupBy("shard").applyInArrow(_store_repeated(f"{folder}/{name}"), "stored long").agg(F.sum("stored")).collect()
    return texts.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,length:long>>")


def digests(docs: DataFrame) -> DataFrame:
    """Bytes and runs removed from every document, with a checksum of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return drop_repeated_passages(docs).select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                                               F.sha2("kept", 256).alias("kept_sha256"))
