"""Exact deduplication by partitioned hash tables that compare whole texts.

Every task first merges equal texts of its own input, so a text that makes up a
third of all rows crosses the network once per task.  Texts are then dealt out by
hash, and each task groups its share with a hash table whose keys are the complete
texts.  A share that does not fit the table is cut by further hash bits into
files on the task's own disk, and each part is handled alone, again and again
until it fits.  Equal texts always fall into the same part.  The files go when
the task ends.

Null counts as the empty text, and a null id as smaller than all others.  Repeated rows are copies of each other.  Without
rows there are no groups.
"""

from __future__ import annotations

import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.batches import text_runs

#: Bytes of text that one table holds.
TABLE_BYTES = 64 << 20
#: Parts into which a share that is too large is cut.
PARTS = 16
#: Bytes that a row costs in a table besides its text.
ROW_BYTES = 200

Row = tuple[str, int | None, int]  # text, largest id, rows


def _larger(one: int | None, other: int | None) -> int | None:
    return other if one is None or other is not None and other > one else one


def grouped(rows: Iterable[Row], room: int = TABLE_BYTES, level: int = 0) -> Iterator[Row]:
    """Merge rows of equal text: the largest id and the sum of rows, in bounded memory."""
    table: dict[str, tuple[int | None, int]] = {}
    used, spill = 0, None
    try:
        for text, largest, count in rows:
            known = table.get(text)
            if known is not None:
                table[text] = _larger(known[0], largest), known[1] + count
            elif used <= room:
                table[text] = largest, count
                used += len(text) + ROW_BYTES
            else:
                spill = spill or _Spill(level)
                spill.add(text, largest, count)
        for text, (largest, count) in table.items():
            yield text, largest, count
        table.clear()
        for part in spill.parts() if spill else ():
            yield from grouped(part, room, level + 1)
    finally:
        if spill:
            spill.close()


class _Spill:
    """Rows set aside on the task's disk, in parts by hash; another hash at each level.

    The files are unlinked when opened, so nothing is left behind by a task that dies.
    """

    def __init__(self, level: int):
        self.level = level
        self.files = [tempfile.TemporaryFile(dir=os.environ.get("TMPDIR")) for _ in range(PARTS)]

    def add(self, text: str, largest: int, count: int) -> None:
        part = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), seed=self.level + 1) % PARTS
        pickle.dump((text, largest, count), self.files[part], pickle.HIGHEST_PROTOCOL)

    def parts(self) -> Iterator[Iterator[Row]]:
        for file in self.files:
            file.seek(0)
            yield self._read(file)
            file.close()

    @staticmethod
    def _read(file) -> Iterator[Row]:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return

    def close(self) -> None:
        for file in self.files:
            file.close()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for run in text_runs(batches) for row in zip(*(run.column(c).to_pylist() for c in ("text", "keep_id", "group_size"))))
    held, size = [], 0
    for row in grouped(rows):
        held.append(row)
        size += len(row[0]) + 16
        if size >= 4 << 20:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[Row]) -> pa.RecordBatch:
    text, largest, count = zip(*rows)
    return pa.RecordBatch.from_pydict({"text": pa.array(text, pa.string()), "keep_id": pa.array(largest, pa.int64()),
                                       "group_size": pa.array(count, pa.int64())})


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``text``, ``keep_id`` (its largest ``doc_id``) and ``group_size``."""
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("keep_id"),
                       F.lit(1).cast("long").alias("group_size"))
    schema = "text string, keep_id long, group_size long"
    return rows.mapInArrow(_merge, schema).repartition(F.xxhash64("text")).mapInArrow(_merge, schema)


def assign_groups(docs: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Groups come from whole texts; each row then finds its group by the text's
    SHA-256, so only groups, and no member lists, are gathered anywhere.
    """
    checksum = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")
    groups = text_groups(docs).select(checksum, "keep_id", "group_size")
    return docs.select("doc_id", checksum).join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the largest ``doc_id`` stays.

    If that id has several rows, or no row of a text has an id, one of them stays.
    """
    groups = text_groups(docs)
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_repeated"))
    if repeated.isEmpty():
        return docs.join(groups.select(F.col("keep_id").alias("doc_id")), "doc_id", "left_semi").select(docs.columns)
    checksum = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("_checksum")
    kept = groups.select(checksum, F.col("keep_id").alias("_keep"))
    of_text = docs.select("*", checksum).join(kept, "_checksum").where(F.col("doc_id").eqNullSafe(F.col("_keep")))
    several = F.col("doc_id").eqNullSafe(F.col("_repeated"))
    single = of_text.join(repeated, several, "left_anti")
    return single.unionByName(of_text.join(repeated, several, "left_semi").dropDuplicates(["_checksum"])).select(docs.columns)
