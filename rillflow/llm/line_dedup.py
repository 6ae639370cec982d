"""Removal of repeated passages of three lines, such as menus, notices and license texts.

Every three consecutive lines of a document form a window, and windows overlap.
A window found more than once in all documents is kept at its first place, by
(document, line), and all lines of its later places are removed, so a repeated
passage of any length from three lines goes as one piece.  Where a later place of a
window overlaps its first one, as in a line repeated many times, the lines of the first stay.

Lines end at a line feed and are compared as they are, but all blank ones are equal.  A window of three blank
lines is not a passage.  Texts of fewer than three lines have no window and stay
as they are, as do null texts.  Copies under one ``doc_id`` are told apart by
neither place, so they keep or lose the same lines.  A text with a null id comes before
all others and stays as it is.  Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _lines() -> Column:
    return F.split("text", "\n", -1)


def windows(docs: DataFrame) -> DataFrame:
    """One row per window: ``doc_id``, ``line`` (of its start, from 0) and the 128-bit ``passage`` of its lines."""
    digests = docs.where(F.instr("text", "\n") > 0).select(
        "doc_id", F.transform(_lines(), lambda x: F.when(F.trim(x) == "", F.lit(0)).otherwise(F.xxhash64(x))).alias("h"))
    starts = F.sequence(F.lit(1), F.size("h") - (WINDOW - 1))

    def window(i: Column) -> Column:
        lines = [F.get("h", i + k - 1) for k in range(WINDOW)]
        return F.when(F.greatest(*[line != 0 for line in lines]),
                      F.struct(F.xxhash64(*lines).alias("a"), F.xxhash64(F.lit(1), *lines).alias("b")))

    found = digests.where(F.size("h") >= WINDOW).select("doc_id", F.posexplode(F.transform(starts, window)).alias("line", "passage"))
    return found.where(F.col("passage").isNotNull()).select("doc_id", "line", "passage.a", "passage.b")


def later_places(docs: DataFrame) -> DataFrame:
    """The lines covered by windows that repeat an earlier one: ``doc`` and its sorted ``covered`` lines."""
    found = windows(docs)
    first = found.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.where(F.col("doc_id").isNotNull()).join(first, ["a", "b"]).where(F.struct("doc_id", "line") != F.col("first"))
    own = F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("first.line") + WINDOW).otherwise(0)
    runs = later.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_set(F.struct(F.greatest("line", own).alias("start"), (F.col("line") + WINDOW - 1).alias("end"))).alias("runs"))
    lines = F.flatten(F.transform("runs", lambda run: F.sequence(run["start"], run["end"])))
    return runs.select("doc", F.array_sort(F.array_distinct(lines)).alias("covered"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` free of repeated passages, and ``n_removed_lines``."""
    columns = [c for c in docs.columns if c != "n_removed_lines"]
    packed = docs.select(F.struct(*columns).alias("row"), "doc_id", "text")
    marked = packed.join(later_places(docs), F.col("doc_id") == F.col("doc"), "left")
    # What lies between two covered lines is kept.
    edges = F.concat(F.array(F.lit(-1)), F.col("covered"))
    ends = F.concat(F.col("covered"), F.array(F.size("lines")))
    gaps = F.filter(F.zip_with(edges, ends, lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length"))), lambda gap: gap["length"] > 0)
    kept = F.flatten(F.transform(gaps, lambda gap: F.slice("lines", gap["start"] + 1, gap["length"])))
    cut = marked.withColumn("lines", F.when(F.col("covered").isNotNull(), _lines())).withColumn("kept", kept)
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    removed = F.when(F.col("covered").isNull(), F.lit(0)).otherwise(F.size("covered"))
    return cut.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns], removed.cast("long").alias("n_removed_lines"))
