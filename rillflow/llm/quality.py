"""Quality rules whose limits follow the data instead of fixed numbers.

Every document gets a few measures.  For each language and source, mergeable
quantile sketches hold how each measure is distributed, and the allowed range is
read from them.  A document outside its group's range in any measure fails.

Small groups borrow strength: a group with too few documents uses the merged
sketch of its language, and a small language that of all documents, so merging
sketches replaces another pass over the texts.

Null and empty texts have no words and fail the base rules.  A null language or
source is a group of its own.  Repeated rows are judged alike, once per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rillflow.llm.batches import hashes, map_texts, window_hashes, words
from rillflow.session import scratch_path

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Measures compared with the group's range: name and the count that is divided by the words.
MEASURES = {"word_length": "word_chars", "symbols": "n_symbols", "repeat_lines": "n_dup_lines", "repeat_words": "n_repeat_words"}
#: Room that a measure has at least on both sides of its quartiles; 0.03 repeated lines a word are about three in ten lines.
LEAST_ROOM = {"word_length": 0.05, "symbols": 0.1, "repeat_lines": 0.03, "repeat_words": 0.15}
WINDOW = 5


def repeated_words(hashed: np.ndarray, size: int = WINDOW) -> int:
    """How many words lie in windows of ``size`` words found twice or more in the text."""
    windows = window_hashes(hashed, size)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(hashed) + 1, np.int64)
    # The search goes without the last one, so that it never ends behind it.
    starts = np.flatnonzero(twice[np.searchsorted(twice[:-1], windows)] == windows)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def counts_of(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    if not text:
        return (0,) * len(COUNTS)
    found = words(text)
    return (len(found), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            repeated_lines(text), repeated_words(hashes(found)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by the counts in ``COUNTS``; other columns stay."""
    others = [c for c in docs.columns if c != text and c not in COUNTS]

    def run(batch: pa.RecordBatch) -> dict:
        found = np.array([counts_of(x) for x in batch.column(text).to_pylist()], np.int64)
        return {c: batch.column(c) for c in others} | {c: pa.array(found[:, i]) for i, c in enumerate(COUNTS)}

    schema = StructType([docs.schema[c] for c in others])
    for name in COUNTS:
        schema = schema.add(name, LongType())
    return map_texts(docs.select(*others, text), run, schema, text)


def base_failed(least_words: int = 10, most_repeated_percent: int = 20) -> Column:
    """Rules that need no comparison: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))


def measures() -> dict[str, Column]:
    """The compared measures, each per word."""
    return {name: F.col(count) / F.greatest(F.col("n_words"), F.lit(1)) for name, count in MEASURES.items()}


def thresholds(measured: DataFrame, spread: float = 3.0, least_rows: int = 200) -> DataFrame:
    """The allowed range ``<measure>_low`` to ``<measure>_high`` of every language and source.

    The range reaches ``spread`` times the distance between the quartiles beyond
    them, with a little room where a group hardly varies.  Junk does not move the
    quartiles much as long as it makes up well under a quarter of a group.
    """
    names = list(MEASURES)
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(value).alias(name) for name, value in measures().items()])

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(name).alias(name) for name in names])

    languages, everything = merged("lang").alias("l"), merged().alias("a")
    joined = (groups.alias("g").join(languages, F.col("g.lang").eqNullSafe(F.col("l.lang")), "left")
              .join(F.broadcast(everything), F.lit(True), "left"))
    ranges = []
    for name in names:
        sketch = (F.when(F.col("g.rows") >= least_rows, F.col(f"g.{name}"))
                  .when(F.col("l.rows") >= least_rows, F.col(f"l.{name}")).otherwise(F.col(f"a.{name}")))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        room = spread * (high - low) + 0.05 * middle + LEAST_ROOM[name]
        ranges += [(low - room).alias(f"{name}_low"), (high + room).alias(f"{name}_high")]
    return joined.select("g.lang", "g.source", *ranges)


def judge(docs: DataFrame) -> DataFrame:
    """Counts of every document with ``base_failed`` and ``kept``: inside its group's range in every measure.

    Needs columns ``doc_id``, ``text``, ``lang`` and ``source``.  The ranges come
    from documents that pass the base rules.
    """
    counts = measure(docs.select("doc_id", "lang", "source", "text"))
    # The ranges need all counts before the first document can be judged, so the counts are stored: the texts are read once.
    path = scratch_path(docs.sparkSession, "counts")
    counts.write.parquet(path)
    measured = docs.sparkSession.read.schema(counts.schema).parquet(path).withColumn("base_failed", base_failed())
    limits = thresholds(measured.where(~F.col("base_failed"))).alias("t")
    inside = F.lit(True)
    for name, value in measures().items():
        inside &= value.between(F.col(f"t.{name}_low"), F.col(f"t.{name}_high"))
    same_group = F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source"))
    return measured.alias("m").join(limits, same_group, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
