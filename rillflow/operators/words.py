"""Word counts over received text lines.

Tokens follow the space-splitting rule in
:func:`rillflow.functions.text.space_tokens`: only the ASCII space separates,
an empty line is one empty token, a line of only spaces has none.  The empty
token is a word like any other.  A batch is ``floor(received_ms / interval)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.text import space_tokens
from rillflow.functions.time import MS_PER_MINUTE, batch_of_ms, epoch_ms, utc_floor_ts
from rillflow.operators.counting import distinct_estimate, heavy_hitters

BATCH_MS = 5000


def with_batch(lines: DataFrame, interval_ms: int = BATCH_MS, time_col: str = "received") -> DataFrame:
    """Add ``batch_id`` from the arrival time of each line."""
    return lines.withColumn("batch_id", batch_of_ms(epoch_ms(F.col(time_col)), interval_ms))


def split_words(lines: DataFrame, keep: list[str] | None = None, drop_empty: bool = False) -> DataFrame:
    """One row per token (``word``), carrying the ``keep`` columns.

    ``drop_empty`` removes the empty token that empty lines and doubled
    spaces produce.
    """
    words = lines.select(*(keep or []), F.explode(space_tokens(F.col("value"))).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != "")
    return words


def count_within_batch(words: DataFrame) -> DataFrame:
    """Occurrences per ``(batch_id, word)``; every batch starts from zero."""
    return words.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_batches(lines: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """Word counts of each time batch of text lines."""
    return count_within_batch(split_words(with_batch(lines, interval_ms), ["batch_id"]))


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of every word over all lines."""
    return split_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words_per_batch(lines: DataFrame, top: int = 10, interval_ms: int = BATCH_MS) -> DataFrame:
    """The ``top`` words of each batch by count; ties go to the word first in code-point order."""
    counts = word_count_batches(lines, interval_ms)
    w = Window.partitionBy("batch_id").orderBy(F.col("count").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "batch_id", "rank", "word", "count"
    )


def batch_text_stats(lines: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """Lines, empty and blank lines, tokens and distinct words per batch.

    One aggregation over the tokens: a line with no token (only spaces)
    survives the explode as one row with a null position.
    """
    rows = with_batch(lines, interval_ms).select(
        "batch_id", "value", F.posexplode_outer(space_tokens(F.col("value"))).alias("pos", "word")
    )
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy("batch_id").agg(
        F.count_if(first_row).alias("lines"),
        F.count_if(first_row & (F.col("value") == "")).alias("empty_lines"),
        F.count_if(F.col("pos").isNull()).alias("blank_lines"),
        F.count("word").alias("tokens"),
        F.countDistinct("word").alias("distinct_words"),
    )


def approx_distinct_words_per_batch(lines: DataFrame, interval_ms: int = BATCH_MS, lg_k: int = 12) -> DataFrame:
    """Exact tokens and a sketch estimate of distinct words per batch.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): each task keeps
    one small sketch per batch, so only sketches are shuffled.  Small sets
    are kept as exact lists of hashed coupons inside the sketch, which keeps
    tiny batches exact; large ones have a relative standard error of about
    ``1.04 / sqrt(2 ** lg_k)``.  The estimate is capped by the token count.
    Batches whose lines hold no token report zero.
    """
    rows = with_batch(lines, interval_ms).select("batch_id", F.explode_outer(space_tokens(F.col("value"))).alias("word"))
    return rows.groupBy("batch_id").agg(
        F.count("word").alias("tokens"), distinct_estimate(F.col("word"), lg_k).alias("_est")
    ).select("batch_id", "tokens", F.least(F.col("_est"), F.col("tokens")).alias("approx_words"))


def heavy_hitter_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts."""
    return heavy_hitters(split_words(lines), "word", share, "est_count")


def word_counts_per_minute(lines: DataFrame) -> DataFrame:
    """Word counts per one-minute window of arrival time."""
    words = split_words(
        lines.withColumn("window_start", utc_floor_ts(epoch_ms(F.col("received")), MS_PER_MINUTE)), ["window_start"]
    )
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def running_word_totals(lines: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """Per batch and word: the batch count and the running total over all batches so far.

    The running sum is a window per word over that word's per-batch counts,
    so a word's window holds at most one row per batch: its size is bounded
    by the time span divided by the batch length (about 120,000 rows per
    week of 5-second batches), not by how often the word occurs.
    """
    counts = word_count_batches(lines, interval_ms)
    w = Window.partitionBy("word").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("total", F.sum("count").over(w).cast("bigint"))
