"""A next-item model learned from users' recent (item, time) histories.

The model is a first-order transition table: for every pair of consecutive
events of one user (ordered by time, then item, then record position), item
``a`` followed by item ``b`` counts once, and ``P(b | a)`` is that count over
all transitions leaving ``a``.  A user's next items are scored from the last
item of the user's history; items never seen after it get no score.

Consecutive pairs come from a window per user and minute, with a small
summary carrying the last event across minutes, so one very active user does not
put a whole history in one task.  Transition counts are summed with partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.time import MS_PER_MINUTE, floor_div
from rillflow.operators.behavior import RETENTION_MS, drop_stale


def _order() -> Column:
    return F.struct("ts_ms", "item_id", "partition", "offset")


def block_summary(events: DataFrame, block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """First and last item of every user's events in each ``block_ms`` block."""
    ev = events.withColumn("_blk", floor_div(F.col("ts_ms"), block_ms))
    return ev.groupBy("user_id", "_blk").agg(
        F.min_by("item_id", _order()).alias("_first_item"), F.max_by("item_id", _order()).alias("_last_item")
    )


def consecutive_pairs(events: DataFrame, block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """``(user_id, prev_item, item_id)`` for every pair of consecutive events of a user.

    Pairs inside a block come from a window over that block; pairs across
    block edges join the last item of one non-empty block to the first item
    of the next, from the per-block summary.
    """
    ev = events.select("user_id", "item_id", "ts_ms", "partition", "offset").withColumn(
        "_blk", floor_div(F.col("ts_ms"), block_ms)
    )
    inner = Window.partitionBy("user_id", "_blk").orderBy("ts_ms", "item_id", "partition", "offset")
    within = ev.select("user_id", F.lag("item_id").over(inner).alias("prev_item"), "item_id")
    edges = block_summary(events, block_ms).select(
        "user_id",
        F.lag("_last_item").over(Window.partitionBy("user_id").orderBy("_blk")).alias("prev_item"),
        F.col("_first_item").alias("item_id"),
    )
    return within.unionByName(edges).where(F.col("prev_item").isNotNull())


def transition_model(pairs: DataFrame) -> DataFrame:
    """``(prev_item, item_id, transitions, score)`` with ``score = P(item | prev_item)``."""
    counts = pairs.groupBy("prev_item", "item_id").agg(F.count(F.lit(1)).alias("transitions"))
    leaving = counts.groupBy("prev_item").agg(F.sum("transitions").alias("_out"))
    return counts.join(leaving, "prev_item").select(
        "prev_item", "item_id", "transitions", (F.col("transitions") / F.col("_out")).alias("score")
    )


def next_item_scores(events: DataFrame, as_of_ms: Column | int, top: int = 10, retention_ms: int = RETENTION_MS) -> DataFrame:
    """The ``top`` scored next items per user, from the recent histories.

    Rows ``user_id, rank, item_id, score``; ties go to the smaller item id.
    """
    recent = drop_stale(events, as_of_ms, retention_ms)
    model = transition_model(consecutive_pairs(recent))
    last = (
        block_summary(recent)
        .groupBy("user_id")
        .agg(F.max_by("_last_item", F.col("_blk")).alias("prev_item"))
    )
    # A user's ranking is its latest item's ranking, so rank per item first:
    # each user then meets at most ``top`` candidates.
    w = Window.partitionBy("prev_item").orderBy(F.col("score").desc(), F.col("item_id").asc())
    best = model.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return last.join(best, "prev_item").select("user_id", "rank", "item_id", "score")
