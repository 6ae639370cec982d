"""Item co-occurrence over users' recent items.

For every unordered pair of different items, count the users whose recent
items hold both.  Shipping one row per (user, pair) through a shuffle grows
with the square of the largest user's item set.  Instead, each user's items are
cut into blocks, every two blocks (and each block with itself) form a tile, and
tasks count the pairs of their tiles in numpy, flushing partial counts every few
million pairs.  Only those partial counts are shuffled and summed by pair.  Most
users have a single tile; a user with very many items is spread over many tasks.

A pair that two users hold is held by another user than the one with the most items.
So that user's own pairs are never listed: those found among the others count
one more where this user holds both items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.behavior import RETENTION_MS, drop_stale
from rillflow.operators.joins import join_small
from rillflow.session import scratch_path

#: Items of one user in a block, on average; a tile has at most about the square of it in pairs.
TILE_ITEMS = 1_000
_FLUSH_PAIRS = 2_000_000
#: Users that can have a bit of their own in an item's marks.
_MARKS = 63
_SCHEMA = "item_a long, item_b long, users long"


def tiles(user_items: DataFrame, tile_items: int = TILE_ITEMS) -> DataFrame:
    """Copy each distinct ``(user_id, item_id)`` into the tiles ``(low, high)`` of its block; ``block`` is its own."""
    sizes = user_items.groupBy("user_id").agg(F.ceil(F.count("*") / F.lit(int(tile_items))).cast("int").alias("_blocks"))
    # Users with one block need no join partner, so the joined side stays small.
    placed = user_items.join(sizes.where("_blocks > 1"), "user_id", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("_blocks")).cast("int"))
    copied = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return copied.select("user_id", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "block", "item_id")


def _tile_pairs(items: np.ndarray, block: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Both items of every pair of a tile, the smaller one first; ``items`` are distinct."""
    if low == high:
        items = np.sort(items)
        i, j = np.triu_indices(len(items), 1)
        return items[i], items[j]
    left, right = items[block == low], items[block == high]
    a, b = np.repeat(left, len(right)), np.tile(right, len(left))
    return np.minimum(a, b), np.maximum(a, b)


def _summed(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a, b = (np.concatenate(side) for side in zip(*pairs))
    return pd.DataFrame({"item_a": a, "item_b": b}).groupby(["item_a", "item_b"], sort=False).size().rename("users").reset_index()


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial pair counts of sorted tile rows; a tile may go on in the next batch."""
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    buffered, rest = 0, None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows.empty:
            continue
        keys = rows[["user_id", "low", "high"]].to_numpy()
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
        items, block = rows["item_id"].to_numpy(), rows["block"].to_numpy()
        for start, stop in zip(starts, starts[1:]):
            pairs.append(_tile_pairs(items[start:stop], block[start:stop], *keys[start, 1:]))
            buffered += len(pairs[-1][0])
            if buffered >= _FLUSH_PAIRS:
                yield _summed(pairs)
                pairs, buffered = [], 0
        rest = rows.iloc[starts[-1]:]
    if rest is not None:
        pairs.append(_tile_pairs(rest["item_id"].to_numpy(), rest["block"].to_numpy(), rest["low"].iloc[0], rest["high"].iloc[0]))
    if pairs:
        yield _summed(pairs)


def _largest_users(user_items: DataFrame, most: int, tile_items: int) -> list[int]:
    """Up to ``most`` users with the most items, of those whose items do not fit one tile."""
    if most < 1:
        return []
    sizes = user_items.where("user_id is not null").groupBy("user_id").agg(F.count("*").alias("n"))
    return [r["user_id"] for r in sizes.where(F.col("n") > int(tile_items)).orderBy(F.desc("n"), "user_id").limit(most).collect()]


def _with_largest(pairs: DataFrame, user_items: DataFrame, largest: list[int]) -> DataFrame:
    """Add to the ``users`` of each pair those of ``largest`` who hold both items; each has a bit in an item's marks."""
    bits = user_items.sparkSession.createDataFrame([(user, 1 << i) for i, user in enumerate(largest)], "user_id long, bit long")
    marks = user_items.join(F.broadcast(bits), "user_id").groupBy("item_id").agg(F.bit_or("bit").alias("marks"))
    for side in ("item_a", "item_b"):
        pairs = join_small(pairs, marks.toDF(side, f"marks_{side}"), side, "left")
    both = F.bit_count(F.col("marks_item_a").bitwiseAND(F.col("marks_item_b")))
    return pairs.select("item_a", "item_b", (F.col("users") + F.coalesce(both, F.lit(0))).alias("users"))


def item_pair_users(user_items: DataFrame, min_users: int = 2, tile_items: int = TILE_ITEMS) -> DataFrame:
    """Pairs ``item_a < item_b`` held together by at least ``min_users`` users.

    ``user_items`` has columns ``user_id, item_id``; repeats are ignored.
    """
    # Distinct first: a user then sends each item once, however many events it has.
    distinct = user_items.select(F.col("user_id").cast("long"), F.col("item_id").cast("long")).distinct()
    # A pair held by min_users users needs both items held by that many users, so items with
    # fewer holders cannot be in any reported pair and are dropped before pairs are counted.
    shared = distinct.groupBy("item_id").agg(F.count(F.lit(1)).alias("_holders")).where(
        F.col("_holders") >= int(min_users)
    )
    kept = distinct.join(shared.select("item_id"), "item_id", "left_semi")
    path = scratch_path(user_items.sparkSession, "user-items")
    kept.write.parquet(path)
    kept = user_items.sparkSession.read.schema("item_id long, user_id long").parquet(path)
    largest = _largest_users(kept, min(int(min_users) - 1, _MARKS), tile_items)
    others = kept.where(F.col("user_id").isNull() | ~F.col("user_id").isin(largest)) if largest else kept
    tile = ["user_id", "low", "high"]
    by_tile = tiles(others, tile_items).repartition(*tile).sortWithinPartitions(*tile)
    partial = by_tile.mapInPandas(_pair_counts, schema=_SCHEMA)
    pairs = partial.groupBy("item_a", "item_b").agg(F.sum("users").cast("bigint").alias("users"))
    if largest:
        pairs = _with_largest(pairs, kept, largest)
    return pairs.where(F.col("users") >= int(min_users))


def item_cooccurrence(events: DataFrame, as_of_ms: Column | int, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Pairs of items found together in at least two users' recent items."""
    recent = drop_stale(events, as_of_ms, retention_ms).select("user_id", "item_id")
    return item_pair_users(recent)
