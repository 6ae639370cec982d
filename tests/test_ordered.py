"""Block-wise ordered operators equal a plain window over the whole group, whatever the block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillflow.operators.ordered import position_in_group, previous_in_group


@pytest.fixture(scope="module")
def groups(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(4):
        offsets = sorted(rnd.sample(range(0, 400), 60 if g else 150))  # group 0 is the hot one
        for o in offsets:
            rows.append((f"t{g % 2}", g, o, rnd.randrange(1000)))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, v long")


@pytest.mark.parametrize("block", [1, 3, 17, 1 << 20])
def test_position_in_group(spark, groups, block):
    got = position_in_group(groups, ["topic", "partition"], "offset", block_size=block)
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    want = groups.withColumn("position", F.row_number().over(w) - 1)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


@pytest.mark.parametrize("block", [1, 3, 17, 1 << 20])
def test_previous_in_group(spark, groups, block):
    got = previous_in_group(groups, ["topic", "partition"], "offset", {"p": "prev:v", "m": "max:v"}, block_size=block)
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    want = groups.withColumn("p", F.lag("v").over(w)).withColumn(
        "m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_sessions_and_pairs_equal_plain_windows(spark):
    from rillflow.operators import behavior as bh
    from rillflow.operators.recommend import consecutive_pairs

    rnd = random.Random(5)
    # Events made up for the test: one very active user and a few quiet ones.
    rows = [(1 if i % 3 else rnd.randrange(2, 6), rnd.randrange(0, 20_000_000), rnd.randrange(8), 0, i) for i in range(600)]
    ev = spark.createDataFrame(rows, "user_id long, ts_ms long, item_id long, partition int, offset long")
    for gap in (0, 1_000, 60_000, 1_800_000):
        by_time = Window.partitionBy("user_id").orderBy("ts_ms")
        new = F.coalesce(F.col("ts_ms") - F.lag("ts_ms").over(by_time) > gap, F.lit(True)).cast("int")
        cut = ev.withColumn("new", new).withColumn("session", F.sum("new").over(by_time))
        plain = cut.groupBy("user_id", "session").agg(F.min("ts_ms"), F.max("ts_ms"), F.count("*")).drop("session")
        assert sorted(map(tuple, bh.behavior_sessions(ev, gap).collect())) == sorted(map(tuple, plain.collect()))
    pairs = sorted(consecutive_pairs(ev).collect())
    assert sorted(consecutive_pairs(ev, block_ms=500_000).collect()) == pairs
    w = Window.partitionBy("user_id").orderBy("ts_ms", "item_id", "partition", "offset")
    plain = ev.select("user_id", F.lag("item_id").over(w).alias("prev_item"), "item_id").where("prev_item is not null")
    assert pairs == sorted(plain.collect())


def test_lookups_do_not_depend_on_block_size(spark, data_root):
    import os

    from rillflow.operators import keyvalue as kv
    from rillflow.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.01")
    writes, lookups = read_table(spark, folder, "kv_writes"), read_table(spark, folder, "kv_lookups")
    base = sorted(kv.lookup_keys(lookups, writes).collect())
    assert sorted(kv.lookup_keys(lookups, writes, block_ms=60_000).collect()) == base
    assert sorted(kv.lookup_keys(lookups, writes, block_ms=86_400_000 * 30).collect()) == base


def test_hot_group_is_spread_over_tasks(spark):
    # One made-up topic partition holding most rows, offsets spread over many blocks.
    hot = spark.range(0, 200_000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                         F.col("id").alias("offset"), (F.col("id") % 97).alias("v"))
    cold = spark.range(0, 1_000).select(F.lit("t").alias("topic"), F.lit(1).alias("partition"),
                                        F.col("id").alias("offset"), F.lit(1).alias("v"))
    df = hot.unionByName(cold)
    ranked = position_in_group(df, ["topic", "partition"], "offset", block_size=10_000)
    # Small test data would otherwise be coalesced into one task by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = ranked.where("partition = 0").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1
    assert ranked.where("partition = 0 and position = offset").count() == 200_000
