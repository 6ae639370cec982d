"""Operators over topic records: batching, profiling and compaction.

Inputs are message DataFrames with the schema in :mod:`rillflow.schemas`.
Every operator counts a record once per ``(topic, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.text import utf8_length
from rillflow.functions.time import MS_PER_MINUTE, batch_of_ms, epoch_ms, floor_div, utc_floor_ts
from rillflow.operators.ordered import position_in_group
from rillflow.sources.messages import RECORD_ID, distinct_records


def with_ts_ms(messages: DataFrame) -> DataFrame:
    """Add ``ts_ms``, the record timestamp in epoch milliseconds."""
    return messages.withColumn("ts_ms", epoch_ms(F.col("timestamp")))


def assign_batches(records: DataFrame, interval_ms: int = 2000) -> DataFrame:
    """Tag each record with the fixed-length time batch of its own timestamp.

    ``batch_id = floor(ts_ms / interval_ms)``: a stored dump reproduces the
    micro-batches of a stream cut every ``interval_ms``.  A late record falls
    in the batch of its own time.
    """
    return distinct_records(records.select(*RECORD_ID, "timestamp")).select(
        *RECORD_ID, batch_of_ms(epoch_ms(F.col("timestamp")), interval_ms).alias("batch_id")
    )


def rate_limited_batches(
    records: DataFrame, cap: int = 20, topics: Iterable[str] | None = None
) -> DataFrame:
    """Assign a backlog to micro-batches of at most ``cap`` records per partition.

    Records of a partition are numbered from 0 by offset, as a reader starting
    from the earliest offset consumes them; record ``k`` goes to batch
    ``k div cap``.  A cap of 20 is a 10 records/s rate over 2 s batches.
    """
    if cap <= 0:
        raise ValueError("cap must be positive")
    df = records
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    ranked = position_in_group(distinct_records(df.select(*RECORD_ID)), ["topic", "partition"], "offset")
    return ranked.select(*RECORD_ID, floor_div(F.col("position"), cap).alias("batch_id"))


def message_rates(records: DataFrame, interval_ms: int = 2000) -> DataFrame:
    """Records per batch and per second for each topic, with batches cut from record times.

    ``per_second = n * 1000 div (last_ms - first_ms)``, null when the batch
    spans no time.
    """
    timed = distinct_records(records.select(*RECORD_ID, "timestamp")).select(
        "topic", epoch_ms(F.col("timestamp")).alias("ts_ms")
    )
    agg = timed.groupBy("topic", batch_of_ms(F.col("ts_ms"), interval_ms).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    span = F.col("last_ms") - F.col("first_ms")
    return agg.withColumn(
        "per_second", F.when(span != 0, F.expr("(n * 1000) div (last_ms - first_ms)"))
    ).select("topic", "batch_id", "n", "first_ms", "last_ms", "per_second")


def topic_stats(messages: DataFrame) -> DataFrame:
    """Profile each topic: rows, records, replayed copies, null keys and values, keys, partitions."""
    flagged = messages.select(*RECORD_ID, "key", F.col("value").isNull().alias("deleted"))
    per_record = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_record.groupBy("topic")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
            F.count_if("deleted").alias("null_values"),
            F.countDistinct("key").alias("distinct_keys"),
            F.countDistinct("partition").alias("partitions"),
        )
        .select(
            "topic",
            "rows",
            "records",
            (F.col("rows") - F.col("records")).alias("copies"),
            "null_keys",
            "null_values",
            "distinct_keys",
            "partitions",
        )
    )


def hot_keys(messages: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` keys with most records in each topic and their share of the topic.

    Ties go to the key first in code-point order.  The denominator counts
    records with a null key too.
    """
    recs = distinct_records(messages.select(*RECORD_ID, "key"))
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    # The null key ranks last and goes after the ranking: a filter before it would count the records a second time.
    ranked = per_key.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("topic").orderBy(F.col("key").isNull(), F.col("records").desc(), F.col("key").asc())
        ).cast("int"),
    ).where((F.col("rank") <= top) & F.col("key").isNotNull())
    return ranked.join(totals, "topic").select(
        "topic", "rank", "key", "records", (F.col("records") / F.col("_total")).alias("share")
    )


def key_partition_spread(messages: DataFrame) -> DataFrame:
    """Keys found in more than one partition of a topic, which breaks per-key order."""
    recs = distinct_records(messages.select(*RECORD_ID, "key")).where(F.col("key").isNotNull())
    per_part = recs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_part.groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_n").cast("bigint").alias("records"))
        .where(F.col("partitions") >= 2)
    )


def topic_throughput_per_minute(messages: DataFrame) -> DataFrame:
    """Records and UTF-8 value bytes per topic per minute of record time."""
    recs = distinct_records(messages.select(*RECORD_ID, "timestamp", utf8_length(F.col("value")).alias("size")))
    return recs.groupBy(
        "topic", utc_floor_ts(epoch_ms(F.col("timestamp")), MS_PER_MINUTE).alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def value_size_quantiles(messages: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Quantiles p50, p95, p99 of UTF-8 value size per topic, plus exact n and maximum.

    ``percentile_approx`` keeps a mergeable summary per task; with the default
    accuracy the rank error is at most ``n / accuracy``.
    """
    present = messages.where(F.col("value").isNotNull())
    sizes = distinct_records(present.select(*RECORD_ID, utf8_length(F.col("value")).alias("size")))
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    return sizes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("size").alias("max_size")
    ).select(
        "topic",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_size",
    )


def compact_topic(messages: DataFrame) -> DataFrame:
    """Latest value per key of each topic partition; a null latest value deletes the key."""
    recs = messages.where(F.col("key").isNotNull()).select(*RECORD_ID, "key", "value")
    latest = recs.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value"), F.col("offset")).alias("_last")
    )
    return latest.where(F.col("_last.value").isNotNull()).select(
        "topic", "partition", "key", F.col("_last.value").alias("value"), F.col("_last.offset").alias("offset")
    )


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Exactly one row per ``(topic, partition, offset)``, all six columns as stored."""
    return distinct_records(messages).select("key", "value", "topic", "partition", "offset", "timestamp")
