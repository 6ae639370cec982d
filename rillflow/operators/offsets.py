"""Stream positions: offset bounds and gaps, consumer-group commits and lag.

Commits are rows ``group_id, topic, partition, offset, metadata, committed_at,
seq``; the commit with the largest ``seq`` of a group partition is current,
even when it moves the position backwards.  Recovery of a running query stays
with Spark's own checkpoint; these tables answer questions about positions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.time import epoch_ms
from rillflow.operators.ordered import previous_in_group
from rillflow.sources.messages import RECORD_ID, distinct_records

GROUP_PARTITION = ["group_id", "topic", "partition"]


def topic_partitions(messages: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Distinct ``(topic, partition)`` that hold at least one record."""
    df = messages
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.select("topic", "partition").distinct()


def offset_bounds(messages: DataFrame) -> DataFrame:
    """Earliest offset, latest (next to be written) and distinct records per partition."""
    per_offset = messages.select(*RECORD_ID).distinct()
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("latest"),
        F.count(F.lit(1)).alias("records"),
    )


def offsets_before(messages: DataFrame, before: dt.datetime | None = None, n: int = 1) -> DataFrame:
    """Up to ``n`` offsets per partition of records stamped strictly before ``before``.

    Newest offset first, ranked 1, 2, ...; the order is by offset only.  A
    partition whose records are all at or after ``before`` gives one row with
    rank 1 and a null offset.  The rank filter is planned as a group limit, so
    each task keeps only ``n`` rows per partition before the shuffle.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if before is None:
        before = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    before_ms = int(before.timestamp() * 1000) if isinstance(before, dt.datetime) else int(before)
    recs = messages.select(*RECORD_ID, "timestamp")
    early = recs.where(epoch_ms(F.col("timestamp")) < F.lit(before_ms)).select(*RECORD_ID).distinct()
    ranked = early.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("topic", "partition").orderBy(F.col("offset").desc())).cast("int"),
    ).where(F.col("rank") <= n)
    partitions = recs.select("topic", "partition").distinct()
    return partitions.join(ranked, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce(F.col("rank"), F.lit(1)).cast("int").alias("rank"), "offset"
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets between a partition's first and last record."""
    offsets = messages.select(*RECORD_ID).distinct()
    with_prev = previous_in_group(offsets, ["topic", "partition"], "offset", {"_prev": "prev:offset"})
    return with_prev.where(F.col("offset") - F.col("_prev") > 1).select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("size"),
    )


def out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Records stamped earlier than some record with a lower offset in the same partition.

    ``prior_max`` is the latest timestamp among lower offsets; ``lag_ms`` how
    far behind it the record is.
    """
    recs = distinct_records(messages.select(*RECORD_ID, "timestamp"))
    with_max = previous_in_group(recs, ["topic", "partition"], "offset", {"prior_max": "max:timestamp"})
    return with_max.where(F.col("timestamp") < F.col("prior_max")).select(
        *RECORD_ID,
        "timestamp",
        "prior_max",
        (epoch_ms(F.col("prior_max")) - epoch_ms(F.col("timestamp"))).alias("lag_ms"),
    )


def current_commits(commits: DataFrame) -> DataFrame:
    """The commit with the largest ``seq`` of each group partition (copies count once)."""
    return commits.groupBy(*GROUP_PARTITION).agg(
        F.max_by(F.struct("offset", "metadata", "committed_at", "seq"), F.col("seq")).alias("_c")
    ).select(*GROUP_PARTITION, "_c.offset", "_c.metadata", "_c.committed_at", "_c.seq")


def commit_offsets(commits: DataFrame, progress: DataFrame | None = None) -> DataFrame:
    """Merge commit requests into a progress table; the last ``seq`` wins per group partition.

    ``progress`` is the stored table from an earlier run (same columns plus
    ``seq``), or None for a first run.  The result replaces it.
    """
    merged = commits.select(*GROUP_PARTITION, "offset", "metadata", "committed_at", "seq")
    if progress is not None:
        merged = merged.unionByName(progress.select(*merged.columns))
    return current_commits(merged)


def committed_offsets(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Saved offset and metadata of each group for every partition of the topics it consumes.

    Partitions come from the stored records; one with no commit by the group
    gives a null offset and ``missing = true``.  Commits to partitions without
    records are not reported.
    """
    current = current_commits(commits)
    group_topics = commits.select("group_id", "topic").distinct()
    partitions = messages.select("topic", "partition").distinct()
    requests = group_topics.join(partitions, "topic")
    return requests.join(current, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION,
        "offset",
        "metadata",
        F.col("seq").isNull().alias("missing"),
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Distance from each current commit to the latest offset of its partition.

    ``lag = latest - committed``; negative for a commit past the end, null when
    the partition has no record.
    """
    latest = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("latest"))
    current = current_commits(commits)
    return current.join(latest, ["topic", "partition"], "left").select(
        *GROUP_PARTITION,
        F.col("offset").alias("committed"),
        "latest",
        (F.col("latest") - F.col("offset")).alias("lag"),
    )


def pending_messages(commits: DataFrame, messages: DataFrame, group: str = "behavior-stats") -> DataFrame:
    """Records a restarted consumer of ``group`` would receive: offset >= its current commit.

    Partitions the group never committed start at the latest offset, so they
    contribute nothing.
    """
    starts = current_commits(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("offset").alias("_start")
    )
    recs = messages.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("_start"))
    return distinct_records(recs.select(*RECORD_ID, "key", "value", "timestamp"))


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose offset is lower than that of the group partition's previous commit."""
    distinct = commits.select(*GROUP_PARTITION, "offset", "seq").distinct()
    with_prev = previous_in_group(distinct, GROUP_PARTITION, "seq", {"previous_offset": "prev:offset"}, block_size=1 << 16)
    return with_prev.where(F.col("offset") < F.col("previous_offset")).select(
        "seq", *GROUP_PARTITION, "offset", "previous_offset"
    )


def next_positions(records: DataFrame, group: str, seq: Column | int, metadata: str | None = None) -> DataFrame:
    """Commit requests that move ``group`` past ``records``: the next offset to read of each partition read.

    ``seq`` places them after earlier commits; :func:`commit_offsets` merges them.
    """
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "offset",
        F.lit(metadata).cast("string").alias("metadata"),
        F.current_timestamp().alias("committed_at"),
        (seq if isinstance(seq, Column) else F.lit(int(seq))).cast("bigint").alias("seq"),
    )


def consume_pending(progress: DataFrame, messages: DataFrame, group: str, process: Callable[[DataFrame], None]) -> DataFrame:
    """Pass the pending records of ``group`` to ``process`` and return the progress table that follows.

    Nothing is committed if ``process`` fails, so the next run gets the same records
    again.  Store the result as the new progress table.
    """
    pending = pending_messages(progress, messages, group)
    process(pending)
    after = progress.select(F.max("seq") + 1).scalar()
    return commit_offsets(next_positions(pending, group, after), progress)
