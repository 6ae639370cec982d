"""Topic records: stored message dumps, live topics and their stream form.

A record is identified by ``(topic, partition, offset)``.  Dumps written by an
at-least-once consumer hold replayed copies; ``distinct_records`` keeps one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow import schemas
from rillflow.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_messages(spark: SparkSession, data_dir: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Read the stored message dump ``messages``; optionally only some topics.

    The topic filter is pushed into the Parquet scan.
    """
    df = read_table(spark, data_dir, "messages").select(*MESSAGE_COLUMNS)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict | None = None,
) -> DataFrame:
    """Subscribe to live topics as a stream with the message schema.

    Keys and values are read as strings.  A new query starts at the latest
    offsets; a restarted one resumes from its checkpoint, which owns the
    positions (commits to the broker are not used).  ``max_offsets_per_trigger``
    caps the records of one micro-batch over all partitions.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def read_messages_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read message records dropped into ``folder`` as Parquet files, as a stream.

    This is the file-based stand-in for a topic: every file is one delivery of
    records.  Existing files are read first, in modification order.
    """
    reader = spark.readStream.schema(schemas.MESSAGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; replayed copies are dropped.

    Copies of a record are identical rows, so removing equal rows of the
    selected columns keeps exactly one row per record.  That plan is a hash
    aggregate whose map-side step already drops copies within each input
    split before the shuffle (a first-value aggregate over string columns
    would need a sort instead).  Select the needed columns, including
    ``topic, partition, offset``, before calling this.
    """
    missing = [c for c in RECORD_ID if c not in messages.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return messages.distinct()


def scan_messages(messages: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Key, value and position of every record of ``topics`` (default all), once each."""
    df = messages
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return distinct_records(df.select("topic", "partition", "offset", "key", "value"))
