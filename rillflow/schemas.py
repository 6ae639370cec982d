"""Declared schemas of the records the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One record read from a topic.  (topic, partition, offset) identifies it.
MESSAGE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType(), False),
        StructField("partition", IntegerType(), False),
        StructField("offset", LongType(), False),
        StructField("timestamp", TimestampType(), False),
    ]
)

# One line of a log file dropped into a folder.
LOG_LINE = StructType(
    [
        StructField("path", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("value", StringType(), False),
        StructField("modified", TimestampType(), False),
    ]
)

# One line received on a text socket.
TEXT_LINE = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("received", TimestampType(), False),
        StructField("value", StringType(), False),
    ]
)

# Parsed log record.
LOG_RECORD = StructType(
    [
        StructField("logLevel", StringType()),
        StructField("method", StringType()),
        StructField("context", StringType()),
    ]
)

# Dictionary of words to count in comments.
USER_WORD = StructType(
    [
        StructField("id", LongType(), False),
        StructField("word", StringType()),
        StructField("added_at", TimestampType(), False),
    ]
)

# A write to the expiring key-value store.
KV_WRITE = StructType(
    [
        StructField("key", StringType(), False),
        StructField("value", BinaryType()),
        StructField("written_ms", LongType(), False),
        StructField("seq", LongType(), False),
    ]
)

# A consumer-group commit request.
OFFSET_COMMIT = StructType(
    [
        StructField("group_id", StringType(), False),
        StructField("topic", StringType(), False),
        StructField("partition", IntegerType(), False),
        StructField("offset", LongType(), False),
        StructField("metadata", StringType()),
        StructField("committed_at", TimestampType(), False),
        StructField("seq", LongType(), False),
    ]
)

HISTORY_PAIR = StructType([StructField("item_id", LongType()), StructField("ts_ms", LongType())])
HISTORY = ArrayType(HISTORY_PAIR, False)

BEHAVIOR_EVENT = StructType(
    [
        StructField("ts_ms", LongType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
    ]
)

__all__ = [
    "MESSAGE",
    "LOG_LINE",
    "TEXT_LINE",
    "LOG_RECORD",
    "USER_WORD",
    "KV_WRITE",
    "OFFSET_COMMIT",
    "HISTORY_PAIR",
    "HISTORY",
    "BEHAVIOR_EVENT",
    "BooleanType",
]
