"""Publishing messages to a topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str, extra_options: dict | None = None) -> None:
    """Publish ``key, value`` rows to ``topic``.

    The producer partitions by key, so all messages of one key land in one
    partition and keep their order.  Needs the Spark Kafka connector.
    """
    writer = (
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (extra_options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish(messages: DataFrame, send: Callable[[DataFrame], None], rejects: DataFrame | None = None, quarantine: str | None = None) -> None:
    """Store ``rejects`` under ``quarantine`` and pass ``key, value`` rows to ``send``.

    ``send`` is usually :func:`write_topic` with its server and topic.  The rejects
    are stored first, so a failed delivery can be repeated without losing them.
    """
    if rejects is not None and quarantine is not None:
        rejects.write.mode("append").parquet(quarantine)
    send(messages.select("key", "value"))
