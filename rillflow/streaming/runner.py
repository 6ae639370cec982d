"""Running a table transformation on every micro-batch of a stream.

``start_for_each_batch`` wraps ``writeStream.foreachBatch``: the handler gets
the micro-batch as an ordinary DataFrame plus its batch id, so the operators
written for stored tables serve streams unchanged.  Progress is kept in the
checkpoint folder; a restarted query replays an unfinished batch with the same
batch id, so handlers write idempotently per batch id: a replay only completes
the batch's output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Handler = Callable[[DataFrame, int], None]


def start_for_each_batch(
    stream: DataFrame,
    handler: Handler,
    checkpoint: str,
    processing_time: str | None = None,
    available_now: bool = False,
    query_name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)`` for every micro-batch.

    ``processing_time`` (for example ``"2 seconds"``) cuts batches by arrival
    time; ``available_now`` processes what is there and stops.  Stateful
    queries that emit updated rows use ``output_mode="update"``.
    """
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def for_each_batch(stream: DataFrame, handler: Handler, checkpoint: str, **options) -> StreamingQuery:
    """Apply ``handler`` to every micro-batch until stopped; see :func:`start_for_each_batch`."""
    return start_for_each_batch(stream, handler, checkpoint, **options)


def limit_rate(records_per_second: int, batch_seconds: float, partitions: int) -> int:
    """``maxOffsetsPerTrigger`` for a per-partition rate over fixed batches.

    The topic source caps a micro-batch over all partitions together, so a
    rate of 10 records per second per partition over 2-second batches and
    three partitions is a cap of 60 records per batch.
    """
    return int(records_per_second * batch_seconds * partitions)


def with_batch_id(batch: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch id as a ``batch_id`` column."""
    return batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))


def fan_out(batch: DataFrame, sinks: list[Callable[[DataFrame], None]]) -> None:
    """Send one batch to several sinks, computing it once."""
    if len(sinks) == 1:
        sinks[0](batch)
        return
    batch.persist()
    try:
        for sink in sinks:
            sink(batch)
    finally:
        batch.unpersist()
