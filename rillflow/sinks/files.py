"""Per-batch folders of text lines and of typed rows.

Each batch goes to its own ``batch_id=<n>`` folder under the target path.
Nothing is ever deleted: a replayed batch adds only the rows that its folder
does not hold yet, so a replay neither duplicates nor loses rows, even after a
write that stopped halfway.  A stored table covering many batches
is written in one job into a new folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.time import epoch_ms, utc_day_of_ms
from rillflow.session import scratch_path


def format_word_counts(counts: DataFrame) -> DataFrame:
    """Render ``(word,count)`` lines, keeping ``batch_id`` for partitioning."""
    return counts.select(
        "batch_id", F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value")
    )


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, leaving out rows that an earlier attempt at the same data already wrote there.

    A job that is stopped while it commits can leave some of its files.  Each of
    them is whole, so the next attempt adds just the rows that are missing.
    """
    spark = df.sparkSession
    try:
        there = spark.read.schema(df.schema).format(fmt).option("lineSep", "\n").load(path)
    except AnalysisException:
        there = None
    if there is not None and there.inputFiles():
        df = df.exceptAll(there)
        if df.isEmpty():
            return
    df.write.mode("append").format(fmt).save(path)


def quarantine(rejects: DataFrame, name: str, folder: str | None = None) -> str:
    """Store rejected rows as Parquet for later inspection and return where.

    Without ``folder``, which must not exist yet, they go to a new one called after ``name`` in the folder that ``spark.checkpoint.dir`` names.
    """
    path = folder or scratch_path(rejects.sparkSession, f"{name}-rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return path


def write_text_batches(lines: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write ``value`` lines into one text folder per batch.

    With ``batch_id`` (one micro-batch) the lines go to ``<path>/batch_id=<n>``
    once.  Without it, all batches of a stored table are written in one job
    into ``path``, which must not exist yet.
    """
    if batch_id is not None:
        write_once(lines.select("value"), f"{path.rstrip('/')}/batch_id={int(batch_id)}", "text")
        return
    lines.select("batch_id", "value").write.mode("errorifexists").partitionBy("batch_id").text(path)


def write_typed_batches(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write rows into one Parquet folder per batch; they reload with their types.

    Same rules as :func:`write_text_batches`.
    """
    if batch_id is not None:
        write_once(rows.drop("batch_id"), f"{path.rstrip('/')}/batch_id={int(batch_id)}")
        return
    rows.write.mode("errorifexists").partitionBy("batch_id").parquet(path)


def write_message_dump(messages: DataFrame, path: str) -> None:
    """Store message records partitioned by topic and UTC day of record time.

    Jobs that read one topic (every job here does) then skip the other
    topics' files entirely: the topic filter becomes a partition filter.
    ``path`` is the table folder, for example ``<data_dir>/messages.parquet``,
    and must not exist yet.
    """
    (
        messages.withColumn("day", utc_day_of_ms(epoch_ms(F.col("timestamp"))))
        .write.mode("errorifexists")
        .partitionBy("topic", "day")
        .parquet(path)
    )
