"""Text lines from folders and sockets.

Log files dropped into a folder are read whole (``wholetext``) so every line
keeps its file path and line number, then split on newlines.  A carriage
return before a newline stays at the end of its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split whole files ``(path, text, modified)`` into ``(path, line_no, value, modified)``.

    Lines are numbered from 1.  A final newline ends the last line rather than
    starting an empty one.
    """
    pieces = files.select(
        "path",
        "modified",
        F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "value"),
        F.size(F.split(F.col("text"), "\n", -1)).alias("_pieces"),
        F.col("text").endswith("\n").alias("_ends_nl"),
    )
    keep = ~(F.col("_ends_nl") & (F.col("pos") == F.col("_pieces") - 1))
    return pieces.where(keep).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "value", "modified"
    )


def _whole_files(reader, folder: str) -> DataFrame:
    return reader.format("text").option("wholetext", "true").load(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("text"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def read_text_dir(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files in ``folder`` as ``path, line_no, value, modified``."""
    return lines_of_files(_whole_files(spark.read, folder))


def read_text_dir_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of files placed in ``folder``, as a stream of ``path, line_no, value, modified``.

    Files already present when the query first starts are read too; each
    file is processed once, recorded in the query's checkpoint.
    """
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return lines_of_files(_whole_files(reader, folder))


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP server, as a stream of ``value``.

    The socket source cannot replay, so a restarted query loses what was sent
    while it was down; prefer a folder or topic source in production.
    """
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
