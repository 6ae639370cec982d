"""Log lines: parsing, the warning/error filter and per-file reports.

A log line is ``[level] TAB method TAB context``.  Fields are split on TAB with
trailing empty fields dropped; fewer than three fields is a reject (this
includes empty lines and ``level TAB method TAB``).  Nothing is trimmed or
case-folded, so a byte-order mark or a trailing CR stays in its field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.text import split_dropping_trailing
from rillflow.functions.time import epoch_ms, utc_day_of_ms

IMPORTANT_LEVELS = ("[error]", "[warn]")


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_dropping_trailing(F.col("value"), "\t"))


def ingest_logs(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse lines into ``logLevel, method, context``; return ``(records, rejects)``.

    Records keep the other input columns (for example ``path, line_no``).
    Rejects keep the input columns and a ``reason``.  With ``strict=True`` a
    reject fails the job instead, when the records are computed.
    """
    f = _fields(lines)
    ok = F.coalesce(F.size("_f") >= 3, F.lit(False))
    keep = [c for c in lines.columns if c != "value"]
    records = f.where(ok).select(
        *keep,
        F.get(F.col("_f"), 0).alias("logLevel"),
        F.get(F.col("_f"), 1).alias("method"),
        F.get(F.col("_f"), 2).alias("context"),
    )
    rejects = f.where(~ok).select(*lines.columns, F.lit("fewer than three fields").alias("reason"))
    if strict:
        records = f.select(
            *keep,
            F.when(ok, F.get(F.col("_f"), 0)).otherwise(
                F.raise_error(F.concat(F.lit("malformed log line: "), F.coalesce(F.col("value"), F.lit("null"))))
            ).alias("logLevel"),
            F.get(F.col("_f"), 1).alias("method"),
            F.get(F.col("_f"), 2).alias("context"),
        )
    return records, rejects


def filter_log_levels(records: DataFrame, levels: Sequence[str] = IMPORTANT_LEVELS) -> DataFrame:
    """Keep records whose level is exactly one of ``levels`` (case and brackets count)."""
    return records.where(F.col("logLevel").isin(list(levels)))


def sql_over_batch(records: DataFrame, statement: str, view: str = "all_data") -> DataFrame:
    """Run ``statement`` over ``records`` exposed as the view ``view``.

    Write the view as ``{all_data}`` (with braces) to bind this DataFrame to
    the statement alone, so concurrent batches never see each other's rows.
    A bare name is served by a session temporary view of that name.
    """
    spark = records.sparkSession
    if "{" + view + "}" in statement:
        return spark.sql(statement, **{view: records})
    records.createOrReplaceTempView(view)
    return spark.sql(statement)


# The warning/error filter written as SQL over a batch view.
IMPORTANT_LOGS_STATEMENT = (
    "SELECT logLevel, method, context FROM {all_data} WHERE logLevel = '[error]' OR logLevel = '[warn]'"
)


def important_logs(lines: DataFrame) -> DataFrame:
    """Warning and error records of the given lines, duplicates kept."""
    records, _ = ingest_logs(lines)
    return filter_log_levels(records).select("logLevel", "method", "context")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines with their file position: ``path, line_no, logLevel, method, context``."""
    records, _ = ingest_logs(lines.select("path", "line_no", "value"))
    return records.select("path", "line_no", "logLevel", "method", "context")


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Accepted lines per UTC day of file arrival and raw level string."""
    records, _ = ingest_logs(lines.select("modified", "value"))
    return records.groupBy(utc_day_of_ms(epoch_ms(F.col("modified"))).alias("day"), "logLevel").agg(
        F.count(F.lit(1)).alias("lines")
    )


def error_rate_by_method(lines: DataFrame) -> DataFrame:
    """Per method: accepted lines, errors, warnings and the share of errors."""
    records, _ = ingest_logs(lines.select("value"))
    agg = records.groupBy("method").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("logLevel") == "[error]").alias("errors"),
        F.count_if(F.col("logLevel") == "[warn]").alias("warnings"),
    )
    return agg.withColumn("error_share", F.col("errors") / F.col("lines"))


def top_error_methods(lines: DataFrame, top: int = 5) -> DataFrame:
    """Per UTC day of file arrival, the ``top`` methods by warning and error lines.

    Ties go to the method first in code-point order.
    """
    records, _ = ingest_logs(lines.select("modified", "value"))
    important = filter_log_levels(records)
    counts = important.groupBy(utc_day_of_ms(epoch_ms(F.col("modified"))).alias("day"), "method").agg(
        F.count(F.lit(1)).alias("important")
    )
    w = Window.partitionBy("day").orderBy(F.col("important").desc(), F.col("method").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "day", "rank", "method", "important"
    )


def log_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per file: all lines, empty lines, rejected lines (empty included) and important lines."""
    f = _fields(lines.select("path", "value"))
    ok = F.coalesce(F.size("_f") >= 3, F.lit(False))
    level = F.get(F.col("_f"), 0)
    return f.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value") == "").alias("empty_lines"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & level.isin(list(IMPORTANT_LEVELS))).alias("important"),
    )


def duplicate_log_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content equals another file's, with the copy to keep.

    Each file gets a content fingerprint: its line count and two independent
    hashes of ``(line_no, value)`` summed over its lines, an order-free
    aggregate with map-side partial sums.  Files sharing a fingerprint form a
    group, and ``canonical_path`` is the member with the earliest
    ``modified``, ties by the smaller path.  Every member is then checked line
    by line against its canonical file with one equi-join, so no pairs of
    group members are ever formed and a hash collision cannot report
    different files as copies.
    """
    prints = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "value").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.hash("line_no", "value").cast("decimal(38,0)")).alias("_s2"),
        F.min("modified").alias("_modified"),
    )
    fingerprint = ["lines", "_s1", "_s2"]
    groups = prints.groupBy(*fingerprint).agg(
        F.count(F.lit(1)).alias("_members"),
        F.min(F.struct(F.col("_modified").alias("m"), F.col("path").alias("p"))).alias("_first"),
    ).where(F.col("_members") >= 2)
    members = prints.join(groups, fingerprint).select(
        "path", "lines", F.col("_first.p").alias("canonical_path")
    )
    mine = lines.select("path", "line_no", "value")
    canon = lines.select(F.col("path").alias("canonical_path"), "line_no", F.col("value").alias("_cv"))
    checked = (
        members.join(mine, "path")
        .join(canon, ["canonical_path", "line_no"], "left")
        .groupBy("path", "canonical_path", "lines")
        .agg(F.count_if(F.col("_cv").isNotNull() & (F.col("_cv") == F.col("value"))).alias("_same"))
    )
    confirmed = checked.where(F.col("_same") == F.col("lines"))
    # A member that matches its canonical file is a copy; the canonical file is
    # reported too, as long as at least one other member was confirmed.
    has_copy = confirmed.where(F.col("path") != F.col("canonical_path")).select("canonical_path").distinct()
    return confirmed.join(has_copy, "canonical_path").select("path", "canonical_path", "lines")


def log_templates(lines: DataFrame) -> DataFrame:
    """Accepted lines grouped by their message with every number replaced by ``#``.

    Returns ``logLevel, method, template, lines, files, first_seen, last_seen``; the times are those of the files.
    """
    records, _ = ingest_logs(lines.select("path", "modified", "value"))
    template = F.regexp_replace("context", "[0-9]+", "#").alias("template")
    key = ["logLevel", "method", "template"]
    per_file = records.select("logLevel", "method", template, "path", "modified").groupBy(*key, "path").agg(
        F.count("*").alias("lines"), F.min("modified").alias("first_seen"), F.max("modified").alias("last_seen"))
    return per_file.groupBy(*key).agg(F.sum("lines").alias("lines"), F.count("path").alias("files"),
                                      F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
