"""Jobs over log lines dropped into a folder (table ``log_lines``).

``*_SQL`` constants restate each result in DuckDB SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import logs as lg
from rillflow.plans.sqlparts import jsplit, log_cte, ms
from rillflow.sinks import quarantine
from rillflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def important_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning and error lines of every log file, duplicates kept."""
    return lg.important_logs(_lines(spark, data_dir).select("value"))


IMPORTANT_LOGS_SQL = f"""
WITH {log_cte("path")}
SELECT logLevel, method, context FROM lg WHERE logLevel IN ('[error]', '[warn]')
"""


def parse_log_lines(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Accepted log lines with their file position; the others are stored in the folder ``rejects``, by default a new one."""
    quarantine(parse_log_lines_rejects(spark, data_dir), "log-lines", rejects)
    return lg.parse_log_lines(_lines(spark, data_dir))


PARSE_LOG_LINES_SQL = f"""WITH {log_cte("path, line_no")} SELECT path, line_no, logLevel, method, context FROM lg"""


def parse_log_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that do not parse, with path, line number and raw text."""
    return lg.ingest_logs(_lines(spark, data_dir).select("path", "line_no", "value"))[1]


def log_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the log parser: every line with fewer than three fields, as received."""
    return parse_log_lines_rejects(spark, data_dir).select("path", "line_no", "value", "reason")


LOG_LINES_REJECTS_SQL = f"""
SELECT path, line_no, value, 'fewer than three fields' AS reason
FROM log_lines WHERE len({jsplit('value')}) < 3
"""


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines per UTC day of file arrival and raw level."""
    return lg.log_level_counts(_lines(spark, data_dir))


LOG_LEVEL_COUNTS_SQL = f"""
WITH {log_cte("modified")}
SELECT CAST(epoch_ms({ms('modified')}) AS DATE) AS day, logLevel, count(*) AS lines FROM lg GROUP BY ALL
"""


def error_rate_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of error lines among each method's accepted lines."""
    return lg.error_rate_by_method(_lines(spark, data_dir))


ERROR_RATE_BY_METHOD_SQL = f"""
WITH {log_cte("path")}
SELECT method, count(*) AS lines, count(*) FILTER (WHERE logLevel = '[error]') AS errors,
       count(*) FILTER (WHERE logLevel = '[warn]') AS warnings,
       (count(*) FILTER (WHERE logLevel = '[error]')) / count(*) AS error_share
FROM lg GROUP BY method
"""


def top_error_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of file arrival, the five methods with most warning and error lines."""
    return lg.top_error_methods(_lines(spark, data_dir))


TOP_ERROR_METHODS_SQL = f"""
WITH {log_cte("modified")},
c AS (
  SELECT CAST(epoch_ms({ms('modified')}) AS DATE) AS day, method, count(*) AS important
  FROM lg WHERE logLevel IN ('[error]', '[warn]') GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY important DESC, method) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, method, important FROM r WHERE rank <= 5
"""


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log files whose content repeats another file's, with the copy to keep."""
    return lg.duplicate_log_files(_lines(spark, data_dir))


DUPLICATE_LOG_FILES_SQL = """
WITH f AS (
  SELECT path, count(*) AS lines, min(modified) AS modified,
         string_agg(CAST(line_no AS VARCHAR) || ':' || value, chr(10) ORDER BY line_no) AS content
  FROM log_lines GROUP BY path
),
g AS (
  SELECT content, lines, count(*) AS members, arg_min(path, (modified, path)) AS canonical_path
  FROM f GROUP BY content, lines HAVING count(*) >= 2
)
SELECT f.path, g.canonical_path, f.lines FROM f JOIN g USING (content, lines)
"""


def log_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, empty lines, rejected and important lines."""
    return lg.log_quality_by_file(_lines(spark, data_dir))


LOG_QUALITY_BY_FILE_SQL = f"""
WITH f AS (SELECT path, value, {jsplit('value')} AS f FROM log_lines)
SELECT path, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE len(f) < 3) AS rejected,
       count(*) FILTER (WHERE len(f) >= 3 AND f[1] IN ('[error]', '[warn]')) AS important
FROM f GROUP BY path
"""


def sql_over_log_batches(
    spark: SparkSession, data_dir: str, statement: str = lg.IMPORTANT_LOGS_STATEMENT, view: str = "all_data"
) -> DataFrame:
    """Run a SQL statement over the parsed log lines exposed as a batch view.

    Over a stored table the whole table is one batch; the streaming runner
    applies the same statement to each micro-batch.
    """
    records, _ = lg.ingest_logs(_lines(spark, data_dir))
    return lg.sql_over_batch(records, statement, view)


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log messages that differ only in their numbers, grouped: how often and when each kind occurs."""
    return lg.log_templates(_lines(spark, data_dir))


LOG_TEMPLATES_SQL = f"""
WITH {log_cte()}
SELECT logLevel, method, regexp_replace(context, '[0-9]+', '#', 'g') AS template, count(*) AS lines, count(DISTINCT path) AS files,
       min(modified) AS first_seen, max(modified) AS last_seen
FROM lg GROUP BY ALL
"""
