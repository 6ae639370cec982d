"""Jobs over text lines received on a socket (table ``text_lines``).

``*_SQL`` constants restate each exact result in DuckDB SQL over the stored
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import words as wd
from rillflow.plans.sqlparts import fdiv, ms, tokens
from rillflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


_TOKENS_CTE = f"""
tk AS (
  SELECT line_id, received, {fdiv(ms('received'), 5000)} AS batch_id, unnest({tokens()}) AS word FROM text_lines
)"""


def word_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every 5-second batch of received lines."""
    return wd.word_count_batches(_lines(spark, data_dir))


WORD_COUNT_BATCHES_SQL = f"""WITH {_TOKENS_CTE} SELECT batch_id, word, count(*) AS count FROM tk GROUP BY ALL"""


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return wd.word_totals(_lines(spark, data_dir))


WORD_TOTALS_SQL = f"""WITH {_TOKENS_CTE} SELECT word, count(*) AS count FROM tk GROUP BY word"""


def top_words_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of every batch."""
    return wd.top_words_per_batch(_lines(spark, data_dir))


TOP_WORDS_PER_BATCH_SQL = f"""
WITH {_TOKENS_CTE},
c AS (SELECT batch_id, word, count(*) AS count FROM tk GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, word) AS rank FROM c)
SELECT batch_id, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10
"""


def batch_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines, empty and blank lines, tokens and distinct words."""
    return wd.batch_text_stats(_lines(spark, data_dir))


BATCH_TEXT_STATS_SQL = f"""
WITH {_TOKENS_CTE},
l AS (
  SELECT {fdiv(ms('received'), 5000)} AS batch_id, count(*) AS lines,
         count(*) FILTER (WHERE value = '') AS empty_lines,
         count(*) FILTER (WHERE value <> '' AND len({tokens()}) = 0) AS blank_lines
  FROM text_lines GROUP BY ALL
),
t AS (SELECT batch_id, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM tk GROUP BY ALL)
SELECT l.batch_id, lines, empty_lines, blank_lines, coalesce(tokens, 0) AS tokens,
       coalesce(distinct_words, 0) AS distinct_words
FROM l LEFT JOIN t USING (batch_id)
"""


def approx_distinct_words_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: exact tokens and an estimate of distinct words."""
    return wd.approx_distinct_words_per_batch(_lines(spark, data_dir))


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with at least 0.1% of all tokens."""
    return wd.heavy_hitter_words(_lines(spark, data_dir))


HEAVY_HITTER_WORDS_SQL = f"""
WITH {_TOKENS_CTE},
c AS (SELECT word, count(*) AS est_count FROM tk GROUP BY word)
SELECT * FROM c WHERE est_count >= 0.001 * (SELECT count(*) FROM tk)
"""


def word_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per minute of arrival time."""
    return wd.word_counts_per_minute(_lines(spark, data_dir))


WORD_COUNTS_PER_MINUTE_SQL = f"""
WITH {_TOKENS_CTE}
SELECT epoch_ms({fdiv(ms('received'), 60000)} * 60000) AS window_start, word, count(*) AS count FROM tk GROUP BY ALL
"""


def running_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and word: the batch count and the running total."""
    return wd.running_word_totals(_lines(spark, data_dir))


RUNNING_WORD_TOTALS_SQL = f"""
WITH {_TOKENS_CTE},
c AS (SELECT batch_id, word, count(*) AS count FROM tk GROUP BY ALL)
SELECT batch_id, word, count,
       CAST(sum(count) OVER (PARTITION BY word ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM c
"""
