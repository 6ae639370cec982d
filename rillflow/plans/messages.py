"""Jobs over the stored message dump and consumer-group commits.

Each job reads tables under ``data_dir`` and returns a DataFrame.  The
``*_SQL`` constants restate the result in DuckDB SQL over the same tables; the
tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import messages as msg
from rillflow.operators import offsets as off
from rillflow.plans.sqlparts import RECORDS, fdiv, ms
from rillflow.sources.messages import read_messages, scan_messages as _scan
from rillflow.sources.tables import read_table


def scan_messages(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Key, value and position of every record of ``topics`` (default all), once each."""
    return _scan(read_messages(spark, data_dir), topics)


SCAN_MESSAGES_SQL = f"""SELECT topic, "partition", "offset", key, value FROM {RECORDS}"""


def topic_partitions(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Partitions of ``topics`` that hold at least one stored record."""
    return off.topic_partitions(read_messages(spark, data_dir), topics)


TOPIC_PARTITIONS_SQL = """SELECT DISTINCT topic, "partition" FROM messages"""


def offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest (next) offset and record count per topic partition."""
    return off.offset_bounds(read_messages(spark, data_dir))


OFFSET_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest,
       count(DISTINCT "offset") AS records
FROM messages GROUP BY topic, "partition"
"""


def offsets_before(spark: SparkSession, data_dir: str, before: dt.datetime | None = None, n: int = 1) -> DataFrame:
    """Up to ``n`` newest offsets per partition of records stamped before ``before``."""
    return off.offsets_before(read_messages(spark, data_dir), before, n)


OFFSETS_BEFORE_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
p AS (SELECT DISTINCT topic, "partition" FROM r),
e AS (
  SELECT topic, "partition", "offset",
         row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS rank
  FROM r WHERE {ms('"timestamp"')} < {ms("TIMESTAMPTZ '2026-03-05 00:00:00+00'")}
)
SELECT p.topic, p."partition", CAST(coalesce(e.rank, 1) AS INTEGER) AS rank, e."offset"
FROM p LEFT JOIN (SELECT * FROM e WHERE rank <= 1) e USING (topic, "partition")
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of missing offsets inside each topic partition."""
    return off.offset_gaps(read_messages(spark, data_dir))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS size
FROM l WHERE "offset" - prev > 1
"""


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped earlier than a record with a lower offset in their partition."""
    return off.out_of_order_messages(read_messages(spark, data_dir))


OUT_OF_ORDER_MESSAGES_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM r
)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       {ms('prior_max')} - {ms('"timestamp"')} AS lag_ms
FROM m WHERE "timestamp" < prior_max
"""


def topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: rows, records, copies, null keys and values, distinct keys, partitions."""
    return msg.topic_stats(read_messages(spark, data_dir))


TOPIC_STATS_SQL = f"""
WITH a AS (SELECT topic, count(*) AS rows FROM messages GROUP BY topic),
r AS (
  SELECT topic, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
         count(*) FILTER (WHERE value IS NULL) AS null_values, count(DISTINCT key) AS distinct_keys,
         count(DISTINCT "partition") AS partitions
  FROM {RECORDS} GROUP BY topic
)
SELECT topic, rows, records, rows - records AS copies, null_keys, null_values, distinct_keys, partitions
FROM a JOIN r USING (topic)
"""


def hot_keys(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five keys with most records in each topic and their share."""
    return msg.hot_keys(read_messages(spark, data_dir), top)


HOT_KEYS_SQL = f"""
WITH r AS (SELECT topic, key FROM {RECORDS}),
t AS (SELECT topic, count(*) AS total FROM r GROUP BY topic),
k AS (
  SELECT topic, key, count(*) AS records,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, key ASC) AS rank
  FROM r WHERE key IS NOT NULL GROUP BY topic, key
)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM k JOIN t USING (topic) WHERE rank <= 5
"""


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys seen in more than one partition of a topic."""
    return msg.key_partition_spread(read_messages(spark, data_dir))


KEY_PARTITION_SPREAD_SQL = f"""
SELECT topic, key, count(DISTINCT "partition") AS partitions, count(*) AS records
FROM {RECORDS} WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
"""


def topic_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and value bytes per topic and minute of record time."""
    return msg.topic_throughput_per_minute(read_messages(spark, data_dir))


TOPIC_THROUGHPUT_PER_MINUTE_SQL = f"""
SELECT topic, epoch_ms({fdiv(ms('"timestamp"'), 60000)} * 60000) AS window_start,
       count(*) AS records, CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS value_bytes
FROM {RECORDS} GROUP BY ALL
"""


def value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95, p99 and exact count and maximum of value sizes per topic."""
    return msg.value_size_quantiles(read_messages(spark, data_dir))


def assign_batches(spark: SparkSession, data_dir: str, interval_ms: int = 2000) -> DataFrame:
    """Each record with the time batch of its own timestamp."""
    return msg.assign_batches(read_messages(spark, data_dir), interval_ms)


ASSIGN_BATCHES_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", {fdiv(ms('"timestamp"'), 2000)} AS batch_id FROM messages
"""


def rate_limited_batches(spark: SparkSession, data_dir: str, cap: int = 20, topics=None) -> DataFrame:
    """A backlog cut into micro-batches of at most ``cap`` records per partition."""
    return msg.rate_limited_batches(read_messages(spark, data_dir), cap, topics)


RATE_LIMITED_BATCHES_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages)
SELECT topic, "partition", "offset",
       (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 20 AS batch_id
FROM o
"""


def message_rates(spark: SparkSession, data_dir: str, interval_ms: int = 2000) -> DataFrame:
    """Records per batch and per second for each topic."""
    return msg.message_rates(read_messages(spark, data_dir), interval_ms)


MESSAGE_RATES_SQL = f"""
WITH r AS (SELECT topic, {ms('"timestamp"')} AS ts_ms FROM {RECORDS}),
b AS (
  SELECT topic, {fdiv('ts_ms', 2000)} AS batch_id, count(*) AS n, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
  FROM r GROUP BY ALL
)
SELECT *, CASE WHEN last_ms <> first_ms THEN (n * 1000) // (last_ms - first_ms) END AS per_second FROM b
"""


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record, all columns as stored."""
    return msg.dedupe_messages(read_messages(spark, data_dir))


DEDUPE_MESSAGES_SQL = f"""SELECT key, value, topic, "partition", "offset", "timestamp" FROM {RECORDS}"""


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per key of each topic partition, deleted keys left out."""
    return msg.compact_topic(read_messages(spark, data_dir))


COMPACT_TOPIC_SQL = f"""
WITH l AS (
  SELECT topic, "partition", key, arg_max({{'v': value}}, "offset").v AS value, max("offset") AS "offset"
  FROM {RECORDS} WHERE key IS NOT NULL GROUP BY ALL
)
SELECT * FROM l WHERE value IS NOT NULL
"""


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")


def commit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current commit (largest seq) of each group partition."""
    return off.commit_offsets(_commits(spark, data_dir)).select(
        "group_id", "topic", "partition", "offset", "metadata", "committed_at"
    )


_CURRENT_SQL = """
cur AS (
  SELECT group_id, topic, "partition", c.o AS "offset", c.m AS metadata, c.t AS committed_at
  FROM (
    SELECT group_id, topic, "partition", arg_max({'o': "offset", 'm': metadata, 't': committed_at}, seq) AS c
    FROM offset_commits GROUP BY ALL
  )
)"""

COMMIT_OFFSETS_SQL = f"""WITH {_CURRENT_SQL} SELECT * FROM cur"""


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's saved position for every partition of the topics it consumes."""
    return off.committed_offsets(_commits(spark, data_dir), read_messages(spark, data_dir))


COMMITTED_OFFSETS_SQL = f"""
WITH {_CURRENT_SQL},
req AS (
  SELECT g.group_id, p.topic, p."partition"
  FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g
  JOIN (SELECT DISTINCT topic, "partition" FROM messages) p USING (topic)
)
SELECT req.group_id, req.topic, req."partition", cur."offset", cur.metadata, cur."offset" IS NULL AS missing
FROM req LEFT JOIN cur USING (group_id, topic, "partition")
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each current commit is behind the latest offset of its partition."""
    return off.consumer_lag(_commits(spark, data_dir), read_messages(spark, data_dir))


CONSUMER_LAG_SQL = f"""
WITH {_CURRENT_SQL},
lt AS (SELECT topic, "partition", max("offset") + 1 AS latest FROM messages GROUP BY ALL)
SELECT group_id, topic, "partition", cur."offset" AS committed, latest, latest - cur."offset" AS lag
FROM cur LEFT JOIN lt USING (topic, "partition")
"""


def pending_messages(spark: SparkSession, data_dir: str, group: str = "behavior-stats") -> DataFrame:
    """Records a restarted consumer of ``group`` would receive."""
    return off.pending_messages(_commits(spark, data_dir), read_messages(spark, data_dir), group).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )


PENDING_MESSAGES_SQL = f"""
WITH {_CURRENT_SQL}
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM {RECORDS} r JOIN cur c ON c.group_id = 'behavior-stats' AND c.topic = r.topic
  AND c."partition" = r."partition" AND r."offset" >= c."offset"
"""


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group partition's position backwards."""
    return off.offset_rewinds(_commits(spark, data_dir))


OFFSET_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", "offset", seq FROM offset_commits),
l AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY seq) AS previous_offset FROM c)
SELECT seq, group_id, topic, "partition", "offset", previous_offset FROM l WHERE "offset" < previous_offset
"""
