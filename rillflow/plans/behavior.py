"""Jobs over behaviour events (topic ``user_actions``).

``*_SQL`` constants restate each exact result in DuckDB SQL over the stored
tables.  Approximate reports (quantiles, heavy hitters) are checked against
exact answers within their error allowance in the tests instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import behavior as bh
from rillflow.operators.cooccurrence import item_cooccurrence as _cooccurrence
from rillflow.operators.recommend import next_item_scores
from rillflow.plans.sqlparts import RECORDS, events_cte, fdiv, jsplit, ms, strict_long
from rillflow.sources.messages import read_messages


def _events(spark: SparkSession, data_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    messages = read_messages(spark, data_dir, [bh.BEHAVIOR_TOPIC])
    return messages, bh.behavior_events(messages, list(columns) or None)


_AS_OF_SQL = f"""as_of AS (SELECT max({ms('"timestamp"')}) AS t FROM messages WHERE topic = 'user_actions')"""


def parse_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed behaviour events with their record position."""
    return _events(spark, data_dir, "ts_ms", "user_id", "item_id")[1].select("partition", "offset", "ts_ms", "user_id", "item_id")


PARSE_BEHAVIORS_SQL = f"""WITH {events_cte()} SELECT "partition", "offset", ts_ms, user_id, item_id FROM ev"""


def parse_behaviors_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour records that do not parse, with the reason."""
    messages = read_messages(spark, data_dir, [bh.BEHAVIOR_TOPIC])
    return bh.parse_behaviors(bh.behavior_records(messages))[1]


def behavior_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose record key is not the user in the value."""
    return bh.behavior_key_mismatch(_events(spark, data_dir, "key", "user_id")[1])


BEHAVIOR_KEY_MISMATCH_SQL = f"""
WITH {events_cte()}
SELECT "partition", "offset", key, user_id FROM ev WHERE key IS NULL OR key <> CAST(user_id AS VARCHAR)
"""


def recent_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's fresh (item, time) history within three days of the newest record."""
    messages, events = _events(spark, data_dir, "user_id", "item_id", "ts_ms")
    return bh.recent_histories(events, bh.topic_as_of(messages))


RECENT_BEHAVIOR_SQL = f"""
WITH {events_cte()}, {_AS_OF_SQL},
f AS (SELECT ev.* FROM ev, as_of WHERE ts_ms >= as_of.t - 259200000)
SELECT user_id, list({{'item_id': item_id, 'ts_ms': ts_ms}} ORDER BY ts_ms, item_id) AS history, count(*) AS n
FROM f GROUP BY user_id
"""


def pack_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's recent history as the packed binary value stored under ``hist:<user_id>``."""
    messages, events = _events(spark, data_dir, "user_id", "item_id", "ts_ms")
    return bh.history_export(bh.recent_histories(events, bh.topic_as_of(messages)))


PACK_HISTORY_EXPORT_SQL = f"""
WITH {events_cte()}, {_AS_OF_SQL},
f AS (SELECT ev.* FROM ev, as_of WHERE ts_ms >= as_of.t - 259200000),
h AS (
  SELECT user_id, count(*) AS n,
         string_agg(lpad(to_hex(item_id), 16, '0') || lpad(to_hex(ts_ms), 16, '0'), '' ORDER BY ts_ms, item_id) AS pairs
  FROM f GROUP BY user_id
)
SELECT user_id, 'hist:' || CAST(user_id AS VARCHAR) AS key, unhex(lpad(to_hex(n), 8, '0') || pairs) AS packed FROM h
"""


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user event counts over the last hour, day and three days."""
    messages, events = _events(spark, data_dir, "user_id", "item_id", "ts_ms")
    return bh.user_activity_features(events, bh.topic_as_of(messages))


USER_ACTIVITY_FEATURES_SQL = f"""
WITH {events_cte()}, {_AS_OF_SQL},
f AS (SELECT ev.*, as_of.t AS t FROM ev, as_of WHERE ts_ms <= as_of.t)
SELECT user_id,
       count(*) FILTER (WHERE ts_ms > t - 3600000) AS n_1h,
       count(*) FILTER (WHERE ts_ms > t - 86400000) AS n_24h,
       count(*) FILTER (WHERE ts_ms > t - 259200000) AS n_72h,
       count(DISTINCT item_id) FILTER (WHERE ts_ms > t - 259200000) AS items_72h,
       max(ts_ms) AS last_ts_ms
FROM f GROUP BY user_id HAVING count(*) FILTER (WHERE ts_ms > t - 259200000) > 0
"""


def user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user and item with first and last time."""
    return bh.user_item_counts(_events(spark, data_dir, "user_id", "item_id", "ts_ms")[1])


USER_ITEM_COUNTS_SQL = f"""
WITH {events_cte()}
SELECT user_id, item_id, count(*) AS events, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM ev GROUP BY ALL
"""


def top_items_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active items per UTC hour of event time."""
    return bh.top_items_per_hour(_events(spark, data_dir, "user_id", "item_id", "ts_ms")[1])


TOP_ITEMS_PER_HOUR_SQL = f"""
WITH {events_cte()},
h AS (
  SELECT {fdiv('ts_ms', 3600000)} AS h, item_id, count(*) AS events, count(DISTINCT user_id) AS users
  FROM ev GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY events DESC, item_id) AS rank FROM h)
SELECT epoch_ms(h * 3600000) AS hour_start, CAST(rank AS INTEGER) AS rank, item_id, events, users
FROM r WHERE rank <= 10
"""


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items held together by at least two users' recent items."""
    messages, events = _events(spark, data_dir, "user_id", "item_id", "ts_ms")
    return _cooccurrence(events, bh.topic_as_of(messages))


ITEM_COOCCURRENCE_SQL = f"""
WITH {events_cte()}, {_AS_OF_SQL},
ui AS (SELECT DISTINCT user_id, item_id FROM ev, as_of WHERE ts_ms >= as_of.t - 259200000)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS users
FROM ui a JOIN ui b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL HAVING count(*) >= 2
"""


def behavior_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions split by more than thirty minutes of inactivity."""
    return bh.behavior_sessions(_events(spark, data_dir, "user_id", "ts_ms")[1]).select(
        "user_id", "session_start_ms", "session_end_ms", "events"
    )


BEHAVIOR_SESSIONS_SQL = f"""
WITH {events_cte()},
g AS (SELECT user_id, ts_ms, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS prev FROM ev),
s AS (
  SELECT user_id, ts_ms,
         sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
)
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, count(*) AS events
FROM s GROUP BY user_id, sid
"""


def event_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: quantiles of the delay between event time and record time."""
    return bh.event_delay_quantiles(_events(spark, data_dir, "ts_ms", "timestamp")[1])


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least 0.5% of all behaviour events."""
    return bh.heavy_hitter_items(_events(spark, data_dir, "item_id")[1])


HEAVY_HITTER_ITEMS_SQL = f"""
WITH {events_cte()},
c AS (SELECT item_id, count(*) AS est_events FROM ev GROUP BY item_id)
SELECT * FROM c WHERE est_events >= 0.005 * (SELECT count(*) FROM ev)
"""


def item_counts_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per item in ten-minute windows sliding every minute."""
    return bh.item_counts_sliding_window(_events(spark, data_dir, "item_id", "ts_ms")[1])


ITEM_COUNTS_SLIDING_WINDOW_SQL = f"""
WITH {events_cte()},
w AS (SELECT item_id, {fdiv('ts_ms', 60000)} * 60000 - k * 60000 AS s FROM ev, range(0, 10) t(k))
SELECT epoch_ms(s) AS window_start, item_id, count(*) AS events FROM w GROUP BY ALL
"""


def publish_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events rendered back as messages keyed by user."""
    good, _ = bh.behaviors_to_messages(_events(spark, data_dir, "ts_ms", "user_id", "item_id")[1])
    return good


PUBLISH_BEHAVIORS_SQL = f"""
WITH {events_cte()}
SELECT "partition", "offset", CAST(user_id AS VARCHAR) AS key,
       CAST(ts_ms AS VARCHAR) || chr(9) || CAST(user_id AS VARCHAR) || chr(9) || CAST(item_id AS VARCHAR) AS value
FROM ev
"""


def next_item_model(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per user, the ten items most likely to come next after the user's latest item."""
    messages, events = _events(spark, data_dir, "user_id", "item_id", "ts_ms")
    return next_item_scores(events, bh.topic_as_of(messages), top)


def behavior_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour records that do not parse, counted per reason, to watch producer quality."""
    messages = read_messages(spark, data_dir, [bh.BEHAVIOR_TOPIC])
    rejects = bh.parse_behaviors(bh.behavior_records(messages))[1]
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


BEHAVIOR_REJECT_REASONS_SQL = f"""
WITH r AS (SELECT * FROM {RECORDS} WHERE topic = 'user_actions'),
f AS (SELECT value, {jsplit('value')} AS f FROM r),
c AS (
  SELECT CASE
    WHEN value IS NULL THEN 'null value'
    WHEN len(f) < 3 THEN 'fewer than three fields'
    WHEN {strict_long('f[1]')} IS NULL THEN 'bad ts_ms'
    WHEN {strict_long('f[2]')} IS NULL THEN 'bad user_id'
    WHEN {strict_long('f[3]')} IS NULL THEN 'bad item_id'
  END AS reason
  FROM f
)
SELECT reason, count(*) AS records FROM c WHERE reason IS NOT NULL GROUP BY reason
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first day are active again on each later day."""
    return bh.user_retention(read_messages(spark, data_dir, [bh.BEHAVIOR_TOPIC]))


USER_RETENTION_SQL = f"""
WITH {events_cte()},
d AS (SELECT DISTINCT user_id, CAST("timestamp" AS DATE) AS day FROM ev),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY cohort_day)
SELECT *, users / cohort_users AS retention
FROM (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS users FROM d JOIN f USING (user_id) GROUP BY ALL) JOIN s USING (cohort_day)
"""
