"""Jobs over the expiring key-value store (tables ``kv_writes`` and ``kv_lookups``).

``*_SQL`` constants restate each result in DuckDB SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import keyvalue as kv
from rillflow.sinks import quarantine
from rillflow.sources.tables import read_table


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_writes")


def _lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_lookups")


def kv_live_entries(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """Live entries of the store at ``as_of_ms`` (default: the latest write)."""
    return kv.live_entries(_writes(spark, data_dir), as_of_ms)


KV_LIVE_ENTRIES_SQL = """
WITH w AS (SELECT DISTINCT * FROM kv_writes),
a AS (SELECT max(written_ms) AS t FROM w),
l AS (
  SELECT key, arg_max({'v': value, 'w': written_ms, 's': seq}, seq) AS x
  FROM w, a WHERE written_ms <= a.t GROUP BY key
)
SELECT key, x.v AS value, x.w AS written_ms, x.s AS seq
FROM l, a WHERE x.v IS NOT NULL AND x.w >= a.t - 259200000
"""


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per requested key of every lookup, at the lookup's own time."""
    return kv.lookup_keys(_lookups(spark, data_dir), _writes(spark, data_dir))


_REQUESTS_SQL = """
w AS (SELECT DISTINCT * FROM kv_writes),
r AS (
  SELECT lookup_id, requested_ms, CAST(p - 1 AS INTEGER) AS position, keys[p] AS key
  FROM (SELECT lookup_id, requested_ms, keys, unnest(range(1, len(keys) + 1)) AS p FROM kv_lookups WHERE keys IS NOT NULL)
),
s AS (
  SELECT r.lookup_id, r.position, r.key, r.requested_ms,
         arg_max({'v': w.value, 'w': w.written_ms}, w.seq) AS x
  FROM r LEFT JOIN w ON w.key = r.key AND w.written_ms <= r.requested_ms
  GROUP BY ALL
),
ans AS (
  SELECT lookup_id, position, key, requested_ms,
         coalesce(x.v IS NOT NULL AND x.w >= requested_ms - 259200000, false) AS found, x.v AS v
  FROM s
)"""

LOOKUP_KEYS_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT lookup_id, position, key, CASE WHEN found THEN v END AS value, found FROM ans
"""


def kv_lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: lookups, requested keys, answered keys and the hit rate."""
    return kv.kv_lookup_hit_rates(_lookups(spark, data_dir), _writes(spark, data_dir))


KV_LOOKUP_HIT_RATES_SQL = f"""
WITH {_REQUESTS_SQL},
l AS (SELECT CAST(epoch_ms(requested_ms) AS DATE) AS day, count(*) AS lookups FROM kv_lookups
      WHERE keys IS NOT NULL GROUP BY ALL),
h AS (SELECT CAST(epoch_ms(requested_ms) AS DATE) AS day, count(*) AS requests,
             count(*) FILTER (WHERE found) AS hits FROM ans GROUP BY ALL)
SELECT day, lookups, requests, hits, hits / requests AS hit_rate
FROM l JOIN h USING (day)
"""


def unpack_history(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Packed history values of key-value writes expanded into ordered rows.

    Malformed writes are stored in the folder ``rejects``, by default a new one.
    """
    pairs, malformed = kv.unpack_history(_writes(spark, data_dir))
    quarantine(malformed, "histories", rejects)
    return pairs


def unpack_history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes whose value is not a well-formed packed history."""
    return kv.unpack_history(_writes(spark, data_dir))[1]


UNPACK_HISTORY_SQL = """
WITH w AS (SELECT DISTINCT seq, key, hex(value) AS hx FROM kv_writes WHERE value IS NOT NULL AND octet_length(value) >= 4),
n AS (SELECT seq, key, hx, CAST(('0x' || substr(hx, 1, 8))::UBIGINT AS BIGINT) AS cnt FROM w),
ok AS (SELECT * FROM n WHERE cnt < 2147483648 AND length(hx) = 2 * (4 + 16 * cnt) AND cnt > 0),
p AS (SELECT seq, key, hx, unnest(range(0, cnt)) AS i FROM ok)
SELECT seq, key, CAST(i AS INTEGER) AS position,
       CAST(('0x' || substr(hx, 9 + 32 * i, 16))::UBIGINT AS BIGINT) AS item_id,
       CAST(('0x' || substr(hx, 25 + 32 * i, 16))::UBIGINT AS BIGINT) AS ts_ms
FROM p
"""


def live_keys_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keys of the store at the end of every hour of the write period."""
    return kv.live_keys_per_hour(_writes(spark, data_dir))


LIVE_KEYS_PER_HOUR_SQL = """
WITH w AS (SELECT DISTINCT * FROM kv_writes),
b AS (SELECT min(written_ms) // 3600000 AS lo, max(written_ms) // 3600000 AS hi FROM w),
h AS (SELECT unnest(range(lo, hi + 1)) AS h FROM b),
st AS (
  SELECT h.h, w.key, arg_max({'v': w.value, 'w': w.written_ms}, w.seq) AS x
  FROM h JOIN w ON w.written_ms <= h.h * 3600000 + 3599999
  GROUP BY ALL
),
live AS (
  SELECT h, count(*) AS n FROM st
  WHERE x.v IS NOT NULL AND x.w >= h * 3600000 + 3599999 - 259200000 GROUP BY h
)
SELECT epoch_ms(h.h * 3600000) AS hour_start, coalesce(live.n, 0) AS live_keys FROM h LEFT JOIN live USING (h)
"""


def kv_malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes whose packed value is malformed, counted per reason, with the keys affected.

    Malformed values are lost histories; the counts show which writer sends
    them (null, shorter than the count, or a length that does not match it).
    """
    malformed = kv.unpack_history(_writes(spark, data_dir))[1]
    return malformed.groupBy("reason").agg(F.count(F.lit(1)).alias("writes"), F.countDistinct("key").alias("keys"))


KV_MALFORMED_VALUES_SQL = """
WITH w AS (SELECT DISTINCT seq, key, value FROM kv_writes),
c AS (
  SELECT key, CASE
    WHEN value IS NULL THEN 'null value'
    WHEN octet_length(value) < 4 THEN 'shorter than the count'
    WHEN CAST(('0x' || substr(hex(value), 1, 8))::UBIGINT AS BIGINT) >= 2147483648
      OR octet_length(value) <> 4 + 16 * CAST(('0x' || substr(hex(value), 1, 8))::UBIGINT AS BIGINT)
      THEN 'length does not match the count'
  END AS reason
  FROM w
)
SELECT reason, count(*) AS writes, count(DISTINCT key) AS keys FROM c WHERE reason IS NOT NULL GROUP BY reason
"""


def lookup_latency_by_key_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups and answers per age of the requested key's last write, to size the store's lifetime."""
    return kv.lookup_latency_by_key_age(_lookups(spark, data_dir), _writes(spark, data_dir))


LOOKUP_LATENCY_BY_KEY_AGE_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT (requested_ms - x.w) // 3600000 AS age_hours, count(*) AS requests, count(x.v) AS stored,
       count(x.v) FILTER (WHERE requested_ms - x.w <= 259200000) AS answered
FROM s GROUP BY 1
"""


def migrate_history_store(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """The store's histories in the readable layout, those with a one-byte count rewritten.

    Entries that neither layout can read are stored with key and seq in the folder ``rejects``, by default a new one.
    """
    entries, unreadable = kv.migrate_history_store(_writes(spark, data_dir))
    quarantine(unreadable, "store-entries", rejects)
    return entries


MIGRATE_HISTORY_STORE_SQL = """
WITH l AS (SELECT arg_max({'k': key, 'v': value, 'w': written_ms, 's': seq}, seq) AS x FROM kv_writes GROUP BY key),
h AS (SELECT x.k AS key, x.v AS value, x.w AS written_ms, x.s AS seq, hex(x.v) AS hx, octet_length(x.v) AS n FROM l WHERE x.v IS NOT NULL),
j AS (
  SELECT *, n >= 4 AND ('0x' || substr(hx || '00000000', 1, 8))::UBIGINT * 16 + 4 = n AS good,
         n % 16 = 1 AND ('0x' || substr(hx || '00', 1, 2))::UBIGINT = (n - 1) // 16 % 256 AS old
  FROM h
)
SELECT key, CASE WHEN good THEN value ELSE unhex(printf('%08X', (n - 1) // 16) || substr(hx, 3)) END AS value, written_ms, seq, NOT good AS migrated
FROM j WHERE good OR old
"""
