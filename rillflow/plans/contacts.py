"""Jobs over tagged contact messages and the contact table.

``*_SQL`` constants restate each result in DuckDB SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import contacts as ct
from rillflow.plans.sqlparts import contacts_cte, fdiv
from rillflow.sources.messages import read_messages
from rillflow.sources.tables import read_table


def contact_join(spark: SparkSession, data_dir: str, interval_ms: int = 2000) -> DataFrame:
    """Phone and address messages of one name joined within each 2-second batch."""
    return ct.contact_join(read_messages(spark, data_dir, [ct.CONTACT_TOPIC]), interval_ms)


CONTACT_JOIN_SQL = f"""
WITH {contacts_cte()},
b AS (SELECT *, {fdiv('ts_ms', 2000)} AS batch_id FROM cr)
SELECT p.batch_id, p.name, p.payload AS phone, a.payload AS address,
       'name:' || p.name || ', address:' || a.payload || ', phone:' || p.payload AS line
FROM b p JOIN b a ON p.batch_id = a.batch_id AND p.name = a.name
WHERE p.tag = '1' AND a.tag = '0'
"""


def contact_unmatched(spark: SparkSession, data_dir: str, interval_ms: int = 2000) -> DataFrame:
    """Contact records without a partner of the other kind in their batch."""
    return ct.contact_unmatched(read_messages(spark, data_dir, [ct.CONTACT_TOPIC]), interval_ms)


CONTACT_UNMATCHED_SQL = f"""
WITH {contacts_cte()},
b AS (SELECT *, {fdiv('ts_ms', 2000)} AS batch_id FROM cr)
SELECT "partition", "offset", batch_id, name, tag, payload FROM b x
WHERE NOT EXISTS (SELECT 1 FROM b y WHERE y.batch_id = x.batch_id AND y.name = x.name AND y.tag <> x.tag)
"""


def contact_join_windowed(spark: SparkSession, data_dir: str, tolerance_ms: int = 10_000) -> DataFrame:
    """Phone and address records of one name stamped within ten seconds of each other."""
    return ct.contact_join_windowed(read_messages(spark, data_dir, [ct.CONTACT_TOPIC]), tolerance_ms)


CONTACT_JOIN_WINDOWED_SQL = f"""
WITH {contacts_cte()}
SELECT p.name, p.payload AS phone, a.payload AS address, p."timestamp" AS phone_at, a."timestamp" AS address_at
FROM cr p JOIN cr a ON p.name = a.name AND abs(p.ts_ms - a.ts_ms) <= 10000
WHERE p.tag = '1' AND a.tag = '0'
"""


def contact_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest phone and latest address per name from the contact stream."""
    return ct.contact_book_upsert(read_messages(spark, data_dir, [ct.CONTACT_TOPIC]))


CONTACT_BOOK_UPSERT_SQL = f"""
WITH {contacts_cte()},
p AS (SELECT name, arg_max({{'v': payload, 't': "timestamp"}}, ("timestamp", "partition", "offset")) AS x
      FROM cr WHERE tag = '1' GROUP BY name),
a AS (SELECT name, arg_max({{'v': payload, 't': "timestamp"}}, ("timestamp", "partition", "offset")) AS x
      FROM cr WHERE tag = '0' GROUP BY name),
n AS (SELECT DISTINCT name FROM cr)
SELECT n.name, p.x.v AS phone, p.x.t AS phone_at, a.x.v AS address, a.x.t AS address_at
FROM n LEFT JOIN p USING (name) LEFT JOIN a USING (name)
"""


def shared_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names grouped by shared phone or address payloads."""
    return ct.shared_phone_groups(read_messages(spark, data_dir, [ct.CONTACT_TOPIC]))


SHARED_PHONE_GROUPS_SQL = f"""
WITH RECURSIVE {contacts_cte()},
e AS (SELECT DISTINCT name, tag || chr(9) || payload AS node FROM cr),
links AS (
  SELECT DISTINCT x.name AS a, y.name AS b FROM e x JOIN e y ON x.node = y.node
),
reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
g AS (SELECT a AS name, min(b) AS group_id FROM reach GROUP BY a)
SELECT name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""


def publish_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged contact messages made from the contact table."""
    good, _rejects = ct.contacts_to_messages(read_table(spark, data_dir, "contact_book"))
    return good


PUBLISH_CONTACTS_SQL = """
WITH c AS (
  SELECT contact_id, name, '0' AS tag, address AS payload FROM contact_book
  UNION ALL
  SELECT contact_id, name, '1' AS tag, phone AS payload FROM contact_book
)
SELECT contact_id, tag, name AS key, name || chr(9) || payload || chr(9) || tag AS value
FROM c
WHERE payload IS NOT NULL AND NOT regexp_matches(name, '[\\t\\r\\n]') AND NOT regexp_matches(payload, '[\\t\\r\\n]')
"""


def publish_contacts_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact messages that could not be made, with the reason."""
    return ct.contacts_to_messages(read_table(spark, data_dir, "contact_book"))[1]


def contact_payload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose latest phone or address differs from another one sent within the day before it."""
    return ct.payload_conflicts(read_messages(spark, data_dir, [ct.CONTACT_TOPIC]))


CONTACT_PAYLOAD_CONFLICTS_SQL = f"""
WITH {contacts_cte()},
o AS (SELECT *, row_number() OVER (PARTITION BY name, tag ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS k FROM cr),
r AS (
  SELECT l.name, l.tag, l.payload, l."timestamp" AS payload_at, o.payload AS other, o."timestamp" AS other_at,
         row_number() OVER (PARTITION BY l.name, l.tag ORDER BY o.k) AS place
  FROM o l JOIN o ON o.name = l.name AND o.tag = l.tag AND o.payload <> l.payload AND o.ts_ms >= l.ts_ms - 86400000
  WHERE l.k = 1
)
SELECT name, tag, payload, payload_at, max(other) FILTER (WHERE place = 1) AS previous,
       max(other_at) FILTER (WHERE place = 1) AS previous_at, count(DISTINCT other) + 1 AS payloads
FROM r GROUP BY ALL
"""


__all__ = [
    "contact_payload_conflicts",
    "contact_join",
    "contact_unmatched",
    "contact_join_windowed",
    "contact_book_upsert",
    "shared_phone_groups",
    "publish_contacts",
    "publish_contacts_rejects",
]
