"""The expiring key-value store of packed user histories, as tables.

Writes are rows ``key, value, written_ms, seq``.  The last write of a key is
the one with the largest ``seq`` (not the largest ``written_ms``); a null value
deletes the key, and an entry expires ``ttl_ms`` after its write.  Reads never
extend a lifetime.  Keys compare exactly, case included.  Replayed writes are
identical rows with one ``seq`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.binary import history_pairs, packed_pair_count
from rillflow.functions.time import MS_PER_HOUR, MS_PER_MINUTE, floor_div, utc_day_of_ms
from rillflow.operators.ordered import latest_state

TTL_MS = 259_200_000  # three days


def distinct_writes(writes: DataFrame, columns: list | None = None) -> DataFrame:
    """One row per ``seq``, with ``columns`` (default the four write columns).

    Retried writes are identical rows, so removing equal rows keeps one per
    ``seq``; that is a hash aggregate with a map-side step, on just the
    columns a job needs.
    """
    cols = columns or ["key", "value", "written_ms", "seq"]
    return writes.select(*cols).distinct()


def last_writes(writes: DataFrame, as_of_ms: Column | int | None = None) -> DataFrame:
    """The last write (largest ``seq``) per key among writes made up to ``as_of_ms``."""
    w = writes
    if as_of_ms is not None:
        as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(int(as_of_ms))
        w = w.where(F.col("written_ms") <= as_of)
    return w.groupBy("key").agg(
        F.max_by(F.struct("value", "written_ms", "seq"), F.col("seq")).alias("_w")
    ).select("key", "_w.value", "_w.written_ms", "_w.seq")


def live_entries(writes: DataFrame, as_of_ms: Column | int | None = None, ttl_ms: int = TTL_MS) -> DataFrame:
    """Live keys at ``as_of_ms`` (default: the latest write time) with their last write.

    Live means the last write has a non-null value and ``written_ms >= as_of_ms - ttl_ms``.
    """
    if as_of_ms is None:
        as_of_ms = writes.select(F.max("written_ms")).scalar()
    as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(int(as_of_ms))
    last = last_writes(writes, as_of)
    return last.where(F.col("value").isNotNull() & (F.col("written_ms") >= as_of - F.lit(int(ttl_ms))))


def _last_write(requests: DataFrame, writes: DataFrame, block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Add to each request ``(..., key, as_of_ms)`` the ``state`` of its key: ``seq``, ``written_ms`` and ``present`` of the last write.

    That is the write with the largest ``seq`` among those with ``written_ms <= as_of_ms``.  No stored value is moved.
    """
    states = writes.select("key", "seq", "written_ms", F.col("value").isNotNull().alias("present"))
    return latest_state(requests, states, "key", "as_of_ms", "written_ms", ["seq", "written_ms", "present"], block_ms)


def _answers(requests: DataFrame, writes: DataFrame, ttl_ms: int, block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Find the write that answers each request ``(..., key, as_of_ms)`` at its own time.

    Adds ``found`` and ``seq``, the answering write, null when not found.  A null key is never found.
    """
    answered = _last_write(requests, writes, block_ms)
    live = F.col("state.present") & (F.col("state.written_ms") >= F.col("as_of_ms") - F.lit(int(ttl_ms)))
    found = F.coalesce(live, F.lit(False))
    return answered.select(*requests.columns, found.alias("found"), F.when(found, F.col("state.seq")).alias("seq"))


def lookup_latency_by_key_age(lookups: DataFrame, writes: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """Requests per age in hours of the requested key's last write: ``age_hours, requests, stored, answered``.

    ``stored`` counts requests whose last write has a value, however old, and ``answered`` those
    that the present lifetime still answers.  Requests without a last write form the row with a null age.
    """
    requests = _last_write(_requests(lookups).select("key", "as_of_ms"), writes)
    age = F.col("as_of_ms") - F.col("state.written_ms")
    stored = F.coalesce("state.present", F.lit(False))
    return requests.groupBy(floor_div(age, MS_PER_HOUR).alias("age_hours")).agg(
        F.count("*").alias("requests"), F.count_if(stored).alias("stored"), F.count_if(stored & (age <= F.lit(int(ttl_ms)))).alias("answered"))


def migrate_history_store(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rewrite histories stored with a one-byte count into the readable layout; return ``(entries, unreadable)``.

    Entries are the last write of each key: ``key, value, written_ms, seq`` and ``migrated``, whether the value was rewritten.
    An old value is one byte, its number of pairs modulo 256, and 16 bytes for each pair.  Deleted
    keys have no entry, and entries with any other value are returned apart with ``key`` and ``seq``.
    """
    last = last_writes(writes.where(F.col("key").isNotNull())).where(F.col("value").isNotNull())
    pairs = F.expr("(octet_length(value) - 1) div 16")
    first = F.conv(F.hex(F.substring("value", 1, 1)), 16, 10).cast("bigint")
    old = (F.octet_length("value") % 16 == 1) & (first == pairs % 256)
    count = F.unhex(F.lpad(F.hex(pairs), 8, "0"))
    judged = last.withColumn("migrated", F.when(packed_pair_count(F.col("value")).isNotNull(), F.lit(False)).when(old, F.lit(True)))
    value = F.when(F.col("migrated"), F.concat(count, F.expr("substring(value, 2)"))).otherwise(F.col("value"))
    entries = judged.where("migrated IS NOT NULL").select("key", value.alias("value"), "written_ms", "seq", "migrated")
    return entries, judged.where("migrated IS NULL").select("key", "seq")


def _requests(lookups: DataFrame) -> DataFrame:
    return lookups.select(
        "lookup_id",
        F.col("requested_ms").alias("as_of_ms"),
        F.posexplode("keys").alias("position", "key"),
    ).withColumn("position", F.col("position").cast("int"))


def lookup_keys(lookups: DataFrame, writes: DataFrame, ttl_ms: int = TTL_MS, block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """One answer per requested key, in request order, at each lookup's own time.

    Rows ``lookup_id, position, key, value, found``; a missing, deleted, expired
    or null key gives a null value and ``found = false``.  Empty and null key
    lists give no rows.
    """
    answers = _answers(_requests(lookups), writes, ttl_ms, block_ms)
    values = distinct_writes(writes, [F.col("seq").alias("_seq"), "value"])
    # Requests without an answer match no write; their lookup id spreads them over the tasks of the join.
    matches = (F.coalesce("seq", "lookup_id") == F.col("_seq")) & F.col("found")
    return answers.join(values, matches, "left").select("lookup_id", "position", "key", "value", "found")


def kv_lookup_hit_rates(lookups: DataFrame, writes: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """Per UTC day with requested keys: lookups, requested keys, keys answered and the hit rate."""
    per_lookup = lookups.where(F.col("keys").isNotNull()).groupBy(
        utc_day_of_ms(F.col("requested_ms")).alias("day")
    ).agg(F.count(F.lit(1)).alias("lookups"))
    answers = _answers(_requests(lookups).select("key", "as_of_ms"), writes, ttl_ms)
    per_day = answers.groupBy(utc_day_of_ms(F.col("as_of_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("found").alias("hits")
    )
    # Only days with at least one requested key have a hit rate.
    return per_lookup.join(per_day, "day").select(
        "day", "lookups", "requests", "hits", (F.col("hits") / F.col("requests")).alias("hit_rate")
    )


def unpack_history(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand well-formed packed values into ``seq, key, position, item_id, ts_ms`` rows.

    Returns ``(pairs, malformed)``; malformed writes keep ``seq, key`` and a
    ``reason``.  A zero count gives no rows.
    """
    w = distinct_writes(writes, ["seq", "key", "value"])
    n = packed_pair_count(F.col("value"))
    pairs = w.where(n > 0).select(
        "seq", "key", F.posexplode(history_pairs(F.col("value"))).alias("position", "_p")
    ).select("seq", "key", F.col("position").cast("int"), "_p.item_id", "_p.ts_ms")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(F.octet_length("value") < 4, F.lit("shorter than the count"))
        .otherwise(F.lit("length does not match the count"))
    )
    malformed = w.where(n.isNull()).select("seq", "key", reason.alias("reason"))
    return pairs, malformed


def live_keys_per_hour(writes: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """Live keys at the end of every UTC hour from the first to the last write.

    For hour ``H`` (``as_of = start(H) + 3,599,999``) a key is live when its
    last write up to ``as_of`` (largest ``seq``) has a non-null value written at
    or after ``as_of - ttl``.  Per key and hour with writes, the running
    maximum of ``(seq, value present, written_ms)`` over the key's hours gives
    the key's last write from that hour until its next hour with writes, so
    each such row adds one live key to a contiguous range of hours, clipped at
    expiry.  Summing +1/-1 deltas per hour gives the counts without a row per
    key and hour; the per-key window spans at most one row per hour.
    """
    w = distinct_writes(writes, ["key", F.col("value").isNotNull().alias("present"), "written_ms", "seq"])
    hour = floor_div(F.col("written_ms"), MS_PER_HOUR)
    per_hour = w.groupBy("key", hour.alias("h")).agg(
        F.max(F.struct("seq", "present", "written_ms")).alias("_best")
    )
    by_key = Window.partitionBy("key").orderBy("h")
    current = per_hour.withColumn(
        "_cur", F.max("_best").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_next_h", F.lead("h").over(by_key))
    # Live while start(H) + 3599999 - ttl <= written_ms.
    last_live_h = floor_div(F.col("_cur.written_ms") + F.lit(int(ttl_ms)) - F.lit(MS_PER_HOUR - 1), MS_PER_HOUR)
    stop = F.when(F.col("_next_h").isNull(), last_live_h + 1).otherwise(F.least(F.col("_next_h"), last_live_h + 1))
    spans = current.where(F.col("_cur.present")).select(F.col("h").alias("start"), stop.alias("stop")).where(
        F.col("stop") > F.col("start")
    )
    deltas = (
        spans.select(F.col("start").alias("h"), F.lit(1).alias("d"))
        .unionByName(spans.select(F.col("stop").alias("h"), F.lit(-1).alias("d")))
        .groupBy("h")
        .agg(F.sum("d").alias("d"))
    )
    bounds = w.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi"))
    hours = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("h"))
    # One row per hour of the write period: a single ordered pass is enough.
    running = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = hours.join(deltas, "h", "left").withColumn(
        "_run", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running)
    )
    return counted.select(
        F.timestamp_millis(F.col("h") * F.lit(MS_PER_HOUR)).alias("hour_start"),
        F.col("_run").cast("bigint").alias("live_keys"),
    )
