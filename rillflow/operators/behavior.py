"""Behaviour events: parsing, recent per-user histories and activity reports.

A behaviour message value is ``ts_ms TAB user_id TAB item_id``.  Each field is
an optional minus sign and decimal digits that fit BIGINT, after trimming ASCII
spaces and carriage returns; anything else makes the record a reject.  The
user comes from the value, never from the record key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.binary import pack_history
from rillflow.functions.text import split_dropping_trailing, strict_long
from rillflow.functions.time import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, epoch_ms, floor_div, timestamp_of_ms, utc_day_of_ms, utc_floor_ts
from rillflow.operators.counting import heavy_hitters
from rillflow.sources.messages import RECORD_ID, distinct_records

BEHAVIOR_TOPIC = "user_actions"
RETENTION_MS = 259_200_000  # three days
SESSION_GAP_MS = 1_800_000  # thirty minutes


# Three tab-separated fields, each an optional minus sign and digits with
# spaces and carriage returns around it; further fields are ignored.
_EVENT_PATTERN = r"(?s)^[ \r]*(-?[0-9]+)[ \r]*\t[ \r]*(-?[0-9]+)[ \r]*\t[ \r]*(-?[0-9]+)[ \r]*(\t.*)?\z"


def parse_behaviors(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split behaviour records into parsed events and rejects.

    Returns ``(events, rejects)``.  Events keep the record columns and add
    ``ts_ms, user_id, item_id``; rejects keep the record position and a
    ``reason``.  Negative numbers and times in seconds are accepted as they are.

    Accepted values are read with one pattern whose groups are the three
    fields, which is the splitting rule (trailing empty fields dropped, at
    least three fields, each trimmed of spaces and carriage returns) written
    as a regular expression; a number outside BIGINT fails the cast and is
    rejected too.  The reason of a reject is worked out on rejects only.
    """
    value = F.col("value")
    parsed = records.select(
        "*",
        *[
            F.regexp_extract(value, _EVENT_PATTERN, i + 1).try_cast("bigint").alias(name)
            for i, name in enumerate(("ts_ms", "user_id", "item_id"))
        ],
    )
    ok = F.col("ts_ms").isNotNull() & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    events = parsed.where(ok)
    fields = split_dropping_trailing(value, "\t")
    reason = (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.size(fields) < 3, F.lit("fewer than three fields"))
        .when(strict_long(F.get(fields, 0)).isNull(), F.lit("bad ts_ms"))
        .when(strict_long(F.get(fields, 1)).isNull(), F.lit("bad user_id"))
        .otherwise(F.lit("bad item_id"))
    )
    rejects = parsed.where(~F.coalesce(ok, F.lit(False))).select(
        *[c for c in ("topic", "partition", "offset", "key", "value") if c in records.columns], reason.alias("reason")
    )
    return events, rejects


def ingest_behaviors(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read ``ts_ms TAB user_id TAB item_id`` message values back into events.

    The inverse of :func:`behaviors_to_messages`; see :func:`parse_behaviors`.
    """
    return parse_behaviors(records)


def behavior_records(messages: DataFrame) -> DataFrame:
    """Distinct records of the behaviour topic."""
    return distinct_records(
        messages.where(F.col("topic") == BEHAVIOR_TOPIC).select(*RECORD_ID, "key", "value", "timestamp")
    )


def behavior_events(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parsed behaviour events, one per record, with the record id and ``columns``.

    Records are parsed first and copies removed afterwards on the narrow
    parsed columns: copies are identical rows, so they parse identically, and
    the deduplicating shuffle then carries a few numbers instead of message
    bodies.  ``columns`` defaults to ``ts_ms, user_id, item_id, key, timestamp``.
    """
    cols = columns or ["ts_ms", "user_id", "item_id", "key", "timestamp"]
    recs = messages.where(F.col("topic") == BEHAVIOR_TOPIC).select(*RECORD_ID, "key", "value", "timestamp")
    events, _ = parse_behaviors(recs)
    return distinct_records(events.select(*RECORD_ID, *[c for c in cols if c not in RECORD_ID]))


def topic_as_of(messages: DataFrame, topic: str = BEHAVIOR_TOPIC) -> Column:
    """Largest record timestamp of ``topic`` in epoch ms, as a scalar subquery."""
    return (
        messages.where(F.col("topic") == topic)
        .select(F.max(epoch_ms(F.col("timestamp"))).alias("as_of"))
        .scalar()
    )


def drop_stale(events: DataFrame, as_of_ms: Column | int, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Keep events with ``ts_ms >= as_of - retention``; later times are kept too."""
    as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(int(as_of_ms))
    return events.where(F.col("ts_ms") >= as_of - F.lit(int(retention_ms)))


def drop_stale_history(history: Column, as_of_ms: Column | int, retention_ms: int = RETENTION_MS) -> Column:
    """Keep the ``(item_id, ts_ms)`` entries of a history array that are still fresh."""
    as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(int(as_of_ms))
    return F.filter(history, lambda p: p["ts_ms"] >= as_of - F.lit(int(retention_ms)))


def recent_histories(events: DataFrame, as_of_ms: Column | int, retention_ms: int = RETENTION_MS) -> DataFrame:
    """One row per user with fresh events: ``history`` of ``(item_id, ts_ms)`` and its size ``n``.

    The history is ordered by ``ts_ms`` then ``item_id``; equal events of
    distinct records are all kept.
    """
    fresh = drop_stale(events, as_of_ms, retention_ms)
    return pack_events(fresh)


def pack_events(events: DataFrame) -> DataFrame:
    """Group events into ordered per-user histories (``user_id, history, n``)."""
    grouped = events.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("ts_ms", "item_id"))).alias("_h"))
    history = F.transform(F.col("_h"), lambda p: F.struct(p["item_id"].alias("item_id"), p["ts_ms"].alias("ts_ms")))
    return grouped.select("user_id", history.alias("history"), F.size("_h").cast("bigint").alias("n"))


def history_export(histories: DataFrame) -> DataFrame:
    """Packed binary value per user, stored under key ``hist:<user_id>``."""
    return histories.select(
        "user_id",
        F.concat(F.lit("hist:"), F.col("user_id").cast("string")).alias("key"),
        pack_history(F.col("history")).alias("packed"),
    )


def behavior_key_mismatch(events: DataFrame) -> DataFrame:
    """Events whose record key is null or differs from the user id in plain decimal."""
    return events.where(
        F.col("key").isNull() | (F.col("key") != F.col("user_id").cast("string"))
    ).select("partition", "offset", "key", "user_id")


def user_activity_features(events: DataFrame, as_of_ms: Column | int) -> DataFrame:
    """Per-user event counts over the last hour, day and three days before ``as_of``.

    A window W counts events with ``as_of - W < ts_ms <= as_of``; events after
    ``as_of`` are ignored.  ``items_72h`` counts distinct items of the
    three-day range and ``last_ts_ms`` is the latest event time up to ``as_of``.
    """
    as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(int(as_of_ms))
    ev = events.select("user_id", "item_id", "ts_ms").where(F.col("ts_ms") <= as_of)

    def within(w: int) -> Column:
        return F.col("ts_ms") > as_of - F.lit(w)

    agg = ev.groupBy("user_id").agg(
        F.count_if(within(MS_PER_HOUR)).alias("n_1h"),
        F.count_if(within(MS_PER_DAY)).alias("n_24h"),
        F.count_if(within(RETENTION_MS)).alias("n_72h"),
        F.countDistinct(F.when(within(RETENTION_MS), F.col("item_id"))).alias("items_72h"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
    return agg.where(F.col("n_72h") > 0)


def user_item_counts(events: DataFrame) -> DataFrame:
    """Events per user and item, with first and last event time."""
    return events.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )


def top_items_per_hour(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items by events in each UTC hour of event time, with distinct users.

    Ties go to the smaller item id.
    """
    hourly = events.groupBy(utc_floor_ts(F.col("ts_ms"), MS_PER_HOUR).alias("hour_start"), "item_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("events").desc(), F.col("item_id").asc())
    return hourly.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "hour_start", "rank", "item_id", "events", "users"
    )


def event_delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of record time: exact count and maximum, approximate p50, p90, p99 of delay.

    ``delay_ms = record time - event time``.  ``percentile_approx`` keeps a
    mergeable quantile summary per task; rank error is at most ``n / accuracy``.
    """
    rec_ms = epoch_ms(F.col("timestamp"))
    delays = events.select(utc_day_of_ms(rec_ms).alias("day"), (rec_ms - F.col("ts_ms")).alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("delay_ms").alias("max_delay")
    ).select(
        "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_delay"
    )


def heavy_hitter_items(events: DataFrame, share: float = 0.005) -> DataFrame:
    """Items taking at least ``share`` of all behaviour events."""
    return heavy_hitters(events.select("item_id"), "item_id", share, "est_events")


def item_counts_sliding_window(
    events: DataFrame, window_ms: int = 600_000, slide_ms: int = MS_PER_MINUTE, pre_aggregate: bool = True
) -> DataFrame:
    """Events per item in event-time windows of ``window_ms`` sliding every ``slide_ms``.

    Windows are ``[s, s + window_ms)`` for every ``s`` that is a multiple of
    ``slide_ms``; an event falls in ``window_ms / slide_ms`` windows.  With
    ``pre_aggregate`` (tables), events are first counted per item and slide,
    and only those counts are copied into the windows that hold them, so the
    fan-out applies to counts, not to events.  A streaming query allows one
    aggregation, so streams copy events into their windows directly.
    """
    if window_ms % slide_ms:
        raise ValueError("window_ms must be a multiple of slide_ms")
    k = window_ms // slide_ms
    slide = (floor_div(F.col("ts_ms"), slide_ms) * F.lit(slide_ms)).alias("_s")
    if pre_aggregate:
        per_slide = events.groupBy("item_id", slide).agg(F.count(F.lit(1)).alias("_n"))
    else:
        per_slide = events.select("item_id", slide, F.lit(1).cast("bigint").alias("_n"))
    starts = per_slide.select(
        "item_id", "_n", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_i"), "_s"
    ).select("item_id", "_n", (F.col("_s") - F.col("_i") * F.lit(slide_ms)).alias("_start"))
    return starts.groupBy(timestamp_of_ms(F.col("_start")).alias("window_start"), "item_id").agg(
        F.sum("_n").cast("bigint").alias("events")
    )


def behavior_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Cut each user's events into sessions split by gaps longer than ``gap_ms``.

    A gap of exactly ``gap_ms`` stays inside a session, so all events of one user
    in a time bucket of ``gap_ms`` are in one session.  They are first reduced to
    one row per user and bucket, with a map-side step, and the window per user
    then only sees as many rows as the time span has buckets.
    """
    bucket = floor_div(F.col("ts_ms"), max(int(gap_ms), 1))
    parts = events.groupBy("user_id", bucket.alias("_bucket")).agg(
        F.min("ts_ms").alias("_s"), F.max("ts_ms").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    per_user = Window.partitionBy("user_id").orderBy("_bucket")
    prev_end = F.lag("_e").over(per_user)
    numbered = parts.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_s") - prev_end > F.lit(int(gap_ms))), 1).otherwise(0)
    ).withColumn("_sid", F.sum("_new").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_id", "_sid").agg(
        F.min("_s").alias("session_start_ms"), F.max("_e").alias("session_end_ms"), F.sum("_n").cast("bigint").alias("events")
    ).drop("_sid")


def behaviors_to_messages(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Render events as ``ts_ms TAB user_id TAB item_id`` messages keyed by user.

    Events with a null field are rejected, since the message format has no
    null.  Returns ``(messages, rejects)``.
    """
    ok = F.col("ts_ms").isNotNull() & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    extra = [c for c in ("partition", "offset") if c in events.columns]
    good = events.where(ok).select(
        *extra,
        F.col("user_id").cast("string").alias("key"),
        F.concat_ws("\t", F.col("ts_ms").cast("string"), F.col("user_id").cast("string"), F.col("item_id").cast("string")).alias("value"),
    )
    return good, events.where(~ok)


def user_retention(messages: DataFrame) -> DataFrame:
    """Per first day of users and days since: those active again, all of that first day, and their share.

    Returns ``cohort_day, days_later, users, cohort_users, retention``.  Days are UTC dates of record times.  A user's active days are
    bits of numbers that merge by OR, so one pass over the events suffices and
    copies of records change nothing.  Users with the same days are counted together from then on.
    """
    events, _ = parse_behaviors(messages.where(F.col("topic") == BEHAVIOR_TOPIC).select("value", "timestamp"))
    day = floor_div(epoch_ms(F.col("timestamp")), MS_PER_DAY)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(day, F.lit(64)).cast("int"))
    spans = events.select("user_id", floor_div(day, 64).alias("span"), bit.alias("bit")).groupBy("user_id", "span").agg(F.bit_or("bit").alias("bits"))
    alike = spans.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("span", "bits"))).alias("spans")).groupBy("spans").agg(
        F.count("*").alias("users"))
    active = F.flatten(F.transform("spans", lambda s: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(s["bits"], i) == 1), lambda i: s["span"] * 64 + i)))
    days = alike.select("users", active.alias("days")).select("users", F.get("days", F.lit(0)).alias("first"), F.explode("days").alias("day"))
    later = days.groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("days_later")).agg(F.sum("users").alias("users"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first"))
    return later.withColumn("cohort_users", cohort).select(
        F.date_from_unix_date(F.col("first").cast("int")).alias("cohort_day"), "days_later", "users", "cohort_users",
        (F.col("users") / F.col("cohort_users")).alias("retention"))
