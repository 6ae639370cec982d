"""The jobs as Structured Streaming queries.

Every function takes a streaming DataFrame (from a topic, a folder of message
files or a folder of log files), wires the same operators used on stored
tables, and starts a query with a checkpoint so that a stopped query resumes
without losing or repeating work.  Per-batch jobs run inside
``foreachBatch``; stateful jobs keep Spark state in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.functions.binary import history_pairs, pack_history
from rillflow.functions.text import space_tokens
from rillflow.functions.time import batch_of_ms, epoch_ms
from rillflow.operators import behavior as bh
from rillflow.operators import contacts as ct
from rillflow.operators import dictionary as dc
from rillflow.operators import keyvalue as kv
from rillflow.operators import logs as lg
from rillflow.operators import messages as msg
from rillflow.operators import offsets as off
from rillflow.sinks.console import preview
from rillflow.sinks.files import format_word_counts, write_once, write_text_batches, write_typed_batches
from rillflow.sinks.jdbc import append_jdbc
from rillflow.sources.messages import RECORD_ID
from rillflow.streaming import state as st
from rillflow.streaming.runner import fan_out, start_for_each_batch, with_batch_id


def _batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch result into its own ``micro_batch=<n>`` folder; a replay adds only rows not yet there."""
    write_once(df, f"{path.rstrip('/')}/micro_batch={int(batch_id)}")


def contact_join_stream(
    messages: DataFrame, output: str, checkpoint: str, show: bool = True, interval_ms: int = 2000, max_delay: str | None = None, **trigger
) -> StreamingQuery:
    """Join phone and address messages of one name whose record times lie in one interval.

    The interval comes from the record time, so a backlog read in one micro-batch gives
    the same pairs as records that trickle in, and a pair may arrive in two deliveries.  New lines go to ``output`` per micro-batch and
    up to ten are printed.

    Records wait in state for their partner.  With ``max_delay``, for example ``"1 hour"``, those older than the newest
    record by more than that are forgotten, and later arrivals of that age are dropped; without it none is, and the state grows.
    """
    recs = messages.where(F.col("topic") == ct.CONTACT_TOPIC)
    if max_delay:
        recs = recs.withWatermark("timestamp", max_delay).dropDuplicates([*RECORD_ID, "timestamp"])
    else:
        recs = recs.dropDuplicates(RECORD_ID)
    # The interval is an event-time window, which lets Spark drop it from state once it is closed.
    found = ct.ingest_contacts(recs).withColumn("interval", F.window("timestamp", f"{interval_ms} milliseconds"))
    phones = found.where(F.col("tag") == ct.PHONE).select("interval", "name", F.col("payload").alias("phone"))
    addresses = found.where(F.col("tag") == ct.ADDRESS).select("interval", "name", F.col("payload").alias("address"))
    joined = phones.join(addresses, ["interval", "name"])
    lines = ct.format_contacts(joined.select(batch_of_ms(epoch_ms(F.col("interval.start")), interval_ms).alias("batch_id"), "name", "phone", "address"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks = [lambda d: _batch_output(d, output, batch_id)]
        if show:
            sinks.append(lambda d: preview(d.select("line")))
        fan_out(batch.select("batch_id", "name", "phone", "address", "line"), sinks)

    return start_for_each_batch(lines, handle, checkpoint, **trigger)


def word_count_stream(
    lines: DataFrame, text_dir: str, typed_dir: str, checkpoint: str, show: bool = True, **trigger
) -> StreamingQuery:
    """Count words per micro-batch and save each batch as ``(word,count)`` text and as typed rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = with_batch_id(batch, batch_id).select("batch_id", F.explode(space_tokens(F.col("value"))).alias("word"))
        counts = words.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count"))
        sinks = [
            lambda d: write_text_batches(format_word_counts(d), text_dir, batch_id),
            lambda d: write_typed_batches(d, typed_dir, batch_id),
        ]
        if show:
            sinks.append(preview)
        fan_out(counts, sinks)

    return start_for_each_batch(lines, handle, checkpoint, **trigger)


def important_logs_stream(
    log_lines: DataFrame,
    url: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    properties: dict | None = None,
    show: bool = True,
    **trigger,
) -> StreamingQuery:
    """Append warning and error lines of new log files to a database table.

    ``log_lines`` comes from :func:`rillflow.sources.text.read_text_dir_stream`.
    Rejected lines go to ``quarantine`` with path and line number, per batch.
    Each file is processed once: the file source records it in the checkpoint.
    The database append is at-least-once if a batch is replayed after a crash
    between the append and the checkpoint commit.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, rejects = lg.ingest_logs(batch.select("path", "line_no", "value"))
        important = lg.filter_log_levels(records).select("logLevel", "method", "context")
        sinks = [lambda d: append_jdbc(d, url, table, properties)]
        if show:
            sinks.append(preview)
        fan_out(important, sinks)
        _batch_output(rejects, quarantine, batch_id)

    return start_for_each_batch(log_lines, handle, checkpoint, **trigger)


def sql_over_log_batches_stream(
    log_lines: DataFrame,
    statement: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    view: str = "all_data",
    **trigger,
) -> StreamingQuery:
    """Run a SQL statement over each batch of parsed log lines exposed as ``view``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, _ = lg.ingest_logs(batch.select("path", "line_no", "value"))
        sink(lg.sql_over_batch(records, statement, view), batch_id)

    return start_for_each_batch(log_lines, handle, checkpoint, **trigger)


def comment_word_frequency_stream(
    messages: DataFrame,
    load_dictionary: Callable[[], DataFrame],
    url: str,
    table: str,
    checkpoint: str,
    properties: dict | None = None,
    interval_ms: int = 5000,
    **trigger,
) -> StreamingQuery:
    """Count dictionary words in comments per interval of record time and append the counts.

    Comments of one interval may arrive in several micro-batches; each appends the counts of its own
    comments, and their sum over ``batch_id`` and ``word`` is the interval's count.
    ``load_dictionary`` is called for every micro-batch (for example a JDBC read of
    the word table), so dictionary changes show in the next one.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        comments = batch.where(F.col("value").isNotNull())
        dictionary = dc.dictionary_words(load_dictionary())
        append_jdbc(dc.count_dictionary_words(comments, dictionary, interval_ms), url, table, properties)

    return start_for_each_batch(messages.where(F.col("topic") == dc.COMMENT_TOPIC).dropDuplicates(RECORD_ID), handle, checkpoint, **trigger)


def recent_behavior_stream(
    messages: DataFrame,
    store: str,
    quarantine: str,
    checkpoint: str,
    retention_ms: int = bh.RETENTION_MS,
    **trigger,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep each user's recent history in state and write it to the key-value store.

    Every updated history is written as ``key = hist:<user_id>``, the packed
    value, ``written_ms`` (the newest record time seen for the user) and a
    ``seq`` that orders writes (batch id, then user), appended per batch to
    ``store``; :func:`rillflow.operators.keyvalue.live_entries` gives the live
    view with the three-day lifetime.  Entries older than the retention at the
    topic's newest record time so far are left out, and so are empty histories; read the store
    with :func:`stored_recent_behavior`, as time also passes for users who send nothing.
    Unparsable records go to ``quarantine`` by a second query; both are returned.

    No record is too late, so the state keeps the id of every record seen, to drop
    copies, and the recent items of every user.
    """
    recs = messages.where(F.col("topic") == bh.BEHAVIOR_TOPIC)
    events, _ = bh.parse_behaviors(recs)
    keyed = (
        events.select(*RECORD_ID, "user_id", "ts_ms", "item_id", epoch_ms(F.col("timestamp")).alias("rec_ms"))
        .dropDuplicates(RECORD_ID)
        .select("user_id", "ts_ms", "item_id", "rec_ms")
    )
    histories = keyed.groupBy("user_id").applyInPandasWithState(
        lambda k, c, s: st.update_history(k, c, s, retention_ms),
        st.HISTORY_OUT,
        st.HISTORY_STATE,
        "update",
        "NoTimeout",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        zipped = F.arrays_zip(F.col("items").alias("item_id"), F.col("times").alias("ts_ms"))
        batch.persist()
        newest = _newest_so_far(batch, f"{checkpoint.rstrip('/')}-newest", batch_id)
        history = F.filter(zipped, lambda pair: pair["ts_ms"] >= F.lit(newest) - F.lit(int(retention_ms)))
        writes = batch.where(F.size(history) > 0).select(
            F.concat(F.lit("hist:"), F.col("user_id").cast("string")).alias("key"),
            pack_history(history).alias("value"),
            "written_ms",
            (F.lit(int(batch_id)) * F.lit(1 << 32) + F.pmod(F.col("user_id"), F.lit(1 << 32))).alias("seq"),
        )
        _batch_output(writes, store, batch_id)
        batch.unpersist()

    query = start_for_each_batch(histories, handle, checkpoint, output_mode="update", **trigger)

    def reject(batch: DataFrame, batch_id: int) -> None:
        _, rejects = bh.parse_behaviors(batch)
        _batch_output(rejects, quarantine, batch_id)

    return query, start_for_each_batch(recs.dropDuplicates(RECORD_ID), reject, checkpoint.rstrip("/") + "-rejects", **trigger)


def _newest_so_far(batch: DataFrame, folder: str, batch_id: int) -> int | None:
    """The largest ``written_ms`` of this and all earlier micro-batches, handed on from each to the next in ``folder``."""
    newest = batch.select(F.max("written_ms").alias("newest"))
    if batch_id > 0:
        earlier = batch.sparkSession.read.schema(newest.schema).parquet(f"{folder}/micro_batch={int(batch_id) - 1}")
        newest = newest.unionByName(earlier).select(F.max("newest").alias("newest"))
    _batch_output(newest, folder, batch_id)
    return newest.first()["newest"]


def stored_recent_behavior(writes: DataFrame, as_of_ms: int | None = None, retention_ms: int = bh.RETENTION_MS) -> DataFrame:
    """The recent histories in a store written by :func:`recent_behavior_stream`: ``user_id, history``.

    What has become older than the retention at ``as_of_ms``, by default the newest record time, is left out.
    """
    as_of = writes.select(F.max("written_ms")).scalar() if as_of_ms is None else F.lit(int(as_of_ms))
    live = kv.live_entries(writes, as_of_ms).withColumn("oldest", as_of - F.lit(int(retention_ms)))
    recent = F.filter(history_pairs(F.col("value")), lambda pair: pair["ts_ms"] >= F.col("oldest"))
    return live.select(F.substring_index("key", ":", -1).cast("bigint").alias("user_id"), recent.alias("history")).where(F.size("history") > 0)


def running_word_totals_stream(lines: DataFrame, output: str, checkpoint: str, interval_ms: int = 5000, **trigger) -> StreamingQuery:
    """Keep cumulative word counts in state; report each word's total in every batch it occurs in.

    The output is an update stream keyed by ``(batch_id, word)``: a batch
    that spans two micro-batches is written again with its grown count, and
    :func:`latest_updates` reads the current rows.
    """
    tokens = lines.select(
        batch_of_ms(epoch_ms(F.col("received")), interval_ms).alias("batch_id"),
        F.explode(space_tokens(F.col("value"))).alias("word"),
    )
    totals = tokens.groupBy("word").applyInPandasWithState(
        st.running_totals, st.TOTAL_OUT, st.TOTAL_STATE, "update", "NoTimeout"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _batch_output(batch, output, batch_id)

    return start_for_each_batch(totals, handle, checkpoint, output_mode="update", **trigger)


def latest_updates(written: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of an update stream written per micro-batch."""
    cols = [c for c in written.columns if c != "micro_batch"]
    return (
        written.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col("micro_batch")).alias("_row"))
        .select("_row.*")
    )


def update_stream(updates: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Write the rows that each micro-batch changes; :func:`latest_updates` of ``output`` is the current table.

    What the rows are made from lives in Spark's state store and its checkpoint, so a restarted query goes on where it stopped,
    and a replayed micro-batch completes its own folder.  For large state, choose the RocksDB
    store with ``spark.sql.streaming.stateStore.providerClass``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _batch_output(batch, output, batch_id)

    return start_for_each_batch(updates, handle, checkpoint, output_mode="update", **trigger)


def item_counts_sliding_window_stream(messages: DataFrame) -> DataFrame:
    """Sliding ten-minute item counts as a streaming aggregation (run in update mode).

    No watermark is set, so an event arriving after newer ones still updates
    its windows; the state keeps every window.
    """
    events, _ = bh.parse_behaviors(messages.where(F.col("topic") == bh.BEHAVIOR_TOPIC))
    return bh.item_counts_sliding_window(events.dropDuplicates(RECORD_ID), pre_aggregate=False)


def topic_throughput_per_minute_stream(messages: DataFrame) -> DataFrame:
    """Records and value bytes per topic and minute as a streaming aggregation (update mode)."""
    return msg.topic_throughput_per_minute(messages)


def word_counts_per_minute_stream(lines: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Word counts per minute of arrival, emitted once per window after it closes (append mode).

    Arrival times never decrease, so a zero delay loses nothing.
    """
    words = lines.withWatermark("received", delay).select(
        F.window("received", "1 minute").alias("w"), F.explode(space_tokens(F.col("value"))).alias("word")
    )
    return words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), "word", "count"
    )


def dedupe_messages_stream(messages: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each record once, also across restarts.

    The deduplication state of ``(topic, partition, offset)`` lives in the
    checkpoint, and a replayed batch only completes its own folder, so it
    cannot write a record twice.
    """
    distinct = messages.dropDuplicates(RECORD_ID)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _batch_output(batch, output, batch_id)

    return start_for_each_batch(distinct, handle, checkpoint, **trigger)


def contact_book_stream(messages: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the latest phone and address of each name; read the table with :func:`stored_contact_book`."""
    return update_stream(ct.contact_entries(messages), output, checkpoint, **trigger)


def stored_contact_book(written: DataFrame) -> DataFrame:
    """The current contact table from the output of :func:`contact_book_stream`."""
    return ct.contact_table(latest_updates(written, ["name"]))


def kv_store_stream(writes: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the last write of each key by ``seq``, whatever the order of delivery; read it with :func:`stored_entries`.

    A deleted or expired key keeps its last write in state, so that an older one that comes late cannot bring it back.
    """
    return update_stream(kv.last_writes(writes), output, checkpoint, **trigger)


def stored_entries(written: DataFrame, as_of_ms: int | None = None, ttl_ms: int = kv.TTL_MS) -> DataFrame:
    """The live entries at ``as_of_ms`` from the output of :func:`kv_store_stream`."""
    return kv.live_entries(latest_updates(written, ["key"]), as_of_ms, ttl_ms)


def commit_offsets_stream(commits: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the last commit of each group partition by ``seq``.

    The current progress table is ``latest_updates(output, ["group_id", "topic", "partition"])``.
    """
    return update_stream(off.current_commits(commits), output, checkpoint, **trigger)


def parse_behaviors_stream(
    messages: DataFrame, events_path: str, quarantine: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Write parsed behaviour events and quarantined records, per batch; a record delivered again later is written once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        events, rejects = bh.parse_behaviors(batch)
        _batch_output(events.select("partition", "offset", "ts_ms", "user_id", "item_id"), events_path, batch_id)
        _batch_output(rejects.select("partition", "offset", "reason"), quarantine, batch_id)

    return start_for_each_batch(messages.where(F.col("topic") == bh.BEHAVIOR_TOPIC).dropDuplicates(RECORD_ID), handle, checkpoint, **trigger)


def behavior_sessions_stream(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    gap_ms: int = bh.SESSION_GAP_MS,
    **trigger,
) -> StreamingQuery:
    """Keep each user's sessions in state and write those that change, late events included.

    Per-user state holds the sessions so far; a late event extends a session
    or merges two.  :func:`stored_sessions` of the output always equals cutting all events seen so far
    into sessions.  No record is too late, so the state keeps the id of every record seen to drop copies.
    """
    recs = messages.where(F.col("topic") == bh.BEHAVIOR_TOPIC)
    events, _ = bh.parse_behaviors(recs)
    distinct = events.select(*RECORD_ID, "user_id", "ts_ms").dropDuplicates(RECORD_ID)
    changes = distinct.select("user_id", "ts_ms").groupBy("user_id").applyInPandasWithState(
        lambda k, c, s: st.update_sessions(k, c, s, gap_ms), st.SESSION_OUT, st.SESSION_STATE, "update", "NoTimeout"
    )
    return update_stream(changes, output, checkpoint, **trigger)


def stored_sessions(written: DataFrame) -> DataFrame:
    """The current sessions from the output of :func:`behavior_sessions_stream`, without those merged into others."""
    return latest_updates(written, ["user_id", "session_start_ms"]).where(~F.col("deleted")).drop("deleted")


def contact_join_windowed_stream(messages: DataFrame, tolerance_ms: int = 10_000) -> DataFrame:
    """Phone and address records of one name stamped within ``tolerance_ms``, as a stream.

    A stream-stream join on name with a time band; run it in append mode.
    No watermark is set, so a record arriving late still finds its partners
    (the join keeps every record in its state).
    """
    recs = ct.ingest_contacts(
        messages.where(F.col("topic") == ct.CONTACT_TOPIC).dropDuplicates(RECORD_ID)
    ).withColumn("_ms", epoch_ms(F.col("timestamp")))
    phones = recs.where(F.col("tag") == ct.PHONE).select(
        F.col("name").alias("p_name"), F.col("payload").alias("phone"), F.col("timestamp").alias("phone_at"),
        F.col("_ms").alias("p_ms"),
    )
    addresses = recs.where(F.col("tag") == ct.ADDRESS).select(
        F.col("name").alias("a_name"), F.col("payload").alias("address"), F.col("timestamp").alias("address_at"),
        F.col("_ms").alias("a_ms"),
    )
    cond = (F.col("p_name") == F.col("a_name")) & (F.abs(F.col("p_ms") - F.col("a_ms")) <= F.lit(int(tolerance_ms)))
    return phones.join(addresses, cond).select(
        F.col("p_name").alias("name"), "phone", "address", "phone_at", "address_at"
    )


__all__ = [
    "contact_join_stream",
    "word_count_stream",
    "important_logs_stream",
    "sql_over_log_batches_stream",
    "comment_word_frequency_stream",
    "recent_behavior_stream",
    "running_word_totals_stream",
    "update_stream",
    "latest_updates",
    "item_counts_sliding_window_stream",
    "topic_throughput_per_minute_stream",
    "word_counts_per_minute_stream",
    "dedupe_messages_stream",
    "contact_book_stream",
    "kv_store_stream",
    "commit_offsets_stream",
    "parse_behaviors_stream",
    "contact_join_windowed_stream",
    "behavior_sessions_stream",
    "stored_recent_behavior",
    "stored_contact_book",
    "stored_entries",
    "stored_sessions",
]
