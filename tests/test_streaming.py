"""Streams give the same answers as the table jobs, and resume without loss or repeats.

Input files are cut from the stored tables: each file becomes one micro-batch
(``maxFilesPerTrigger=1``), so batch membership is fixed for the comparison.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillflow import schemas
from rillflow.operators import contacts as ct
from rillflow.operators import keyvalue as kv
from rillflow.operators import words as wd
from rillflow.sources.messages import read_messages, read_messages_stream
from rillflow.sources.tables import read_table
from rillflow.sources.text import read_text_dir, read_text_dir_stream
from rillflow.streaming import jobs


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="rillflow-stream-")


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def _drop_files(df, folder, part_col, parts):
    """Write one Parquet file per value of ``part_col`` into ``folder``, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts):
        target = os.path.join(folder, f"part-{i:04d}")
        df.where(F.col(part_col) == p).drop(part_col).coalesce(1).write.mode("overwrite").parquet(target + ".tmp")
        produced = [f for f in os.listdir(target + ".tmp") if f.endswith(".parquet")][0]
        os.rename(os.path.join(target + ".tmp", produced), os.path.join(folder, f"batch-{i:04d}.parquet"))
        stamp = time.time() - 1000 + i
        os.utime(os.path.join(folder, f"batch-{i:04d}.parquet"), (stamp, stamp))


def _run(query):
    query.processAllAvailable() if query.isActive else None
    query.awaitTermination()


def test_word_count_stream_equals_table_and_replays_cleanly(spark, sf0001, work):
    lines = read_table(spark, sf0001, "text_lines").withColumn("_b", F.col("line_id") % 3)
    _drop_files(lines, os.path.join(work, "in"), "_b", [0, 1, 2])
    stream = spark.readStream.schema(schemas.TEXT_LINE).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in"))
    text_dir, typed_dir, ckpt = (os.path.join(work, d) for d in ("text", "typed", "ckpt"))
    _run(jobs.word_count_stream(stream, text_dir, typed_dir, ckpt, show=False, available_now=True))
    got = spark.read.parquet(typed_dir).select("batch_id", "word", "count")
    expected = wd.count_within_batch(
        wd.split_words(lines.withColumnRenamed("_b", "batch_id"), ["batch_id"])
    )
    assert sorted(got.collect()) == sorted(expected.collect())
    text_rows = spark.read.text(text_dir).count()
    assert text_rows == got.count()
    # A second run from the same checkpoint finds nothing new and changes nothing.
    _run(jobs.word_count_stream(stream, text_dir, typed_dir, ckpt, show=False, available_now=True))
    assert spark.read.parquet(typed_dir).count() == got.count()


@pytest.mark.parametrize("deliveries", [1, 2])
def test_contact_join_stream_matches_table(spark, sf0001, work, deliveries):
    """A backlog in one delivery, and records of one interval in two, give the pairs of the table job."""
    msgs = read_messages(spark, sf0001, ["contact_info"])
    _drop_files(msgs.withColumn("_b", F.col("offset") % deliveries), os.path.join(work, "staged"), "_b", range(deliveries))
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    out = os.path.join(work, "out")
    # The query stops after each delivery and resumes from its checkpoint: nothing lost, nothing repeated.
    for i in range(deliveries):
        os.rename(os.path.join(work, "staged", f"batch-{i:04d}.parquet"), os.path.join(folder, f"batch-{i:04d}.parquet"))
        stream = read_messages_stream(spark, folder, max_files_per_trigger=1)
        _run(jobs.contact_join_stream(stream, out, os.path.join(work, "ckpt"), show=False, available_now=True))
    got = spark.read.parquet(out).select("batch_id", "name", "phone", "address", "line")
    assert sorted(got.collect()) == sorted(ct.contact_join(msgs).collect())


def test_dedupe_stream_writes_each_record_once_across_restarts(spark, sf0001, work):
    msgs = read_messages(spark, sf0001)
    folder = os.path.join(work, "in")
    first = msgs.withColumn("_b", F.lit(0))
    _drop_files(first, folder, "_b", [0])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream = read_messages_stream(spark, folder, max_files_per_trigger=1)
    _run(jobs.dedupe_messages_stream(stream, out, ckpt, available_now=True))
    # The same records arrive again (a replaying producer), then the query resumes.
    again = os.path.join(work, "again")
    _drop_files(msgs.withColumn("_b", F.lit(0)), again, "_b", [0])
    os.rename(os.path.join(again, "batch-0000.parquet"), os.path.join(folder, "batch-0001.parquet"))
    _run(jobs.dedupe_messages_stream(stream, out, ckpt, available_now=True))
    written = spark.read.parquet(out)
    assert written.count() == msgs.dropDuplicates(["topic", "partition", "offset"]).count()
    assert written.dropDuplicates(["topic", "partition", "offset"]).count() == written.count()


def test_important_logs_stream_into_database(spark, sf0001, work):
    lines = read_table(spark, sf0001, "log_lines")
    folder = os.path.join(work, "logs")
    os.makedirs(folder)
    paths = [r["path"] for r in lines.select("path").distinct().orderBy("path").collect()]
    for i, p in enumerate(paths):
        rows = lines.where(F.col("path") == p).orderBy("line_no").collect()
        # Files end with a newline, as log writers leave them.
        with open(os.path.join(folder, f"f{i:03d}.log"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(r["value"] + "\n" for r in rows))
    url = "jdbc:derby:memory:logs_stream;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stream = read_text_dir_stream(spark, folder, max_files_per_trigger=2)
    _run(jobs.important_logs_stream(stream, url, "important_logs", os.path.join(work, "q"), os.path.join(work, "ckpt"),
                                    props, show=False, available_now=True))
    stored = spark.read.jdbc(url, "important_logs", properties=props)
    from rillflow.operators.logs import important_logs

    expected = important_logs(read_text_dir(spark, folder))
    assert sorted(stored.collect()) == sorted(expected.collect())
    assert sorted(expected.collect()) == sorted(important_logs(lines).collect())
    # Restarting finds no new file and appends nothing.
    _run(jobs.important_logs_stream(read_text_dir_stream(spark, folder), url, "important_logs", os.path.join(work, "q"),
                                    os.path.join(work, "ckpt"), props, show=False, available_now=True))
    assert spark.read.jdbc(url, "important_logs", properties=props).count() == stored.count()


def test_running_word_totals_stream_equals_table(spark, sf0001, work):
    lines = read_table(spark, sf0001, "text_lines")
    # Files follow arrival order, so every word's batches arrive in order; the
    # cuts fall inside 5-second batches, which then span two micro-batches.
    cut = F.floor(F.percent_rank().over(Window.orderBy("received", "line_id")) * 2.999).cast("int")
    ordered = lines.withColumn("_b", cut)
    _drop_files(ordered, os.path.join(work, "in"), "_b", [0, 1, 2])
    stream = spark.readStream.schema(schemas.TEXT_LINE).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in"))
    out = os.path.join(work, "out")
    _run(jobs.running_word_totals_stream(stream, out, os.path.join(work, "ckpt"), available_now=True))
    got = jobs.latest_updates(spark.read.parquet(out), ["batch_id", "word"]).select("batch_id", "word", "count", "total")
    expected = wd.running_word_totals(lines)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_kv_store_stream_matches_table(spark, sf0001, work):
    writes = read_table(spark, sf0001, "kv_writes")
    with_b = writes.withColumn("_b", (F.col("written_ms") % 3))
    _drop_files(with_b, os.path.join(work, "in"), "_b", [0, 1, 2])
    stream = spark.readStream.schema(schemas.KV_WRITE).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in"))
    store = os.path.join(work, "store")
    _run(jobs.kv_store_stream(stream, store, os.path.join(work, "ckpt"), available_now=True))
    as_of = writes.agg(F.max("written_ms")).first()[0]
    got = jobs.stored_entries(spark.read.parquet(store), as_of)
    assert sorted(got.collect()) == sorted(kv.live_entries(writes, as_of).collect())


def test_windowed_throughput_stream_counts_late_records(spark, sf0001, work):
    msgs = read_messages(spark, sf0001)
    # Late records: the second file holds the oldest half of the records.
    median = msgs.select(F.percentile_approx(F.unix_millis("timestamp"), 0.5)).first()[0]
    with_b = msgs.withColumn("_b", F.when(F.unix_millis("timestamp") > median, 0).otherwise(1))
    _drop_files(with_b, os.path.join(work, "staged"), "_b", [0, 1])
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    # The query stops after the first delivery and resumes from its checkpoint: nothing counted twice.
    for name in ("batch-0000.parquet", "batch-0001.parquet"):
        os.rename(os.path.join(work, "staged", name), os.path.join(folder, name))
        stream = read_messages_stream(spark, folder, max_files_per_trigger=1)
        agg = jobs.topic_throughput_per_minute_stream(stream)
        q = agg.writeStream.outputMode("complete").format("memory").queryName("tput_test").option(
            "checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start()
        _run(q)
    from rillflow.operators.messages import topic_throughput_per_minute

    assert sorted(spark.table("tput_test").collect()) == sorted(topic_throughput_per_minute(msgs).collect())


def test_recent_behavior_stream_matches_table(spark, sf0001, work):
    from rillflow.functions.binary import history_pairs
    from rillflow.operators import behavior as bh

    msgs = read_messages(spark, sf0001, ["user_actions"])
    # Two deliveries: newer records first, then some copies of them and the older ones, all of which come late.
    median = msgs.select(F.percentile_approx(F.unix_millis("timestamp"), 0.5)).first()[0]
    first = msgs.where(F.unix_millis("timestamp") > median)
    second = msgs.where(F.unix_millis("timestamp") <= median).unionByName(first.limit(20))
    both = first.withColumn("_b", F.lit(0)).unionByName(second.withColumn("_b", F.lit(1)))
    _drop_files(both, os.path.join(work, "staged"), "_b", [0, 1])
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    store = os.path.join(work, "store")
    # The query stops after the first delivery and resumes from its checkpoint for the second.
    for name in ("batch-0000.parquet", "batch-0001.parquet"):
        os.rename(os.path.join(work, "staged", name), os.path.join(folder, name))
        stream = read_messages_stream(spark, folder, max_files_per_trigger=1)
        for query in jobs.recent_behavior_stream(stream, store, os.path.join(work, "q"), os.path.join(work, "ckpt"), available_now=True):
            _run(query)
    as_of = msgs.agg(F.max(F.unix_millis("timestamp"))).first()[0]
    writes = spark.read.parquet(store).drop("micro_batch")
    got = jobs.stored_recent_behavior(writes)
    expected = bh.recent_histories(bh.behavior_events(msgs, ["user_id", "item_id", "ts_ms"]), as_of).select("user_id", "history")

    def pairs(histories):
        return sorted((r.user_id, p.item_id, p.ts_ms) for r in histories.collect() for p in r.history)

    assert pairs(got) == pairs(expected)
    # The second delivery is older than the first, but stores nothing that was stale by then.
    stored = writes.select(F.explode(history_pairs(F.col("value"))).alias("p"))
    assert stored.where(F.col("p.ts_ms") < as_of - bh.RETENTION_MS).isEmpty()


def test_word_counts_per_minute_stream_emits_closed_windows(spark, sf0001, work):
    lines = read_table(spark, sf0001, "text_lines")
    cut = F.floor(F.percent_rank().over(Window.orderBy("received", "line_id")) * 2.999).cast("int")
    _drop_files(lines.withColumn("_b", cut), os.path.join(work, "in"), "_b", [0, 1, 2])
    stream = spark.readStream.schema(schemas.TEXT_LINE).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in"))
    q = jobs.word_counts_per_minute_stream(stream).writeStream.outputMode("append").format("memory").queryName(
        "wpm_test").option("checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start()
    _run(q)
    got = spark.table("wpm_test")
    expected = wd.word_counts_per_minute(lines)
    last_window = expected.agg(F.max("window_start")).first()[0]
    # Every window except the newest, which no later line has closed yet, is emitted exactly once.
    assert sorted(got.collect()) == sorted(expected.where(F.col("window_start") < last_window).collect())


def test_commit_offsets_stream_keeps_last_commit(spark, sf0001, work):
    commits = read_table(spark, sf0001, "offset_commits")
    _drop_files(commits.withColumn("_b", F.col("seq") % 2), os.path.join(work, "in"), "_b", [1, 0])
    stream = spark.readStream.schema(schemas.OFFSET_COMMIT).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in"))
    progress = os.path.join(work, "progress")
    _run(jobs.commit_offsets_stream(stream, progress, os.path.join(work, "ckpt"), available_now=True))
    from rillflow.operators.offsets import commit_offsets

    current = jobs.latest_updates(spark.read.parquet(progress), ["group_id", "topic", "partition"])
    assert sorted(current.collect()) == sorted(commit_offsets(commits).collect())


def test_windowed_contact_join_stream_finds_pairs_across_batches(spark, sf0001, work):
    msgs = read_messages(spark, sf0001, ["contact_info"])
    # Alternate records between two deliveries, so many pairs straddle them.
    _drop_files(msgs.withColumn("_b", F.col("offset") % 2), os.path.join(work, "in"), "_b", [1, 0])
    stream = read_messages_stream(spark, os.path.join(work, "in"), max_files_per_trigger=1)
    q = jobs.contact_join_windowed_stream(stream).writeStream.outputMode("append").format("memory").queryName(
        "cjw_test").option("checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start()
    _run(q)
    assert sorted(spark.table("cjw_test").collect()) == sorted(ct.contact_join_windowed(msgs).collect())


def test_sliding_item_counts_stream_counts_late_events(spark, sf0001, work):
    from rillflow.operators import behavior as bh

    msgs = read_messages(spark, sf0001, ["user_actions"])
    median = msgs.select(F.percentile_approx(F.unix_millis("timestamp"), 0.5)).first()[0]
    with_b = msgs.withColumn("_b", F.when(F.unix_millis("timestamp") > median, 0).otherwise(1))
    _drop_files(with_b, os.path.join(work, "in"), "_b", [0, 1])
    stream = read_messages_stream(spark, os.path.join(work, "in"), max_files_per_trigger=1)
    q = jobs.item_counts_sliding_window_stream(stream).writeStream.outputMode("complete").format("memory").queryName(
        "slide_test").option("checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start()
    _run(q)
    expected = bh.item_counts_sliding_window(bh.behavior_events(msgs, ["item_id", "ts_ms"]))
    assert sorted(spark.table("slide_test").collect()) == sorted(expected.collect())


def test_contact_book_stream_keeps_latest_per_name(spark, sf0001, work):
    msgs = read_messages(spark, sf0001, ["contact_info"])
    # Deliveries cut by offset parity, so later records of a name often come in the other batch.
    _drop_files(msgs.withColumn("_b", F.col("offset") % 2), os.path.join(work, "in"), "_b", [1, 0])
    stream = read_messages_stream(spark, os.path.join(work, "in"), max_files_per_trigger=1)
    book = os.path.join(work, "book")
    _run(jobs.contact_book_stream(stream, book, os.path.join(work, "ckpt"), available_now=True))
    assert sorted(jobs.stored_contact_book(spark.read.parquet(book)).collect()) == sorted(ct.contact_book_upsert(msgs).collect())


def test_parse_behaviors_stream_writes_events_and_quarantine(spark, sf0001, work):
    from rillflow.operators import behavior as bh

    msgs = read_messages(spark, sf0001, ["user_actions"])
    _drop_files(msgs.withColumn("_b", F.col("offset") % 2), os.path.join(work, "in"), "_b", [0, 1])
    stream = read_messages_stream(spark, os.path.join(work, "in"), max_files_per_trigger=1)
    events_path, quarantine = os.path.join(work, "events"), os.path.join(work, "quarantine")
    _run(jobs.parse_behaviors_stream(stream, events_path, quarantine, os.path.join(work, "ckpt"), available_now=True))
    got = spark.read.parquet(events_path).drop("micro_batch")
    expected = bh.behavior_events(msgs, ["ts_ms", "user_id", "item_id"]).select("partition", "offset", "ts_ms", "user_id", "item_id")
    assert sorted(got.collect()) == sorted(expected.collect())
    rejected = spark.read.parquet(quarantine).select("partition", "offset").distinct().count()
    assert rejected == bh.parse_behaviors(bh.behavior_records(msgs))[1].count()


def test_sessions_stream_merges_late_events(spark, sf0001, work):
    from rillflow.operators import behavior as bh

    msgs = read_messages(spark, sf0001, ["user_actions"])
    # Events split by offset parity: the second delivery fills gaps inside the first one's sessions.
    _drop_files(msgs.withColumn("_b", F.col("offset") % 2), os.path.join(work, "in"), "_b", [0, 1])
    stream = read_messages_stream(spark, os.path.join(work, "in"), max_files_per_trigger=1)
    sessions = os.path.join(work, "sessions")
    _run(jobs.behavior_sessions_stream(stream, sessions, os.path.join(work, "ckpt"), available_now=True))
    expected = bh.behavior_sessions(bh.behavior_events(msgs, ["user_id", "ts_ms"]))
    assert sorted(jobs.stored_sessions(spark.read.parquet(sessions)).collect()) == sorted(expected.collect())


def test_sql_over_log_batches_stream(spark, sf0001, work):
    lines = read_table(spark, sf0001, "log_lines")
    folder = os.path.join(work, "logs")
    os.makedirs(folder)
    for i, p in enumerate(r["path"] for r in lines.select("path").distinct().orderBy("path").collect()):
        rows = lines.where(F.col("path") == p).orderBy("line_no").collect()
        with open(os.path.join(folder, f"f{i:03d}.log"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(r["value"] + "\n" for r in rows))
    got = []

    def sink(df, batch_id):
        got.extend(tuple(r) for r in df.collect())

    statement = "SELECT logLevel, count(*) AS n FROM {all_data} GROUP BY logLevel"
    _run(jobs.sql_over_log_batches_stream(read_text_dir_stream(spark, folder, max_files_per_trigger=100), statement,
                                          sink, os.path.join(work, "ckpt"), available_now=True))
    from rillflow.operators.logs import ingest_logs

    expected = ingest_logs(lines)[0].groupBy("logLevel").count()
    assert sorted(got) == sorted(tuple(r) for r in expected.collect())


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [1, 2, 0, 1, 0]])
def test_stored_tables_do_not_depend_on_delivery_order(spark, work, order):
    """Every delivery is followed by a restart from the checkpoint."""
    # Made-up writes: k1 is deleted last, k2 has its last write earlier in time than the one before.
    writes = [("k1", b"a", 10, 1), ("k1", None, 20, 4), ("k2", b"b", 30, 2), ("k2", b"c", 25, 3), ("k3", b"d", 5, 5)]
    parts = [[writes[0], writes[2]], [writes[1], writes[4]], [writes[3]]]
    # Made-up contacts stamped with one time, so partition and offset decide.
    records = [("ann\t111\t1", 0, 7), ("ann\t222\t1", 1, 2), ("ann\tx#1\t0", 0, 8)]
    store, book = os.path.join(work, "kv"), os.path.join(work, "book")
    for batch, part in enumerate(order):
        value, partition, offset = records[part]
        message = [(None, value, "contact_info", partition, offset, dt.datetime(2026, 3, 2))]
        for name, rows, schema in (("writes", parts[part], schemas.KV_WRITE), ("messages", message, schemas.MESSAGE)):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(work, name, f"d{batch}"))
        stream = spark.readStream.schema(schemas.KV_WRITE).parquet(os.path.join(work, "writes", "*"))
        _run(jobs.kv_store_stream(stream, store, os.path.join(work, "ckpt-kv"), available_now=True))
        stream = spark.readStream.schema(schemas.MESSAGE).parquet(os.path.join(work, "messages", "*"))
        _run(jobs.contact_book_stream(stream, book, os.path.join(work, "ckpt-book"), available_now=True))
    live = {(r["key"], bytes(r["value"])) for r in jobs.stored_entries(spark.read.parquet(store), 30).collect()}
    assert live == {("k2", b"c"), ("k3", b"d")}
    assert [(r["phone"], r["address"]) for r in jobs.stored_contact_book(spark.read.parquet(book)).collect()] == [("222", "x#1")]


def test_replay_completes_a_half_written_folder(spark, work):
    from rillflow.sinks.files import write_text_batches, write_typed_batches

    # Made-up rows with repeats; the first write stands for the files that a stopped job left behind.
    rows = spark.createDataFrame([(f"w{i % 40}", i % 3) for i in range(100)], "word string, n long")
    lines = rows.select(F.concat("word", F.lit("\r")).alias("value"))
    typed, text = os.path.join(work, "typed"), os.path.join(work, "text")
    rows.limit(30).write.parquet(os.path.join(typed, "batch_id=4"))
    lines.limit(30).write.text(os.path.join(text, "batch_id=4"))
    for _ in range(2):
        write_typed_batches(rows, typed, 4)
        write_text_batches(lines, text, 4)
        assert sorted(spark.read.parquet(typed).select("word", "n").collect()) == sorted(rows.collect())
        assert sorted(spark.read.option("lineSep", "\n").text(text).select("value").collect()) == sorted(lines.collect())
