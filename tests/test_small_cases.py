"""Operators on small tables built here, with the odd rows each one must handle."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow import schemas
from rillflow.operators import behavior as bh
from rillflow.operators import contacts as ct
from rillflow.operators import keyvalue as kv
from rillflow.operators import logs as lg
from rillflow.operators import messages as msg
from rillflow.operators import offsets as off
from rillflow.operators.cooccurrence import item_pair_users
from rillflow.operators.matching import segment
from rillflow.operators.new_words import new_words
from rillflow.operators.ordered import latest_state

UTC = dt.timezone.utc


def _msgs(spark, rows):
    # Records invented for the test: (value, topic, partition, offset, seconds since epoch, key).
    data = [
        (key, value, topic, part, off_, dt.datetime.fromtimestamp(sec, UTC))
        for value, topic, part, off_, sec, key in rows
    ]
    return spark.createDataFrame(data, schemas.MESSAGE)


def test_contact_join_cases(spark):
    rows = [
        ("ada\tleeds#100\t0", "contact_info", 0, 1, 0.1, "ada"),
        ("ada\t5550101\t1", "contact_info", 0, 2, 0.2, "ada"),
        ("bo\tyork#200\t0", "contact_info", 0, 3, 0.3, "bo"),
        ("bo\tbath#300\t0", "contact_info", 0, 4, 0.4, "bo"),
        ("bo\t5550102\t1", "contact_info", 0, 5, 0.5, "bo"),
        ("bo\t5550103\t1", "contact_info", 0, 6, 0.6, "bo"),
        ("cy\thull#400\t0", "contact_info", 0, 7, 1.9, "cy"),
        ("cy\t5550104\t1", "contact_info", 0, 8, 2.1, "cy"),
        ("di\tx\t2", "contact_info", 0, 9, 0.7, "di"),
        ("di\tx\t10", "contact_info", 0, 10, 0.7, "di"),
        (None, "contact_info", 0, 11, 0.7, "di"),
        ("ed\t1", "contact_info", 0, 12, 0.8, "ed"),
        ("ed\tyork#1\t0", "contact_info", 0, 13, 0.8, "ed"),
        ("ada\t5550101\t1", "contact_info", 0, 2, 0.2, "ada"),
    ]
    got = sorted(tuple(r) for r in ct.contact_join(_msgs(spark, rows)).select("name", "phone", "address", "line").collect())
    assert ("ada", "5550101", "leeds#100", "name:ada, address:leeds#100, phone:5550101") in got
    assert len([g for g in got if g[0] == "bo"]) == 4
    assert not [g for g in got if g[0] in ("cy", "di")]
    assert ("ed", "1", "york#1", "name:ed, address:york#1, phone:1") in got
    assert len(got) == 6


def test_log_cases(spark):
    lines = [
        "[info]\tstart\tready", "[warn]\tload\tslow disk", "[warn]\tload\tslow disk",
        "[error]\tsave\tdisk full\textra", "[error]\t\tno method", "[ERROR]\tsave\tx", "error\tsave\tx",
        "[error]\tsave", "[error]\tsave\t", "", "[warn] \tload\tx", "﻿[warn]\tload\tx", "[warn]\tload\tx\r",
    ]
    df = spark.createDataFrame([(f"/logs/a.log", i + 1, v) for i, v in enumerate(lines)], "path string, line_no int, value string")
    records, rejects = lg.ingest_logs(df)
    kept = sorted(tuple(r) for r in lg.filter_log_levels(records).select("logLevel", "method", "context").collect())
    assert kept == sorted([
        ("[warn]", "load", "slow disk"), ("[warn]", "load", "slow disk"), ("[error]", "save", "disk full"),
        ("[error]", "", "no method"), ("[warn]", "load", "x\r"),
    ])
    assert sorted(r["line_no"] for r in rejects.collect()) == [8, 9, 10]


def test_recent_history_and_rejects(spark):
    rows = [
        ("6999\t1\t5", "user_actions", 0, 1, 10.0, "1"),
        ("7000\t1\t6", "user_actions", 0, 2, 10.0, "1"),
        ("9000\t1\t2", "user_actions", 0, 3, 10.0, "1"),
        ("11000\t2\t9", "user_actions", 0, 4, 10.0, "2"),
        ("soon\t1\t5", "user_actions", 0, 5, 10.0, "1"),
        (" 9500\t1\t3\r", "user_actions", 0, 6, 10.0, "x"),
        ("9500\t1", "user_actions", 0, 7, 10.0, "1"),
    ]
    events, rejects = bh.parse_behaviors(_msgs(spark, rows))
    hist = {r["user_id"]: [(p["item_id"], p["ts_ms"]) for p in r["history"]] for r in bh.recent_histories(events, 10_000, 3_000).collect()}
    assert hist == {1: [(6, 7000), (2, 9000), (3, 9500)], 2: [(9, 11000)]}
    assert sorted(r["offset"] for r in rejects.collect()) == [5, 7]


def test_expiring_lookups(spark):
    writes = spark.createDataFrame(
        [("a", b"x", 0, 0), ("b", b"y", 0, 1), ("a", b"z", 2000, 2), ("a", b"z", 2000, 2)], schemas.KV_WRITE
    )
    lookups = spark.createDataFrame([(1, 4000, ["a", "b", "c", "a", None]), (2, 4000, []), (3, 4000, None)],
                                    "lookup_id long, requested_ms long, keys array<string>")
    got = [(r["position"], r["value"], r["found"]) for r in kv.lookup_keys(lookups, writes, ttl_ms=3000).orderBy("position").collect()]
    assert got == [(0, b"z", True), (1, None, False), (2, None, False), (3, b"z", True), (4, None, False)]
    rate = kv.kv_lookup_hit_rates(lookups, writes, ttl_ms=3000).first()
    assert (rate["requests"], rate["hits"]) == (5, 2)
    single = spark.createDataFrame([("k", b"v", 5, 9)], schemas.KV_WRITE)
    assert kv.live_entries(single, 5).count() == 1


def test_offsets_cases(spark):
    rows = [("v", "t", 0, 5, 10, "k"), ("v", "t", 0, 6, 20, "k"), ("v", "t", 0, 8, 30, "k"), ("v", "t", 0, 8, 30, "k")]
    m = _msgs(spark, rows)
    b = off.offset_bounds(m).first()
    assert (b["earliest"], b["latest"], b["records"]) == (5, 9, 3)
    before = [(r["rank"], r["offset"]) for r in off.offsets_before(m, dt.datetime.fromtimestamp(30, UTC), 2).orderBy("rank").collect()]
    assert before == [(1, 6), (2, 5)]
    none = off.offsets_before(m, dt.datetime.fromtimestamp(10, UTC), 2).collect()
    assert [(r["rank"], r["offset"]) for r in none] == [(1, None)]
    gaps = [(r["gap_start"], r["gap_end"], r["size"]) for r in off.offset_gaps(m).collect()]
    assert gaps == [(7, 7, 1)]
    commits = spark.createDataFrame(
        [("g", "t", 0, 8, None, dt.datetime.fromtimestamp(1, UTC), 1), ("g", "t", 0, 6, "m", dt.datetime.fromtimestamp(2, UTC), 2)],
        schemas.OFFSET_COMMIT,
    )
    cur = off.commit_offsets(commits).first()
    assert cur["offset"] == 6
    rew = off.offset_rewinds(commits).first()
    assert (rew["offset"], rew["previous_offset"]) == (6, 8)


def test_hot_keys_with_null_and_empty_keys(spark):
    keys = {"t": [None] * 6 + ["b", "b", "a", "a", "", "c"], "nameless": [None, None], "one": ["x", None, None]}
    rows = [("v", topic, 0, n, 1, key) for topic, own in keys.items() for n, key in enumerate(own)]
    rows += rows[5:8]
    got = msg.hot_keys(_msgs(spark, rows), top=3).select("topic", "rank", "key", "records", "share").collect()
    assert sorted(map(tuple, got)) == [
        ("one", 1, "x", 1, 1 / 3), ("t", 1, "a", 2, 2 / 12), ("t", 2, "b", 2, 2 / 12), ("t", 3, "", 1, 1 / 12)]


def test_cooccurrence_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    rows = [(u, rnd.randrange(12)) for u in range(40) for _ in range(rnd.randrange(0, 9))]
    rows += [(999, i) for i in range(12)] * 3
    expected: dict = {}
    per_user: dict = {}
    for u, i in rows:
        per_user.setdefault(u, set()).add(i)
    for items in per_user.values():
        for a, b in itertools.combinations(sorted(items), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    expected = {k: v for k, v in expected.items() if v >= 2}
    df = spark.createDataFrame(rows, "user_id long, item_id long")
    got = {(r["item_a"], r["item_b"]): r["users"] for r in item_pair_users(df).collect()}
    assert got == expected


def test_shared_groups_chain(spark):
    # A chain of names linked through alternating phones and addresses, made up for the test.
    rows = []
    names = [f"n{i:02d}" for i in range(12)]
    for i in range(11):
        tag = "1" if i % 2 == 0 else "0"
        rows.append((f"{names[i]}\tp{i}\t{tag}", "contact_info", 0, 2 * i, float(i), names[i]))
        rows.append((f"{names[i + 1]}\tp{i}\t{tag}", "contact_info", 0, 2 * i + 1, float(i), names[i + 1]))
    rows.append(("solo\t555\t1", "contact_info", 0, 100, 1.0, "solo"))
    got = {r["name"]: (r["group_id"], r["group_size"]) for r in ct.shared_phone_groups(_msgs(spark, rows)).collect()}
    assert got["n11"] == ("n00", 12) and got["solo"] == ("solo", 1)


def test_stale_history_entries_are_dropped(spark):
    df = spark.createDataFrame([([(5, 6999), (6, 7000), (2, 9000), (9, 11000)],)],
                               "h array<struct<item_id:long,ts_ms:long>>")
    kept = df.select(bh.drop_stale_history(F.col("h"), 10_000, 3_000).alias("k")).first()["k"]
    assert [(p["item_id"], p["ts_ms"]) for p in kept] == [(6, 7000), (2, 9000), (9, 11000)]


def test_behaviour_messages_round_trip(spark):
    # Events made up for the test, including negative numbers and a time in seconds.
    events = spark.createDataFrame([(1706657176220, 7, 3), (-5, 0, -1), (1706657176, 999000001, 12)],
                                   "ts_ms long, user_id long, item_id long")
    messages, rejects = bh.behaviors_to_messages(events)
    assert rejects.count() == 0
    parsed, bad = bh.ingest_behaviors(messages.withColumn("partition", F.lit(0)))
    assert bad.count() == 0
    assert sorted(parsed.select("ts_ms", "user_id", "item_id").collect()) == sorted(events.collect())
    assert sorted(r["key"] for r in messages.collect()) == ["0", "7", "999000001"]


def test_batch_folders_are_written_once(spark, scratch):
    import os

    from rillflow.sinks.files import format_word_counts, write_text_batches

    counts = spark.createDataFrame([(1, "a", 2), (1, "", 1), (2, "b", 5)], "batch_id long, word string, count long")
    path = os.path.join(scratch, "text")
    for b in (1, 2):
        write_text_batches(format_word_counts(counts.where(f"batch_id = {b}")), path, b)
    # A replayed batch finds its folder committed and writes nothing.
    write_text_batches(format_word_counts(counts.where("batch_id = 1")), path, 1)
    lines = sorted((r["batch_id"], r["value"]) for r in spark.read.text(path).collect())
    assert lines == [(1, "(,1)"), (1, "(a,2)"), (2, "(b,5)")]
    whole = os.path.join(scratch, "whole")
    write_text_batches(format_word_counts(counts), whole)
    assert sorted((r["batch_id"], r["value"]) for r in spark.read.text(whole).collect()) == lines


def test_running_totals(spark):
    import datetime as dt

    from rillflow.operators import words as wd

    # Lines made up for the test, one batch every 5 seconds.
    rows = [(i, dt.datetime.fromtimestamp(5 * i, UTC), v) for i, v in enumerate(["a b", "", "a", "  ", "b a a", "a"])]
    lines = spark.createDataFrame(rows, schemas.TEXT_LINE)
    small = sorted(tuple(r) for r in wd.running_word_totals(lines).collect())
    assert [r for r in small if r[1] == "a"] == [(0, "a", 1, 1), (2, "a", 1, 2), (4, "a", 2, 4), (5, "a", 1, 5)]


def test_routing_by_tag(spark):
    rows = [("a\t1\t1", "contact_info", 0, 1, 1.0, "a"), ("a\tx\t0", "contact_info", 0, 2, 1.0, "a"),
            ("a\tx\t0\r", "contact_info", 0, 3, 1.0, "a"), (None, "contact_info", 0, 4, 1.0, "a")]
    values = ct.message_values(_msgs(spark, rows))
    assert values.columns == ["value"]
    assert [r["value"] for r in ct.route_by_tag(values, ct.PHONE).collect()] == ["a\t1\t1"]
    assert [r["value"] for r in ct.route_by_tag(values, ct.ADDRESS).collect()] == ["a\tx\t0"]


def test_topic_partitioned_dump_gives_same_results_and_prunes(spark, data_root, scratch):
    import contextlib
    import io
    import os

    from rillflow.plans import contacts as plan_contacts
    from rillflow.sinks.files import write_message_dump
    from rillflow.sources.messages import read_messages

    folder = os.path.join(data_root, "sf0.001")
    write_message_dump(read_messages(spark, folder), os.path.join(scratch, "messages.parquet"))
    assert sorted(plan_contacts.contact_join(spark, scratch).collect()) == sorted(
        plan_contacts.contact_join(spark, folder).collect()
    )
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        read_messages(spark, scratch, ["contact_info"]).explain()
    assert "PartitionFilters: [isnotnull(topic" in plan.getvalue()


def test_pending_read_then_commit_moves_the_group(spark):
    rows = [("v", "t", 0, o, float(o), "k") for o in (5, 6, 8, 9)] + [("v", "t", 1, o, float(o), "k") for o in (1, 2)]
    m = _msgs(spark, rows)
    commits = spark.createDataFrame(
        [("g", "t", 0, 6, None, dt.datetime.fromtimestamp(1, UTC), 1)], schemas.OFFSET_COMMIT
    )
    pending = off.pending_messages(commits, m, "g")
    assert sorted((r["partition"], r["offset"]) for r in pending.collect()) == [(0, 6), (0, 8), (0, 9)]
    seen = []
    progress = off.consume_pending(commits, m, "g", lambda records: seen.extend(r["offset"] for r in records.collect()))
    assert sorted(seen) == [6, 8, 9]
    assert [(r["partition"], r["offset"]) for r in progress.collect()] == [(0, 10)]
    assert off.pending_messages(progress, m, "g").count() == 0


def test_failed_processing_commits_nothing(spark):
    m = _msgs(spark, [("v", "t", 0, 7, 1.0, "k")])
    commits = spark.createDataFrame([("g", "t", 0, 6, None, dt.datetime.fromtimestamp(1, UTC), 1)], schemas.OFFSET_COMMIT)

    def fail(records):
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        off.consume_pending(commits, m, "g", fail)
    assert off.pending_messages(commits, m, "g").count() == 1


def test_item_pairs_of_a_large_user_are_split(spark):
    from rillflow.operators import cooccurrence as co

    # Made-up users: one holds 60 items, more than fit one tile of 7, the other every third of them.
    rows = [(1, i) for i in range(60)] + [(2, i) for i in range(0, 60, 3)] + [(3, 0)]
    df = spark.createDataFrame(rows, "user_id long, item_id long")
    got = sorted(map(tuple, item_pair_users(df, 1, tile_items=7).collect()))
    shared = set(range(0, 60, 3))
    assert got == [(a, b, 1 + (a in shared and b in shared)) for a in range(60) for b in range(a + 1, 60)]
    sizes = co.tiles(df, 7).groupBy("user_id", "low", "high").count()
    assert sizes.where("user_id = 1").count() > 20


@pytest.mark.parametrize("min_users", [2, 3])
def test_pairs_of_the_largest_users_are_not_listed(spark, monkeypatch, min_users):
    from rillflow.operators import cooccurrence as co

    # Made-up users: two hold almost every item, the others a few; one row has no user.
    pick = random.Random(3)
    held = {1: set(range(80)), 2: set(range(5, 80))} | {user: set(pick.sample(range(90), 6)) for user in range(3, 30)}
    rows = [(user, item) for user, items in held.items() for item in items] + [(None, 1)]
    expected = Counter(pair for items in held.values() for pair in itertools.combinations(sorted(items), 2))
    listed, tiles = [], co.tiles
    monkeypatch.setattr(co, "tiles", lambda items, size: listed.append({r.user_id for r in items.collect()}) or tiles(items, size))
    got = item_pair_users(spark.createDataFrame(rows, "user_id long, item_id long"), min_users, tile_items=20).collect()
    assert {(r.item_a, r.item_b): r.users for r in got} == {pair: n for pair, n in expected.items() if n >= min_users}
    assert listed[0].isdisjoint([1, 2][:min_users - 1])


def test_publishing_sends_messages_and_stores_rejects(spark, scratch):
    from rillflow.sinks.topic import publish

    # Made-up contacts: the second has no address, the third a separator in its name.
    book = spark.createDataFrame([(1, "ann", "111", "x#1"), (2, "bob", "222", None), (3, "c\td", "333", "y#2")],
                                 "contact_id long, name string, phone string, address string")
    messages, rejects = ct.contacts_to_messages(book)
    publish(messages, lambda m: m.write.parquet(os.path.join(scratch, "topic")), rejects, os.path.join(scratch, "rejects"))
    sent = {(r["key"], r["value"]) for r in spark.read.parquet(os.path.join(scratch, "topic")).collect()}
    assert sent == {("ann", "ann\tx#1\t0"), ("ann", "ann\t111\t1"), ("bob", "bob\t222\t1")}
    assert spark.read.parquet(os.path.join(scratch, "rejects")).count() == 3


def test_segments_take_the_longest_word(spark):
    words = spark.createDataFrame([("AB",), ("ABC",), ("CD",), ("BCDE",), ("😀x",), ("ABCDEFGHI",)], "word string")
    texts = [(1, "ABCD"), (2, ""), (3, None), (4, "xABCDE"), (5, "😀x😀 y"), (6, "ABCDEFGHABCDEFGHI"), (7, "ABAB")]
    expected = {1: ["ABC", "D"], 2: [], 3: None, 4: ["x", "ABC", "D", "E"], 5: ["😀x", "😀", " ", "y"],
                6: ["ABC", "D", "E", "F", "G", "H", "ABCDEFGHI"], 7: ["AB", "AB"]}
    for dictionary, part_bytes in ((words, 1 << 20), (words, 5)):
        found = segment(spark.createDataFrame(texts, "id int, value string"), dictionary, ["id"], part_bytes)
        assert {r.id: r.words for r in found.collect()} == expected
    alone = segment(spark.createDataFrame(texts, "id int, value string"), words.limit(0), ["id"])
    assert {r.id: r.words for r in alone.collect()} == {i: None if t is None else list(t) for i, t in texts}


def test_new_words_stick_together_and_have_free_neighbours(spark):
    # 山水 stands between ever different characters; 天地 always follows 火.
    others = [chr(0x5000 + i) for i in range(400)]
    texts = [(a + "山水" + b,) for a, b in zip(others[::2], others[1::2])] + [("火天地" + c,) for c in others[:20]] + [("山水",), ("", ), (None,), ("latin 山水 text",)]
    texts.append(("".join(others) * 10,))
    table = spark.createDataFrame(texts, "value string")
    found = {r.word: r for r in new_words(table, spark.createDataFrame([("天",)], "word string")).collect()}
    assert "山水" in found and "天地" not in found and "火天地" in found
    assert found["山水"]["count"] == 202
    assert found["山水"].left_entropy == pytest.approx(math.log(202))
    assert new_words(table, spark.createDataFrame([("山水",), ("火天地",)], "word string")).collect() == []


def test_strings_of_han_runs_are_counted_in_few_bytes(spark):
    from rillflow.operators import new_words as nw

    # Made-up texts of random characters, the first and last ones included, that hardly repeat a string.
    pick = random.Random(5)
    letters = [chr(c) for c in [0x4E00, 0x9FFF, *range(0x6000, 0x6020)]]
    texts = ["".join(pick.choices([*letters, "x", "\n", chr(0x4DFF), chr(0xA000)], k=pick.randrange(200))) for _ in range(200)] + [None, "", "天" * 300]
    expected = Counter(run[i:i + k] for text in texts for run in re.findall("[\u4e00-\u9fff]+", text or "")
                       for i in range(len(run)) for k in range(1, 6) if i + k <= len(run))
    table = spark.createDataFrame([(t,) for t in texts], "value string").coalesce(2)
    for places in (500, nw.PLACES):
        assert {bytes(r.s).decode("utf-16-be"): r.n for r in nw.string_counts(table, places=places).collect()} == expected
    rare = {bytes(r.s).decode("utf-16-be"): r.n for r in nw.string_counts(table, 2).collect()}
    assert rare == {s: n for s, n in expected.items() if n > 1 or len(s) == 1}

    codes = np.array([pick.randrange(1, 20_993) for _ in range(50_000)], np.uint16)
    sent = nw._packed_strings(codes, len(codes))
    assert len(sent) <= nw.BUCKETS and sum(len(x) for name in ("head", "tail") for x in sent[name].to_pylist()) <= 10 * len(codes)


@pytest.mark.parametrize("block_ms", [1, 7, 10_000])
def test_latest_state_is_an_as_of_join(spark, block_ms):
    events = [(1, 10, 5), (1, 10, 7), (1, 10, 7), (1, 3, 9), (1, 30, 1), (2, 50, 2), (None, 1, 1), (1, -4, 8)]
    asked = [("a", 1, 10), ("b", 1, 9), ("c", 1, 2), ("d", 1, 1000), ("e", 2, 49), ("f", 3, 60), ("g", None, 60), ("h", 1, 10), ("i", 1, -5)]
    found = latest_state(spark.createDataFrame(asked, "id string, user int, at long"), spark.createDataFrame(events, "user int, ts long, item int"),
                         "user", "at", "ts", ["ts", "item"], block_ms)
    assert {r.id: tuple(r.state) if r.state else None for r in found.collect()} == {
        "a": (10, 7), "b": (3, 9), "c": (-4, 8), "d": (30, 1), "e": None, "f": None, "g": None, "h": (10, 7), "i": None}


def test_retention_counts_each_user_once_a_day(spark):
    day = 86_400
    rows = [("1\t1\t5", "user_actions", 0, 1, 10, "1"), ("1\t1\t5", "user_actions", 0, 1, 10, "1"), ("1\t1\t6", "user_actions", 0, 2, 20, "1"),
            ("1\t1\t6", "user_actions", 0, 3, 70 * day, "1"), ("1\t2\t6", "user_actions", 0, 4, day - 1, "2"), ("1\t3\t6", "user_actions", 0, 5, day, "3"),
            ("1\t3\t6", "user_actions", 0, 6, 2 * day, "3"), ("bad", "user_actions", 0, 7, 5 * day, "4")]
    found = sorted((r.cohort_day.isoformat(), r.days_later, r.users, r.cohort_users, r.retention) for r in bh.user_retention(_msgs(spark, rows)).collect())
    assert found == [("1970-01-01", 0, 2, 2, 1.0), ("1970-01-01", 70, 1, 2, 0.5), ("1970-01-02", 0, 1, 1, 1.0), ("1970-01-02", 1, 1, 1, 1.0)]


def test_old_histories_become_readable_once(spark):
    pair = bytes(range(16))
    rows = [("a", b"\x02" + pair * 2, 1, 1), ("b", b"\x00\x00\x00\x01" + pair, 1, 2), ("c", b"\x00", 1, 3), ("d", b"\x03" + pair, 1, 4), ("e", b"", 1, 5),
            ("f", b"\x01" + pair, 9, 6), ("f", None, 2, 7), ("g", bytes([300 % 256]) + pair * 300, 1, 8)]
    entries, unreadable = kv.migrate_history_store(spark.createDataFrame(rows, "key string, value binary, written_ms long, seq long"))
    found = {r.key: (bytes(r.value), r.migrated) for r in entries.collect()}
    assert found == {"a": (b"\x00\x00\x00\x02" + pair * 2, True), "b": (b"\x00\x00\x00\x01" + pair, False), "c": (b"\x00" * 4, True),
                     "g": (b"\x00\x00\x01\x2c" + pair * 300, True)}
    assert sorted(map(tuple, unreadable.collect())) == [("d", 4), ("e", 5)]
    again, _ = kv.migrate_history_store(entries.drop("migrated"))
    assert {r.key: (bytes(r.value), r.migrated) for r in again.collect()} == {k: (v, False) for k, (v, _) in found.items()}
