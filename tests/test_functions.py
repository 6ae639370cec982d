"""Column helpers on small rows built here, odd rows included."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.functions.binary import history_pairs, pack_history, packed_pair_count
from rillflow.functions.text import space_tokens, split_dropping_trailing, strict_long
from rillflow.functions.time import floor_div, utc_day_of_ms


def _java_split(s: str, sep: str) -> list[str]:
    # The splitting rule of line-oriented messages, written out directly.
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_space_tokens_cases(spark):
    rows = [("red fox red",), ("Red red,",), ("",), ("  ",), (" a  b  ",), ("a\tb c",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "value string").select(space_tokens(F.col("value"))).collect()]
    assert got == [["red", "fox", "red"], ["Red", "red,"], [""], [], ["", "a", "", "b"], ["a\tb", "c"], None]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab \t.é", max_size=12), min_size=1, max_size=20))
def test_split_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in df.select(split_dropping_trailing(F.col("value"), "\t")).collect()]
    assert got == [_java_split(v, "\t") for v in values]


def test_strict_long(spark):
    rows = ["12", " 12\r", "-7", "+7", "1.5", "", "9223372036854775807", "9223372036854775808", "12\n", "0x1", None, " - 1"]
    df = spark.createDataFrame([(v,) for v in rows], "v string")
    got = [r[0] for r in df.select(strict_long(F.col("v"))).collect()]
    assert got == [12, 12, -7, None, None, None, 9223372036854775807, None, None, None, None, None]


def test_floor_div_and_days(spark):
    df = spark.createDataFrame([(-1,), (0,), (1999,), (2000,), (-2000,), (-2001,)], "x long")
    got = [r[0] for r in df.select(floor_div(F.col("x"), 2000)).collect()]
    assert got == [-1, 0, 0, 1, -1, -2]
    day = spark.createDataFrame([(1706657176220,)], "x long").select(utc_day_of_ms(F.col("x"))).first()[0]
    assert str(day) == "2024-01-30"


def test_pack_layout(spark):
    df = spark.createDataFrame([([(1, -2)],), ([],)], "h array<struct<item_id:long,ts_ms:long>>")
    got = [bytes(r[0]).hex() for r in df.select(pack_history(F.col("h"))).collect()]
    assert got == ["00000001" + "0000000000000001" + "fffffffffffffffe", "00000000"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1)), max_size=5), min_size=1, max_size=6))
def test_pack_unpack_round_trip(spark, histories):
    df = spark.createDataFrame([(h,) for h in histories], "h array<struct<item_id:long,ts_ms:long>>")
    back = df.select(history_pairs(pack_history(F.col("h"))).alias("b")).collect()
    assert [[(p["item_id"], p["ts_ms"]) for p in r["b"]] for r in back] == [list(h) for h in histories]


def test_malformed_packed_values(spark):
    values = [None, b"", b"\x00\x00\x01", b"\x00\x00\x00\x01" + b"\x00" * 15, b"\x80\x00\x00\x00", b"\x00\x00\x00\x00", b"\x01"]
    df = spark.createDataFrame([(v,) for v in values], "v binary")
    got = [r[0] for r in df.select(packed_pair_count(F.col("v"))).collect()]
    assert got == [None, None, None, None, None, 0, None]
