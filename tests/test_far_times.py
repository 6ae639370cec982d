"""Event times beyond the range of timestamps do not stop a job."""

from __future__ import annotations

from rillflow.functions.time import utc_floor_ts


def test_far_time_is_null(spark):
    rows = spark.createDataFrame([(99999999999999999,), (1,), (None,)], "ms long")
    assert [r[0] is None for r in rows.select(utc_floor_ts(rows.ms, 3_600_000)).collect()] == [True, False, True]
