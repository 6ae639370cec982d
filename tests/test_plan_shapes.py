"""Plan properties that matter at scale, read from ``explain`` output."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from rillflow.plans import behavior, contacts, logs, messages, text


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = _plan(contacts.contact_join(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,contact_info)" in plan
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


@pytest.mark.parametrize("job", [messages.hot_keys, behavior.top_items_per_hour, text.top_words_per_batch, logs.top_error_methods])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_records_are_counted_once_for_ranks_and_totals(spark, sf001):
    df = messages.hot_keys(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


@pytest.mark.parametrize("job", [
    messages.topic_stats, messages.value_size_quantiles, messages.topic_throughput_per_minute,
    
])
def test_message_bodies_are_not_shuffled(spark, sf001, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, sf001).explain("formatted")
    exchanges = [part for part in out.getvalue().split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert exchanges
    assert not any(re.search(r"\bvalue#", part) for part in exchanges)
