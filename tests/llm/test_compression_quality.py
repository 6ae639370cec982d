"""Compression scores: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rillflow.llm.compression_quality import curve, score_documents

DOCS = "doc_id long, text string, score string, predicted string"


def made_up(rng, good):
    """Made-up prose, or made-up junk of shouted words and symbols."""
    stems = ["river", "stone", "light", "garden", "winter", "window", "letter", "morning"]
    found = [rng.choice(stems) + rng.choice(["", "s", "ly", "ed"]) for _ in range(rng.randint(20, 120))]
    return " ".join(found if good else [w.upper() + rng.choice(["!!", "$$", "##"]) for w in found])


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    labels = [(i, int(rng.random() < 0.7)) for i in range(800)]
    docs = spark.createDataFrame([(i, made_up(rng, good), "own", "own") for i, good in labels], DOCS)
    known = dict(labels)
    found = [r for r in score_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect() if r.held_out]
    assert len(found) > 100
    assert np.mean([r.predicted == known[r.doc_id] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, None), (None, 0)], [(i, 1) for i in range(100)], [(i, i % 2) for i in range(300)]])
def test_odd_rows(spark, labels):
    rows = [(None, "no id"), (1, None), (2, ""), (2, ""), (3, "x " * 50_000)] + [(i, f"text {i}") for i in range(4, 300)]
    labelled = spark.createDataFrame(labels, "doc_id long, quality int")
    found = score_documents(spark.createDataFrame([(*r, None, None) for r in rows], DOCS), labelled).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 for r in found)
    assert score_documents(spark.createDataFrame([], DOCS), labelled).collect() == []


def test_the_line_rises_and_keeps_the_share():
    rng = np.random.default_rng(1)
    x = rng.normal(size=500)
    good, weights = (rng.random(500) < 1 / (1 + np.exp(-2 * x))).astype(float), rng.random(500)
    places, shares = curve(np.round(x, 1), good, weights)
    assert (np.diff(places) > 0).all() and (np.diff(shares) > 0).all()
    assert shares[0] < 0.2 and shares[-1] > 0.8
