"""Corpus operators on clashing columns, very many sources, self-repeating lines and one-sided findings."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from rillflow.llm import line_dedup, mixing, secret_scan, toxicity

CLASHING = ["starts", "covered", "lines", "kept", "doc", "row", "cycle", "share", "turn", "part", "order", "size", "start", "end", "owner", "members"]


@pytest.mark.parametrize("apply", [mixing.mix, mixing.in_mixed_order, line_dedup.drop_repeated_lines])
def test_other_columns_may_have_any_name(spark, apply):
    columns = ["doc_id", "text", "source", *CLASHING]
    docs = spark.createDataFrame([(i, "a\nb\nc", "s", *CLASHING) for i in range(3)], columns)
    found = apply(docs).collect()
    assert len(found) == 3 and all(r[c] == c for r in found for c in CLASHING)


def test_more_sources_than_slots(spark):
    rows = spark.range(10_001 * 2).selectExpr("id as doc_id", "'text' as text", "cast(id % 10001 as string) as source")
    placed = mixing.mix(rows, block_chars=4).select("source", "slot").collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.source].append(r.slot)
    assert len(placed) == 20_002 and len({r.slot for r in placed}) == 20_002
    # Every source has its first document in the first half of the order and its second one in the other.
    assert all(min(s) < 10_001 <= max(s) for s in slots.values())


def test_sources_of_equal_share_stay_within_one_block(spark):
    rows = [(i, "x", f"s{i % 12}") for i in range(1200)]
    shares = {f"s{i}": 1 + i % 3 for i in range(12)}
    placed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                        spark.createDataFrame(list(shares.items()), "source string, share int"), block_chars=1).orderBy("slot").collect()
    seen = defaultdict(int)
    for n, row in enumerate(placed[:700], 1):
        seen[row.source] += 1
        assert all(abs(seen[s] - n * share / 24) < 1 for s, share in shares.items())


def without_repeats(texts: dict[int, str]) -> dict[int, str]:
    """Later places of three-line windows removed one by one."""
    first, gone = {}, defaultdict(set)
    for doc in sorted(texts):
        lines = texts[doc].split("\n")
        for i in range(len(lines) - 2):
            window = tuple(x if x.strip(" ") else "" for x in lines[i:i + 3])
            if any(window):
                place = first.setdefault(window, (doc, i))
                if place != (doc, i):
                    gone[doc].update(k for k in range(i, i + 3) if place[0] != doc or k >= place[1] + 3)
    return {doc: "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[doc]) for doc, text in texts.items()}


def test_repeated_lines_equal_direct_removal(spark):
    rng = random.Random(4)
    texts = {i: "\n".join(rng.choice(["a", "b", "", " "]) for _ in range(rng.randint(1, 14))) for i in range(60)}
    texts[-1] = "same\nsame\nsame\nsame\nsame"
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == without_repeats(texts)
    assert {r.doc_id: r.text for r in found}[-1] == "same\nsame\nsame"


@pytest.mark.parametrize("kinds, probability", [([], 0.5), ([1, 1], 1.0), ([0, 0], 0.0)])
def test_findings_without_both_kinds(spark, kinds, probability):
    # The key is made up for the test.
    text = "token = 0123456789abcdef0123 here"
    findings = spark.createDataFrame([(text, 8, 20, kind) for kind in kinds], "text string, start int, length int, secret int")
    found = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string"), secret_scan.fit(findings)).collect()
    assert [(r.candidate, r.probability, r.is_secret) for r in found] == [("0123456789abcdef0123", probability, probability >= 0.5)]


def test_pooled_answers_equal_direct_convolution(monkeypatch):
    monkeypatch.setattr(toxicity, "SCORED_WORDS", 7)
    model = toxicity.Model.fresh(np.random.default_rng(2))
    for length in (1, 2, 6, 7, 8, 30):
        rows = toxicity.buckets(" ".join(f"word{i}" for i in range(length)))
        vectors = np.concatenate([model.vectors[rows].sum(1), np.zeros((2, toxicity.SIZE), np.float32)])
        direct = [max(0.0, *(float((vectors[i:i + width].ravel() * bank[:, f]).sum() + offset[f]) for i in range(length)))
                  for width, bank, offset in zip(toxicity.WIDTHS, model.filters, model.offsets) for f in range(toxicity.FILTERS)]
        assert model.maxima(rows) == pytest.approx(direct, abs=1e-5)


def test_a_toxic_passage_deep_in_a_long_text_is_learned(spark):
    # A made-up insult stands behind 6,000 ordinary words, in texts that are otherwise alike.
    rng = random.Random(3)
    rows = []
    for i in range(240):
        text = [f"word{rng.randrange(300)}" for _ in range(6_000 if i % 4 == 0 else 50)]
        rows.append((i, " ".join(text + ["grumbak"] * (i % 2) + ["end"]), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    classifier = toxicity.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    scored = toxicity.score(docs, classifier).where(toxicity.held_out()).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored]) > 0.9


def test_the_driver_trains_no_toxicity_model(spark, monkeypatch):
    # Made-up insults.  The texts stay in the tasks; the driver gets what was learned.
    driver, train = os.getpid(), toxicity.train

    def in_a_task(*args, **options):
        assert os.getpid() != driver
        return train(*args, **options)

    monkeypatch.setattr(toxicity, "train", in_a_task)
    docs = spark.createDataFrame([(i, f"word{i % 50} " + "grumbak " * (i % 2), "en") for i in range(400)], "doc_id long, text string, lang string")
    assert toxicity.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")).model


def test_toxicity_is_learned_from_every_labelled_text(spark, monkeypatch):
    # Made-up insults; the first version of the model sees 20 texts only.
    monkeypatch.setattr(toxicity.first_texts, "__defaults__", (20,))
    seen, learn = [], toxicity.learn_from_all
    monkeypatch.setattr(toxicity, "learn_from_all", lambda known, *rest: seen.append(known.count()) or learn(known, *rest))
    checked, answers = [], toxicity.answers_of
    monkeypatch.setattr(toxicity, "answers_of", lambda known, model: checked.append(known.count()) or answers(known, model))
    docs = spark.createDataFrame([(i, f"word{i % 50} " + "grumbak " * (i % 2), "en") for i in range(400)], "doc_id long, text string, lang string")
    toxicity.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    assert seen[0] + checked[0] == docs.where(~toxicity.held_out()).count()
