"""Mined phrases against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rillflow.llm import collocations as co

SCHEMA = "doc_id long, lang string, text string, score string, chunk string, phrase string"


def expected(rows, least, longest, listed):
    counts, total = Counter(), Counter()
    for _, lang, text in rows:
        lang = lang if lang is not None else "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang, words] = (score, a, counts[lang, words[:k]], counts[lang, words[k:]])
    inner = {(lang, words[i:i + k]) for lang, words in found for k in range(2, len(words)) for i in range(len(words) - k + 1)
             if found[lang, words][1] >= counts[lang, words[i:i + k]]}
    result = []
    for lang in {lang for lang, _ in found}:
        own = sorted((-s, -a, " ".join(w).encode(), l, r) for (o, w), (s, a, l, r) in found.items() if o == lang and (o, w) not in inner)
        result += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(own[:listed])]
    return sorted(result)


def found(spark, rows, **limits):
    table = spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, co.collocations(table, **limits).collect()))


@pytest.mark.parametrize("size", [co.CHUNK_BYTES, 300])
def test_equals_a_plain_count(spark, size):
    rng = random.Random(6)
    letters = ["a", "b", "B", "é", "É", "cc", "汉", "a b c d e", "x y z", "Q r\ts"]
    def text():
        return "".join(rng.choice(letters) + rng.choice([" "] * 9 + ["  ", "\t", ", ", ".\n", "!?", " ", "\x0b"]) for _ in range(rng.randint(0, 60)))
    rows = [(i, rng.choice(["en", "en", "de", None, "und"]), text()) for i in range(150)] + [(500, "en", None), (501, None, ""), (502, "en", " ., "), (503, "fr", "one")]
    limits = {"least": 5, "longest": 5, "listed": 40}
    assert found(spark, rows, chunk_bytes=size, **limits) == expected(rows, **limits)


def test_nothing_to_find(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, "en", "a b c"), (2, None, None)]) == []


def test_scores_of_large_counts_are_exact(spark):
    large = 3 * 10 ** 12 + 7
    row = spark.range(1).selectExpr(f"{large}L a", f"{large * 5 + 1}L n", f"{large + 11}L l", f"{large + 13}L r").select(co.score_of("a", "n", "l", "r").alias("s")).first()
    assert row.s == 1000 * large * (large * 5 + 1) // ((large + 11) * (large + 13))


def test_no_row_lists_all_phrases_of_a_chunk(spark, monkeypatch):
    stored, store = [], co._stored
    monkeypatch.setattr(co, "_stored", lambda df, name: stored.append((name, store(df, name))) or stored[-1][1])
    rows = [(i, "en", " ".join(f"w{(i * 7 + k) % 900}" for k in range(300)), "", "", "") for i in range(40)]
    co.frequent_phrases(spark.createDataFrame(rows, SCHEMA).coalesce(1), least=2, chunk_bytes=5_000)
    for name, table in stored:
        if name == "occurrences":
            lists = [f"coalesce(max(size({f.name})), 0)" for f in table.schema if f.dataType.typeName() == "array"]
            assert max(table.selectExpr(*lists).first()) < 100


def test_equal_pairs_get_one_code_whatever_their_numbers():
    rng = np.random.default_rng(3)
    pairs = rng.choice([0, 1, 7, 10**6, 10**12], (300, 2))
    lists = [own[np.lexsort((own[:, 1], own[:, 0]))] for own in np.split(pairs, [1, 120])]
    codes, named = co._same_pairs([[co._steps(own[:, 0]), co._packed(own[:, 1])] for own in lists])
    found = named(codes)
    assert list(zip(found["first"], found["last"])) == [tuple(pair) for own in lists for pair in own.tolist()]
    assert sorted(set(codes.tolist())) == list(range(len(set(map(tuple, pairs.tolist())))))
