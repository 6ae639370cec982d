"""Repeated passages against a direct search for every 50-byte string."""

from __future__ import annotations

import hashlib
import random

from rillflow.llm.passage_dedup import LENGTH, digests


def expected(rows):
    least = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            piece = raw[i:i + LENGTH]
            least[piece] = min(least.get(piece, doc), doc)
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1):
            if least[raw[i:i + LENGTH]] < doc:
                gone[i:i + LENGTH] = [True] * LENGTH
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def found(spark, rows):
    return sorted(map(tuple, digests(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()))


def test_equals_direct_search(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(12, 40))) for _ in range(6)]
    rows = []
    for doc in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 25)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2)
            parts += [p[a:a + rng.randint(40, 200)], word()]
        rows.append((doc, " ".join(parts)))
    rows += [(100, None), (101, ""), (102, "x" * 49), (103, "x" * 50), (104, "x" * 400), (105, "x" * 51 + "y"), (106, "ab" * 300), (107, "ba" * 90),
             (108, rows[3][1]), (109, rows[3][1]), (109, rows[3][1]), (-5, rows[7][1])]
    rng.shuffle(rows)
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []
