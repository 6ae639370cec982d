"""Find credentials in texts, and tell them from hashes, ids and file names with a random forest.

Candidates are runs of 16 or more letters, digits and ``_ + / = -`` that hold a
digit, and whatever is assigned to a name like ``password`` or ``api_key``, of any
length and any characters.  Most are harmless.  A forest decides by their length, how the characters
follow each other, how much of them dictionary words cover, whether they are part of
a path, and what the words around them say.  It is trained on labelled findings: text
pieces with a candidate that somebody marked as a secret or as a false alarm.

The labelled findings also supply the dictionary, the character statistics and the
weight of neighbouring words, so nothing of the model depends on fixed lists.  At most
``MOST_FINDINGS`` of them are used.  Whole texts are scanned; null and empty ones hold
no candidate.  A candidate that occurs twice is reported at both places.  Without findings
of both kinds there is nothing to tell apart: every candidate then gets the share of
secrets among the findings as its probability, or 0.5 if there are none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.batches import text_runs

CANDIDATE = re.compile(r"[A-Za-z0-9_+/=-]{16,}")
#: A value after a credential's name and ``=`` or ``:``, up to the closing quote, or else to white space.
ASSIGNED = re.compile(r"""(?:passw(?:or)?d|passwd|passphrase|pwd|secret|token|credentials?|api[_-]?key|(?:access|private|auth|account|encryption)[_-]?key)
    [A-Za-z0-9_-]{0,40}["']?[ \t]{0,8}(?::=|=>|[=:])[ \t]{0,8}
    (?:"(?P<double>(?:[^"\\\n]|\\.)+)"|'(?P<single>(?:[^'\\\n]|\\.)+)'|(?P<bare>[^\s"']\S*))""", re.IGNORECASE | re.VERBOSE)
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[A-Za-z]{2,}")
#: Characters before and after a candidate whose words count as neighbours.
BEFORE, AFTER = 40, 20
MOST_FINDINGS = 20_000
#: Kinds of characters whose changes are counted.
KINDS = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"),
                       **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a")})


def candidates(text: str | None) -> Iterator[tuple[int, str]]:
    """Places and strings of all candidates of a text; a run inside an assigned value is part of that."""
    text = text or ""
    assigned = [(found.start(found.lastgroup), found[found.lastgroup]) for found in ASSIGNED.finditer(text)]
    yield from assigned
    ends, at = [start + len(value) for start, value in assigned], 0
    for found in CANDIDATE.finditer(text):
        while at < len(ends) and ends[at] <= found.start():
            at += 1
        # A run may begin at the name, as in token=..., and is then the same finding.
        if DIGIT.search(found[0]) and not (at < len(ends) and assigned[at][0] < found.end()):
            yield found.start(), found[0]


def neighbours(text: str, start: int, length: int) -> list[str]:
    """Lower-case words near a candidate; those after it are marked."""
    before = [w.lower() for w in WORD.findall(text[max(0, start - BEFORE):start])]
    return before[-4:] + [">" + w.lower() for w in WORD.findall(text[start + length:start + length + AFTER])[:2]]


@dataclass
class Language:
    """What labelled findings say about ordinary text: its words, its letter pairs, and words near secrets."""

    dictionary: frozenset[str]
    pairs: np.ndarray
    nearby: dict[str, float]

    @classmethod
    def learn(cls, findings: list[tuple[str, int, int, int]]) -> Language:
        words, pairs = Counter(), np.ones((128, 128))
        near = Counter(), Counter()
        for text, start, length, secret in findings:
            plain = text[:start] + " " + text[start + length:]
            words.update({w.lower() for w in WORD.findall(plain) if len(w) >= 4})
            codes = np.frombuffer(plain.lower().encode("ascii", "replace"), np.uint8)
            np.add.at(pairs, (codes[:-1], codes[1:]), 1)
            near[secret].update(set(neighbours(text, start, length)))
        sizes = [sum(f[3] == kind for f in findings) + 2 for kind in (0, 1)]
        nearby = {w: float(np.log((near[1][w] + 1) / sizes[1]) - np.log((near[0][w] + 1) / sizes[0]))
                  for w in near[0] | near[1] if near[0][w] + near[1][w] >= 5}
        return cls(frozenset(w for w, n in words.items() if n >= 3), np.log(pairs / pairs.sum(1, keepdims=True)), nearby)

    def covered(self, candidate: str) -> float:
        """Share of the candidate that dictionary words cover, longest first."""
        text, at, total = candidate.lower(), 0, 0
        while at < len(text):
            size = next((n for n in range(min(14, len(text) - at), 3, -1) if text[at:at + n] in self.dictionary), 0)
            total += size
            at += size or 1
        return total / len(text)

    def features(self, text: str, start: int, candidate: str) -> list[float]:
        kinds = candidate.translate(KINDS)
        codes = np.frombuffer(candidate.lower().encode("ascii", "replace"), np.uint8)
        near = [self.nearby.get(w, 0.0) for w in neighbours(text, start, len(candidate))]
        end = start + len(candidate)
        return [
            float(min(len(candidate), 200)), *(kinds.count(k) / len(kinds) for k in "0Aa"),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds), float(self.pairs[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0,
            len(set(candidate)) / min(len(candidate), 64), self.covered(candidate),
            float(candidate.count("/")), float(text[max(0, start - 1):start] in ("/", ".", "\\")), float(text[end:end + 1] in (".", "/")),
            float(bool(re.search(r"[=:]\s*[\"']?$", text[max(0, start - 4):start]))), max(near, default=0.0), min(near, default=0.0)]


@dataclass
class Scanner:
    language: Language
    forest: RandomForestClassificationModel | None
    share: float = 0.5


def fit(findings: DataFrame, trees: int = 40) -> Scanner:
    """Train on labelled findings: ``text``, ``start`` and ``length`` of the candidate in it, and ``secret`` (0 or 1)."""
    known = findings.where("secret in (0, 1) and text is not null").select("text", "start", "length", F.col("secret").cast("int"))
    rows = [tuple(r) for r in known.orderBy(F.xxhash64("text", "start"), "text", "start").limit(MOST_FINDINGS).collect()]
    language = Language.learn(rows)
    if len({y for *_, y in rows}) < 2:
        return Scanner(language, None, float(rows[0][3]) if rows else 0.5)
    spark = findings.sparkSession
    table = spark.createDataFrame([(language.features(t, s, t[s:s + n]), float(y)) for t, s, n, y in rows], "values array<double>, label double")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=3).fit(table.select(array_to_vector("values").alias("features"), "label"))
    return Scanner(language, forest)


def scan(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``start``, ``candidate``, ``probability`` and ``is_secret``."""
    language = scanner.language

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            rows = [(doc, start, found, language.features(text, start, found))
                    for doc, text in zip(run.column("doc_id").to_pylist(), run.column("text").to_pylist())
                    for start, found in candidates(text)]
            if rows:
                doc, start, found, values = zip(*rows)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
                                                  "candidate": pa.array(found), "values": pa.array(values, pa.list_(pa.float64()))})

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, start long, candidate string, values array<double>")
    if scanner.forest is None:
        judged, probability = found, F.lit(scanner.share)
    else:
        judged = scanner.forest.transform(found.withColumn("features", array_to_vector("values")))
        probability = vector_to_array("probability")[1]
    return judged.select("doc_id", "start", "candidate", probability.alias("probability"), (probability >= 0.5).alias("is_secret"))
