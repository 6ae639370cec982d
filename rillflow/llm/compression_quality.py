"""Quality scores from how well a text compresses with good and with bad examples at hand.

Two zstandard dictionaries are built from labelled texts, one from good and one from bad ones.  A text that
reads like the good ones becomes smaller with the first dictionary than with the second.  This difference,
divided by the length of the text, is turned into a probability by isotonic regression on labelled texts from which no
dictionary was built.  Every whole text is compressed; language, source and id play no part.

The classifier is fitted on a bounded sample: whole texts of at most ``SAMPLE_ROWS`` labelled documents,
half of each label where there are enough, up to ``SAMPLE_BYTES`` in total.  Rows set aside by ``held_out`` are never learned from.
Scores are probabilities at the labels' own shares, not at those of the sample.

Null counts as the empty text, which has no difference.  Rows with a null id are
scored, but not learned from.  With fewer than ``LEAST`` labelled texts of either kind there is nothing to compare with, and
all scores are the share of good labels, or 0.5 without labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType
from pyspark.sql.window import Window

from rillflow.llm.batches import map_texts
from rillflow.llm.toxicity import held_out

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 64 << 20
#: Labelled texts of each kind that a classifier needs.
LEAST = 20
DICTIONARY_BYTES = 512 << 10
#: A dictionary is built from pieces of this size, spread evenly over each text, so that long texts do not outweigh the others.
PIECE = 300
PIECES = 8
LEVEL = 3


@dataclass
class Classifier:
    """The two dictionaries, good one first, and the line from differences to shares of good texts."""

    dictionaries: tuple[bytes, bytes] | None
    places: np.ndarray
    shares: np.ndarray

    def scorer(self) -> Callable[[str | None], float]:
        """A function from texts to scores, with compressors of its own."""
        if not self.dictionaries:
            return lambda text: float(self.shares[0])
        differ = difference(self.dictionaries)

        def score_of(text: str | None) -> float:
            found = differ(text)
            # The line has flat parts; a small rising share keeps the order of texts there.
            return float(0.99 * np.interp(found, self.places, self.shares) + 0.01 * (0.5 + np.arctan(20 * found) / np.pi))

        return score_of


def difference(dictionaries: tuple[bytes, bytes]) -> Callable[[str | None], float]:
    """A function that gives the compressed size with bad examples minus that with good ones, for each byte of a text."""
    good, bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False, write_content_size=False,
                                          write_dict_id=False) for d in dictionaries)

    def differ(text: str | None) -> float:
        raw = (text or "").encode("utf-8", "surrogatepass")
        return (len(bad.compress(raw)) - len(good.compress(raw))) / (len(raw) + 1)

    return differ


def dictionary(texts: list[str]) -> bytes:
    """A dictionary of what the texts have in common; of few or short texts, the texts themselves."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    pieces = []
    for text in raw:
        found = range(0, len(text), PIECE)
        pieces += [text[i:i + PIECE] for i in (found if len(found) <= PIECES else [found[k * len(found) // PIECES] for k in range(PIECES)])]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1_024, sum(map(len, pieces)) // 4)), pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(raw)[:DICTIONARY_BYTES]


def curve(differences: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Differences and the share of good texts there: the rising line that fits weighted labels best.

    Neighbours whose shares would fall are merged until none do.
    """
    blocks: list[tuple[float, float, float]] = []  # weight, sum of differences, weight of good texts
    for i in np.argsort(differences, kind="stable"):
        block = (weights[i], weights[i] * differences[i], weights[i] * good[i])
        while blocks and (blocks[-1][2] * block[0] >= block[2] * blocks[-1][0] or blocks[-1][1] * block[0] >= block[1] * blocks[-1][0]):
            block = tuple(map(sum, zip(block, blocks.pop())))
        blocks.append(block)
    weight, places, shares = np.array(blocks).T
    return places / weight, shares / weight


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Classifier:
    """Build the dictionaries from half of the labelled sample and fit the curve on the other half."""
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_doc"), F.col("quality").alias("_good")).where(~held_out("_doc"))
    totals = {r["_good"]: r["count"] for r in known.groupBy("_good").count().collect()}
    order = F.xxhash64("_doc", F.lit(12))
    halves = [known.where(F.col("_good") == kind).orderBy(order, "_doc").limit(rows // 2) for kind in (0, 1)]
    sampled = docs.select("doc_id", "text").join(F.broadcast(halves[0].unionByName(halves[1])), F.col("doc_id") == F.col("_doc"))
    in_order = Window.orderBy(order, "_doc", "text")
    whole = F.sum(F.octet_length("text")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    found = sampled.where("text IS NOT NULL").select("text", "_good", "_doc", whole.alias("_sum")).where(F.col("_sum") <= SAMPLE_BYTES)
    texts = [(r["_good"], r["text"]) for r in found.orderBy(order, "_doc", "text").collect()]

    share = totals.get(1, 0) / max(1, sum(totals.values())) if totals else 0.5
    of_kind = [[t for good, t in texts if good == kind] for kind in (0, 1)]
    if min(map(len, of_kind)) < LEAST:
        return Classifier(None, np.zeros(1), np.array([share]))
    dictionaries = dictionary(of_kind[1][::2]), dictionary(of_kind[0][::2])
    differ = difference(dictionaries)
    answers = [np.array([differ(t) for t in kind[1::2]]) for kind in of_kind]
    good = np.repeat([0.0, 1.0], [len(a) for a in answers])
    weights = np.repeat([(1 - share) / len(answers[0]), share / len(answers[1])], [len(a) for a in answers])
    return Classifier(dictionaries, *curve(np.concatenate(answers), good, weights))


def score(docs: DataFrame, classifier: Classifier, name: str = "score") -> DataFrame:
    """Add the score of every whole text; the other columns stay."""
    columns = [c for c in docs.columns if c != name]
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batch: pa.RecordBatch) -> dict:
        scored = shared.value.scorer()
        return {c: batch.column(c) for c in columns} | {name: pa.array([float(scored(x)) for x in batch.column("text").to_pylist()], pa.float64())}

    return map_texts(docs.select(columns), run, StructType([docs.schema[c] for c in columns]).add(name, DoubleType()))


def score_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted``, 1 from a score of ``least`` on."""
    scored = score(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
