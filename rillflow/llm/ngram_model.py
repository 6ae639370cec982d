"""Text scores from an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and word pairs of the training documents.  The counts are stored
as sorted arrays of 64-bit keys below the shared folder named by
``spark.checkpoint.dir``; scoring tasks map them into memory and look up what their
texts need, so the model may be far larger than a worker's memory.

A word's probability is its discounted share among the followers of the word before
it, plus what the discounts leave over, spread by how many different words it
follows.  Discounts depend on whether a pair was seen once, twice or more often.  A
word never seen in training gets a share of the last remainder.

Texts are lower-cased in A to Z and cut at ASCII white space.  Every text ends with an
end token, which also stands before its first word.  Null counts as empty: it has the
end token only.  Without training documents all words are unknown.  Training text may
have at most 2**32 different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.arrays import SHARE, Shards, load, merged, share_rows, store
from rillflow.llm.batches import hashes, map_texts, text_runs
from rillflow.session import scratch_path

#: Bytes of training text for which one shard of each array is made.
SHARD_BYTES = 16 << 20
#: The end token; no word contains a line feed.
END = hashes([b"\n"])
#: Facts kept for each word: followers seen with it once, twice and more often, and different words before it.
FACTS = 4
#: Spreads a pair of word numbers over all 64-bit keys, and brings it back.
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 1 << 64)


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 1) -> Column:
    """Documents that the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, one text after the other, and how many each has."""
    found = [(x or "").encode("utf-8", "surrogatepass").lower().split() for x in texts]
    parts = [part for ws in found for part in (hashes(ws), END)]
    return np.concatenate(parts), np.array([len(ws) + 1 for ws in found], np.int64)


def _counted(docs: DataFrame, keys_of, bits: int) -> DataFrame:
    """Sorted distinct keys with counts, cut by shard, for bounded runs of texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            keys, counts = np.unique(keys_of(run.column("text").to_pylist()), return_counts=True)
            if len(keys):
                yield share_rows(keys, counts, bits)

    return docs.select("text").mapInArrow(each, SHARE)


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    if not min(n1, n2, n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.9])])


def _tally(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    return np.array([*(np.count_nonzero(counts == k) for k in (1, 2, 3, 4)), len(counts)], np.int64)


@dataclass
class Model:
    """Where the arrays lie, with the few numbers that hold for all words."""

    folder: str
    bits: int
    word_sizes: list[int]
    tokens: int
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    pairs: int = 0
    spare: float = 1.0

    def open(self) -> tuple[Shards, Shards]:
        """The arrays of words and of pairs."""
        return Shards(f"{self.folder}/words", self.bits, self.word_sizes), Shards(f"{self.folder}/pairs", self.bits)


def _pair_keys(places: np.ndarray, end_place: int) -> np.ndarray:
    """Keys of each token with the one before it; ``places`` are word numbers. Texts follow each other, each closed by an end."""
    before = np.concatenate([[end_place], places[:-1]])
    return ((before.astype(np.uint64) << np.uint64(32)) | places.astype(np.uint64)) * np.uint64(SPREAD)


def train(docs: DataFrame) -> Model:
    """Count the words and word pairs of all given documents and store the model."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "ngrams")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(0, int(np.ceil(np.log2(max(1, size / SHARD_BYTES)))))

    def store_words(key: tuple, shares: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        keys, counts = merged(shares)
        store(f"{folder}/words", f"keys-{shard}", keys)
        store(f"{folder}/words", f"counts-{shard}", counts[:, 0].astype(np.uint64))
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": [len(keys)], "total": [int(counts.sum())]})

    found = _counted(docs, lambda texts: tokens(texts)[0], bits).groupBy("shard").applyInArrow(
        store_words, "shard int, n long, total long").collect()
    sizes = [0] * (1 << bits)
    for r in found:
        sizes[r.shard] = r.n
    if sum(sizes) >= 1 << 32:
        raise ValueError("the training text has more than 2**32 different words")
    model = Model(folder, bits, sizes, sum(r.total for r in found))
    if not model.tokens:
        return model

    mapped: list[Shards] = []

    def pair_keys(texts: list[str | None]) -> np.ndarray:
        if not mapped:
            mapped.append(model.open()[0])
        hashed, _ = tokens(texts)
        distinct, which = np.unique(hashed, return_inverse=True)
        return _pair_keys(mapped[0].find(distinct)[which], int(mapped[0].find(END)[0]))

    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    def store_pairs(key: tuple, shares: pa.Table) -> pa.Table:
        """Store a shard of pairs and hand on what it says about single words."""
        shard = key[0].as_py()
        keys, counts = merged(shares)
        counts = counts[:, 0]
        store(f"{folder}/pairs", f"keys-{shard}", keys)
        store(f"{folder}/pairs", f"counts-{shard}", counts.astype(np.uint32))
        store(f"{folder}/pairs", f"tally-{shard}", _tally(counts))
        pair = keys * np.uint64(GATHER)
        first, second = (pair >> np.uint64(32)).astype(np.int64), (pair & np.uint64(0xFFFFFFFF)).astype(np.int64)
        places, which = np.unique(np.concatenate([first, second]), return_inverse=True)
        facts = np.zeros((len(places), FACTS), np.uint32)
        np.add.at(facts, (which[:len(first)], np.minimum(counts, 3) - 1), 1)
        np.add.at(facts[:, 3], which[len(first):], 1)
        owners, begin = np.unique(np.searchsorted(starts, places, "right") - 1, return_index=True)
        spans = list(zip(begin, [*begin[1:], len(places)]))
        return pa.table({"shard": pa.array(owners, pa.int32()),
                         "keys": pa.array([places[a:b].astype(np.uint64).tobytes() for a, b in spans], pa.binary()),
                         "counts": pa.array([facts[a:b].tobytes() for a, b in spans], pa.binary())})

    def store_facts(key: tuple, shares: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        places, sums = merged(shares, FACTS)
        facts = np.zeros((sizes[shard], FACTS), np.uint32)
        facts[places.astype(np.int64) - starts[shard]] = sums
        store(f"{folder}/words", f"facts-{shard}", facts)
        return pa.table({"tally": pa.array([_tally(facts[:, 3]).tolist()], pa.list_(pa.int64()))})

    def pair_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [load(f"{folder}/pairs", f"tally-{i}", np.int64).tolist() or [0] * 5 for i in batch.column("id").to_pylist()]
            yield pa.RecordBatch.from_pydict({"tally": pa.array(rows, pa.list_(pa.int64()))})

    def summed(tallies: DataFrame) -> list[int]:
        return list(tallies.agg(*[F.sum(F.col("tally")[k]) for k in range(5)]).first())

    pairs = _counted(docs, pair_keys, bits).groupBy("shard").applyInArrow(store_pairs, SHARE)
    of_words = summed(pairs.groupBy("shard").applyInArrow(store_facts, "tally array<long>"))
    of_pairs = summed(spark.range(1 << bits).mapInArrow(pair_tallies, "tally array<long>"))
    model.pair_discounts, model.word_discounts, model.pairs = discounts(*of_pairs[:4]), discounts(*of_words[:4]), of_pairs[4]
    n1, n2 = of_words[:2]
    once, twice, often = model.word_discounts[1:]
    model.spare = float(once * n1 + twice * n2 + often * (sum(sizes) - n1 - n2)) / model.pairs
    return model


class Scorer:
    """Probabilities of texts under a stored model."""

    def __init__(self, model: Model):
        self.model = model
        self.words, self.pairs = model.open()
        self.end = int(self.words.find(END)[0])
        self.distinct = sum(model.word_sizes)

    def token_scores(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count, base log10 probability and model log10 probability of each token."""
        model = self.model
        distinct, which = np.unique(hashed, return_inverse=True)
        places = self.words.find(distinct)
        counts = self.words.values("counts", places, np.uint64).astype(np.float64)
        base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (self.distinct + 1)))
        if not model.tokens:
            return counts[which], base[which], np.full(len(which), np.log10(0.5))
        facts = self.words.values("facts", places, np.uint32, FACTS).astype(np.float64)
        followed = facts[:, 3]
        single = (followed - model.word_discounts[np.minimum(followed, 3).astype(int)]) / model.pairs + model.spare / (self.distinct + 1)
        left = np.divide(facts[:, :3] @ model.pair_discounts[1:], counts, out=np.ones(len(counts)), where=counts > 0)

        # The end token stands before the first word of every text.
        end = int(np.searchsorted(distinct, END[0]))
        before = np.concatenate([[end], which[:-1]])
        pair, pair_which = np.unique(_pair_keys(places[which], self.end), return_inverse=True)
        known = (places[which] >= 0) & (places[before] >= 0)
        seen = np.where(known, self.pairs.counts(pair)[pair_which], 0)
        share = (seen - model.pair_discounts[np.minimum(seen, 3)]) / np.maximum(counts[before], 1)
        return counts[which], base[which], np.log10(share + left[before] * single[which])


SCORES = "n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` with the tokens of each whole text, those known from training, and the text's log10 probabilities.

    ``score`` is the model's; ``base_score`` that of smoothed single-word counts.
    Perplexity is ``10 ** (-score / n_tokens)``.
    """
    open_models: list[Scorer] = []

    def run(batch: pa.RecordBatch) -> dict:
        if not open_models:
            open_models.append(Scorer(model))
        hashed, lengths = tokens(batch.column("text").to_pylist())
        counts, base, own = open_models[0].token_scores(hashed)
        starts = np.cumsum(lengths) - lengths
        return {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(lengths),
                "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(np.add.reduceat(own, starts))}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, " + SCORES)


def score_held_out(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and score all of them."""
    model = train(docs.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
