"""Toxicity scores from a small convolutional text classifier.

Words and their first letters are hashed into a table of learned vectors.  Filters one, two and three
words wide slide over the text, the strongest answer of each filter is kept, and a
logistic layer turns these maxima into a score.  As the maximum looks at every
place of the text, one passage is enough, wherever it stands.

The model learns from every labelled text.  One task trains a first version on ``START_ROWS`` documents with
``START_WORDS`` words at most.  From there each task goes on with all labelled texts of its part
of the table, and the mean of what the tasks have learned is the model.  A fifth of the labelled texts
is left out of that and sets the thresholds.  Rows set aside by ``held_out`` are never
learned from.  Language is no input of the score: it only chooses the threshold
above which a pipeline rejects a document.

Null and empty texts have no words and get the score of a text in which no filter
answers.  Rows without a label are scored like others.  Without any labels, or with
one kind only, there is nothing to learn and all scores are 0.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType
from pyspark.sql.window import Window

from rillflow.llm.batches import hashes, map_texts, text_runs, words
from rillflow.operators.joins import join_small

#: Labelled documents that the first version of the model is fitted on at most, and words that they may hold together.
START_ROWS = 8_000
START_WORDS = 6_000_000
#: Learning rates of the first version and of the tasks that go on from it.
START_RATE = 0.01
RATE = 0.001
BUCKETS = 1 << 17
#: Lengths in bytes of the beginnings that count besides the whole word.
STEMS = (4, 6)
FORMS = 1 + len(STEMS)
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PASSES = 10
#: Calibration texts of each label that a language needs for a threshold of its own.
LEAST_OF_LANGUAGE = 30
#: Words convolved at once when scoring, so that long texts need no more memory than short ones.
SCORED_WORDS = 1 << 16


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Rows kept from learning: a fixed part by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def buckets(text: str | None) -> np.ndarray:
    """Table rows of a text's words, one line per word: of the word and of its beginnings, which inflected forms share.

    Case and surrounding punctuation do not matter.  Row 0 stands for no word.
    """
    found = [w.strip(b".,;:!?\"'()|") for w in words(text.lower() if text else text)]
    forms = [hashes(found), *(hashes([w[:n] for w in found]) + np.uint64(n) for n in STEMS)]
    return (np.stack(forms, 1) % np.uint64(BUCKETS - 1)).astype(np.int32) + 1


@dataclass
class Model:
    """Word vectors, one filter bank per width, and the logistic layer."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    weights: np.ndarray
    bias: float

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Model:
        vectors = rng.normal(0, 0.03, (BUCKETS, SIZE)).astype(np.float32)
        vectors[0] = 0
        return cls(vectors, [rng.normal(0, 0.5, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32), 0.0)

    def maxima(self, rows: np.ndarray) -> np.ndarray:
        """The strongest answer of every filter over a whole text of any length."""
        best = np.zeros(FILTERS * len(WIDTHS), np.float32)
        reach = max(WIDTHS) - 1
        padded = np.concatenate([rows, np.zeros((reach, FORMS), np.int32)])
        for start in range(0, len(rows), SCORED_WORDS):
            here = padded[start:start + SCORED_WORDS + reach]
            seen = sum(self.vectors[here[:, form]] for form in range(FORMS))
            n = len(seen) - reach
            for i, width in enumerate(WIDTHS):
                answers = seen[:n] @ self.filters[i][:SIZE]
                for k in range(1, width):
                    answers += seen[k:k + n] @ self.filters[i][k * SIZE:(k + 1) * SIZE]
                part = slice(i * FILTERS, (i + 1) * FILTERS)
                best[part] = np.maximum(best[part], answers.max(0) + self.offsets[i])
        return best

    def answer(self, rows: np.ndarray) -> float:
        """The logistic layer's answer, over zero for texts that are rather toxic."""
        return float(self.maxima(rows) @ self.weights + self.bias)

    def score(self, text: str | None) -> float:
        return sigmoid(self.answer(buckets(text)))


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7, model: Model | None = None, share: float | None = None,
          passes: int = PASSES, pace: float = START_RATE) -> Model:
    """Fit the classifier on hashed texts by Adam steps over mini-batches, from ``model`` on if there is one.

    Both labels weigh the same in total, where ``share`` of all texts are toxic.
    """
    rng = np.random.default_rng(seed)
    model = model or Model.fresh(rng)
    layers = [model.vectors, *model.filters, *model.offsets, model.weights]
    bias = np.full(1, model.bias, np.float32)
    layers.append(bias)
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    share = share or labels.mean()
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    reach, size, step = max(WIDTHS) - 1, 32, 0
    for turn in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), size):
            chosen = order[at:at + size]
            # The texts follow each other, parted by as many empty rows as a filter reaches ahead.
            lengths = np.array([len(texts[j]) for j in chosen])
            starts = np.cumsum(lengths + reach) - lengths - reach
            rows = np.zeros((int((lengths + reach).sum()) + reach, FORMS), np.int32)
            for j, start in zip(chosen, starts):
                rows[start:start + len(texts[j])] = texts[j]
            seen = sum(model.vectors[rows[:, form]] for form in range(FORMS))
            wide = np.concatenate([seen[k:len(seen) - reach + k] for k in range(max(WIDTHS))], 1)
            pooled, places = [], []
            for i, width in enumerate(WIDTHS):
                answers = wide[:, :width * SIZE] @ model.filters[i] + model.offsets[i]
                places.append(np.stack([a + answers[a:a + max(1, n)].argmax(0) for a, n in zip(starts, lengths)]))
                pooled.append(np.take_along_axis(answers, places[-1], 0))
            features = np.maximum(np.concatenate(pooled, 1), 0)
            guess = 1 / (1 + np.exp(-np.clip(features @ model.weights + bias[0], -30, 30)))
            error = ((guess - labels[chosen]) * importance[chosen] / len(chosen)).astype(np.float32)

            slopes = [np.zeros_like(x) for x in layers[1:]]
            slopes[-2][:] = features.T @ error
            slopes[-1][0] = error.sum()
            back = error[:, None] * model.weights * (features > 0)
            touched: list[np.ndarray] = []
            changes: list[np.ndarray] = []
            for i, width in enumerate(WIDTHS):
                slope = back[:, i * FILTERS:(i + 1) * FILTERS]
                inputs = wide[places[i], :width * SIZE]
                slopes[i][:] = np.einsum("bfi,bf->if", inputs, slope)
                slopes[len(WIDTHS) + i][:] = slope.sum(0)
                for k in range(width):
                    change = (slope[:, :, None] * model.filters[i][k * SIZE:(k + 1) * SIZE].T[None]).reshape(-1, SIZE)
                    for form in range(FORMS):
                        touched.append(rows[places[i] + k, form].ravel())
                        changes.append(change)
            which, group = np.unique(np.concatenate(touched), return_inverse=True)
            summed = np.zeros((len(which), SIZE), np.float32)
            np.add.at(summed, group, np.concatenate(changes))

            step += 1
            rate = pace * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for i, x in enumerate(layers):
                part, slope = (which, summed) if i == 0 else (slice(None), slopes[i - 1])
                first[i][part] = 0.9 * first[i][part] + 0.1 * slope
                second[i][part] = 0.999 * second[i][part] + 0.001 * slope * slope
                x[part] -= rate * first[i][part] / (np.sqrt(second[i][part]) + 1e-6)
            model.vectors[0] = 0
    model.bias = float(bias[0])
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled documents that are not held out; ``aside`` marks the fifth that sets the thresholds."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(~held_out())
    return join_small(docs.select("doc_id", "lang", "text"), known, "doc_id").withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(5)) == 0)


def first_texts(docs: DataFrame, labels: DataFrame, rows: int = START_ROWS) -> DataFrame:
    """Labelled documents to start from: at most ``rows``, half of each label where there are enough, chosen by hash."""
    known = labels.where("toxic in (0, 1)").where(~held_out())
    order = F.xxhash64("doc_id", F.lit(11))
    halves = [known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(rows // 2) for kind in (0, 1)]
    return labelled_texts(docs, halves[0].unionByName(halves[1]))


def first_model(texts: DataFrame) -> tuple[Model | None, bool]:
    """A model trained on a bounded number of hashed texts, and whether those marked ``aside`` were left out of it.

    Without texts of both labels there is no model.  Without both among the texts to learn from, none is left out.
    One task trains the model, so the texts never reach the driver.
    """
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("aside", "toxic", "words")
        rows = sorted((r for b in batches for r in zip(*(b.column(c).to_pylist() for c in columns))), key=lambda r: (r[1], r[2], r[0]))
        kinds = np.array([r[1] for r in rows], np.float32)
        if not len(kinds) or kinds.min() == kinds.max():
            return
        aside = np.array([r[0] for r in rows])
        if len(set(kinds[~aside])) < 2:
            aside[:] = False
        model = train([np.frombuffer(r[2], np.int32).reshape(-1, FORMS) for r, a in zip(rows, aside) if not a], kinds[~aside])
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)], "parted": [bool(aside.any())]})

    found = texts.select("aside", "toxic", "words").repartition(1).mapInArrow(begin, "model binary, parted boolean").collect()
    return (pickle.loads(found[0]["model"]), found[0]["parted"]) if found else (None, False)


def _strongest(model: Model, rows: np.ndarray) -> np.ndarray:
    """The part of a very long text that answers most; learning goes on from there."""
    return max((rows[i:i + SCORED_WORDS] for i in range(0, max(1, len(rows)), SCORED_WORDS)), key=model.answer) if len(rows) > SCORED_WORDS else rows


def learn_from_all(known: DataFrame, start: Model, share: float) -> Model:
    """Go on from ``start`` with all texts of ``known``, each task with its own, and take the mean of what they learned.

    A word's vector is the mean over the tasks that changed it.
    """
    shared = known.sparkSession.sparkContext.broadcast(start)
    values = [f"v{i}" for i in range(SIZE)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for run in text_runs(batches):
            model = model or copy.deepcopy(shared.value)
            texts = [_strongest(model, buckets(x)) for x in run.column("text").to_pylist()]
            model = train(texts, run.column("toxic").to_numpy().astype(np.float32), model=model, share=share, passes=1, pace=RATE)
        if model:
            changed = np.flatnonzero((model.vectors != shared.value.vectors).any(1))
            table = np.concatenate([model.vectors[changed], _layers(model)])
            places = np.concatenate([changed, BUCKETS + np.arange(len(table) - len(changed))])
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), *map(pa.array, table.T.astype(np.float64))], ["place", *values])

    learned = known.select("toxic", "text").mapInArrow(learn, ", ".join(["place long", *(f"{v} double" for v in values)]))
    rows = learned.groupBy("place").agg(*[F.avg(v).cast("float").alias(v) for v in values]).toArrow().sort_by("place")
    places, table = rows["place"].to_numpy(), np.stack([rows[v].to_numpy() for v in values], 1)
    model = copy.deepcopy(start)
    model.vectors[places[places < BUCKETS]] = table[places < BUCKETS]
    flat, at = table[places >= BUCKETS].ravel(), 0
    if len(flat):
        for layer in (*model.filters, *model.offsets, model.weights):
            layer[...] = flat[at:at + layer.size].reshape(layer.shape)
            at += layer.size
        model.bias = float(flat[at])
    return model


def _layers(model: Model) -> np.ndarray:
    """All that a model has learned besides word vectors, in rows as wide as these."""
    flat = np.concatenate([x.ravel() for x in (*model.filters, *model.offsets, model.weights)] + [np.array([model.bias], np.float32)])
    return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)


def answers_of(known: DataFrame, model: Model) -> list[tuple[str, int, float, int]]:
    """How many texts of each language and label get which answer, to a hundredth."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict:
        found = [round(100 * shared.value.answer(buckets(x))) for x in batch.column("text").to_pylist()]
        return {"lang": batch.column("lang"), "toxic": batch.column("toxic"), "answer": pa.array(found, pa.int64())}

    counted = map_texts(known.select(F.coalesce("lang", F.lit("")).alias("lang"), "toxic", "text"), run, "lang string, toxic int, answer long")
    return sorted((r[0], r[1], r[2] / 100, r[3]) for r in counted.groupBy("lang", "toxic", "answer").count().collect())


@dataclass
class Classifier:
    """A trained model with the rejection threshold of each language and one for all others."""

    model: Model | None
    thresholds: dict[str | None, float]
    threshold: float = 0.5


def best_cut(answers: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The answer that parts the labels best: fewest wrong shares of both kinds, in the middle of the gap; each counts ``counts`` times."""
    order = np.argsort(answers, kind="stable")
    ranked, toxic, clean = answers[order], (counts * (labels == 1))[order], (counts * (labels == 0))[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(1, toxic.sum())
    alarms = 1 - np.concatenate([[0], np.cumsum(clean)]) / max(1, clean.sum())
    padded = np.concatenate([ranked[:1] - 1, ranked, ranked[-1:] + 1])
    wrong = np.where(np.diff(padded) > 0, missed + 2 * alarms, np.inf)
    at = int(wrong.argmin())
    return float((padded[at] + padded[at + 1]) / 2)


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from all labelled texts but a fifth, which sets the thresholds."""
    def hashed(batch: pa.RecordBatch) -> dict:
        found = [buckets(x) for x in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "aside": batch.column("aside"), "toxic": batch.column("toxic"),
                "words": pa.array([x.tobytes() for x in found], pa.binary())}

    first = map_texts(first_texts(docs, labels).select(F.col("doc_id").cast("long"), "aside", "toxic", "text"), hashed,
                      "doc_id long, aside boolean, toxic int, words binary")
    so_far = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "words").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = first.withColumn("bytes", F.sum(F.length("words")).over(so_far)).where(F.col("bytes") <= START_WORDS * FORMS * 4 // 2)
    start, parted = first_model(within)
    if not start:
        return Classifier(None, {})
    known = labelled_texts(docs, labels)
    learned, checked = (known.where("not aside"), known.where("aside")) if parted else (known, known)
    model = learn_from_all(learned, start, learned.agg(F.avg("toxic")).first()[0])
    langs, labels_checked, answers, counts = map(np.array, zip(*answers_of(checked, model)))
    model.bias -= (middle := best_cut(answers, labels_checked, counts))
    thresholds = {}
    for lang in set(langs.tolist()):
        own = langs == lang
        if min(counts[own & (labels_checked == kind)].sum() for kind in (0, 1)) >= LEAST_OF_LANGUAGE:
            thresholds[lang] = sigmoid(best_cut(answers[own] - middle, labels_checked[own], counts[own]))
    return Classifier(model, thresholds)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def score(docs: DataFrame, classifier: Classifier, name: str = "score") -> DataFrame:
    """Add the score of every whole text; the text stays."""
    columns = [c for c in docs.columns if c != name]
    shared = docs.sparkSession.sparkContext.broadcast(classifier.model)

    def run(batch: pa.RecordBatch) -> dict:
        model = shared.value
        found = [model.score(x) if model else 0.0 for x in batch.column("text").to_pylist()]
        return {c: batch.column(c) for c in columns} | {name: pa.array(found, pa.float64())}

    return map_texts(docs.select(columns), run, StructType([docs.schema[c] for c in columns]).add(name, DoubleType()))


def rejected(classifier: Classifier, score_column: str = "score", lang: str = "lang") -> Column:
    """Whether a scored row lies above the threshold of its language."""
    limit = F.lit(classifier.threshold)
    for language, value in classifier.thresholds.items():
        limit = F.when(F.coalesce(F.col(lang), F.lit("")) == (language or ""), F.lit(value)).otherwise(limit)
    return F.col(score_column) >= limit


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject."""
    classifier = fit(docs, labels)
    return score(docs.drop("_toxicity"), classifier, "_toxicity").where(~rejected(classifier, "_toxicity")).drop("_toxicity")
