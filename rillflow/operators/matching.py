"""Dictionary words in texts, found in one pass over each text.

All words form one automaton that reads a text character by character and
reports every word that ends there, overlaps included, so the cost does not
depend on the number of words.  Matching is exact on code points.

The texts stay where they are; the dictionary goes to every worker.  One above
``PART_BYTES`` is cut into parts by hash, and each batch of texts is read once
per part, with one automaton in memory at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Bytes of words in one automaton, which takes some fifty times as much memory.
PART_BYTES = 4 << 20

Automata = Callable[[], Iterator[ahocorasick.Automaton]]


def _automata(dictionary: DataFrame, part_bytes: int) -> Automata:
    """A function for use in tasks that gives the automata of all parts, one after the other."""
    size = dictionary.agg(F.coalesce(F.sum(F.octet_length("word")), F.lit(0))).first()[0]
    parts = size // part_bytes + 1
    part = F.pmod(F.xxhash64("word"), F.lit(parts))
    context = dictionary.sparkSession.sparkContext
    shared = [context.broadcast([r["word"] for r in dictionary.where(part == i).select("word").collect()]) for i in range(parts)]
    held: dict[int, ahocorasick.Automaton] = {}

    def each() -> Iterator[ahocorasick.Automaton]:
        for i, words in enumerate(shared):
            if i not in held:
                held.clear()
                built = ahocorasick.Automaton()
                for word in words.value:
                    built.add_word(word, word)
                built.make_automaton()
                held[i] = built
            if len(held[i]):
                yield held[i]

    return each


def count_words_in_texts(texts: DataFrame, dictionary: DataFrame, keep: list[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per text in ``value`` and word that it holds: the ``keep`` columns, ``word`` and ``occurrences``.

    ``dictionary`` holds distinct, non-empty words in its column ``word``.  A null text holds no words.
    """
    automata = _automata(dictionary, part_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("value").to_pylist()
            for automaton in automata():
                rows, words, counts = [], [], []
                for row, value in enumerate(values):
                    found = Counter(map(itemgetter(1), automaton.iter(value))) if value else {}
                    rows += [row] * len(found)
                    words += found.keys()
                    counts += found.values()
                kept = [batch.column(c).take(pa.array(rows, pa.int32())) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(words, pa.string()), pa.array(counts, pa.int64())], [*keep, "word", "occurrences"])

    found = [StructField("word", StringType()), StructField("occurrences", LongType())]
    return texts.select(*keep, "value").mapInArrow(run, StructType([*texts.select(*keep).schema.fields, *found]))


def longest_matches(text: str, reach: dict[int, int]) -> list[str]:
    """Cut ``text`` from its start: the longest word that begins there (``reach`` has its length), or one character."""
    pieces, at = [], 0
    while at < len(text):
        end = at + reach.get(at, 1)
        pieces.append(text[at:end])
        at = end
    return pieces


def segment(texts: DataFrame, dictionary: DataFrame, keep: list[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """Cut each text in ``value`` into dictionary words: the ``keep`` columns and ``words``, the pieces in order.

    At each place the longest dictionary word that begins there is taken, or one
    character if none does.  The pieces joined give the text.  A null text has null pieces.
    """
    automata = _automata(dictionary, part_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("value").to_pylist()
            reach: list[dict[int, int]] = [{} for _ in values]
            for automaton in automata():
                for value, longest in zip(values, reach):
                    for last, word in automaton.iter(value or ""):
                        start = last + 1 - len(word)
                        longest[start] = max(longest.get(start, 1), len(word))
            pieces = [None if value is None else longest_matches(value, longest) for value, longest in zip(values, reach)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(pieces, pa.list_(pa.string()))], [*keep, "words"])

    return texts.select(*keep, "value").mapInArrow(run, StructType([*texts.select(*keep).schema.fields, StructField("words", ArrayType(StringType()))]))
