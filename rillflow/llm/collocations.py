"""Phrases whose words occur together more often than apart, mined set by set from stored occurrences.

Texts are lower-cased (A to Z only) and cut into pieces at punctuation and line ends.  The work goes
by phrase length, over a stored relation that lists where each frequent phrase occurs:

1. *Merge.*  An occurrence of ``k`` words is one of the first ``k - 1`` words followed, one place further in the
   same piece, by one of the last ``k - 1``.  The relation is sorted by place, so neighbours are found in one pass.
2. *Count.*  Each chunk of texts deals its phrases, with their counts, over buckets.  A bucket gets every count of its
   phrases; their sums are the frequencies over all texts.
3. *Semi-join.*  The bucket tells each chunk which of its phrases are frequent, and only their occurrences go on to the next length.

A phrase can only be frequent if its parts are, so none is missed.  Phrases go by the numbers that their
buckets give them, never by hashes, so counts are exact.  A chunk is a few megabytes of
text; a language or a phrase that makes up a third of all text is spread over all chunks.  What chunks and buckets
send each other is packed, a few bytes for each phrase, and the number of buckets grows with the text, so that neither outgrows a task.

Everything is counted for each language; null is the language ``und``.  Null and empty texts have no words.
Repeated rows count each time.  Other columns play no part.  Without frequent phrases the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillflow.llm.batches import hashes, text_runs
from rillflow.operators.joins import join_small
from rillflow.session import scratch_path

LONGEST = 5
#: Occurrences that a phrase needs.
LEAST = 100
#: Phrases listed for each language.
LISTED = 2_000
#: A phrase is dropped if a longer one that holds it has this many percent of its occurrences.
ABSORBED = 100
#: Bytes of text in a chunk.
CHUNK_BYTES = 6 << 20

#: What each byte is: part of a word, a space between words, or the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2

#: Chunks of text for each bucket.
CHUNKS_OF_BUCKET = 2
#: Odd multipliers that deal pairs over buckets.
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

#: Either a chunk's relation (which of its phrases stands at each place, whether the next one follows at once, and its words
#: by language), or its phrases of one bucket with their counts; ``start`` is the first one's place among all of the chunk.
_CHUNK = "chunk string, items binary, follows binary, langs array<string>, totals array<long>, bucket int, start int, parts array<binary>, counts binary"
_CHUNK_TYPES = pa.schema([
    ("chunk", pa.string()), ("items", pa.binary()), ("follows", pa.binary()), ("langs", pa.list_(pa.string())), ("totals", pa.list_(pa.int64())),
    ("bucket", pa.int32()), ("start", pa.int32()), ("parts", pa.list_(pa.binary())), ("counts", pa.binary())])


def _occurrences(batches: Iterator[pa.RecordBatch], chunk_bytes: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The words of each chunk of texts; a chunk goes by its task and number, also when the task is repeated."""
    part = TaskContext.get().partitionId()
    for number, run in enumerate(text_runs(batches, limit=chunk_bytes)):
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in run.column("text").to_pylist()]
        raw = b"\n".join(texts).lower()
        kind = _KIND[np.frombuffer(raw, np.uint8)]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        places = np.arange(len(starts)) + np.cumsum(kind == 2, dtype=np.int32)[starts]
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        letters = pa.py_buffer(np.frombuffer(raw, np.uint8)[inside].tobytes())
        coded = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), letters]).dictionary_encode()
        lang = run.column("lang").dictionary_encode()
        text_of_word = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        langs = lang.indices.to_numpy(zero_copy_only=False)[text_of_word].astype(np.int64)
        both, items, counts = np.unique(langs * max(1, len(coded.dictionary)) + coded.indices.to_numpy(), return_inverse=True, return_counts=True)
        names, words = np.divmod(both, max(1, len(coded.dictionary)))
        # No word holds a line end, so the last one parts the language from the word.
        keys = pc.binary_join_element_wise(lang.dictionary.cast(pa.large_binary()).take(pa.array(names)), coded.dictionary.take(pa.array(words)),
                                           pa.scalar(b"\n", pa.large_binary())).to_pylist()
        bucket = (hashes(keys) % np.uint64(buckets)).astype(np.int64)

        def parts(chosen: np.ndarray) -> list[bytes]:
            own = [keys[i] for i in chosen.tolist()]
            return [zstandard.compress(b"".join(own), 1), _packed(np.fromiter(map(len, own), np.int64, len(own)))]

        yield _sent(f"{part}-{number}", places, items, counts, bucket, parts, langs=lang.dictionary.to_pylist(),
                    totals=np.bincount(langs, minlength=len(lang.dictionary)).tolist())


def _sent(chunk: str, places: np.ndarray, items: np.ndarray, counts: np.ndarray, bucket: np.ndarray, parts: Callable[[np.ndarray], list[bytes]],
          **words: list) -> pa.RecordBatch:
    """The relation of a chunk, and its phrases for each bucket; phrases are renumbered so that those of a bucket stand together."""
    order = np.argsort(bucket, kind="stable")
    renumbered = np.empty_like(order)
    renumbered[order] = np.arange(len(order))
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    rows = [{"chunk": chunk, "items": _packed(renumbered[items]), "follows": np.packbits(np.diff(places, append=0) == 1).tobytes(), **words}]
    for start, own in zip(starts.tolist(), np.split(order, starts[1:])):
        rows.append({"chunk": chunk, "bucket": int(bucket[own[0]]), "start": start, "parts": parts(own), "counts": _packed(counts[own])})
    return pa.RecordBatch.from_pylist(rows, _CHUNK_TYPES)


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes: most of their high bytes are zero, and compress well when they stand together."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _steps(rising: np.ndarray) -> bytes:
    """Rising numbers, packed by the steps between them."""
    return _packed(np.diff(rising, prepend=0))


def _merged(relation: pa.Table, frequent: pa.Table, buckets: int) -> pa.Table:
    """The occurrences one word longer: those of frequent phrases that follow each other."""
    if not len(relation):
        return _CHUNK_TYPES.empty_table()
    items = _unpacked(relation["items"][0].as_py())
    follows = np.unpackbits(np.frombuffer(relation["follows"][0].as_py(), np.uint8), count=len(items)).astype(bool)
    numbers = np.full(int(items.max(initial=-1)) + 1, -1, np.int64)
    for held, phrases in zip(frequent["held"].to_pylist(), frequent["phrases"].to_pylist()):
        numbers[np.cumsum(_unpacked(held))] = np.cumsum(_unpacked(phrases))
    places = np.cumsum(np.where(follows, 1, 2)) - np.where(follows, 1, 2)
    # Ranked by their numbers, phrases make pairs that are found in the order in which they take the fewest bytes.
    ranked, ranks = np.unique(numbers, return_inverse=True)
    known = numbers[items] >= 0
    items, places = ranks[items[known]], places[known]
    at = np.flatnonzero(np.diff(places) == 1)
    both, found, counts = np.unique(items[at] * len(ranked) + items[at + 1], return_inverse=True, return_counts=True)
    firsts, lasts = (ranked[side] for side in np.divmod(both, max(1, len(ranked))))
    bucket = (firsts.astype(np.uint64) * _SPREAD[0] + lasts.astype(np.uint64) * _SPREAD[1] >> np.uint64(32)) % np.uint64(buckets)
    return pa.Table.from_batches([_sent(relation["chunk"][0].as_py(), places[at], found, counts, bucket.astype(np.int64),
                                        lambda own: [_steps(firsts[own]), _packed(lasts[own])])])


def _same_words(parts: list[list[bytes]]) -> tuple[np.ndarray, Callable[[np.ndarray], dict]]:
    """Which of the words sent to a bucket are equal, as a code for each, and the language and word of chosen codes."""
    ends = np.concatenate([[0], np.cumsum(np.concatenate([_unpacked(sizes) for _, sizes in parts]))])
    letters = b"".join(zstandard.decompress(letters) for letters, _ in parts)
    coded = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()

    def named(codes: np.ndarray) -> dict:
        keys = [key.decode("utf-8").rpartition("\n") for key in coded.dictionary.take(pa.array(codes)).to_pylist()]
        return {"lang": [lang for lang, _, _ in keys], "word": [word for _, _, word in keys]}

    return coded.indices.to_numpy(), named


def _same_pairs(parts: list[list[bytes]]) -> tuple[np.ndarray, Callable[[np.ndarray], dict]]:
    """The same for pairs of phrases."""
    firsts, first = np.unique(np.concatenate([np.cumsum(_unpacked(first)) for first, _ in parts]), return_inverse=True)
    lasts = np.concatenate([_unpacked(last) for _, last in parts])
    # Both fit in one number: firsts are ranked, and a bucket has few million.
    width = int(lasts.max()) + 1
    pairs, codes = np.unique(first * width + lasts, return_inverse=True)

    def named(chosen: np.ndarray) -> dict:
        first, last = np.divmod(pairs[chosen], width)
        return {"first": firsts[first].tolist(), "last": last.tolist()}

    return codes, named


def _counted(sent: pa.Table, least: int, buckets: int, same: Callable, types: pa.Schema) -> pa.Table:
    """The frequent phrases of a bucket in one row, and in a row for each chunk those that it holds."""
    codes, named = same(sent["parts"].to_pylist())
    counts = [_unpacked(c) for c in sent["counts"].to_pylist()]
    sums = np.zeros(int(codes.max()) + 1, np.int64)
    np.add.at(sums, codes, np.concatenate(counts))
    frequent = np.flatnonzero(sums >= least)
    numbers = np.full(len(sums), -1, np.int64)
    numbers[frequent] = np.arange(len(frequent)) * buckets + sent["bucket"][0].as_py()
    rows = [{"phrase": numbers[frequent].tolist(), "a": sums[frequent].tolist(), **named(frequent)}]
    ends = np.cumsum([len(c) for c in counts])
    for chunk, start, own in zip(sent["chunk"].to_pylist(), sent["start"].to_pylist(), np.split(numbers[codes], ends[:-1])):
        held = np.flatnonzero(own >= 0)
        if len(held):
            rows.append({"holder": chunk, "held": _steps(held + start), "phrases": _steps(own[held])})
    return pa.Table.from_pylist(rows, types)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST,
                     chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, and the number of words of each language.

    Phrases have ``lang``, ``words`` (an array) and ``a``, their occurrences.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = size // (chunk_bytes * CHUNKS_OF_BUCKET) + 1
    sent = _stored(texts.mapInArrow(lambda batches: _occurrences(batches, chunk_bytes, buckets), _CHUNK), "occurrences")
    totals = _stored(sent.where("bucket is null").select(F.explode(F.arrays_zip("langs", "totals")).alias("_one")).groupBy(
        F.col("_one.langs").alias("lang")).agg(F.sum("_one.totals").alias("n")), "totals")
    known, held = _frequent(sent, least, buckets, _same_words, lang="string", word="string")
    phrases = [_stored(known.select("phrase", "lang", F.array("word").alias("words"), "a"), "phrases")]
    for length in range(2, longest + 1):
        relation = sent.where("bucket is null").select("chunk", "items", "follows")
        sent = _stored(relation.groupBy("chunk").cogroup(held.groupBy("holder")).applyInArrow(
            lambda chunk, frequent: _merged(chunk, frequent, buckets), _CHUNK), "occurrences")
        known, held = _frequent(sent, least, buckets, _same_pairs, first="long", last="long")
        start = phrases[-1].select(F.col("phrase").alias("first"), "lang", "words")
        end = phrases[-1].select(F.col("phrase").alias("last"), F.element_at("words", -1).alias("word"))
        phrases.append(_stored(known.join(start, "first").join(end, "last").select(
            "phrase", "lang", F.array_append("words", F.col("word")).alias("words"), "a"), "phrases"))
    return reduce(DataFrame.unionByName, phrases).drop("phrase"), totals


def _frequent(sent: DataFrame, least: int, buckets: int, same: Callable, **names: str) -> tuple[DataFrame, DataFrame]:
    """The frequent phrases with a number each, and the numbers of those that each chunk holds; ``names`` are the columns that tell phrases apart."""
    lists = {"phrase": "long", "a": "long", **names}
    types = pa.schema([("holder", pa.string()), ("held", pa.binary()), ("phrases", pa.binary()), *(
        (name, pa.list_(pa.string() if kind == "string" else pa.int64())) for name, kind in lists.items())])
    counted = sent.where("bucket is not null").select("bucket", "chunk", "start", "parts", "counts").groupBy("bucket").applyInArrow(
        lambda own: _counted(own, least, buckets, same, types),
        ", ".join(["holder string, held binary, phrases binary", *(f"{name} array<{kind}>" for name, kind in lists.items())]))
    found = _stored(counted, "frequent")
    return found.where("holder is null").select(F.inline(F.arrays_zip(*lists))), found.where("holder is not null").select("holder", "held", "phrases")


def _part(start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def score_of(a: str, n: str, left: str, right: str) -> Column:
    """``1000 * a * n / (left * right)``, rounded down; decimals of 38 digits hold the products exactly."""
    return F.expr(f"(1000 * cast({a} as decimal(17, 0)) * cast({n} as decimal(17, 0))) div (cast({left} as decimal(18, 0)) * cast({right} as decimal(18, 0)))")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, listed: int = LISTED, absorbed: int = ABSORBED,
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The phrases of each language that hold together best: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut where it holds together least, and ``n`` all
    words of the language.  The score is ``1000 * a * n / (l * r)``, rounded down.  A phrase inside a longer one that is
    as frequent is left out.
    """
    phrases, totals = frequent_phrases(docs, least, longest, chunk_bytes)
    known = _stored(phrases.select("lang", "words", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"), "a"), "phrases")
    longer = known.where("size > 1")

    cuts = longer.select("lang", "phrase", "words", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("_left"), _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("_right"))
    left = known.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("_right"), F.col("a").alias("r"))
    counted = join_small(join_small(join_small(cuts, left, ["lang", "_left"]), right, ["lang", "_right"]), totals, "lang")
    weakest = counted.withColumn("score", score_of("a", "n", "l", "r")).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: _part(start, size))))
    held = longer.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("_outer")).groupBy("lang", "phrase").agg(
        F.max("_outer").alias("_outer"))
    free = weakest.join(held, ["lang", "phrase"], "left").where(F.expr(f"coalesce(100 * _outer < {absorbed} * a, true)"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
