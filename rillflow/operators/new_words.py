"""Words that texts use but the dictionary lacks, from how their characters keep company.

A string of Han characters is taken for a word if its parts meet far more often
than by chance (cohesion) and many different characters stand before and behind it
(entropy of the neighbours).  All of that follows from one table: how often each
string of up to five characters occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.joins import join_small
from rillflow.session import scratch_path

#: Longest stretches of Han characters (U+4E00 to U+9FFF).
HAN_RUN = r"([一-鿿]+)"
LONGEST_WORD = 4
#: Characters are numbered from 1 on, in 15 bits; 0 stands behind the end of a run.
_BEFORE_FIRST, _BITS = 0x4DFF, 15
#: Places whose strings are counted together before they are sent, and the buckets they are sent to.
PLACES = 4_000_000
BUCKETS = 2_048


def _sorted_counts(head: np.ndarray, tail: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct strings in order, each as its first four characters and its fifth, with the sums of ``n`` (1 each if not given)."""
    order = np.argsort(tail, kind="stable")
    order = order[np.argsort(head[order], kind="stable")]
    head, tail = head[order], tail[order]
    starts = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])]))
    sums = np.diff(starts, append=len(head)) if n is None else np.add.reduceat(n[order], starts)
    return head[starts], tail[starts], sums


def _packed_strings(codes: np.ndarray, places: int) -> pa.RecordBatch:
    """The strings of up to five characters that start at the first ``places`` places, packed in one row for each bucket."""
    padded = np.concatenate([codes, np.zeros(LONGEST_WORD + 1, np.uint16)])
    head, letter = np.zeros(places, np.uint64), padded[:places]
    for i in range(LONGEST_WORD + 1):
        letter = np.where(letter > 0, padded[i:i + places], np.uint16(0))
        if i < LONGEST_WORD:
            head = head << np.uint64(_BITS) | letter
    inside = padded[:places] > 0
    if not inside.any():
        return pa.RecordBatch.from_pydict({"bucket": pa.array([], pa.int32()), **{c: pa.array([], pa.binary()) for c in ("head", "tail", "n")}})
    head, tail, n = _sorted_counts(head[inside], letter[inside])
    # Strings with the same first two characters meet in one bucket.
    pair = head >> np.uint64(2 * _BITS)
    bucket = ((pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(BUCKETS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order].astype(np.int32), prepend=-1))
    packed = {name: [own.tobytes() for own in np.split(column[order], starts[1:])]
              for name, column in (("head", head), ("tail", tail), ("n", n.astype(np.uint32)))}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[order][starts], pa.int32()), **{c: pa.array(x, pa.binary()) for c, x in packed.items()}})


def _strings(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    """Packed strings of texts whose column ``runs`` holds their Han runs in UTF-16, with a line feed between them."""
    waiting, size = [], 0
    for batch in batches:
        letters = np.frombuffer(b"".join(runs + b"\0\n" for runs in batch.column("runs").to_pylist()), ">u2")
        waiting.append(np.where(letters > _BEFORE_FIRST, letters - np.uint16(_BEFORE_FIRST), 0).astype(np.uint16))
        size += len(letters)
        if size >= places:
            codes = np.concatenate(waiting)
            for start in range(0, size, places):
                yield _packed_strings(codes[start:start + places + LONGEST_WORD], min(places, size - start))
            waiting, size = [], 0
    if size:
        yield _packed_strings(np.concatenate(waiting), size)


def _bucket_counts(sent: pa.Table, least: int) -> pa.Table:
    """How often the strings of a bucket, and their beginnings, occur; single characters may occur in other buckets too."""
    head, tail, n = _sorted_counts(*(np.frombuffer(b"".join(sent[name].to_pylist()), kind) for name, kind in (("head", "<u8"), ("tail", "<u2"), ("n", "<u4"))))
    letters = np.stack([*(head >> np.uint64(_BITS * i) & np.uint64(2 ** _BITS - 1) for i in reversed(range(LONGEST_WORD))), tail], 1).astype(np.uint16)
    new, strings, counts = np.zeros(len(head), bool), [], []
    new[0] = True
    for size in range(1, LONGEST_WORD + 2):
        new[1:] |= letters[1:, size - 1] != letters[:-1, size - 1]
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(n.astype(np.int64), starts)
        kept = (letters[starts, size - 1] > 0) & (sums >= (least if size > 1 else 1))
        found = (letters[starts[kept], :size] + np.uint16(_BEFORE_FIRST)).astype(">u2").tobytes()
        strings.append(pa.Array.from_buffers(pa.binary(2 * size), int(kept.sum()), [None, pa.py_buffer(found)]).cast(pa.binary()))
        counts.append(pa.array(sums[kept], pa.int64()))
    return pa.table({"s": pa.concat_arrays(strings), "n": pa.concat_arrays(counts)})


def string_counts(texts: DataFrame, least: int = 1, places: int = PLACES) -> DataFrame:
    """How often each string of up to five characters starts in the Han runs of ``value``: ``s``, in UTF-16, and ``n``.

    Longer strings than one character are left out if they occur less than ``least`` times.  Tasks send only the
    longest string at each place, ten bytes packed with many others; the shorter ones are its beginnings.
    """
    runs = texts.where("value is not null").select(F.encode(F.array_join(F.regexp_extract_all("value", F.lit(HAN_RUN)), "\n"), "UTF-16BE").alias("runs"))
    sent = runs.mapInArrow(lambda batches: _strings(batches, places), "bucket int, head binary, tail binary, n binary")
    path = scratch_path(texts.sparkSession, "strings")
    sent.groupBy("bucket").applyInArrow(lambda own: _bucket_counts(own, least), "s binary, n long").write.parquet(path)
    counts = texts.sparkSession.read.schema("s binary, n long").parquet(path)
    single = F.octet_length("s") == 2
    return counts.where(~single).unionByName(counts.where(single).groupBy("s").agg(F.sum("n").alias("n")))


def new_words(texts: DataFrame, dictionary: DataFrame, least: int = 5, cohesion: float = 10.0, entropy: float = 1.0) -> DataFrame:
    """Strings of two to four characters that look like words and equal no ``dictionary`` word.

    Returns ``word``, ``count``, ``cohesion`` (the smallest ratio of its occurrences to those expected if its
    two parts met by chance, over all cuts), ``left_entropy`` and ``right_entropy`` (natural logarithm).  At the edge of a run each
    occurrence counts as a neighbour of its own.
    """
    spark = texts.sparkSession
    # A neighbour met once adds nothing to the sums below, so strings that occur once are not needed.
    counts = string_counts(texts, min(least, 2)).withColumn("size", F.octet_length("s"))
    total = counts.where("size = 2").agg(F.sum("n").cast("double")).scalar()
    words = counts.where((F.col("size") > 2) & (F.col("size") <= 2 * LONGEST_WORD) & (F.col("n") >= least))
    parts = counts.where((F.col("size") < 2 * LONGEST_WORD) & (F.col("n") >= least)).select(F.col("s").alias("part"), F.col("n").alias("m"))

    cuts = words.select("s", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 2, F.lit(2))).alias("cut"))
    first, rest = F.substring("s", F.lit(1), F.col("cut")), F.substring("s", F.col("cut") + 1, F.col("size"))
    joined = cuts.select("s", "n", first.alias("first"), rest.alias("rest")).join(parts.toDF("first", "l"), "first").join(parts.toDF("rest", "r"), "rest")
    ratio = F.col("n").cast("double") * total / (F.col("l").cast("double") * F.col("r"))
    path = scratch_path(spark, "firm")
    joined.groupBy("s", "n").agg(F.min(ratio).alias("cohesion")).where(F.col("cohesion") >= cohesion).write.parquet(path)
    firm = spark.read.schema("s binary, n long, cohesion double").parquet(path)

    def neighbours(inner: Column, name: str) -> DataFrame:
        # With n occurrences in all, entropy is ln n less the mean of ln n(c) over the known neighbours c; lone ones add ln 1.
        longer = counts.where("size > 4").select(inner.alias("s"), (F.col("n") * F.ln("n")).alias("nlogn"))
        return join_small(longer, firm.select("s"), "s", "left_semi").groupBy("s").agg(F.sum("nlogn").alias(name))

    before = neighbours(F.substring("s", F.lit(3), F.col("size")), "left")
    behind = neighbours(F.substring("s", F.lit(1), F.col("size") - 2), "right")
    rated = reduce(lambda known, side: known.join(side, "s", "left"), (before, behind), firm)
    found = rated.select(F.decode("s", "UTF-16BE").alias("word"), F.col("n").alias("count"), "cohesion", *[
        (F.ln("n") - F.coalesce(F.col(side), F.lit(0.0)) / F.col("n")).alias(f"{side}_entropy") for side in ("left", "right")])
    # Sums of logarithms may fall short of a limit by rounding.
    free = found.where((F.col("left_entropy") >= entropy - 1e-12) & (F.col("right_entropy") >= entropy - 1e-12))
    return free.join(dictionary.select("word"), "word", "left_anti")
