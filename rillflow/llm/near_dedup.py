"""Near-duplicate detection by ProbMinHash signatures, banding and exact verification.

A text is the set of its shingles, windows of five words, each weighted by how
often it occurs.  Every shingle sends arrivals, like buses of a Poisson process
whose rate is its weight, to the registers of a signature, and a register keeps
the shingle that arrives first.  Two texts agree in a register as often as their
probability Jaccard similarity says.  A shingle stops sending once its next
arrival is later than all registers' first, so long texts cost little more than
one draw per shingle.

Texts that agree in a band of registers are candidates.  In each bucket, members
are compared with one leader by the exact Jaccard similarity of their shingle sets,
not with each other; that settles most groups of copies in one pass.  Texts that then still share a
bucket with one of another group are compared by their rarest shingles, of which every similar
pair shares one: first with one text for each shingle, then with all that are still in another
class.  So no link is lost, no bucket is searched in full and large groups of copies are not paired up.
Linked texts and their links' links are one class.

Texts with equal words are copies of one text and compared once; texts without
words are copies of each other.  A text of fewer than five words has one shingle,
all of it.  Null counts as empty.  Each row gets one row in the result.  A row with a
null id goes by a number made from its text, above usual ids, so others lead its class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillflow.llm.batches import hashes, map_texts, window_hashes, words
from rillflow.operators.graph import components_of_links
from rillflow.operators.joins import join_small
from rillflow.session import scratch_path

SHINGLE = 5
SIMILARITY = 0.8
#: Registers of a signature, and registers in each band: texts at the least similarity share no band once in 20,000 pairs.
REGISTERS = 128
BAND = 5


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text, sorted, and how often each occurs."""
    found = words(text)
    if len(found) < SHINGLE:
        return hashes([b" ".join(found)]), np.ones(1, np.int64)
    return np.unique(window_hashes(hashes(found), SHINGLE), return_counts=True)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """For each register the element whose arrival comes first."""
    first, winner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    time, drawn = np.zeros(len(elements)), 0
    while len(elements):
        # Few elements need many arrivals each to reach all registers, so they are drawn together.
        draws = max(1, 2 * registers // len(elements))
        numbers = np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = _mixed(elements[:, None] + numbers[None, :])
        waits = -np.log(((bits >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52) / weights[:, None]
        arrivals = time[:, None] + np.cumsum(waits, 1)
        target = (bits % np.uint64(registers)).astype(np.int64)
        row, column = np.nonzero(arrivals < first[target])
        when, where = arrivals[row, column], target[row, column]
        order = np.argsort(-when, kind="stable")  # the earliest is written last
        first[where[order]] = when[order]
        winner[where[order]] = elements[row[order]]
        going = arrivals[:, -1] < first.max()
        elements, weights, time, drawn = elements[going], weights[going], arrivals[going, -1], drawn + draws
    return winner


def _number() -> Column:
    """``doc_id``, or where it is null a number from 2^62 up that equal texts share."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(1 << 62)))


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``nameless``, a 128-bit ``copy`` key of the words, and the hashes of the signature's bands."""

    def run(batch: pa.RecordBatch) -> dict:
        keys, bands = [], []
        for text in batch.column("text").to_pylist():
            keys.append(xxhash.xxh3_128_digest(b" ".join(words(text))))
            elements, counts = shingles(text)
            winners = signature(elements, 1 + np.log(counts))
            starts = np.arange(0, REGISTERS - BAND + 1, BAND)
            bands.append((window_hashes(winners, BAND)[starts] + starts.astype(np.uint64)).view(np.int64))
        return {"doc_id": batch.column("doc_id"), "nameless": batch.column("nameless"), "copy": pa.array(keys, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))}

    return map_texts(docs, run, "doc_id long, nameless boolean, copy binary, bands array<long>")


def _packed_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id`` with its sorted distinct shingles, eight bytes each."""

    def run(batch: pa.RecordBatch) -> dict:
        packed = [shingles(x)[0].tobytes() for x in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "shingles": pa.array(packed, pa.binary())}

    return map_texts(docs, run, "doc_id long, shingles binary")


def _similar(pairs: DataFrame, packed: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``doc``, ``leader``) whose exact Jaccard similarity reaches the limit."""
    sides = pairs.join(packed.toDF("doc", "own"), "doc").join(packed.toDF("leader", "other"), "leader")

    def run(batch: pa.RecordBatch) -> dict:
        close = []
        for own, other in zip(batch.column("own").to_pylist(), batch.column("other").to_pylist()):
            a, b = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
            if min(len(a), len(b)) < similarity * max(len(a), len(b)):
                close.append(False)
                continue
            both = len(np.intersect1d(a, b, assume_unique=True))
            close.append(both >= similarity * (len(a) + len(b) - both))
        keep = pa.array(close, pa.bool_())
        return {c: batch.column(c).filter(keep) for c in ("doc", "leader")}

    return map_texts(sides.select("doc", "leader", "own", "other"), run, "doc long, leader long", "own")


def _groups(found: DataFrame) -> DataFrame:
    """For each text with a link the smallest leader that it, or that leader, was linked to: ``doc`` and ``group``."""
    groups = found.groupBy("doc").agg(F.min("leader").alias("group"))
    above = groups.select(F.col("doc").alias("group"), F.col("group").alias("above"))
    return groups.join(above, "group", "left").select("doc", F.coalesce("above", "group").alias("group"))


def _apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts that share a bucket with one of another group: ``doc`` and ``class``, their group."""
    placed = buckets.join(groups, "doc", "left").select("bucket", "doc", F.coalesce("group", "doc").alias("class"))
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    return join_small(placed, mixed, "bucket").select("doc", "class").distinct()


def _rare_shingles(texts: DataFrame, packed: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each of ``texts`` (``doc``, ``class``) that other classes have too: one row each.

    Each text lists its shingles from the rarest to the most common.  If the first one
    that two texts share comes late in either list, too few are left for the similarity.
    So only the head of each list is kept, with ``size``, the length of the list, and
    ``left``, how many shingles come from this one on.
    """

    def unpack(batch: pa.RecordBatch) -> dict:
        lists = [np.frombuffer(x, np.int64) for x in batch.column("shingles").to_pylist()]
        return {"doc": batch.column("doc"), "class": batch.column("class"), "shingles": pa.array(lists, pa.list_(pa.int64()))}

    held = map_texts(texts.join(packed.withColumnRenamed("doc_id", "doc"), "doc").select("doc", "class", "shingles"), unpack,
                     "doc long, class long, shingles array<long>", "shingles")
    listed = held.select("doc", "class", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = listed.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high")).where("texts > 1")
    # Shingles of one text only come first; they take places in the list but join nothing.
    of_text = Window.partitionBy("doc")
    left = F.count("*").over(of_text) - F.row_number().over(of_text.orderBy("texts", "shingle")) + 1
    return listed.join(common, "shingle").withColumn("left", left).where(
        (F.col("low") < F.col("high")) & (F.col("left") >= similarity * F.col("size") - 1e-6)).select("shingle", "doc", "class", "size", "left")


def _to_hubs(heads: DataFrame) -> DataFrame:
    """Pairs (``doc``, ``leader``) of each text and, for each of its rare shingles, the text with the fewest still rarer ones.

    Copies that each differ from one original in other places resemble it more than one another.
    The original has the fewest rare shingles, so it links them all, and they need not meet in pairs.
    """
    hubs = heads.groupBy("shingle").agg(F.max(F.struct(F.col("left") / F.col("size"), "doc", "class")).alias("hub")).select(
        "shingle", F.col("hub.doc").alias("leader"), F.col("hub.class").alias("hub_class"))
    return heads.join(hubs, "shingle").where("class != hub_class").select("doc", "leader").distinct()


def _sharing(heads: DataFrame, similarity: float) -> DataFrame:
    """All pairs (``doc``, ``leader``) of different classes that share a rare shingle and can be similar enough.

    For the shorter text of a pair an even shorter head is joined.  Texts from one template
    that are not similar differ in more shingles than that head holds, so what they have in
    common makes no pairs.
    """
    # Two texts of a shingle's most frequent class never meet: those of it in the role of the shorter text join only the others.
    usual = heads.groupBy("shingle").agg(F.mode("class").alias("usual"), F.min("class").alias("low"), F.max("class").alias("high")).where(
        "low < high").select("shingle", "usual")
    heads = heads.join(usual, "shingle").withColumn("is_usual", F.col("class") == F.col("usual"))
    share = similarity / (1 + similarity)
    shorter = heads.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).select(
        "shingle", F.col("is_usual").alias("others_only"), *[F.col(c).alias(f"short_{c}") for c in ("doc", "class", "size", "left")])
    longer = heads.withColumn("others_only", F.explode(F.when(F.col("is_usual"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    enough = F.least("left", "short_left") >= share * (F.col("size") + F.col("short_size")) - 1e-6
    pairs = longer.join(shorter, ["shingle", "others_only"]).where(
        (F.col("class") != F.col("short_class")) & (F.col("short_size") <= F.col("size")) & enough)
    return pairs.select(F.greatest("doc", "short_doc").alias("doc"), F.least("doc", "short_doc").alias("leader")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` with ``class_id``, the smallest ``doc_id`` of its class, for every row."""
    classes = _classes(docs.select(_number().alias("doc_id"), "text", F.col("doc_id").isNull().alias("nameless")), similarity)
    return classes.select(F.when(~F.col("nameless"), F.col("doc_id")).alias("doc_id"), "class_id")


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``nameless`` and ``class_id`` of every row; no ``doc_id`` is null."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    signed = stored(_signed(docs), "signatures")
    texts = signed.groupBy("copy").agg(F.min(F.struct("doc_id", "bands")).alias("one")).select("copy", "one.doc_id", "one.bands")
    listed = texts.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("bucket"))
    leaders = listed.groupBy("bucket").agg(F.min("doc").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = stored(join_small(listed, leaders, "bucket"), "buckets")

    candidates = buckets.select(F.col("doc").alias("doc_id")).distinct()
    chosen = join_small(docs.select("doc_id", "text"), candidates, "doc_id")
    packed = stored(_packed_shingles(chosen.dropDuplicates(["doc_id"])), "shingles")

    found = stored(_similar(buckets.where("doc != leader").select("doc", "leader").distinct(), packed, similarity), "links")
    apart = stored(_apart(buckets.select("bucket", "doc"), _groups(found)), "apart")
    heads = stored(_rare_shingles(apart, packed, similarity), "heads")
    # Pairs are listed between classes only, so most classes are completed before that.
    found = found.unionByName(_similar(_to_hubs(heads), packed, similarity))
    found = stored(components_of_links(found, "doc", "leader").toDF("doc", "leader"), "labels")
    heads = heads.drop("class").join(found, "doc", "left").withColumn("class", F.coalesce("leader", "doc")).drop("leader")
    missed = stored(_similar(_sharing(heads, similarity), packed, similarity), "links")
    labels = stored(components_of_links(found.unionByName(missed), "doc", "leader").toDF("vertex", "label"), "labels")
    texts = texts.join(labels, F.col("doc_id") == F.col("vertex"), "left").select("copy", F.coalesce("label", "doc_id").alias("class_id"))
    return signed.select("doc_id", "nameless", "copy").join(texts, "copy").select("doc_id", "nameless", "class_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class: that with the smallest ``doc_id``, and one of its rows if it has several."""
    classes = _classes(docs.select(_number().alias("doc_id"), "text", F.col("doc_id").isNull().alias("nameless")), similarity)
    leading = classes.where("doc_id = class_id").groupBy(F.col("doc_id").alias("_number")).agg(F.count("*").alias("n"))
    numbered = docs.withColumn("_number", _number())
    repeated = leading.where("n > 1").select("_number")
    kept = numbered.join(leading.where("n = 1").select("_number"), "_number", "left_semi")
    if not repeated.isEmpty():
        kept = kept.unionByName(numbered.join(repeated, "_number", "left_semi").dropDuplicates(["_number"]))
    return kept.select(docs.columns)
