"""A manifest of a dataset: one digest for all of it, and a short proof for each document.

Documents are the leaves of a hash tree.  Each source has a tree of its own, with its
documents in the order of their ids, and the tops of these trees are the leaves of the
last one, whose top stands for the whole dataset.  A node is the SHA-256 of up to
``FAN_OUT`` consecutive digests of the level below.  Whoever holds the top digest can
check one document with the digests beside its way up, without reading any other.

The trees are worked off by time-forward processing.  Every node has a label, its tree,
level and place, and sends what it knows to a later label.  On the way up digests go to the parents; on the way
down, in reversed order, each node hands the rest of the proof to its children.  Spark's sorting
shuffle is the external priority queue that delivers these messages: it spills to disk, and a task
gets those of its nodes in the order of their labels.  A delivery covers ``LEVELS`` levels at once,
a block of at most ``FAN_OUT ** LEVELS`` leaves, so a source with a third of all documents is
spread over many tasks and a lost executor repeats its own blocks only.

Null values differ from empty ones in the digest.  A null source is a source of its own, and
comes first.  Rows without an id come first in their source, and rows of equal id are ordered
by their digest.  Columns that are not named in ``fields`` do not count.  Without rows there is no top.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from rillflow.operators.joins import join_small
from rillflow.session import scratch_path

FAN_OUT = 3
#: Levels that one delivery covers: a block has at most 6,561 leaves.
LEVELS = 8
#: Columns of a document that its digest covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Stands in a proof's step for the digest that is being checked.
HOLE = "_"


def leaf(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or ``-`` for null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The top digest that follows from a leaf and the steps of its proof."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.replace(step, F.lit(HOLE), below).cast("binary"), 256))


def siblings(steps: Column) -> Column:
    """All digests of a proof in one string, from the leaf's level up."""
    return F.replace(F.concat_ws("", steps), F.lit(HOLE), F.lit(""))


def prove(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add ``subroot``, the top of the source's tree, ``root``, that of the dataset, and ``steps``, the proof.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf``; further columns stay, unless they have a name of the result.
    ``levels`` says how many levels one delivery covers.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    packed = leaves.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_tree"), F.col("leaf").alias("_digest"),
                           F.col("doc_id").alias("_order"), F.struct(*kept).alias("_row"))
    tiers, tops = _climb(_placed(_stored(packed)), levels)
    of_sources = tops.select(F.lit("").alias("_tree"), "_digest", F.col("_tree").alias("_order"), F.struct("_tree", "_tier").alias("_row"))
    upper, top = _climb(_placed(of_sources), levels)
    crown = top.select("_tree", "_tier", F.col("_digest").alias("_top"), F.array().cast("array<string>").alias("_steps"))
    sources = _stored(_descend(upper, crown, levels))
    root = top.first()
    crown = sources.select("_row._tree", "_row._tier", F.col("_digest").alias("_top"), "_steps")
    return _descend(tiers, crown, levels).select("_row.*", F.col("_top").alias("subroot"), F.lit(root and root["_digest"]).alias("root"),
                                         F.col("_steps").alias("steps"))


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _placed(nodes: DataFrame) -> DataFrame:
    """Number the leaves of each tree in their order, and add the height of the tree.

    Leaves are sorted over all tasks, and those before a task's first one are counted from one row per task and tree.
    """
    order = ["_tree", "_order", "_digest"]
    ranked = _stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
                     .withColumn("_part", F.shiftright("_at", 33)).drop("_order"))
    parts = ranked.groupBy("_tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    of_tree = Window.partitionBy("_tree")
    earlier = F.coalesce(F.sum("_n").over(of_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = F.sum("_n").over(of_tree)
    height = sum(((size > FAN_OUT ** i).cast("int") for i in range(39)), F.lit(0))
    starts = parts.select("_tree", "_part", (earlier - F.col("_first")).alias("_shift"), height.alias("_height"))
    return join_small(ranked, starts, ["_tree", "_part"]).withColumn("_place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _climb(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes that start each delivery, from the leaves up, and the top of every tree with the last delivery that it took."""
    tiers, tops = [], None
    while True:
        nodes = _stored(nodes)
        tiers.append(nodes)
        above = _stored(_by_block(nodes, nodes.select("_tree", "_place", "_height", "_digest"), _parents, levels,
                                  "_tree string, _place long, _height int, _digest string"))
        done = above.where("_height = 0").select("_tree", "_digest", F.lit(len(tiers) - 1).alias("_tier"))
        tops = tops.unionByName(done) if tops else done
        nodes = above.where("_height > 0")
        if nodes.isEmpty():
            return tiers, tops


def _descend(tiers: list[DataFrame], crown: DataFrame, levels: int) -> DataFrame:
    """The leaves with their ``_steps`` to the end of the proof in ``crown``, and the ``_top`` of their tree."""
    told = None
    for tier in reversed(range(len(tiers))):
        first = crown.where(F.col("_tier") == tier).select("_tree", F.lit(0).cast("long").alias("_block"), "_top", "_steps")
        told = first.unionByName(told.select("_tree", F.col("_place").alias("_block"), "_top", "_steps")) if told else first
        # What a block is told comes before its nodes.
        letters = told.select("_tree", (F.col("_block") * FAN_OUT ** levels).alias("_place"), "_top", "_steps", F.lit(True).alias("_told"))
        rows = tiers[tier].withColumn("_told", F.lit(False)).unionByName(letters, allowMissingColumns=True)
        nodes = tiers[tier].schema
        schema = StructType([*nodes.fields, *told.select("_top", "_steps").schema.fields])
        told = _by_block(tiers[tier], rows, _children, levels, schema)
    return told


def _by_block(nodes: DataFrame, rows: DataFrame, function: Callable[[pa.Table, int], pa.Table], levels: int, schema: StructType | str) -> DataFrame:
    """Apply ``function`` to the rows of each block; a task's call gets a few blocks, however small they are."""
    shelves = max(1, nodes.count() // FAN_OUT ** levels)
    block = F.expr(f"_place div {FAN_OUT ** levels}")
    return rows.withColumn("_block", block).groupBy(F.pmod(F.xxhash64("_tree", block), F.lit(shelves))).applyInArrow(lambda table: function(table, levels), schema)


def _blocks(table: pa.Table, *order: tuple[str, str]) -> Iterator[pa.Table]:
    """The rows of each block in the order of their labels."""
    table = table.sort_by([("_tree", "ascending"), ("_block", "ascending"), *order, ("_place", "ascending")])
    labels = list(zip(table["_tree"].to_pylist(), table["_block"].to_pylist()))
    start = 0
    for at in range(1, len(labels) + 1):
        if at == len(labels) or labels[at] != labels[start]:
            yield table.slice(start, at - start)
            start = at


def grown(digests: list[str], height: int) -> list[list[str]]:
    """The digests of a block, level by level: each run of siblings is hashed into its parent."""
    found = [digests]
    for _ in range(height):
        below = found[-1]
        found.append([sha256("".join(below[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(below), FAN_OUT)])
    return found


def _parents(table: pa.Table, levels: int) -> pa.Table:
    """The top node of every block."""
    tops = []
    for block in _blocks(table):
        height = block["_height"][0].as_py()
        digest = grown(block["_digest"].to_pylist(), min(height, levels))[-1][0]
        tops.append((block["_tree"][0].as_py(), block["_block"][0].as_py(), max(0, height - levels), digest))
    tree, place, height, digest = zip(*tops)
    return pa.table({"_tree": tree, "_place": place, "_height": pa.array(height, pa.int32()), "_digest": digest})


def _children(table: pa.Table, levels: int) -> pa.Table:
    """The nodes of every block with their proofs: each level hands on what it was told, and adds its own step."""
    done = []
    for block in _blocks(table, ("_told", "descending")):
        top, rest = block["_top"][0].as_py(), block["_steps"][0].as_py()
        nodes = block.slice(1)
        proofs = [rest]
        for level in reversed(grown(nodes["_digest"].to_pylist(), min(nodes["_height"][0].as_py(), levels))[:-1]):
            proofs = [[_step(level, i), *proofs[i // FAN_OUT]] for i in range(len(level))]
        done.append(nodes.drop_columns(["_told", "_block", "_top", "_steps"]).append_column("_top", pa.array([top] * len(nodes), pa.string()))
                    .append_column("_steps", pa.array(proofs, pa.list_(pa.string()))))
    return pa.concat_tables(done)


def _step(level: list[str], place: int) -> str:
    """The run of siblings around a node, with a hole in its place."""
    first = place - place % FAN_OUT
    return "".join([*level[first:place], HOLE, *level[place + 1:first + FAN_OUT]])


def check_received(docs: DataFrame, text: str = "received", levels: int = LEVELS) -> DataFrame:
    """Check texts that came back from elsewhere against the manifest of the original documents.

    The column ``text`` holds what was received for each document.  The result has ``doc_id``, the
    original's ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a digest of all digests in the proof), ``folded_root``
    (the top that follows from the received text) and ``verified``, whether that is the root.
    """
    received = [F.col(text) if f == "text" else f for f in FIELDS]
    leaves = docs.select("doc_id", "source", leaf(*FIELDS).alias("leaf"), leaf(*received).alias("found"))
    folded = prove(leaves, levels).select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")).cast("binary"), 256).alias("proof_sha256"),
                                  fold(F.col("found"), F.col("steps")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
