"""Connected components by alternating star rounds.

Every round links each vertex's larger neighbours to the smallest vertex around
it (large star), then its smaller neighbours likewise (small star).  Chains halve
in length each round, so a chain of n links needs a number of rounds that grows
with the logarithm of n, and in the end every vertex points straight to the
smallest vertex of its component.

A vertex with very many neighbours is no single group: the smallest neighbour is
an aggregate, combined before the shuffle, and is joined back to the links.

Each round's links are written as a table below the folder named by
``spark.checkpoint.dir`` and read back.  A lost executor only repeats the current
round, and the planner starts each round from the real size of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import scratch_path


def _stored(spark: SparkSession, links: DataFrame) -> DataFrame:
    path = scratch_path(spark, "links")
    links.write.parquet(path)
    return spark.read.schema(links.schema).parquet(path)


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each vertex to the smallest of them and itself; only the larger or only the smaller ones."""
    a, b = F.col("a"), F.col("b")
    if larger:
        around = links.union(links.select(b, a)).toDF("v", "n")
    else:
        around = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("n"))
    lowest = around.groupBy("v").agg(F.least(F.min("n"), F.col("v")).alias("m"))
    joined = around.join(lowest, "v")
    if larger:
        moved = joined.where("n > v").select(F.col("n").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("n").alias("a"), F.col("m").alias("b")).union(lowest.select("v", "m"))
    return moved.where("a != b").distinct()


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``(vertex, label)`` for every vertex with a link to another: label = smallest vertex of its component."""
    spark = links.sparkSession
    current = _stored(spark, links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct())
    summary = None
    while True:
        current = _stored(spark, _star(_star(current, larger=True), larger=False))
        # Every link leads from a larger vertex to a smaller one; unchanged links mean only stars are left.
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == summary:
            return current.select(F.col("a").alias("vertex"), F.col("b").alias("label")).union(
                current.select("b", "b").distinct())
        summary = found


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(left, label)`` for a two-sided graph: label = smallest left vertex of its component.

    ``edges`` holds one row per link of a left vertex, such as a name, with a right
    one, such as a phone number.  Left vertices that share a right one are linked
    to the smallest of them.
    """
    e = edges.select(F.col(left).alias("v"), F.col(right).alias("w")).distinct()
    lowest = e.groupBy("w").agg(F.min("v").alias("m"))
    labels = components_of_links(e.join(lowest, "w").select("v", "m"), "v", "m")
    return e.select("v").distinct().join(labels, F.col("v") == F.col("vertex"), "left").select(
        F.col("v").alias(left), F.coalesce("label", "v").alias("label"))
