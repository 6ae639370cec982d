"""A corpus pipeline: from raw documents to token ids in training order.

Toxic documents go, exact copies and near duplicates are reduced to one document
each, the sources are interleaved, and the result is encoded.  Every stage works on
all that the stage before it kept.  Its output is written as Parquet and read again,
so a lost machine repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from rillflow.llm.jobs import tokenizer_file
from rillflow.session import scratch_path
from rillflow.sources import read_table

#: Sorting by these columns gives the training order.
ORDER = ["slot", "place", "doc_id"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the stored labels, does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that interleaves the sources by their shares: that of the columns in ``ORDER``."""
    return mixing.mix(docs).drop("block").orderBy(*ORDER)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as packed token ids, in the same order.

    Files are not read in the order in which they were written, so the documents are
    sorted again before they are encoded, and keep the columns in ``ORDER`` for later readers.
    """
    return bpe.encode(docs.select("source", *ORDER, "text").orderBy(*ORDER), tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the result comes in training order."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy(*ORDER)
