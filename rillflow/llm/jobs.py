"""Corpus jobs over stored tables: each reads ``<data_dir>/<table>.parquet`` and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import (
    bpe, collocations, compression_quality, exact_dedup, line_dedup, mixing, near_dedup, ngram_model, passage_dedup, quality, toxicity,
)
from rillflow.sources import read_table

#: File of the tokenizer folder that the jobs use.
TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of the token ids and of the decoded text of every document."""
    return bpe.digests(read_table(spark, data_dir, "documents"), tokenizer_file())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it lies in the usual range of its language and source."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in an order that mixes all sources evenly."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "source", "block", "slot", "place")


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line passages that an earlier place already has."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it is the one that stays."""
    return exact_dedup.assign_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a classifier fitted on labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    classifier = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "lang", "text"), classifier)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         toxicity.rejected(classifier).alias("rejected"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word-pair model learned from those that are not held out."""
    return ngram_model.score_held_out(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of 50 bytes that an earlier document has are removed."""
    return passage_dedup.digests(read_table(spark, data_dir, "documents"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together more often than apart."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from how it compresses with good and with bad examples at hand."""
    return compression_quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
