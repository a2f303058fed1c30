"""Prepare a corpus for training: judge, clean, remove near copies, mix and encode.

``run(spark, tables)`` applies the stages to ``documents``.  Each stage takes
(spark, docs, tables) and works on all that the one before it kept; its result is
written to the shared scratch folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingflow.llm import jobs, line_rules, mixing, near_duplicates
from pingflow.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return jobs.good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def apply_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that fail the quality rules, and boilerplate lines from the others."""
    return line_rules.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents in an order that gives every source its share throughout.

    Files may be read again in another order, so ``slot`` and ``place`` stay with each document.
    """
    return mixing.in_order(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, as counts and checksums, with its ``slot`` and ``place`` in the mixture."""
    return jobs.encode_and_decode(docs, "slot", "place")


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The result of the last stage."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
