"""Prepare a corpus for training: filter, deduplicate, mix and tokenise its documents.

``run(spark, folder)`` takes ``documents.parquet`` and ``labels.parquet`` from ``folder`` through the
stages.  Every stage's result is written as Parquet under the session's checkpoint folder and read
again by the next, so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.line_dedup import dedup_lines
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.quality_classifier import fit_quality_model, keep_good
from strata.llm.sentencepiece_codec import default_model, encode_documents
from strata.llm.source_mix import in_mix_order
from strata.session import scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learnt from the labels in ``folder`` does not reject."""
    return keep_good(docs, fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of lines that earlier ones hold; emptied ones are dropped."""
    return dedup_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents in an order that interleaves their sources by target weight, with their ``position`` in it."""
    return in_mix_order(docs, position="position")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece token ids of every document, and its ``position`` in the mix."""
    return encode_documents(docs, default_model(), keep=("doc_id", "position"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents in ``folder`` that pass all stages; sorted by ``position`` they are in mix order."""
    root = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
