"""Turns a table of documents into token ids for training: filter, de-duplicate, decontaminate, encode.

Each stage reads what the one before it wrote, so a lost executor or a failed
stage costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuelens.llm import byte_pair, decontamination, exact_dedup, quality_model, similarity_join
from queuelens.session import materialize
from queuelens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop what the classifier, fitted on the labels, rejects."""
    return quality_model.keep_good(docs, read_table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.drop_near_copies(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a notable part."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers."""
    return byte_pair.encode_texts(docs, ["doc_id", "lang", "source"]).select("row.*", "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a root folder and return the encoded rest."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
