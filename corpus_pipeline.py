"""Prepares a corpus for training, from raw documents to packed sequences.

Each stage reads what the one before it kept, and all but the last return the columns of the
documents. Stages are written to the session's shared folder, so a lost executor costs no more
than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.llm import decontamination, packing, quality_rules, secrets, simhash
from larkspur.llm.text import read_table
from larkspur.workspace import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.without_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_passages(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark."""
    return secrets.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, packing.read_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``.

    Null, empty and short texts fail the quality rules. Repeated rows are judged alike; those with
    one id count as one document and stay together, those with different ids are near duplicates.
    Rows without an id are never taken for copies. A missing language or source is a group of its
    own. Columns beyond those named pass through to the last stage. An empty table gives an empty
    result.
    """
    at = new_run_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{at}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
