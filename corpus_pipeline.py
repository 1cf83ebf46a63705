"""The corpus pipeline: from raw documents to packed training batches.

Each stage takes the documents that the one before it kept.  All but the last
return documents in the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sortfloor.llm import language, packing, private_data, quality_rules, simhash
from sortfloor.llm.text import documents
from sortfloor.session import checkpoint_dir


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that consist of them."""
    return quality_rules.keep_clean_documents(docs)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return private_data.redact(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a training batch."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("private_data", redact_private_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`.

    Every stage's result is written as Parquet to a folder of this run, in the
    cluster's shared checkpoint folder, and read again, so that a lost executor
    never costs more than one stage.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
