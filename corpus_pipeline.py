"""Prepares a folder's documents for language-model training, one stage after the other.

Each stage is written as a table and read again, so a lost executor costs only
the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm import bpe, decontamination, secrets, simhash, toxicity
from clicktrail.llm.common import documents, stored


def toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity scores one half or more."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets inside the texts."""
    return secrets.mask_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", toxic_documents),
    ("near_duplicates", near_copies),
    ("decontamination", benchmark_passages),
    ("secrets", credentials),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that all stages keep, with their token ids."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
