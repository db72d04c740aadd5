"""From raw documents to a tokenised training mix, in stages that each write their result.

A stage takes the session, the documents its predecessor kept and the folder of corpus tables. Its
result is written as Parquet to the session's shared checkpoint folder and read again, so a lost
executor or a failed stage never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, exact_dedup, language_id, mixture, simhash
from tillroll.llm.queries import held_out, tokenizer_json
from tillroll.plans.storage import new_run_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are NULL or hold no letters go."""
    return language_id.with_known_language(docs, language_id.train(docs.where(~held_out())))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_dedup.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the training mix takes them, in the order that holds sources to their weights."""
    return mixture.mixed_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document of the mix."""
    return bpe.encode_documents(docs, tokenizer_json())


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", without_exact_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_to_weights),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
