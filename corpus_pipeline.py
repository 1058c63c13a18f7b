"""From raw documents to training tokens, in five stages.

Each stage gets the documents that the one before it kept, and its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import jobs, language_id, line_dedup, mixing, simhash, subwords
from ledgerflow.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in none of the learned languages."""
    return language_id.keep_known_languages(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document holds, and documents of which nothing is left."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.where("lines_removed = 0 or trim(text) <> ''").drop("lines_removed").withColumn(
        "n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so often that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts."""
    return subwords.tokenise(docs, jobs.model_path())


STAGES = [
    ("language ID", known_languages),
    ("line dedup", unrepeated_lines),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("source mixing", mixed_sources),
    ("SentencePiece tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
