"""Named corpus jobs over a folder of Parquet tables: job(spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (fill_in_middle, html_text, language_id, line_dedup, mixing, personal_data, sharding, simhash,
                            subwords, vector_search, weighted_sampling)

MODEL_FILE = "piece_bpe_32k.model"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_pages(spark.read.parquet(f"{root}/pages.parquet"))


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds: doc_id, text, lines_removed."""
    return line_dedup.drop_repeated_lines(_documents(spark, root).select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and an edited version, with their likeness."""
    return weighted_sampling.fingerprint_documents(_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.mix_sources(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 random shards."""
    return sharding.shard_documents(_documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it."""
    return personal_data.personal_data_report(_documents(spark, root))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every text as SentencePiece tokens, and decoded again."""
    return subwords.tokenise(_documents(spark, root), model_path())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_languages(_documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return vector_search.nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_documents(spark, root))


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, sizes and digests."""
    return fill_in_middle.example_digests(fill_in_middle.fill_in_middle(_documents(spark, root)))
