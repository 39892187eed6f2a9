"""Queries that apply the corpus operators to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staffline.llm import bpe, bytededup, licences, linededup, neardup, packing, pagetext, quality, topk, toxicity, vectors

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 %."""
    return neardup.near_duplicates(read(spark, folder, "documents"), width=2, percent=80)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents."""
    return licences.find_notices(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as pieces of 2048-token training sequences."""
    return packing.packed_digests(read(spark, folder, "documents"), vocabulary(TOKENIZER))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of documents."""
    return toxicity.document_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth."""
    return topk.embedding_top_k(read(spark, folder, "embeddings"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of web pages."""
    return pagetext.page_texts(read(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that repeat across the corpus."""
    return linededup.deduplicated_documents(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of documents, encoded and decoded."""
    return bpe.encoding_digests(read(spark, folder, "documents"), vocabulary(MULTILINGUAL_TOKENIZER))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(read(spark, folder, "embeddings"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of documents."""
    return quality.document_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of documents without the strings of 50 bytes that earlier ones hold."""
    return bytededup.kept_digests(read(spark, folder, "documents"))
