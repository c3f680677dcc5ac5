"""The operators of this package over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.decontamination import benchmark_leaks
from tickflow.llm.language import predict_languages
from tickflow.llm.lattice_scores import lattice_scores
from tickflow.llm.licenses import license_notices
from tickflow.llm.mixing import mix_sources
from tickflow.llm.near_duplicates import near_duplicates
from tickflow.llm.nearest import nearest_vectors
from tickflow.llm.quality import quality_verdicts
from tickflow.llm.repeated_passages import repeated_passages
from tickflow.llm.resampling import resample
from tickflow.llm.token_counts import token_counts


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A fixed part of the documents, from 0, by the checksum of the id's digits; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and which exceed a context of 2,048 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that repeat across documents."""
    return repeated_passages(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of them is held out from training."""
    return predict_languages(read_table(spark, folder, "documents"), fold(5) == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents."""
    return license_notices(read_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold questions of the benchmark."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix as large as the documents, with sources weighted 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a seventh of them is held out from training."""
    return lattice_scores(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), fold(7) == 2)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn with a preference for texts like those of the benchmark."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every row whose ``vec_id`` is divisible by 20."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
