"""From raw documents to a training mix: language, copies, repeated passages, benchmark leaks, source weights.

Each stage takes the documents that its predecessor kept and writes its own
table, so a lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.decontamination import drop_leaks
from tickflow.llm.language import language_of
from tickflow.llm.mixing import take_mix
from tickflow.llm.near_duplicates import drop_near_duplicates
from tickflow.llm.repeated_passages import remove_repeats
from tickflow.llm.storage import saved

LEAST_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without letters and undecided ones go."""
    return docs.where(language_of(docs, F.lit(False))["score"] >= LEAST_LANGUAGE_SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that repeat across documents stay in one of them."""
    return remove_repeats(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without questions of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the training mix, with the number of times to use each."""
    return take_mix(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_copies),
    ("repeated_passages", remove_passages),
    ("benchmark_leaks", remove_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
