"""The corpus pipeline: from raw documents to the mix a language model is trained on.

Each stage takes what the stage before it kept and is written before the next one starts,
so a run can be resumed after any stage and an executor's loss costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.llm import exact_dedup, jaccard, leaks, mixing, quality
from cirrus.runtime import run_folder
from cirrus.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with 80% of five-word shingles in common."""
    return jaccard.keep_one_per_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return leaks.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Words the training mix takes from each document that is left."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
