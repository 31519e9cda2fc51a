"""From raw documents to a training corpus, stage by stage.

    python corpus_pipeline.py <folder of tables> <output folder>

Every stage gets what the one before it kept, written as Parquet and read back.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm import language
from sparkvault.llm.decontamination import without_benchmark_passages
from sparkvault.llm.mixing import mix
from sparkvault.llm.near_duplicates import without_near_duplicates
from sparkvault.llm.repeated_lines import cut_repeated_lines
from sparkvault.plans.scratch import Scratch


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled ones teach."""
    return language.in_known_language(docs, language.fit(docs))


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of long passages; a document of which nothing is left goes."""
    cut = cut_repeated_lines(docs).withColumn(
        "n_chars", F.when(F.col("n_lines_cut") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")
    )
    return cut.where((F.col("n_lines_cut") == 0) | (F.trim("text") != "")).drop("n_lines_cut")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put all documents in mixed order, sources weighted by the square root of their size."""
    return mix(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the ``documents`` table in ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, data_dir), f"stage{i}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
