"""The corpus operators as jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads whole tables (``documents``,
``pages``, ``embeddings``, ``benchmark``) and returns one row for each row that
it treats, if not said otherwise.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm import (
    collocations, decontamination, html_text, language, mixing, nearest, ngram_model, surrogates, token_counts, warc
)
from sparkvault.llm.folders import new_shared_folder
from sparkvault.llm.near_duplicates import near_duplicates
from sparkvault.llm.repeated_lines import cut_repeated_lines


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold kept from training; one without an id is trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in mixed order, sources weighted by the square root of their size."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = _held_out(7, 2)
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score(docs, model).withColumn("held_out", held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record reads in newly written WARC archives."""
    pages = _table(spark, data_dir, "pages")
    folder = new_shared_folder(spark, "warc")
    warc.write_archives(pages, folder).agg(F.sum("n_records")).first()
    records = warc.read_archives(spark, folder, id_type=pages.schema["page_id"].dataType.simpleString(), with_payload=False)
    return records.drop("payload")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, later copies of passages of fifty words or more cut from its text."""
    return cut_repeated_lines(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one by inner product."""
    return nearest.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, personal data in its text replaced by surrogates.

    ``spark.sparkvault.surrogateKey`` is the secret that decides which.  Without it each run draws its own, and the
    surrogates of two runs cannot be matched.
    """
    key = spark.conf.get("spark.sparkvault.surrogateKey", None) or secrets.token_hex(16)
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents"), key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = _held_out(5, 0)
    return language.identify(docs, language.fit(docs.where(~held_out))).withColumn("held_out", held_out)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document is in."""
    return near_duplicates(_table(spark, data_dir, "documents")).drop("text_key", "component")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontamination.benchmark_hits(docs, items).drop("text_key")


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None, budget: int = 1024
) -> DataFrame:
    """How many tokens every document has, and whether they are more than ``budget``.

    ``vocabulary_file`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    prefixes = token_counts.prefix_tokens(spark, "text", vocabulary_file)
    counted = _table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.tokens_of_all(prefixes).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > budget)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
