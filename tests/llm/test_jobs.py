"""The corpus pipeline and the jobs over the delivered tables, odd rows included."""

import pytest

import corpus_pipeline
from sparkvault.llm import jobs


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.mixed_sources, "documents"),
        (jobs.page_texts, "pages"),
        (jobs.document_likelihoods, "documents"),
        (jobs.archived_pages, "pages"),
        (jobs.documents_without_repeated_lines, "documents"),
        (jobs.documents_without_personal_data, "documents"),
        (jobs.document_languages, "documents"),
        (jobs.near_duplicate_documents, "documents"),
        (jobs.benchmark_contamination, "documents"),
    ],
)
def test_every_row_has_a_result(spark, odd_dir, job, table):
    assert job(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()


def test_nearest_vectors_of_odd_rows(spark, odd_dir):
    got = jobs.nearest_vectors(spark, odd_dir)
    assert got.groupBy("query_id").count().where("count != 5").isEmpty() and not got.isEmpty()


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "mix_position"]
    kept = out.count()
    assert 0.6 * docs.count() < kept < docs.count()
    assert out.select("doc_id").distinct().count() == kept
