"""Held-out accuracy of language identification, and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from sparkvault.llm.language import codewords, fit, identify, in_known_language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = fit(docs.where(~held_out))
    found = identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97
    assert in_known_language(docs, model).count() > 0.99 * docs.count()


def test_texts_in_languages_not_learned_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 40")
    rnd = random.Random(3)
    # Gibberish made up for this test.
    noise = [(-i, "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)), "none", "x", 300) for i in range(1, 21)]
    docs = docs.unionByName(spark.createDataFrame(noise, docs.schema)).cache()
    given = dict(docs.groupBy("lang").count().collect())
    for learned in (["de"], ["en", "es"], ["de", "en", "fr"]):
        left = dict(in_known_language(docs, fit(docs.where(F.col("lang").isin(learned)))).groupBy("lang").count().collect())
        for lang, n in given.items():
            kept = left.get(lang, 0) / n
            assert kept > 0.98 if lang in learned else kept < 0.05, (learned, lang, kept)


def test_odd_texts(spark):
    schema = "doc_id bigint, text string, lang string, score double"
    rows = [(i, "der und die das nicht " * 5, "de", None) for i in range(5)]
    rows += [(i, "the and of with that " * 5, "en", None) for i in range(5)]
    docs = spark.createDataFrame(rows + [(7, None, "en", 1.0), (8, "the", None, 1.0), (None, "12 !?", "de", 1.0), (9, "", "x", 1.0)], schema)
    model = fit(docs)
    got = {(r.doc_id, r.score > 0): r.lang_pred for r in identify(docs, model).collect()}
    assert got[(8, True)] == "en" and got[(7, False)] == got[(None, False)] == got[(9, False)] == "und"
    assert in_known_language(docs, model).columns == docs.columns
    nothing = fit(docs.limit(0))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), model).count() == 0
    one = fit(docs.where("lang = 'de'"))
    assert {r.lang_pred for r in identify(docs, one).collect()} == {"und", "de"}


def test_codewords_are_far_apart():
    for n in (2, 4, 7, 8, 40):
        codes = codewords(n)
        apart = (codes[:, None] != codes[None]).sum(axis=2)
        assert apart[~np.eye(n, dtype=bool)].min() >= max(1, codes.shape[1] // 4)
