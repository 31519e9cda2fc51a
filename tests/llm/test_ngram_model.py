"""The smoothed model against a plain computation, and against single-word odds on held-out text."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkvault.llm import ngram_model
from sparkvault.llm.ngram_model import discounts, score, train
from sparkvault.llm.words import hashed_words

SCHEMA = "doc_id bigint, text string, score string"
TEXTS = ["the cat sat on the mat", "The cat ran", "a dog sat\ton the cat ", "", None, "dog dog dog dog dog ran", "a cat sat"]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def _plain(texts):
    """The probability of a token after another, from dictionaries."""
    pairs, single = Counter(), Counter()
    for t in texts:
        tokens = ["<s>", *_words(t), "</s>"]
        pairs.update(zip(tokens, tokens[1:]))
        single.update(tokens[1:])
    ends, heads = Counter(w for _, w in pairs), Counter()
    for (h, _), n in pairs.items():
        heads[h] += n
    of = lambda counts: discounts(*(sum(n == i for n in counts.values()) for i in (1, 2, 3, 4)))
    d, e = of(pairs), of(ends)
    alone = lambda w: (ends[w] - (e[min(ends[w], 3) - 1] if ends[w] else 0)) / len(pairs) + sum(e[min(n, 3) - 1] for n in ends.values()) / len(pairs) / (len(ends) + 1)

    def probability(h, w):
        if not heads[h]:
            return alone(w)
        n, rest = pairs[h, w], sum(d[min(n, 3) - 1] for (g, _), n in pairs.items() if g == h)
        return (n - (d[min(n, 3) - 1] if n else 0) + rest * alone(w)) / heads[h]

    return probability, single


def test_scores_match_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 30)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    model = train(docs)
    probability, single = _plain(TEXTS)
    new = {20: "the bird sat", 21: None, None: "", 22: "zzz zzz", 23: "dog " * 50}
    rows = spark.createDataFrame([*((i, t, None) for i, t in new.items()), *((i, t, None) for i, t in enumerate(TEXTS))], SCHEMA)
    for r in score(rows, model).collect():
        tokens = ["<s>", *_words(new.get(r.doc_id, TEXTS[r.doc_id] if r.doc_id in range(7) else None)), "</s>"]
        assert r.score == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip(tokens, tokens[1:])))
        n, v = sum(single.values()), len(single)
        assert r.base_score == pytest.approx(sum(math.log10((single[w] + 1) / (n + v + 1)) for w in tokens[1:]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens) - 1, sum(single[w] > 0 for w in tokens[1:]), n)


def test_probabilities_sum_to_one(spark):
    model = train(spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], SCHEMA))
    words = next(hashed_words(pa.array([" ".join(sorted({w for t in TEXTS for w in _words(t)})) + " never-seen"]))).hashes
    words = np.append(words, ngram_model._END)
    for before in (*words[:4], ngram_model._BEGIN, np.uint64(77)):
        assert model.probabilities(np.full(len(words), before), words)[0].sum() == pytest.approx(1)


def test_held_out_text_is_likelier_than_by_single_words(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 7 == 2
    got = score(docs.where(held_out), train(docs.where(~held_out)))
    base, by_model = got.agg(F.sum("base_score"), F.sum("score")).first()
    assert by_model > base + 0.05 * abs(base)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    assert score(docs, train(docs.limit(0))).first().score == 0
    assert score(docs.limit(0), train(docs)).count() == 0
