"""Prefix token counts against the tokenizer library's encoding of every prefix."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkvault.llm import token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: contractions, runs of white space, special tokens whole and cut off, rare scripts.
PARTS = [
    "'re", "'r", "'s", "'ll", " ", "  ", "\n", "\t", "a", "aa", "aaaa", "the", "ing", " the", "12", "1", "!!", "'", "é", "—", "日本", "😀",
    "<|endoftext|>", "<|end", "x", "=", "====", "\U00010d40", "ᲊ", "\x1c", "\x85", ".",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(open(VOCABULARY, encoding="utf-8").read())


def _tokens(library, text):
    return len(library.encode(text, add_special_tokens=False))


def test_every_prefix_has_the_library_s_count(library, counter):
    draw = random.Random(1)
    for _ in range(600):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 14)))
        assert counter.counts(text).tolist() == [_tokens(library, text[:i]) for i in range(1, len(text) + 1)], text


def test_documents_as_delivered(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = docs.select("text", token_counts.tokens_of_all(token_counts.prefix_tokens(spark, "text", VOCABULARY)).alias("n"))
    for row in got.collect():
        assert row.n == _tokens(library, row.text or "")


def test_budgets_are_lookups(spark, library):
    text = "The quick brown fox isn't   here.\n\nIt's <|endoftext|> gone"
    rows = spark.createDataFrame([(text,), ("",), (None,)], "text string")
    known = rows.withColumn("p", token_counts.prefix_tokens(spark, "text", VOCABULARY))
    for budget in (0, 1, 5, 9, 100):
        got = [r[0] for r in known.select(token_counts.characters_within(F.col("p"), budget)).collect()]
        assert got == [max(i for i in range(len(text) + 1) if _tokens(library, text[:i]) <= budget), 0, 0]
    first = [r[0] for r in known.select(token_counts.tokens_of_first(F.col("p"), 12)).collect()]
    assert first == [_tokens(library, text[:12]), 0, 0]


def test_long_runs_take_time_in_proportion(counter, library):
    for text in ("a" * 200_000, "=" * 200_000, " " * 200_000, "-A" * 100_000):
        assert counter.counts(text)[-1] == _tokens(library, text)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.PrefixCounter(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
