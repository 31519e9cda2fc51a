"""Shingles of batches that hold few words in all."""

import pyarrow as pa
import pytest

from sparkvault.llm.words import distinct_shingles, hashed_words


@pytest.mark.parametrize("texts", [[], [""], ["a"], ["a b"], ["all rights reserved"], ["a b", None, "c d"], ["a b c d e"], ["a b c d e f"]])
def test_every_text_with_words_has_its_shingles(texts):
    counts = []
    for words in hashed_words(pa.array(texts, pa.string())):
        _, bounds = distinct_shingles(words, 5)
        counts += (bounds[1:] - bounds[:-1]).tolist()
    assert counts == [min(1, n) if (n := len((t or "").split())) < 5 else n - 4 for t in texts]
