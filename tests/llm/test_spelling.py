"""Spelling variants against a comparison of every two words."""

import random
from collections import Counter

from sparkvault.llm.spelling import count_words, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(n: dict[str, int]) -> set[tuple]:
    forms = {}
    rows = {}
    for word in n:
        near = [other for other in n if _near(word, other)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        forms[word] = best if best is not None and n[best] >= 2 * n[word] else None
        rows[word] = len(near)
    out = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, n[word], rows[word], n[form] if form else None))
    return out


def _rows(df):
    return {tuple(row) for row in df.collect()}


def test_equals_comparing_all_words(spark):
    draw = random.Random(3)
    # Few letters and long common beginnings, so that many words are near and share numbered nodes.
    words = ["".join(draw.choices("abé", k=draw.randint(4, 7))) for _ in range(250)]
    words += ["internation" + "".join(draw.choices("aal", k=draw.randint(0, 4))) for _ in range(60)]
    words += [w[::-1] for w in words[-60:]]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(25)]
    n = Counter(w for t in texts for w in t.split())
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    assert len(n) > 100
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    assert _rows(spelling_variants(docs)) == _expected(n)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(None,), ("",), ("ÀBCde àbcde x1abcde日abcde don't",), ("long" * 50_000,)], "text string")
    assert _rows(count_words(docs)) == {("Àbcde", 1), ("àbcde", 1), ("abcde", 2), ("long" * 50_000, 1)}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).isEmpty()
    assert spelling_variants(spark.createDataFrame([], "text string")).isEmpty()


def test_a_chain_of_forms_ends_at_its_root(spark):
    # Each word is one letter from the next, which occurs twice as often.
    chain = ["abcde", "abcdx", "abcyx", "abzyx", "awzyx", "vwzyx"]
    text = " ".join(w for i, w in enumerate(chain) for _ in range(3 * 2**i))
    got = {row.word: row.root for row in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got == dict.fromkeys(chain, "vwzyx")
