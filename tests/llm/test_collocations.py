"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

from sparkvault.llm.collocations import collocations


def _expected(rows, support, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        gone = {
            long[i:j]
            for long, n in candidates.items()
            for i in range(len(long))
            for j in range(i + 2, len(long) + 1)
            if j - i < len(long) and 100 * n >= 80 * f[long[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in gone:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase, -a, l, r, totals[lang], -score))
    return sorted(out)


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_equals_counting_every_phrase(spark):
    draw = random.Random(5)
    words = ["new", "York", "city", "hall", "é", "of", "the", "United", "kingdom", "x", "日本"]
    phrases = ["New York City hall", "united Kingdom", "of the", "a\tb  c d", "rust. never", "sleeps, well"]
    rows = []
    for _ in range(600):
        parts = draw.choices(words + phrases, k=draw.randint(0, 40))
        rows.append((draw.choice(["en", "en", "fr", None]), draw.choice([" ", " ", ", ", "\n"]).join(parts)))
    rows += [("en", None), ("fr", ""), (None, " .. "), ("en", "again " * 20_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(11)
    expected = _expected(rows, 12, 25)
    assert len(expected) > 20
    assert _rows(collocations(docs, support=12, most=25)) == expected


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
    assert collocations(spark.createDataFrame([("en", "few words")], "lang string, text string")).isEmpty()
