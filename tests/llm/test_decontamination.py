"""Benchmark passages against a window-by-window search in plain Python."""

import hashlib
import random
import re

from sparkvault.llm import decontamination
from sparkvault.llm.decontamination import benchmark_hits, without_benchmark_passages

DOCS, ITEMS = "doc_id bigint, text string, items string, item string", "item_id bigint, text string"


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


def _expected(text, items):
    words = _words(text)
    plain = [w for w, _, _ in words]
    hit, found = set(), set()
    for item, other in items:
        theirs = [w for w, _, _ in _words(other)]
        for i in range(max(len(theirs) - 9, min(1, len(theirs)))):
            window = theirs[i : i + 10]
            for at in range(len(plain) - len(window) + 1):
                if plain[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("null" if item is None else str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def _tables():
    """Made-up items and documents that quote them, with other case and punctuation."""
    rnd = random.Random(3)
    word = lambda: rnd.choice(["ab", "Ça", "x1", "no", "été", "B", "über"])
    items = [(i, " ".join(word() for _ in range(rnd.randrange(8, 30)))) for i in range(12)]
    items += [(20, "only three words"), (21, ""), (22, None), (None, "an item without any number at all in this table"), (3, items[3][1])]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rnd.randrange(60))]
        if i % 3 == 0:
            quoted = re.sub("[a-z]", lambda m: m[0].upper(), rnd.choice([t for _, t in items if t]))
            quoted = quoted.replace(" ", rnd.choice([" ", ", ", "\n", " -- "]))
            words.insert(rnd.randrange(len(words) + 1), quoted)
        docs.append((i, " ".join(words), "clash", None))
    docs += [(90, None, None, None), (91, "", None, None), (None, "Only: three... WORDS", None, None), docs[0]]
    return docs, items


def _check(spark):
    docs, items = _tables()
    got = benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    texts = {d: t for d, t, _, _ in docs}
    assert len(got) == len(docs)
    for r in got:
        want = _expected(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == want
        inside = [w for w in _words(texts[r.doc_id]) if any(s.start <= w[1] and w[2] <= s.end for s in r.spans)]
        assert len(inside) == r.n_hit
    assert 20 < sum(r.contaminated for r in got) < len(got)


def test_hits_match_a_plain_search(spark):
    _check(spark)


def test_several_automata_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 400)
    _check(spark)


def test_clean_rows_stay_as_they_are(spark):
    docs, items = _tables()
    got = without_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    clean = [d for d in docs if not _expected(d[1], items)[4]]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, clean))
    none = spark.createDataFrame([], ITEMS)
    assert without_benchmark_passages(spark.createDataFrame(docs, DOCS), none).count() == len(docs)
