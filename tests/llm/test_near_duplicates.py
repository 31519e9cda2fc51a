"""Groups of near duplicates against all pairs compared in plain Python."""

import random
import re

from sparkvault.llm.near_duplicates import near_duplicates, without_near_duplicates

SCHEMA = "doc_id bigint, text string, component string"


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _components(rows):
    sets = [_shingles(t) for _, t, _ in rows]
    part = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and part[i] != part[j]:
                part = [part[j] if p == part[i] else p for p in part]
    return [(r[0], len(s), min(x[0] for x, p in zip(rows, part) if p == part[i])) for i, (r, s) in enumerate(zip(rows, sets))]


def _corpus(seed):
    """Made-up texts: a cloud of edited copies, exact copies, short texts and blanks."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(150)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for _ in range(rnd.randrange(9)):
            copy[rnd.randrange(150)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(base[:80] + [word() for _ in range(70)]) for _ in range(20)]
    texts += [" ".join(word() for _ in range(40)) for _ in range(40)]
    texts += ["The end", "the END", "end the", "", "  \n", None, None, texts[3], texts[3].upper()]
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(rnd.sample(texts, len(texts)))]


def test_groups_match_all_pairs(spark):
    rows = _corpus(4)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(_components(rows))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_row_of_each_group_stays(spark):
    rows = _corpus(5)
    again = rows + rows[:30] + [(None, rows[0][1], None)]
    got = without_near_duplicates(spark.createDataFrame(again, SCHEMA))
    assert got.columns == ["doc_id", "text", "component"]
    kept = [r.doc_id for r in got.collect() if _shingles(r.text)]
    assert sorted(kept) == sorted({c for _, n, c in _components(rows) if n})


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert without_near_duplicates(empty).count() == 0
