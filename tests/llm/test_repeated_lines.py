"""Repeated line runs against a search of all runs in plain Python."""

import random

from sparkvault.llm.repeated_lines import cut_repeated_lines

SCHEMA = "doc_id bigint, text string, entry string, n_lines_cut string"


def _expected(docs, min_words):
    """Every run of enough words with an earlier copy, marked line by line."""
    docs = sorted(set(docs), key=lambda d: d[0])
    lines = [(d, i, x.strip(" ")) for d, t in docs if t is not None for i, x in enumerate(t.split("\n"))]
    own = {d: [(i, x) for e, i, x in lines if e == d and x] for d, _ in docs}
    seen, cut = {}, {d: set() for d, _ in docs}
    for d, _ in docs:
        for start in range(len(own[d])):
            for end in range(start + 1, len(own[d]) + 1):
                run = tuple(x for _, x in own[d][start:end])
                if sum(max(len(x.split()), 1) for x in run) >= min_words and seen.setdefault(run, (d, start)) != (d, start):
                    cut[d] |= {i for i, _ in own[d][start:end]}
    out = {}
    for d, t in docs:
        left, after_cut = [], False
        for i, x in enumerate((t or "").split("\n")):
            after_cut = i in cut[d] or (after_cut and not x.strip(" "))  # blank lines go with the line before
            if not after_cut:
                left.append(x)
        out[d] = None if t is None else "\n".join(left)
    return out


def _corpus(seed):
    """Made-up documents from a small stock of lines, with longer passages in common."""
    rnd = random.Random(seed)
    stock = [" ".join(rnd.choice("abcdef") for _ in range(rnd.randrange(1, 8))) for _ in range(12)] + ["", "  ", "\t", "a      b"]
    passage = [rnd.choice(stock) for _ in range(14)]
    docs = []
    for i in range(40):
        text = [rnd.choice([*stock, f"own {i} {rnd.random()}"]) for _ in range(rnd.randrange(1, 12))]
        if i % 4 == 0:
            a = rnd.randrange(8)
            text[1:1] = passage[a : a + rnd.randrange(1, 14)]
        docs.append((i, "\n".join(text)))
    return docs + [(50, docs[8][1]), (51, None), (52, ""), (53, "x y z\n" * 9)]


def test_cuts_match_all_runs(spark):
    for seed in (1, 2):
        docs = _corpus(seed)
        want = _expected(docs, 12)
        rows = spark.createDataFrame([(d, t, "clash", None) for d, t in docs + docs[:3]], SCHEMA).drop("n_lines_cut")
        got = cut_repeated_lines(rows, min_words=12).collect()
        assert len(got) == len(docs) + 3
        assert {r.doc_id: r.text for r in got} == want
        assert any(r.n_lines_cut for r in got) and all(r.entry == "clash" for r in got)


def test_words_are_counted_as_such(spark):
    # Made up: two words far apart are no passage, sixty characters of a script without blanks are thirty words.
    wide, unspaced = "far" + " " * 60 + "apart", "天地玄黃宇宙洪荒日月盈昃" * 5
    docs = spark.createDataFrame([(1, wide), (2, wide), (3, unspaced), (4, unspaced)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in cut_repeated_lines(docs, min_words=30).collect()}
    assert got == {1: wide, 2: wide, 3: unspaced, 4: ""}


def test_nothing_to_cut(spark):
    rows = spark.createDataFrame([(None, "one line"), (2, None), (2, "another")], "doc_id bigint, text string")
    assert sorted(map(str, cut_repeated_lines(rows).collect())) == sorted(map(str, rows.selectExpr("*", "0L AS n_lines_cut").collect()))
    assert cut_repeated_lines(rows.limit(0)).count() == 0
