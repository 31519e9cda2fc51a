"""Shares of the mixed order against the target weights, at every slot."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkvault.llm.mixing import earliest_deadline_first, mix, schedule

SCHEMA = "doc_id bigint, text string, source string, start string"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_no_source_is_a_block_away_from_its_share(shares):
    slots = earliest_deadline_first(shares)
    period = sum(shares)
    assert sorted(x for own in slots for x in own) == list(range(period))
    for share, own in zip(shares, slots):
        placed = 0
        for slot in range(period):
            placed += slot in own
            assert abs(placed - (slot + 1) * share / period) < 1


def test_exact_weights_hold_over_many_blocks():
    weights = {"large": 1 / 3, "rare": 1 / 7000} | {f"s{i}": (2 / 3 - 1 / 7000) / 19 for i in range(19)}
    total = sum(map(Fraction, weights.values()))
    blocks = {s: round(60_000 * w) + 1 for s, w in weights.items()}
    order = {}
    for source, first, n, start, period, slots in schedule(blocks, weights):
        order |= {start + k // len(slots) * period + slots[k % len(slots)]: source for k in range(n)}
    placed = Counter()
    for slot in range(59_000):
        placed[order[slot]] += 1
        if slot % 97 == 0 or slot > 58_900:
            assert all(abs(placed[s] - (slot + 1) * w / total) < 1 for s, w in weights.items()), slot


def test_every_block_has_its_slot():
    blocks = {"a": 700, "b": 30, "c": 1, "d": 55}
    got = []
    for source, first, n, start, period, slots in schedule(blocks, {"a": 1, "b": 5, "c": 0.01, "d": 2}):
        got += [(start + k // len(slots) * period + slots[k % len(slots)], source, first + k) for k in range(n)]
    assert [slot for slot, _, _ in sorted(got)] == list(range(sum(blocks.values())))
    assert {s: [b for _, x, b in sorted(got) if x == s] for s in blocks} == {s: list(range(n)) for s, n in blocks.items()}


def test_mixed_rows_follow_the_weights(spark):
    rows = [(i, f"text {i}", "web" if i % 3 else "books", "clash") for i in range(900)] + [(i, None, None, None) for i in range(90)]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, "", "web", None)], SCHEMA)
    got = mix(docs, {"web": 5, "books": 4, None: 1}, block_docs=10)
    assert got.columns == [*docs.columns, "mix_position"]
    out = got.collect()
    assert sorted(map(str, (r[:4] for r in out))) == sorted(map(str, map(tuple, docs.collect())))
    assert [r.mix_position for r in out] == sorted(r.mix_position for r in out)
    first = Counter(r.source for r in out if r.mix_position < 50)
    assert abs(first["web"] - 250) <= 11 and abs(first["books"] - 200) <= 11 and abs(first[None] - 50) <= 11
    assert out == mix(docs.repartition(7), {"web": 5, "books": 4, None: 1}, block_docs=10).collect()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "x", "a", None)], SCHEMA)
    assert mix(docs.limit(0)).count() == 0
    assert mix(docs).first().mix_position == 0
    with pytest.raises(ValueError, match="a"):
        mix(docs, {"b": 1})
