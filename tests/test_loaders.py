"""Edge cases of the insert-only and versioned loads, on small tables built here."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkvault.operators.audit import ACTION, change_set, load_counts, strip_action
from sparkvault.operators.insert_only import insert_only_load
from sparkvault.operators.versioned import versioned_load
from tests import rules_model

HUB = "kh string, ai_src_system int, note string"
SAT = "kh string, ah_checksum string, ai_current_flag int, note string"
MULTI = "kh string, ax_sub_sequence bigint, ah_checksum string, ai_current_flag int"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_hub_rules(spark):
    target = spark.createDataFrame(
        [("A", 1, "t"), ("B", 2, "t"), ("F", None, "t"), (None, 1, "t")], HUB
    )
    source = spark.createDataFrame(
        [("A", 1, "changed"), ("C", 1, "s"), ("B", 1, "s"), ("F", 1, "s"), ("D", 1, "s"), ("D", 1, "s"),
         (None, 1, "s"), ("E", 2, "s")],
        HUB,
    )
    out = strip_action(insert_only_load(target, source, "kh", 1))
    inserted = rows(out) - rows(target)
    assert inserted == Counter({("C", 1, "s"): 1, ("B", 1, "s"): 1, ("F", 1, "s"): 1, ("D", 1, "s"): 2,
                                (None, 1, "s"): 1, ("E", 2, "s"): 1})
    assert sum(rows(out).values()) == 11
    again = rows(strip_action(insert_only_load(out, source, "kh", 1))) - rows(out)
    assert again == Counter({(None, 1, "s"): 1, ("E", 2, "s"): 1})


SAT_TARGET = [
    ("C", "c1", 0, "t"), ("A", "a1", 1, "t"), ("B", "b1", 1, "t"), ("G", "g1", 0, "t"), ("G", "g2", 1, "t"),
    ("E", None, 1, "t"), ("F", "f1", 1, "t"), ("D", "d1", 1, "t"), (None, "z1", 1, "t"),
    ("H", "h1", 1, "t"), ("H", "h2", 1, "t"),
]
SAT_SOURCE = [
    ("N", "n1", 1, "s"), ("C", "c1", 1, "s"), ("A", "a1", 1, "s"), ("B", "b2", 1, "s"), ("G", "g1", 1, "s"),
    ("E", "e1", 1, "s"), ("F", None, 1, "s"), (None, "z1", 1, "s"), ("P", "p1", 1, "s"), ("P", "p2", 1, "s"),
    ("H", "h3", 1, "s"),
]


@pytest.mark.parametrize("close_missing,closed", [(False, 4), (True, 6)])
def test_satellite_rules(spark, close_missing, closed):
    target = spark.createDataFrame(SAT_TARGET, SAT)
    source = spark.createDataFrame(SAT_SOURCE, SAT)
    tagged = versioned_load(target, source, ["kh"], close_missing=close_missing)
    out = rows(strip_action(tagged))
    assert out == Counter(rules_model.versioned(SAT_TARGET, SAT_SOURCE, [0], 1, 2, close_missing))
    assert sum(out.values()) == 20
    counts = load_counts(tagged, "sat").first()
    assert (counts.inserted, counts.closed, counts.affected) == (9, closed, 9 + closed)
    assert out[("B", "b1", 0, "t")] == 1 and out[("H", "h3", 1, "s")] == 2
    assert out[("D", "d1", 0 if close_missing else 1, "t")] == 1
    assert out[(None, "z1", 0 if close_missing else 1, "t")] == 1


def test_change_set_applies_to_the_target(spark):
    target = spark.createDataFrame(SAT_TARGET, SAT)
    source = spark.createDataFrame(SAT_SOURCE, SAT)
    changes = change_set(versioned_load(target, source, ["kh"]))
    closed = Counter(tuple(r)[:4] for r in changes.where("action = 'close'").collect())
    inserted = Counter(tuple(r)[:4] for r in changes.where("action = 'insert'").collect())
    applied = Counter(SAT_TARGET)
    for row, n in closed.items():
        applied[tuple(1 if i == 2 else v for i, v in enumerate(row))] -= n
    applied = applied + closed + inserted
    assert +applied == rows(strip_action(versioned_load(target, source, ["kh"])))


def test_conflicting_source_rows_fail(spark):
    target = spark.createDataFrame([("A", "a1", 1, "t")], SAT)
    source = spark.createDataFrame([("A", "a2", 1, "s"), ("A", "a3", 1, "s")], SAT)
    with pytest.raises(Exception, match="conflicting|several source rows"):
        strip_action(versioned_load(target, source, ["kh"])).collect()
    with pytest.raises(Exception, match="conflicting|several source rows"):
        load_counts(versioned_load(target, source, ["kh"]), "sat").collect()


def test_equal_repeats_are_a_no_op(spark):
    target = spark.createDataFrame([("A", "a1", 1, "t")], SAT)
    source = spark.createDataFrame([("A", "a1", 1, "s"), ("A", "a1", 1, "s")], SAT)
    assert rows(strip_action(versioned_load(target, source, ["kh"]))) == rows(target)


def test_empty_source(spark):
    target = spark.createDataFrame(SAT_TARGET, SAT)
    empty = spark.createDataFrame([], SAT)
    assert rows(strip_action(versioned_load(target, empty, ["kh"]))) == rows(target)
    closed = strip_action(versioned_load(target, empty, ["kh"], close_missing=True))
    assert closed.where("ai_current_flag = 1").count() == 0
    assert closed.count() == len(SAT_TARGET)


def test_multi_active_compares_member_by_member(spark):
    target = spark.createDataFrame(
        [("A", 1, "x", 1), ("A", 2, "y", 1), ("A", 3, "z", 1), ("B", None, "w", 1)], MULTI
    )
    source = spark.createDataFrame([("A", 1, "x", 1), ("A", 2, "y2", 1), ("A", 4, "q", 1), ("B", None, "w", 1)], MULTI)
    out = rows(strip_action(versioned_load(target, source, ["kh", "ax_sub_sequence"])))
    assert out == Counter({("A", 1, "x", 1): 1, ("A", 2, "y", 0): 1, ("A", 2, "y2", 1): 1, ("A", 3, "z", 1): 1,
                           ("A", 4, "q", 1): 1, ("B", None, "w", 1): 2})


keys = st.sampled_from(["A", "B", "C", None])
checksums = st.sampled_from(["x", "y", None])
flags = st.sampled_from([0, 1, 1, None])
sat_rows = st.lists(st.tuples(keys, checksums, flags, st.just("r")), max_size=7)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=sat_rows, source=sat_rows, close_missing=st.booleans())
def test_satellite_matches_the_rule_model(spark, target, source, close_missing):
    try:
        want = Counter(rules_model.versioned(target, source, [0], 1, 2, close_missing))
    except rules_model.Conflict:
        with pytest.raises(Exception):
            strip_action(
                versioned_load(spark.createDataFrame(target, SAT), spark.createDataFrame(source, SAT), ["kh"],
                               close_missing=close_missing)
            ).collect()
        return
    got = rows(strip_action(versioned_load(spark.createDataFrame(target, SAT), spark.createDataFrame(source, SAT),
                                           ["kh"], close_missing=close_missing)))
    assert got == want


hub_rows = st.lists(st.tuples(keys, st.sampled_from([1, 2, None]), st.just("r")), max_size=7)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=hub_rows, source=hub_rows)
def test_hub_matches_the_rule_model(spark, target, source):
    got = rows(strip_action(insert_only_load(spark.createDataFrame(target, HUB), spark.createDataFrame(source, HUB), "kh", 1)))
    assert got == Counter(rules_model.insert_only(target, source, 0, 1, 1))


def test_tags_mark_every_row(spark):
    target = spark.createDataFrame(SAT_TARGET, SAT)
    source = spark.createDataFrame(SAT_SOURCE, SAT)
    tags = Counter(r[ACTION] for r in versioned_load(target, source, ["kh"]).select(ACTION).collect())
    assert tags == Counter({"keep": 7, "close": 4, "insert": 9})
