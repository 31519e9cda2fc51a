"""The volume cube within its stated errors, and differences between a table and its copy."""

import random
from collections import Counter

from sparkvault.jobs import cube, privacy
from tests.compare import assert_same_rows, duckdb_views


def test_cube_is_exact_where_it_says_so_and_near_elsewhere(spark, sf001, duck_sf001):
    exact = {row[:6]: row[6:] for row in duck_sf001.execute(cube.VOLUME_CUBE_SQL).fetchall()}
    rows = cube.transaction_volume_cube(spark, sf001).collect()
    assert len(rows) == len(exact) > 1000
    for row in rows:
        n, amount, accounts, least, greatest = exact[tuple(row[:6])]
        assert (row.n_txn, row.amount_sum) == (n, amount)
        assert abs(row.approx_accounts - accounts) <= 0.05 * accounts
        assert least <= row.approx_median <= greatest


def test_erasure_reports_every_value(spark, sf001, duck_sf001, odd_dir):
    assert_same_rows(privacy.personal_data_erasure(spark, sf001), duck_sf001, privacy.ERASED_VALUES_SQL)
    assert_same_rows(privacy.personal_data_erasure(spark, odd_dir), duckdb_views(odd_dir), privacy.ERASED_VALUES_SQL)


def test_a_second_erasure_finds_nothing(spark):
    satellite = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z"), ("a", 4, None)], "kh string, ad_load_ts int, city string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "kh string")
    clean, lost = privacy.erased(satellite, keys, ["city"])
    assert [tuple(r) for r in lost.collect()] == [("a", 1, ["city"])]
    assert Counter(map(tuple, clean.collect())) == Counter([("a", 1, None), ("b", 2, "y"), (None, 3, "z"), ("a", 4, None)])
    assert privacy.erased(clean, keys, ["city"])[1].isEmpty()


def test_every_difference_of_a_copy_is_found(spark):
    draw = random.Random(6)
    schema = "k string, a int, tags array<string>, s struct<x:string,y:string>"

    def row():
        key = draw.choice([None, *"abcdefghijklmnop"])
        return (key, draw.choice([None, 1, 2]), draw.choice([None, (), ("t",), (None,)]), draw.choice([None, (None, None), ("u", None), (None, "u")]))

    table = [row() for _ in range(80)]
    copy = table[5:] + [row() for _ in range(6)]
    left, right = Counter(table) - Counter(copy), Counter(copy) - Counter(table)
    expected = {}
    for key in {r[0] for r in left | right}:
        a, b = [r for r in left.elements() if r[0] == key], [r for r in right.elements() if r[0] == key]
        names = [c for c, x, y in zip(["k", "a", "tags", "s"], a[0], b[0]) if x != y] if len(a) == len(b) == 1 else None
        expected[key] = (len(a), len(b), names)
    frames = [spark.createDataFrame([(k, a, None if t is None else list(t), s) for k, a, t, s in rows], schema) for rows in (table, copy)]
    got = {r.k: tuple(r)[1:] for r in privacy.copy_difference(spark, *frames, "k").collect()}
    assert expected and got == expected
    swapped = {r.k: (r.only_copy, r.only_vault, r.differing_columns) for r in privacy.copy_difference(spark, *frames[::-1], "k").collect()}
    assert swapped == expected
    assert privacy.copy_difference(spark, frames[0], frames[0], "k").isEmpty()
