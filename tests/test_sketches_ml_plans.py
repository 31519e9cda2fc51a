"""Error bounds of the approximate jobs, quality of the learning jobs, and plan shapes."""

import os
import time
from itertools import product

from pyspark.sql import functions as F

from sparkvault.jobs import loads, sketches
from sparkvault.jobs.partners import close_texts
from sparkvault.operators.insert_only import insert_only_inserts
from sparkvault.sources.tables import read_table


def test_distinct_estimates_within_five_percent(spark, sf001, duck_sf001):
    got = {r.kh_merchant: r.approx_accounts for r in sketches.approx_distinct_accounts_per_merchant(spark, sf001).collect()}
    exact = dict(duck_sf001.execute(
        "SELECT kh_merchant, count(DISTINCT kh_wallet_account) FROM txn_stage WHERE kh_merchant IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    per_day = {r.event_date: r.approx_txns for r in sketches.approx_distinct_transactions_per_day(spark, sf001).collect()}
    exact_days = dict(duck_sf001.execute(
        "SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT transaction_id) FROM txn_stage GROUP BY 1"
    ).fetchall())
    assert set(per_day) == set(exact_days)
    assert all(abs(per_day[k] - v) <= 0.05 * v for k, v in exact_days.items())


def test_quantiles_within_one_percent_of_rank(spark, sf001, duck_sf001):
    for row in sketches.approx_amount_quantiles(spark, sf001).collect():
        amounts = [r[0] for r in duck_sf001.execute(
            "SELECT amount FROM txn_link_sat WHERE ai_current_flag = 1 AND currency IS NOT DISTINCT FROM ?", [row.currency]
        ).fetchall()]
        n = len(amounts)
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert sum(a < v for a in amounts) / n <= q + 0.01
            assert sum(a <= v for a in amounts) / n >= q - 0.01


def test_heavy_merchants_bounds(spark, sf001, duck_sf001):
    got = {r.kh_merchant: r.share for r in sketches.approx_heavy_merchants(spark, sf001).collect()}
    total = duck_sf001.execute("SELECT count(*) FROM txn_stage").fetchall()[0][0]
    exact = {k: n / total for k, n in duck_sf001.execute(
        "SELECT kh_merchant, count(*) FROM txn_stage WHERE kh_merchant IS NOT NULL GROUP BY 1").fetchall()}
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[k] >= 0.005 and abs(exact[k] - s) <= 0.001 for k, s in got.items())


def test_close_texts_are_all_pairs_at_most_one_edit_apart(spark):
    texts = ["".join(t) for n in range(1, 5) for t in product("ab1", repeat=n)] + ["ñandú", "ñand", "nandú"]
    frame = spark.createDataFrame([(t,) for t in texts + texts[:5]], "core string")
    got = close_texts(frame, frame).collect()
    every = frame.distinct().crossJoin(frame.distinct().select(F.col("core").alias("other")))
    edits = every.select("core", "other", F.levenshtein("core", "other").alias("edits")).where("edits <= 1")
    assert sorted(map(tuple, got)) == sorted(map(tuple, edits.collect()))


def test_close_texts_of_very_long_names_take_no_time_to_compare(spark):
    # Made-up names for the test, each of 4,000 characters: one as it is, one with a slip and one with two.
    name = "".join(f"{i:04d}" for i in range(1000))
    slip, slips = name[:1234] + "x" + name[1234:], name[:1234] + "xy" + name[1236:]
    frame = spark.createDataFrame([(name,), (slip,), (slips,)], "core string")
    begun = time.monotonic()
    got = {(r.core, r.other, r.edits) for r in close_texts(frame, frame).collect()}
    assert time.monotonic() - begun < 60
    assert got == {(t, t, 0) for t in (name, slip, slips)} | {(name, slip, 1), (slip, name, 1)}


def test_plans_stay_in_the_jvm_and_prune_the_hub_scan(spark, sf001):
    hub = read_table(spark, sf001, "merchant_hub")
    stage = read_table(spark, sf001, "merchant_stage").select(*hub.columns)
    plan = insert_only_inserts(hub, stage, "kh_merchant", 1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ai_src_system), EqualTo(ai_src_system,1)" in plan
    assert "ReadSchema: struct<kh_merchant:string,ai_src_system:int>" in plan
    for job in [loads.merchant_satellite_load, loads.transaction_link_satellite_load]:
        text = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    tagged = loads._tagged(spark, sf001, loads.TRANSACTION_LINK_SAT)
    text = tagged._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
