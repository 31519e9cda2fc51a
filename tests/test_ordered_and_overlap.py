"""Changes applied in order, and histories joined on time, against plain loops."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sparkvault.jobs.providers import LOADED_UNTIL, merchant_provider_load
from sparkvault.operators.audit import ACTION, strip_action
from sparkvault.operators.ordered import ordered_load
from sparkvault.operators.overlap import overlap_join, without_repeats

SCHEMA = "driver string, partner string, ah_checksum string, ai_current_flag int, ts int"


def _one_by_one(target, changes):
    """The same loads as a loop over the changes; rows are lists so that flags can be cleared in place."""
    rows = [list(r) for r in target]
    for change in sorted(changes, key=lambda r: [(v is not None, v) for v in (r[4], r[1], r[2], r[3])]):
        driver, partner, checksum, _, ts = change
        if driver is None:
            rows.append(list(change))
            continue
        live = [r for r in rows if r[0] == driver and r[3] == 1]
        if len(live) == 1 and None not in (partner, checksum) and live[0][1:3] == [partner, checksum]:
            continue
        for r in live:
            r[3] = 0
        rows.append([driver, partner, checksum, 1, ts])
    return Counter(map(tuple, rows))


def test_ordered_load_equals_a_loop(spark):
    draw = random.Random(2)
    for _ in range(3):
        row = lambda t, flag: (draw.choice(["a", "b", "c", "d", None]), draw.choice("xyz"), draw.choice(["1", "1", "2", None]), flag, t)
        target = [row(t, draw.choice([0, 1, 1, None])) for t in range(8)]
        changes = [row(draw.randint(10, 20), 1) for _ in range(30)]
        changes += changes[:3]
        got = ordered_load(
            spark.createDataFrame(target, SCHEMA), spark.createDataFrame(changes, SCHEMA), ["driver"],
            ["partner", "ah_checksum"], ["ts", "partner", "ah_checksum", "ai_current_flag"],
        )
        assert Counter(map(tuple, strip_action(got).collect())) == _one_by_one(target, changes)


def test_unchanged_targets_are_kept(spark):
    target = spark.createDataFrame([("a", "x", "1", 1, 1)], SCHEMA)
    got = ordered_load(target, target.limit(0), ["driver"], ["partner"], ["ts"])
    assert [r[ACTION] for r in got.collect()] == ["keep"]


def test_every_merchant_with_changes_has_one_provider(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/merchant_provider_feed.parquet")
    changed = feed.where(F.col("ad_load_ts") >= F.lit(LOADED_UNTIL)).select("kh_merchant").dropna().distinct()
    new = merchant_provider_load(spark, sf001)
    current = new.where("ai_current_flag = 1").groupBy("kh_merchant").count()
    assert changed.join(current, "kh_merchant", "left").where("count IS NULL OR count <> 1").isEmpty()


def test_overlaps_equal_comparing_all_intervals(spark):
    draw = random.Random(4)
    day = lambda n: datetime(2025, 1, 1) + timedelta(days=n)

    def side(n):
        rows = []
        for i in range(n):
            start = draw.randint(-400, 700)
            end = draw.choice([None, start + draw.choice([1, 90, 900])])
            rows.append((draw.choice(["k", "k", "k", "l", None]), day(start), None if end is None else day(end), i))
        return rows

    left, right = side(60), side(40)
    shared = Counter()
    for k, a, b, i in left:
        for m, c, d, j in right:
            start, end = max(a, c), min((x for x in (b, d) if x), default=None)
            if k is not None and k == m and (end is None or start < end):
                shared[(k, i, j, start, end)] += 1
    schema = "key string, valid_from timestamp, valid_to timestamp, {} int"
    both = spark.createDataFrame(left, schema.format("i")), spark.createDataFrame(right, schema.format("j"))
    for days in (30, 5000):
        got = overlap_join(*both, ["key"], days).select("key", "i", "j", "valid_from", "valid_to")
        assert Counter(map(tuple, got.collect())) == shared


def test_one_hot_key_is_dealt_over_stretches_of_time(spark):
    rows = [("k", datetime(2020, 1, 1) + timedelta(days=i), datetime(2020, 1, 2) + timedelta(days=i), i) for i in range(2000)]
    left = spark.createDataFrame(rows, "key string, valid_from timestamp, valid_to timestamp, i int")
    right = left.withColumnRenamed("i", "j")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = overlap_join(left, right, ["key"]).withColumn("task", F.spark_partition_id())
        per_task = [r["count"] for r in joined.groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(per_task) == 2000 and len(per_task) >= 5


def test_neighbours_without_a_change_are_one(spark):
    day = lambda n: datetime(2025, 1, n)
    rows = [("k", day(1), None), ("k", day(2), None), ("k", day(3), 5), ("k", day(4), 5), ("k", day(5), None)]
    got = without_repeats(spark.createDataFrame(rows, "key string, valid_from timestamp, a int"), "key", ["a"])
    assert sorted(got.collect()) == [("k", day(1), day(3), None), ("k", day(3), day(5), 5), ("k", day(5), None, None)]
