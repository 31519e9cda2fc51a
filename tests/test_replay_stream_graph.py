"""Day-by-day replay, streaming across restarts, and connected components, against brute force."""

import os
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkvault.functions.time import utc_date
from sparkvault.operators.audit import strip_action
from sparkvault.operators.graph import connected_components
from sparkvault.operators.versioned import versioned_load
from sparkvault.plans.replay import replay_by_day
from sparkvault.jobs import streaming
from tests.compare import duck_rows, spark_rows

SAT = "kh string, ah_checksum string, ai_current_flag int, ad_load_ts timestamp"


def _ts(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=day, hours=hour)


def test_replay_equals_a_calendar_day_loop(spark):
    target = [("A", "a0", 1, _ts(-5)), ("B", "b0", 1, _ts(-5)), ("C", "c0", 0, _ts(-9)), (None, "n0", 1, _ts(-3))]
    source = [
        ("A", "a0", 1, _ts(0, 3)), ("A", "a0", 1, _ts(0, 5)), ("A", "a2", 1, _ts(2)), ("A", "a1", 1, _ts(4)),
        ("B", "b0", 1, _ts(1)), ("B", None, 1, _ts(2)), ("B", "b9", 1, _ts(3, 1)),
        ("C", "c1", 1, _ts(0)), ("C", "c2", 1, _ts(0, 1)), ("C", "c2", 1, _ts(5)),
        ("D", "d1", None, _ts(1)), ("D", "d2", 1, _ts(2)),
        (None, "n1", 1, _ts(2)),
    ]
    t = spark.createDataFrame(target, SAT)
    s = spark.createDataFrame(source, SAT)
    got = spark_rows(replay_by_day(t, s, ["kh"]))
    state = t
    for day in sorted({r[0] for r in s.select(utc_date("ad_load_ts")).collect()}):
        state = strip_action(versioned_load(state, s.where(utc_date("ad_load_ts") == F.lit(day)), ["kh"])).coalesce(4).checkpoint()
    assert got == spark_rows(state)
    conflicting = spark.createDataFrame([("A", "x", 1, _ts(1)), ("A", "y", 1, _ts(1, 2))], SAT)
    with pytest.raises(Exception, match="several source rows"):
        replay_by_day(t, conflicting, ["kh"]).collect()


def _split(src: str, out_dir: str, parts: int, seed: int = 3) -> list[str]:
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def split_stage(sf001):
    """txn_stage of sf0.01 in four shuffled files, plus a folder that receives them two at a time."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/all")
    paths = _split(os.path.join(sf001, "txn_stage.parquet"), f"{base}/all", 4)
    return base, paths


def _two_runs(spark, split_stage, run_fn):
    base, paths = split_stage
    feed = tempfile.mkdtemp(prefix="feed-", dir=base)
    run = streaming.StreamRun(tempfile.mkdtemp(prefix="stream-", dir=base))
    for p in paths[:2]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    run_fn(feed, run)
    for p in paths[2:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    return run_fn(feed, run)


def test_streaming_hub_is_one_row_per_key_across_restarts(spark, split_stage, duck_sf001):
    out = _two_runs(spark, split_stage, lambda feed, run: streaming.load_transaction_hub_stream(spark, feed, run, 1))
    keys = Counter((r.kh_wallet_transaction, r.ai_src_system) for r in out.collect())
    assert max(keys.values()) == 1
    want = duck_rows(duck_sf001, "SELECT DISTINCT kh_wallet_transaction, ai_src_system FROM txn_stage")
    assert Counter(keys) == want


def test_streaming_dedup_passes_each_transaction_once(spark, split_stage, duck_sf001):
    out = _two_runs(spark, split_stage, lambda feed, run: streaming.dedup_transaction_stream(spark, feed, run, 1))
    ids = Counter(r.transaction_id for r in out.collect())
    assert max(ids.values()) == 1
    assert set(ids) == {r[0] for r in duck_sf001.execute("SELECT DISTINCT transaction_id FROM txn_stage").fetchall()}


def test_streaming_link_adds_each_new_system_one_key_once(spark, split_stage, sf001, duck_sf001):
    target = spark.read.parquet(os.path.join(sf001, "txn_link.parquet"))
    out = _two_runs(spark, split_stage, lambda feed, run: streaming.load_transaction_link_stream(spark, feed, target, run, 1))
    new = spark_rows(out) - spark_rows(target)
    new_keys = Counter(r[0] for r in new.elements())
    assert max(new_keys.values()) == 1
    want = {r[0] for r in duck_sf001.execute(
        "SELECT DISTINCT kh_wallet_transaction_detail FROM txn_stage s WHERE ai_src_system = 1 "
        "AND kh_wallet_transaction_detail IS NOT NULL AND NOT EXISTS (SELECT 1 FROM txn_link t "
        "WHERE t.kh_wallet_transaction_detail = s.kh_wallet_transaction_detail AND t.ai_src_system = 1)").fetchall()}
    assert set(new_keys) == want


def test_streaming_totals_and_sessions_survive_restarts_and_late_rows(spark, split_stage, duck_sf001):
    hourly = _two_runs(spark, split_stage, lambda feed, run: streaming.hourly_volume_stream(spark, feed, run, 1))
    assert spark_rows(hourly) == duck_rows(duck_sf001, streaming.HOURLY_VOLUME_SQL)
    sessions = _two_runs(spark, split_stage, lambda feed, run: streaming.account_session_stream(spark, feed, run, 1))
    assert spark_rows(sessions) == duck_rows(duck_sf001, streaming.ACCOUNT_SESSIONS_SQL)


def test_streaming_satellite_changes_only_flags_of_old_rows(spark, split_stage, sf001):
    out = _two_runs(spark, split_stage, lambda feed, run: streaming.satellite_stream(spark, feed, sf001, run, 1))
    start = spark.read.parquet(os.path.join(sf001, "txn_link_sat.parquet"))
    assert out.count() >= start.count()
    assert out.schema == start.schema
    # Only the flag of existing rows may change, and only from 1 to 0.
    before = spark_rows(start.drop("ai_current_flag"))
    after = spark_rows(out.drop("ai_current_flag"))
    assert not (before - after)


def test_streaming_satellite_has_one_history_for_any_batches(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "kh_wallet_transaction_detail string, ah_checksum string, ai_current_flag int, ad_load_ts timestamp"
    day = lambda n: datetime(2026, 1, n)
    spark.createDataFrame([("A", "a", 1, day(1))], schema).write.parquet(f"{base}/vault/txn_link_sat.parquet")
    versions = [("A", "b", 1, day(2)), ("N", "x", 1, day(2)), ("A", "a", 1, day(3)), ("A", "a", 1, day(4)), ("N", "y", 1, day(4))]
    found = []
    for cut in (0, 2, 3):
        for part in (versions[:cut], versions[cut:]):
            if part:
                spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{base}/feed{cut}")
        run = streaming.StreamRun(f"{base}/run{cut}")
        found.append(spark_rows(streaming.satellite_stream(spark, f"{base}/feed{cut}", f"{base}/vault", run, 1, buckets=3)))
    assert found[0] == found[1] == found[2]
    assert sorted(found[0]) == [
        ("A", "a", 0, day(1)), ("A", "a", 1, day(3)), ("A", "b", 0, day(2)), ("N", "x", 0, day(2)), ("N", "y", 1, day(4))
    ]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(50)] + [("n999", "n999"), (None, "n001")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_long_chains_converge_in_few_rounds(spark):
    """Ids in random order along the chain, as hash keys are."""
    rnd = random.Random(5)
    ids = [f"c{i:04d}" for i in range(3000)]
    rnd.shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "src string, dst string")
    cuts = []

    def cut(d):
        cuts.append(1)
        return d.checkpoint()

    got = connected_components(df, cut_lineage=cut)
    assert {r.component for r in got.collect()} == {"c0000"}
    assert got.count() == 3000
    # One cut for the edges, then three at most for each round.
    assert len(cuts) <= 1 + 3 * 25
