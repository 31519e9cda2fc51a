"""Satellites in buckets, tables in the catalog, and change sets."""

import os
import tempfile
import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.types import StringType, StructField

from sparkvault.operators.audit import strip_action
from sparkvault.operators.versioned import versioned_load
from sparkvault.plans.buckets import BucketedSatellite
from sparkvault.plans.catalog import CatalogStore
from sparkvault.plans.change_sets import write_change_sets
from sparkvault.plans.manifest_run import ManifestError, run_manifest
from sparkvault.plans.store import TableStore
from sparkvault.streaming.sessions import session_batches, session_table
from sparkvault.sources.manifest import MANIFEST_COLUMNS, parse_manifest

SCHEMA = "kh string, ah_checksum string, ai_current_flag int"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _files(folder) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


@pytest.fixture
def satellite(spark):
    rows = [(f"k{i}", "a", 1) for i in range(200)] + [("k1", "old", 0), (None, "a", 1), ("k2", "a", 1), ("k3", "x", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("buckets", [1, 16])
def test_bucketed_load_equals_the_satellite_load(spark, satellite, buckets):
    source = spark.createDataFrame([("k1", "b", 1), ("k2", "b", 1), ("k5", "a", 1), ("new", "n", 1), ("new", "n", 0), (None, "z", 1)], SCHEMA)
    table = BucketedSatellite(spark, _scratch(), satellite.schema, ["kh"], buckets)
    table.create(satellite)
    counts = table.load(source, "monday")
    assert _rows(table.read()) == _rows(strip_action(versioned_load(satellite, source, ["kh"])))
    # k2 has two current rows, so its change is inserted twice.
    assert (counts.inserted, counts.closed) == (6, 3)


def test_untouched_buckets_keep_their_files(spark, satellite):
    path = _scratch()
    table = BucketedSatellite(spark, path, satellite.schema, ["kh"], 16)
    table.create(satellite)
    before = _files(path)
    written = table.load(spark.createDataFrame([("k1", "b", 1)], SCHEMA), "monday").buckets
    after = _files(path)
    assert len(written) == 1
    gone = set(before) - set(after)
    assert gone and all(f"/sv_bucket={written[0]}/" in f for f in gone)
    assert all(after[f] == before[f] for f in set(before) & set(after))


def test_conflicting_sources_write_nothing(spark, satellite):
    path = _scratch()
    table = BucketedSatellite(spark, path, satellite.schema, ["kh"], 4)
    table.create(satellite)
    before = _files(path)
    with pytest.raises(Exception, match="several source rows"):
        table.load(spark.createDataFrame([("k1", "b", 1), ("k1", "c", 1)], SCHEMA), "monday")
    assert _files(path) == before


def test_a_load_run_again_changes_nothing(spark, satellite):
    table = BucketedSatellite(spark, _scratch(), satellite.schema, ["kh"], 4)
    table.create(satellite)
    source = spark.createDataFrame([("k1", "b", 1), (None, "z", 1)], SCHEMA)
    table.load(source, "monday")
    once = _rows(table.read())
    assert table.load(source, "monday").buckets == []
    assert _rows(table.read()) == once


def _manifest(*rows) -> list:
    return parse_manifest("\n".join([",".join(MANIFEST_COLUMNS), *rows]))


@pytest.fixture
def datasets(spark):
    """Two datasets with a hub and a satellite of the same names, and one of staged rows."""
    run, folder = uuid.uuid4().hex[:8], _scratch()
    names = [f"{d}_{run}" for d in ("one", "two", "staged")]
    for name in names:
        spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/{name}'")
    for name in names[:2]:
        spark.createDataFrame([("A", 1)], "kh string, ai_src_system int").write.saveAsTable(f"{name}.hub")
        spark.createDataFrame([("A", "a", 1)], SCHEMA).write.saveAsTable(f"{name}.sat")
    spark.createDataFrame([("A", 1), ("B", 1)], "kh string, ai_src_system int").write.saveAsTable(f"{names[2]}.hub")
    spark.createDataFrame([("A", "b", 1)], SCHEMA).write.saveAsTable(f"{names[2]}.sat")
    return names


def test_equal_names_in_two_datasets_stay_apart(spark, datasets):
    one, two, staged = datasets
    rows = _manifest(f"p,{staged},hub,kh,{one},hub,kh,1,hub", f"p,{staged},sat,kh,{one},sat,kh,,sat")
    store = CatalogStore(spark)
    results = run_manifest(spark, rows, store, run_id="night")
    assert [(r.inserted, r.closed) for r in results] == [(1, 0), (1, 1)]
    assert _rows(spark.table(f"{one}.hub")) == Counter([("A", 1), ("B", 1)])
    assert _rows(spark.table(f"{one}.sat")) == Counter([("A", "a", 0), ("A", "b", 1)])
    assert _rows(spark.table(f"{two}.hub")) == Counter([("A", 1)])
    assert _rows(spark.table(f"{two}.sat")) == Counter([("A", "a", 1)])
    # Run again under its name, the run reports its counts and loads nothing.
    assert [(r.inserted, r.closed) for r in run_manifest(spark, rows, store, run_id="night")] == [(1, 0), (1, 1)]
    assert spark.table(f"{one}.sat").count() == 2


def test_missing_datasets_and_tables_stop_a_run_before_any_load(spark, datasets):
    one, _, staged = datasets
    rows = _manifest(f"p,{staged},hub,kh,{one},hub,kh,1,hub", f"p,{staged},hub,kh,nowhere,hub,kh,1,hub", f"p,{staged},gone,kh,{one},hub,kh,1,hub")
    with pytest.raises(ManifestError, match="2:no_target, 3:no_source"):
        run_manifest(spark, rows, CatalogStore(spark))
    assert spark.table(f"{one}.hub").count() == 1


def test_change_sets_of_the_loads_that_do_not_fail(spark):
    root = _scratch()
    spark.createDataFrame([("A", "a", 1)], SCHEMA).write.parquet(f"{root}/sat.parquet")
    spark.createDataFrame([("A", "b", 1), ("A", "c", 1)], SCHEMA).write.parquet(f"{root}/clash.parquet")
    spark.createDataFrame([("A", "b", 1), ("B", "b", 1)], SCHEMA).write.parquet(f"{root}/fine.parquet")
    rows = _manifest("p,s,clash,kh,v,sat,kh,,sat", "p,s,fine,kh,v,sat,kh,,sat")
    sets = write_change_sets(spark, rows, TableStore(spark, None, base=root), f"{root}/changes")
    assert list(sets.failed) == [1] and "several source rows" in str(sets.failed[1])
    assert _rows(sets.written[2]) == Counter([("A", "a", 0, "close"), ("A", "b", 1, "insert"), ("B", "b", 1, "insert")])
    assert spark.read.parquet(f"{root}/sat.parquet").count() == 1


def test_nested_values_are_checked_like_plain_ones(spark):
    from sparkvault.operators.align import align

    def cast(value, target):
        return align(spark.sql(f"SELECT {value} AS v"), spark.sql(f"SELECT CAST(NULL AS {target}) AS v").schema).first().v

    assert cast("array(1.0D, 2.0D)", "array<int>") == [1, 2]
    assert cast("map('a', 1L)", "map<string,int>") == {"a": 1}
    for value, target in [
        ("array(1.7D, 2.2D)", "array<int>"),
        ("named_struct('x', 1.2345BD)", "struct<x:decimal(10,2)>"),
        ("map('a', 1.5D)", "map<string,int>"),
    ]:
        with pytest.raises(Exception, match="does not fit"):
            cast(value, target)


def test_a_batch_of_events_writes_only_the_buckets_of_its_accounts(spark, tmp_path):
    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "sessions" / "current").rglob("*.parquet")}

    def events(*rows):
        return spark.createDataFrame([(k, datetime(2026, 1, 1, 0, m)) for k, m in rows], "account string, event_ts timestamp")

    table = session_table(spark, str(tmp_path / "sessions"), StructField("account", StringType()), 50)
    apply = session_batches(table)
    apply(events(*((f"a{i}", 1) for i in range(20)), (None, 2)), 0)
    before = files()
    for _ in range(2):  # the second time as after a stop
        apply(events(("a3", 20), ("a3", 55), ("new", 5)), 1)
    assert len(set(before) & set(files())) >= len(before) - 2
    found = {(r.account, r.session_start.minute, r.session_end.minute, r.n_txn) for r in table.read().collect()}
    assert found == {(f"a{i}", 1, 1, 1) for i in range(20) if i != 3} | {("a3", 1, 20, 2), ("a3", 55, 55, 1), ("new", 5, 5, 1)}
