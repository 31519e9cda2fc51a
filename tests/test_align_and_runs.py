"""Alignment, typed loads, manifests and restarts."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkvault.model import ColumnNames, ControlColumns, LoadSpec, TableType
from sparkvault.operators.align import AlignmentError, align
from sparkvault.plans.load import LoadError, load_table
from sparkvault.plans.manifest_run import ManifestError, ManifestRunError, run_manifest, validate_manifest
from sparkvault.plans.store import TableStore
from sparkvault.sources.manifest import MANIFEST_COLUMNS, read_manifest


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_align_by_name_ignores_case_and_extra_columns(spark):
    source = spark.createDataFrame([(7, "x", "extra")], "ID long, Name string, more string")
    target = spark.createDataFrame([], "name string, id int")
    out = align(source, target.schema)
    assert out.columns == ["name", "id"]
    assert out.schema == target.schema
    assert out.first() == ("x", 7)


def test_align_rejects_missing_columns(spark):
    source = spark.createDataFrame([(1,)], "id int")
    target = spark.createDataFrame([], "id int, name string")
    with pytest.raises(AlignmentError, match="name"):
        align(source, target.schema)


def test_align_fails_on_values_that_do_not_fit(spark):
    source = spark.createDataFrame([("12",), ("not a number",)], "id string")
    target = spark.createDataFrame([], "id int")
    with pytest.raises(Exception, match="does not fit"):
        align(source, target.schema).collect()


@pytest.mark.parametrize(
    "value, target, fits",
    [
        ("1.7D", "int", False),
        ("2.0D", "int", True),
        ("1.2345BD", "decimal(10,2)", False),
        ("1.2300BD", "decimal(10,2)", True),
        ("timestamp'2026-01-02 03:04:05'", "date", False),
        ("timestamp'2026-01-02 00:00:00'", "date", True),
        ("'1.239'", "decimal(10,2)", False),
        ("'007'", "int", True),
    ],
)
def test_align_changes_no_value(spark, value, target, fits):
    aligned = align(spark.sql(f"SELECT {value} AS v"), spark.sql(f"SELECT CAST(NULL AS {target}) AS v").schema)
    if fits:
        assert aligned.first().v is not None
    else:
        with pytest.raises(Exception, match="does not fit"):
            aligned.collect()


def test_align_by_position_and_column_map(spark):
    source = spark.createDataFrame([("k", 1)], "key string, sys int")
    target = spark.createDataFrame([], "kh string, ai_src_system int")
    assert align(source, target.schema, by="position").first() == ("k", 1)
    assert align(source, target.schema, {"kh": "key", "ai_src_system": "sys"}).first() == ("k", 1)


def test_unknown_table_type_is_rejected_before_loading():
    with pytest.raises(ValueError, match="sat_lnk"):
        TableType.parse("satellite")
    assert TableType.parse(" SAT_LNK ") is TableType.LINK_SATELLITE
    with pytest.raises(ValueError, match="partition id"):
        LoadSpec("s", "k", "t", "k", TableType.HUB)


def _tables(spark, root):
    spark.createDataFrame([("A", 1, "t"), ("B", 1, "t")], "kh string, ai_src_system int, note string") \
        .write.parquet(f"{root}/hub.parquet")
    spark.createDataFrame([("A", 1, "s"), ("C", 1, "s"), (None, 1, "s")], "kh string, ai_src_system int, note string") \
        .write.parquet(f"{root}/hub_stage.parquet")
    spark.createDataFrame([("A", "a1", 1), ("B", "b1", 1)], "kh string, ah_checksum string, ai_current_flag int") \
        .write.parquet(f"{root}/sat.parquet")
    spark.createDataFrame([("A", "a2", 1), ("A", "a3", 1)], "kh string, ah_checksum string, ai_current_flag int") \
        .write.parquet(f"{root}/sat_stage.parquet")


def _manifest(root, rows) -> str:
    path = f"{root}/manifest.csv"
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(MANIFEST_COLUMNS)
        for r in rows:
            w.writerow(r)
    return path


def test_failed_load_writes_nothing_and_others_still_run(spark):
    root = _scratch()
    _tables(spark, root)
    store = TableStore(spark, f"{root}/out", base=root)
    path = _manifest(root, [
        ["p", "st", "sat_stage", "kh", "v", "sat", "kh", "", "sat"],
        ["p", "st", "hub_stage", "kh", "v", "hub", "kh", "1", "hub"],
    ])
    with pytest.raises(ManifestRunError) as err:
        run_manifest(spark, read_manifest(spark, path), store)
    assert [f[1] for f in err.value.failures] == ["sat"]
    assert [r.target_table for r in err.value.results] == ["hub"]
    assert store.current_version("v.sat") is None
    assert store.read("v.sat").count() == 2
    assert store.read("v.hub").count() == 4


def test_validation_reports_the_first_problem_of_each_row(spark):
    root = _scratch()
    _tables(spark, root)
    store = TableStore(spark, None, base=root)
    rows = read_manifest(spark, _manifest(root, [
        ["p", "st", "hub_stage", "kh", "v", "hub", "kh", "1", "HUB"],
        ["p", "st", "hub_stage", "kh", "v", "hub", "kh", "1", "nope"],
        ["p", "st", "hub_stage", "kh", "v", "hub", "kh", "", "lnk"],
        ["p", "st", "missing", "kh", "v", "hub", "kh", "1", "hub"],
        ["p", "st", "hub_stage", "kh", "v", "missing", "kh", "1", "hub"],
        ["p", "st", "hub_stage", "zz", "v", "hub", "kh", "1", "hub"],
        ["p", "st", "hub_stage", "kh", "v", "hub", "zz", "1", "hub"],
        ["p", "st", "hub_stage", "kh", "v", "sat", "kh", "", "sat"],
    ]))
    errors = [c.error for c in validate_manifest(rows, store)]
    assert errors == [None, "bad_type", "no_partition", "no_source", "no_target", "no_source_key", "no_target_key",
                      "missing_column"]
    with pytest.raises(ManifestError):
        run_manifest(spark, rows, TableStore(spark, f"{root}/out", base=root))


def test_restart_skips_finished_loads(spark):
    root = _scratch()
    _tables(spark, root)
    spark.createDataFrame([("A", "a2", 1)], "kh string, ah_checksum string, ai_current_flag int") \
        .write.parquet(f"{root}/sat_one.parquet")
    rows = read_manifest(spark, _manifest(root, [
        ["p", "st", "hub_stage", "kh", "v", "hub", "kh", "1", "hub"],
        ["p", "st", "sat_one", "kh", "v", "sat", "kh", "", "sat"],
    ]))
    store = TableStore(spark, f"{root}/out", base=root)
    first = run_manifest(spark, rows, store, run_id="r1", max_loads=1)
    assert [r.target_table for r in first] == ["hub"]
    second = run_manifest(spark, rows, store, run_id="r1")
    assert [(r.target_table, r.inserted) for r in second] == [("hub", 2), ("sat", 1)]
    third = run_manifest(spark, rows, store, run_id="r1")
    assert third == second
    # The NULL-key hub row went in once, not once per attempt.
    assert store.read("v.hub").where(F.col("kh").isNull()).count() == 1
    assert store.read("v.sat").where("ai_current_flag = 1").count() == 2


def test_first_load_creates_the_target(spark):
    root = _scratch()
    _tables(spark, root)
    store = TableStore(spark, f"{root}/out", base=root)
    spec = LoadSpec("hub_stage", "kh", "new_hub", "kh", TableType.HUB, 1)
    result = load_table(spark, spec, store, columns=["kh", "ai_src_system"])
    assert result.inserted == 3
    assert store.read("new_hub").columns == ["kh", "ai_src_system"]
    with pytest.raises(LoadError):
        load_table(spark, LoadSpec("absent", "kh", "new_hub", "kh", TableType.HUB, 1), store)


def test_written_table_reads_back_with_same_schema(spark, sf0001):
    from sparkvault.jobs.loads import typed_table_load, MERCHANT_SAT, run_load

    table, result = run_load(spark, sf0001, MERCHANT_SAT, "roundtrip")
    original = spark.read.parquet(os.path.join(sf0001, "merchant_sat.parquet"))
    assert table.schema == original.schema
    assert table.count() == original.count() + result.inserted
    assert typed_table_load(spark, sf0001).first().table_type == "sat"


def test_hub_loads_append_only_their_inserts(spark):
    root = _scratch()
    _tables(spark, root)
    store = TableStore(spark, f"{root}/out", base=root)
    spec = LoadSpec("hub_stage", "kh", "hub", "kh", TableType.HUB, 1)
    first = load_table(spark, spec, store, tag="one")
    assert spark.read.parquet(first.path).count() == first.inserted == 2
    second = load_table(spark, spec, store, tag="two")
    assert second.inserted == 1  # only the NULL key goes in again
    assert store.read("hub").count() == 2 + 2 + 1
    assert [v.added for v in store.versions("hub")] == [True, True]
    # A whole version written later replaces everything before it.
    store.write("hub", store.read("hub").where("kh IS NOT NULL"))
    assert store.read("hub").count() == 3


def test_satellite_loads_read_and_rewrite_only_current_rows(spark):
    from collections import Counter

    from tests import rules_model

    root = _scratch()
    schema = "kh string, ah_checksum string, ai_current_flag int, note string"
    target = [("A", "a0", 0, "t"), ("A", "a1", 1, "t"), ("B", "b1", 1, "t"), ("C", None, 1, "t"), (None, "z", 1, "t")]
    first = [("A", "a2", 1, "s1"), ("B", "b1", 1, "s1"), ("D", "d1", None, "s1"), (None, "z", 1, "s1")]
    second = [("A", "a3", 1, "s2"), ("D", "d2", 1, "s2"), ("C", "c1", 1, "s2")]
    spark.createDataFrame(target, schema).write.parquet(f"{root}/sat.parquet")
    store = TableStore(spark, f"{root}/out", base=root)
    spec = LoadSpec("stage", "kh", "sat", "kh", TableType.SATELLITE)
    want = target
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/stage_{i}.parquet")
        result = load_table(spark, LoadSpec(f"stage_{i}", "kh", "sat", "kh", TableType.SATELLITE), store)
        want = rules_model.versioned(want, rows, [0], 1, 2, False)
        table = store.read("sat")
        assert table.schema == spark.createDataFrame([], schema).schema
        assert Counter(tuple(r) for r in table.collect()) == Counter(want)
    # The second version's history slice holds only what that load closed or added as non-current.
    history = spark.read.parquet(f"{result.path}/sparkvault_slice=history")
    assert Counter(tuple(r) for r in history.collect()) == Counter([("A", "a2", 0, "s1")])
    assert spec.table_type.versioned


def test_one_manifest_can_load_a_target_twice_in_row_order(spark):
    root = _scratch()
    _tables(spark, root)
    spark.createDataFrame([("C", 2, "other system"), ("E", 1, "s")], "kh string, ai_src_system int, note string") \
        .write.parquet(f"{root}/hub_stage_two.parquet")
    rows = read_manifest(spark, _manifest(root, [
        ["p", "st", "hub_stage", "kh", "v", "hub", "kh", "1", "hub"],
        ["p", "st", "hub_stage_two", "kh", "v", "hub", "kh", "1", "hub"],
    ]))
    store = TableStore(spark, f"{root}/out", base=root)
    results = run_manifest(spark, rows, store)
    # The second row sees the first: C is now held for system 1, so only E goes in.
    assert [(r.target_table, r.inserted) for r in results] == [("hub", 2), ("hub", 1)]
    assert store.read("v.hub").count() == 2 + 2 + 1


def test_satellite_manifests_may_omit_the_partition_column(spark):
    root = _scratch()
    _tables(spark, root)
    path = f"{root}/sat_manifest.csv"
    with open(path, "w") as f:
        f.write("project,src_dataset_nm,src_datastore_nm,src_datastore_hashkey_nm,tgt_dataset_nm,"
                "tgt_datastore_nm,tgt_datastore_hashkey_nm,table_type\n")
        f.write("p,st,hub_stage,kh,v,hub,kh,Sat_Lnk\n")
    rows = read_manifest(spark, path)
    assert rows[0].partition_id() is None
    assert rows[0].spec().table_type is TableType.LINK_SATELLITE


def test_satellite_keeps_a_column_named_like_a_partition_and_its_schema_when_emptied(spark):
    root = _scratch()
    schema = "kh string, ah_checksum string, ai_current_flag int, part string"
    store = TableStore(spark, f"{root}/out")
    store.write_split("sat", spark.createDataFrame([("A", "a", 1, "x")], schema), F.col("ai_current_flag") == 1)
    assert store.read("sat").collect() == [("A", "a", 1, "x")]
    store.write("sat", spark.createDataFrame([], schema))
    store.write_split("sat", spark.createDataFrame([], schema), F.col("ai_current_flag") == 1)
    assert store.read("sat").columns == ["kh", "ah_checksum", "ai_current_flag", "part"]
    assert store.read("sat").count() == 0
    # The next load takes the table's columns, not those of its source.
    spark.createDataFrame([("B", "b", 1, "y", 5)], schema + ", extra int").write.parquet(f"{root}/in/stage.parquet")
    store = TableStore(spark, f"{root}/out", base=f"{root}/in")
    assert load_table(spark, LoadSpec("stage", "kh", "sat", "kh", TableType.SATELLITE), store).inserted == 1
    assert store.read("sat").collect() == [("B", "b", 1, "y")]


def test_tables_of_one_name_in_two_datasets_stay_apart(spark):
    root = _scratch()
    _tables(spark, f"{root}/ours")
    spark.createDataFrame([("C", 1, "t")], "kh string, ai_src_system int, note string") \
        .write.parquet(f"{root}/theirs/hub.parquet")
    rows = read_manifest(spark, _manifest(root, [
        ["p", "ours", "hub_stage", "kh", "ours", "hub", "kh", "1", "hub"],
        ["p", "ours", "hub_stage", "kh", "theirs", "hub", "kh", "1", "hub"],
    ]))
    store = TableStore(spark, f"{root}/out", base={"ours": f"{root}/ours", "theirs": f"{root}/theirs"})
    results = run_manifest(spark, rows, store)
    assert [(r.target_dataset, r.inserted) for r in results] == [("ours", 2), ("theirs", 2)]
    assert {r.kh for r in store.read("theirs.hub").collect()} == {"C", "A", None}
    assert not store.exists("hub")


def test_a_manifest_loads_targets_with_other_column_names(spark):
    root = _scratch()
    spark.createDataFrame(
        [("A", 1, "a1", 1, "x"), ("A", 2, "a2", 1, "y")],
        "k string, slot int, ah_checksum string, live int, remark string",
    ).write.parquet(f"{root}/sat.parquet")
    spark.createDataFrame(
        [("A", 1, "a9", 1, "z")], "kh string, ax_sub_sequence int, ah_checksum string, ai_current_flag int, note string"
    ).write.parquet(f"{root}/stage.parquet")
    rows = read_manifest(spark, _manifest(root, [["p", "", "stage", "kh", "", "sat", "k", "", "sat_subseq"]]))
    store = TableStore(spark, f"{root}/out", base=root)
    assert [c.error for c in validate_manifest(rows, store)] == ["no_target_key"]
    names = ColumnNames(
        ControlColumns(current_flag="live", sub_sequence="slot"),
        {"live": "ai_current_flag", "slot": "ax_sub_sequence", "remark": "note"},
    )
    result, = run_manifest(spark, rows, store, names={"sat": names})
    assert (result.inserted, result.closed) == (1, 1)
    assert sorted(store.read("sat").collect()) == [("A", 1, "a1", 0, "x"), ("A", 1, "a9", 1, "z"), ("A", 2, "a2", 1, "y")]
