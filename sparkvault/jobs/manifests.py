"""Manifest-driven loads of the wallet-payments vault.

The manifests ship with the package (``sparkvault/conf``): hub, link,
satellite and whole-vault groups.  Each job runs one against the vault as
delivered in ``data_dir`` and writes the new table versions to a fresh run
folder.  The ``*_SQL`` constants state the expected reports in plain SQL.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.conf import packaged_manifest
from sparkvault.jobs import loads
from sparkvault.model import TableType
from sparkvault.operators.align import align
from sparkvault.plans.catalog import CatalogStore
from sparkvault.plans.change_sets import write_change_sets
from sparkvault.plans.manifest_run import (
    results_frame,
    run_manifest,
    validate_manifest,
    validation_frame,
)
from sparkvault.plans.replay import replay_by_day
from sparkvault.plans.store import TableStore, new_run_root
from sparkvault.sources.manifest import ManifestRow


def _run(spark: SparkSession, data_dir: str, manifest: str, job: str, with_affected: bool = False) -> DataFrame:
    store = TableStore.for_run(spark, job, base=data_dir)
    rows = packaged_manifest(manifest)
    return results_frame(spark, run_manifest(spark, rows, store), with_affected)


def hub_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hub manifest: merchant and account hubs, counts per load."""
    return _run(spark, data_dir, "hub", "hub_manifest_load")


def link_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the link manifest: transaction link and merchant same-as link."""
    return _run(spark, data_dir, "link", "link_manifest_load")


def satellite_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the satellite manifest: merchant, contact (multi-active) and link satellites."""
    return _run(spark, data_dir, "satellite", "satellite_manifest_load")


def vault_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole raw vault from one manifest of seven loads."""
    return _run(spark, data_dir, "vault", "vault_manifest_load", with_affected=True)


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First problem of every vault-manifest row (NULL when valid), before any load."""
    store = TableStore(spark, root=None, base=data_dir)
    rows = packaged_manifest("vault")
    return validation_frame(spark, validate_manifest(rows, store))


def table_sizes(spark: SparkSession, store: TableStore, targets: list[str]) -> DataFrame:
    """rows and current_rows (NULL for tables without a current flag) of each target."""
    frames = []
    for name in targets:
        df = store.read(name)
        current = (
            F.count_if(F.col("ai_current_flag") == 1).cast("bigint")
            if "ai_current_flag" in df.columns
            else F.lit(None).cast("bigint")
        )
        frames.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), current.alias("current_rows")).select(
                F.lit(name.rpartition(".")[2]).alias("target_table"), "rows", "current_rows"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a vault run after three loads, resume it under the same run id, report the tables."""
    store = TableStore.for_run(spark, "restart_after_stop", base=data_dir)
    rows = packaged_manifest("vault")
    run_manifest(spark, rows, store, run_id="nightly", max_loads=3)
    run_manifest(spark, rows, store, run_id="nightly")
    return table_sizes(spark, store, list(dict.fromkeys(r.spec().target_name for r in rows)))


def historical_replay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged transactions into the link satellite one load day at a time."""
    store = TableStore.for_run(spark, "historical_replay_load", base=data_dir)
    target = store.read("txn_link_sat")
    source = align(store.read("txn_stage"), target.schema)
    final = replay_by_day(target, source, ["kh_wallet_transaction_detail"])
    return spark.read.parquet(store.write("txn_link_sat", final, tag="replay"))


_NO_COLUMN = {"sub_sequence": "bigint", "ah_checksum": "string", "ai_current_flag": "int", "ai_src_system": "int"}


def load_change_set_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every load of the vault manifest inserts and closes, decided against the tables as given.

    The full change sets, with all columns of their targets, are written to the run's folder.  Loads that fail are
    named in a warning, and the others' changes are returned.
    """
    rows = packaged_manifest("vault")
    store = TableStore(spark, root=None, base=data_dir)
    sets = write_change_sets(spark, rows, store, new_run_root(spark, "load_change_set_merge"))
    for row_no, error in sets.failed.items():
        warnings.warn(f"load {row_no} failed: {str(error).splitlines()[0]}")
    found = spark.createDataFrame(
        [],
        "target_table string, action string, hash_key string, sub_sequence bigint, ah_checksum string,"
        " ai_current_flag int, ai_src_system int, ad_load_ts timestamp, as_record_source string",
    )
    for row in rows:
        if row.row_no in sets.written:
            spec, changes = row.spec(), sets.written[row.row_no]
            if spec.table_type is TableType.MULTI_ACTIVE_SATELLITE:
                changes = changes.withColumn("sub_sequence", F.col("ax_sub_sequence"))
            changes = changes.withColumns(
                {c: F.lit(None).cast(kind) for c, kind in _NO_COLUMN.items() if c not in changes.columns}
            ).withColumns({"target_table": F.lit(spec.target_table), "hash_key": F.col(spec.target_key)})
            found = found.unionByName(changes.select(*found.columns))
    return found


def manifest_report(spark: SparkSession, rows: Sequence[ManifestRow], store: CatalogStore) -> DataFrame:
    """Run a manifest over catalog tables; per load, what it inserted, and the size of its target after all loads."""
    results = run_manifest(spark, rows, store)
    report = None
    for row, result in zip(rows, results):
        spec = row.spec()
        one = store.read(spec.target_name).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(spec.target_key)).alias("keys")
        ).select(
            F.lit(spec.target_dataset).alias("target_dataset"),
            F.lit(spec.target_table).alias("target_table"),
            F.lit(result.table_type).alias("table_type"),
            F.lit(result.inserted).cast("bigint").alias("inserted"),
            "rows",
            "keys",
        )
        report = one if report is None else report.unionByName(one)
    return report


# --- the same results stated in SQL ---------------------------------------

def _hub_counts(target: str, source: str, key: str, kind: str) -> str:
    return (
        f"SELECT '{target}' AS target_table, '{kind}' AS table_type, CAST(count(*) AS BIGINT) AS inserted,"
        f" CAST(0 AS BIGINT) AS closed FROM {source} s\n"
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = s.{key} AND t.ai_src_system = 1)"
    )


def _sat_counts(target: str, source: str, keys: list[str], kind: str, close_missing: bool) -> str:
    return (
        f"SELECT target_table, '{kind}' AS table_type, inserted, closed FROM (\n"
        + loads._counts_sql(target, source, keys, close_missing)
        + "\n)"
    )


_HUBS = [
    _hub_counts("merchant_hub", "merchant_stage", "kh_merchant", "hub"),
    _hub_counts("account_hub", "account_stage", "kh_wallet_account", "hub"),
]
_LINKS = [
    _hub_counts("txn_link", "txn_stage", "kh_wallet_transaction_detail", "lnk"),
    _hub_counts("merchant_same_as", "merchant_match_stage", "kh_merchant_same_as", "same_as_lnk"),
]
_SATS = [
    _sat_counts("merchant_sat", "merchant_stage", ["kh_merchant"], "sat", False),
    _sat_counts(
        "account_contact_sat", "account_contact_stage", ["kh_wallet_account", "ax_sub_sequence"], "sat_subseq", False
    ),
    _sat_counts("txn_link_sat", "txn_stage", ["kh_wallet_transaction_detail"], "sat_lnk", True),
]

HUB_MANIFEST_COUNTS_SQL = "\nUNION ALL\n".join(_HUBS)
LINK_MANIFEST_COUNTS_SQL = "\nUNION ALL\n".join(_LINKS)
SATELLITE_MANIFEST_COUNTS_SQL = "\nUNION ALL\n".join(_SATS)
VAULT_MANIFEST_COUNTS_SQL = (
    "SELECT target_table, table_type, inserted, closed, inserted + closed AS affected FROM (\n"
    + "\nUNION ALL\n".join(_HUBS + _LINKS + _SATS)
    + "\n)"
)
VAULT_MANIFEST_CHECKS_SQL = (
    "SELECT * FROM (VALUES (1, 'merchant_hub', CAST(NULL AS VARCHAR)), (2, 'account_hub', NULL),"
    " (3, 'txn_link', NULL), (4, 'merchant_same_as', NULL), (5, 'merchant_sat', NULL),"
    " (6, 'account_contact_sat', NULL), (7, 'txn_link_sat', NULL)) AS t(row_no, tgt_datastore_nm, error)"
)


def _sizes(name: str, new_table_sql: str, has_flag: bool) -> str:
    current = "CAST(count(*) FILTER (WHERE ai_current_flag = 1) AS BIGINT)" if has_flag else "CAST(NULL AS BIGINT)"
    return f"SELECT '{name}' AS target_table, CAST(count(*) AS BIGINT) AS rows, {current} AS current_rows FROM (\n{new_table_sql}\n)"


VAULT_TABLE_SIZES_AFTER_LOAD_SQL = "\nUNION ALL\n".join(
    [
        _sizes("merchant_hub", loads.NEW_MERCHANT_HUB_SQL, False),
        _sizes("account_hub", loads.NEW_ACCOUNT_HUB_SQL, False),
        _sizes("txn_link", loads.NEW_TRANSACTION_LINK_SQL, False),
        _sizes("merchant_same_as", loads.NEW_MERCHANT_SAME_AS_SQL, False),
        _sizes("merchant_sat", loads.NEW_MERCHANT_SAT_SQL, True),
        _sizes("account_contact_sat", loads.NEW_CONTACT_SAT_SQL, True),
        _sizes("txn_link_sat", loads.NEW_LINK_SAT_SQL, True),
    ]
)


def _hub_changes(target: str, source: str, key: str) -> str:
    return (
        f"SELECT '{target}' AS target_table, 'insert' AS action, s.{key} AS hash_key, CAST(NULL AS BIGINT) AS sub_sequence,"
        " CAST(NULL AS VARCHAR) AS ah_checksum, CAST(NULL AS INT) AS ai_current_flag, s.ai_src_system, s.ad_load_ts,"
        f" s.as_record_source FROM {source} s\n"
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = s.{key} AND t.ai_src_system = 1)"
    )


def _satellite_changes(target: str, source: str, keys: list[str], close_missing: bool) -> str:
    columns = [*keys, "ah_checksum", "ai_current_flag", "ad_load_ts", "as_record_source"]
    sub = keys[1] if len(keys) > 1 else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{target}', action, {keys[0]}, {sub}, ah_checksum, ai_current_flag, CAST(NULL AS INT), ad_load_ts,"
        f" as_record_source FROM (\n{loads._change_set_sql(target, source, keys, columns, close_missing)}\n)"
    )


VAULT_CHANGE_SETS_SQL = "\nUNION ALL\n".join(
    [
        _hub_changes("merchant_hub", "merchant_stage", "kh_merchant"),
        _hub_changes("account_hub", "account_stage", "kh_wallet_account"),
        _hub_changes("txn_link", "txn_stage", "kh_wallet_transaction_detail"),
        _hub_changes("merchant_same_as", "merchant_match_stage", "kh_merchant_same_as"),
        _satellite_changes("merchant_sat", "merchant_stage", ["kh_merchant"], False),
        _satellite_changes(
            "account_contact_sat", "account_contact_stage", ["kh_wallet_account", "ax_sub_sequence"], False
        ),
        _satellite_changes("txn_link_sat", "txn_stage", ["kh_wallet_transaction_detail"], True),
    ]
)
