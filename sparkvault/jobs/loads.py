"""Single-table loads of the wallet-payments vault.

Each job loads one staged source into one vault table against the vault as
delivered in ``data_dir``, writes the table's next version to a fresh run
folder and returns that version read back.  The ``*_SQL`` constants state the
same results in plain SQL over tables named like the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.model import LoadSpec, TableType
from sparkvault.operators.align import align
from sparkvault.operators.audit import change_set
from sparkvault.plans.buckets import BucketedSatellite, buckets_for
from sparkvault.plans.load import LoadResult, load_table, plan_load
from sparkvault.plans.store import TableStore, new_run_root
from sparkvault.sources.tables import read_table

MERCHANT_HUB = LoadSpec("merchant_stage", "kh_merchant", "merchant_hub", "kh_merchant", TableType.HUB, 1)
ACCOUNT_HUB = LoadSpec("account_stage", "kh_wallet_account", "account_hub", "kh_wallet_account", TableType.HUB, 1)
TRANSACTION_HUB = LoadSpec(
    "txn_stage", "kh_wallet_transaction", "txn_hub", "kh_wallet_transaction", TableType.HUB, 1
)
TRANSACTION_LINK = LoadSpec(
    "txn_stage", "kh_wallet_transaction_detail", "txn_link", "kh_wallet_transaction_detail", TableType.LINK, 1
)
MERCHANT_SAME_AS = LoadSpec(
    "merchant_match_stage", "kh_merchant_same_as", "merchant_same_as", "kh_merchant_same_as",
    TableType.SAME_AS_LINK, 1,
)
MERCHANT_SAT = LoadSpec("merchant_stage", "kh_merchant", "merchant_sat", "kh_merchant", TableType.SATELLITE)
ACCOUNT_CONTACT_SAT = LoadSpec(
    "account_contact_stage", "kh_wallet_account", "account_contact_sat", "kh_wallet_account",
    TableType.MULTI_ACTIVE_SATELLITE,
)
TRANSACTION_LINK_SAT = LoadSpec(
    "txn_stage", "kh_wallet_transaction_detail", "txn_link_sat", "kh_wallet_transaction_detail",
    TableType.LINK_SATELLITE,
)

# Columns of the wallet transaction hub, created by its first load.
TRANSACTION_HUB_COLUMNS = ["kh_wallet_transaction", "ai_src_system", "transaction_id", "ad_load_ts", "as_record_source"]


def run_load(spark: SparkSession, data_dir: str, spec: LoadSpec, job: str, **options) -> tuple[DataFrame, LoadResult]:
    """Load ``spec`` into a fresh run folder; return the written table and its counts."""
    store = TableStore.for_run(spark, job, base=data_dir)
    result = load_table(spark, spec, store, **options)
    return store.read(spec.target_table), result


def merchant_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New merchant hub: staged merchants whose key the hub lacks for system 1 are appended."""
    return run_load(spark, data_dir, MERCHANT_HUB, "merchant_hub_load")[0]


def account_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New wallet account hub, loaded for system 1."""
    return run_load(spark, data_dir, ACCOUNT_HUB, "account_hub_load")[0]


def transaction_hub_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the wallet transaction hub from the staged transactions (no target yet)."""
    return run_load(
        spark, data_dir, TRANSACTION_HUB, "transaction_hub_first_load", columns=TRANSACTION_HUB_COLUMNS
    )[0]


def transaction_link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New transaction-detail link; parent keys ride along as payload."""
    return run_load(spark, data_dir, TRANSACTION_LINK, "transaction_link_load")[0]


def merchant_same_as_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New same-as link of duplicate-merchant pairs, taken as sent."""
    return run_load(spark, data_dir, MERCHANT_SAME_AS, "merchant_same_as_load")[0]


def merchant_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New merchant satellite: changed versions closed, new versions inserted."""
    return run_load(spark, data_dir, MERCHANT_SAT, "merchant_satellite_load")[0]


def account_contact_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New multi-active contact satellite, versioned per account and contact slot."""
    return run_load(spark, data_dir, ACCOUNT_CONTACT_SAT, "account_contact_satellite_load")[0]


def transaction_link_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New transaction link satellite from a full snapshot, closing keys the snapshot lacks."""
    return run_load(spark, data_dir, TRANSACTION_LINK_SAT, "transaction_link_satellite_load")[0]


def satellite_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New transaction link satellite from changes, writing anew only the buckets that they touch."""
    vault = read_table(spark, data_dir, "txn_link_sat")
    satellite = BucketedSatellite(
        spark, new_run_root(spark, "satellite_bucket_load"), vault.schema, ["kh_wallet_transaction_detail"], buckets_for(vault)
    )
    satellite.create(vault)
    satellite.load(align(read_table(spark, data_dir, "txn_stage"), vault.schema), "staged")
    return satellite.read()


def aligned_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged merchants projected onto the merchant hub's columns, order and types."""
    source = read_table(spark, data_dir, "merchant_stage")
    target = read_table(spark, data_dir, "merchant_hub")
    return align(source, target.schema)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the link-satellite load inserted and closed, and their sum."""
    _, result = run_load(spark, data_dir, TRANSACTION_LINK_SAT, "load_audit")
    return spark.createDataFrame(
        [(result.target_table, result.inserted, result.closed, result.affected)],
        "target_table string, inserted bigint, closed bigint, affected bigint",
    )


def _tagged(spark: SparkSession, data_dir: str, spec: LoadSpec) -> DataFrame:
    source = read_table(spark, data_dir, spec.source_table)
    target = read_table(spark, data_dir, spec.target_table)
    return plan_load(target, source, spec)


def satellite_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the rows the merchant satellite load changes, tagged insert or close."""
    return change_set(_tagged(spark, data_dir, MERCHANT_SAT))


def link_deletion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current link-satellite rows whose key the staged snapshot no longer has."""
    sat = read_table(spark, data_dir, "txn_link_sat")
    stage_keys = (
        read_table(spark, data_dir, "txn_stage")
        .select(F.col("kh_wallet_transaction_detail").alias("_sv_key"))
        .where(F.col("_sv_key").isNotNull())
        .distinct()
    )
    current = sat.where(F.col("ai_current_flag") == 1)
    return current.join(
        stage_keys, current["kh_wallet_transaction_detail"] == stage_keys["_sv_key"], "left_anti"
    ).select("kh_wallet_transaction_detail", "ah_checksum", "txn_status", "ad_load_ts")


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merchant satellite chosen by the type text 'Sat'; one row of counts."""
    spec = LoadSpec(
        "merchant_stage", "kh_merchant", "merchant_sat", "kh_merchant", TableType.parse("Sat")
    )
    _, result = run_load(spark, data_dir, spec, "typed_table_load")
    return spark.createDataFrame(
        [(result.target_table, result.table_type, result.inserted, result.closed)],
        "target_table string, table_type string, inserted bigint, closed bigint",
    )


# --- the same results stated in SQL ---------------------------------------

def _hub_sql(target: str, source: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    scols = ", ".join(f"s.{c}" for c in columns)
    return (
        f"SELECT {cols} FROM {target}\n"
        f"UNION ALL\n"
        f"SELECT {scols} FROM {source} s\n"
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = s.{key} AND t.ai_src_system = 1)"
    )


def _closes(target: str, source: str, keys: list[str], close_missing: bool) -> str:
    """Condition on target row ``t`` that the load closes it."""
    on_t = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    differs = f"EXISTS (SELECT 1 FROM {source} s WHERE {on_t} AND s.ah_checksum <> t.ah_checksum)"
    if close_missing:
        differs = f"({differs} OR NOT EXISTS (SELECT 1 FROM {source} s WHERE {on_t}))"
    return f"t.ai_current_flag = 1 AND {differs}"


def _inserts(target: str, source: str, keys: list[str], columns: list[str]) -> str:
    """Source rows the load inserts: new keys once, changed ones once per differing current row."""
    on_c = " AND ".join(f"s.{k} = c.{k}" for k in keys)
    scols = ", ".join(f"s.{c}" for c in columns)
    return (
        f"SELECT {scols} FROM {source} s\n"
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} c WHERE {on_c} AND c.ai_current_flag = 1)\n"
        f"UNION ALL\n"
        f"SELECT {scols} FROM {source} s JOIN {target} c\n"
        f"  ON {on_c} AND c.ai_current_flag = 1 AND s.ah_checksum <> c.ah_checksum"
    )


def _satellite_sql(target: str, source: str, keys: list[str], columns: list[str], close_missing: bool) -> str:
    closes = _closes(target, source, keys, close_missing)
    projected = ", ".join(
        f"CASE WHEN {closes} THEN 0 ELSE t.ai_current_flag END AS ai_current_flag"
        if c == "ai_current_flag" else f"t.{c}"
        for c in columns
    )
    return (
        f"SELECT {projected} FROM {target} t\n"
        f"UNION ALL\n" + _inserts(target, source, keys, columns)
    )


def _change_set_sql(target: str, source: str, keys: list[str], columns: list[str], close_missing: bool) -> str:
    closes = _closes(target, source, keys, close_missing)
    projected = ", ".join("0 AS ai_current_flag" if c == "ai_current_flag" else f"t.{c}" for c in columns)
    return (
        f"SELECT *, 'insert' AS action FROM (\n{_inserts(target, source, keys, columns)}\n)\n"
        f"UNION ALL\n"
        f"SELECT {projected}, 'close' AS action FROM {target} t WHERE {closes}"
    )


def _counts_sql(target: str, source: str, keys: list[str], close_missing: bool) -> str:
    inserts = _inserts(target, source, keys, keys)
    closes = _closes(target, source, keys, close_missing)
    return (
        f"SELECT '{target}' AS target_table, i.n AS inserted, c.n AS closed, i.n + c.n AS affected\n"
        f"FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM (\n{inserts}\n)) i,\n"
        f"     (SELECT CAST(count(*) AS BIGINT) AS n FROM {target} t WHERE {closes}) c"
    )


HUB_COLUMNS = ["kh_merchant", "ai_src_system", "merchant_code", "ad_load_ts", "as_record_source"]
ACCOUNT_HUB_COLUMNS = [
    "kh_wallet_account", "ai_src_system", "account_number", "ad_load_ts", "account_type", "opened_at",
    "as_record_source",
]
LINK_COLUMNS = [
    "kh_wallet_transaction_detail", "ai_src_system", "kh_wallet_transaction", "kh_wallet_account",
    "kh_merchant", "ad_load_ts", "as_record_source",
]
SAME_AS_COLUMNS = [
    "kh_merchant_same_as", "ai_src_system", "kh_merchant_master", "kh_merchant_duplicate", "match_score",
    "ad_load_ts", "as_record_source",
]
MERCHANT_SAT_COLUMNS = [
    "kh_merchant", "ah_checksum", "ai_current_flag", "legal_name", "trade_name", "mcc", "city", "state_code",
    "status", "commission_rate", "ad_load_ts", "as_record_source",
]
CONTACT_SAT_COLUMNS = [
    "kh_wallet_account", "ax_sub_sequence", "ah_checksum", "ai_current_flag", "contact_type", "contact_value",
    "is_verified", "ad_load_ts", "as_record_source",
]
LINK_SAT_COLUMNS = [
    "kh_wallet_transaction_detail", "ah_checksum", "ai_current_flag", "amount", "currency", "txn_type",
    "txn_status", "channel", "description", "event_ts", "tags", "device", "is_disputed", "ad_load_ts",
    "as_record_source",
]

NEW_MERCHANT_HUB_SQL = _hub_sql("merchant_hub", "merchant_stage", "kh_merchant", HUB_COLUMNS)
NEW_ACCOUNT_HUB_SQL = _hub_sql("account_hub", "account_stage", "kh_wallet_account", ACCOUNT_HUB_COLUMNS)
NEW_TRANSACTION_LINK_SQL = _hub_sql("txn_link", "txn_stage", "kh_wallet_transaction_detail", LINK_COLUMNS)
NEW_MERCHANT_SAME_AS_SQL = _hub_sql(
    "merchant_same_as", "merchant_match_stage", "kh_merchant_same_as", SAME_AS_COLUMNS
)
FIRST_TRANSACTION_HUB_SQL = f"SELECT {', '.join(TRANSACTION_HUB_COLUMNS)} FROM txn_stage"
ALIGNED_MERCHANTS_SQL = f"SELECT {', '.join(HUB_COLUMNS)} FROM merchant_stage"
NEW_MERCHANT_SAT_SQL = _satellite_sql(
    "merchant_sat", "merchant_stage", ["kh_merchant"], MERCHANT_SAT_COLUMNS, False
)
NEW_CONTACT_SAT_SQL = _satellite_sql(
    "account_contact_sat", "account_contact_stage", ["kh_wallet_account", "ax_sub_sequence"],
    CONTACT_SAT_COLUMNS, False,
)
NEW_LINK_SAT_SQL = _satellite_sql(
    "txn_link_sat", "txn_stage", ["kh_wallet_transaction_detail"], LINK_SAT_COLUMNS, True
)
LINK_SAT_LOAD_COUNTS_SQL = _counts_sql("txn_link_sat", "txn_stage", ["kh_wallet_transaction_detail"], True)
MERCHANT_SAT_CHANGE_SET_SQL = _change_set_sql(
    "merchant_sat", "merchant_stage", ["kh_merchant"], MERCHANT_SAT_COLUMNS, False
)
MERCHANT_SAT_LOAD_COUNTS_SQL = (
    "SELECT target_table, 'sat' AS table_type, inserted, closed FROM (\n"
    + _counts_sql("merchant_sat", "merchant_stage", ["kh_merchant"], False)
    + "\n)"
)
DELETED_LINKS_SQL = (
    "SELECT t.kh_wallet_transaction_detail, t.ah_checksum, t.txn_status, t.ad_load_ts FROM txn_link_sat t\n"
    "WHERE t.ai_current_flag = 1 AND NOT EXISTS (\n"
    "  SELECT 1 FROM txn_stage s WHERE s.kh_wallet_transaction_detail = t.kh_wallet_transaction_detail)"
)
CHANGED_LINK_SAT_SQL = _satellite_sql(
    "txn_link_sat", "txn_stage", ["kh_wallet_transaction_detail"], LINK_SAT_COLUMNS, False
)
