"""Staging and data-quality jobs over the staged sources and vault tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.conf import packaged_manifest
from sparkvault.functions.hashing import hash_text, vault_hash
from sparkvault.model import ControlColumns
from sparkvault.operators.checks import (
    all_present,
    key_overlap,
    missing_parents,
    repeated_keys,
    source_profile,
)
from sparkvault.plans.store import TableStore, new_run_root
from sparkvault.sources.tables import read_table

# Business columns of a merchant version, in checksum order.
MERCHANT_PAYLOAD = ["legal_name", "trade_name", "mcc", "city", "state_code", "status", "commission_rate"]


def merchant_checksum() -> "F.Column":
    """H over the merchant payload as stored; the rate is written with four decimals."""
    return vault_hash(*[hash_text(c, scale=4) if c == "commission_rate" else c for c in MERCHANT_PAYLOAD])


def merchant_hash_key() -> "F.Column":
    """H over the business key with outer spaces removed and letters upper-cased."""
    return vault_hash(F.upper(F.trim(F.col("merchant_code"))))


def stage_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hash key, checksum, flag and system of staged merchants from their business columns."""
    stage = read_table(spark, data_dir, "merchant_stage")
    return stage.select(
        "merchant_code",
        merchant_hash_key().alias("kh_merchant"),
        merchant_checksum().alias("ah_checksum"),
        F.lit(1).cast("int").alias("ai_current_flag"),
        F.col("ai_src_system").cast("int"),
    )


def checksum_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged merchant rows whose sent checksum is NULL or differs from their payload's."""
    stage = read_table(spark, data_dir, "merchant_stage").withColumn("expected", merchant_checksum())
    return stage.where(F.col("ah_checksum").isNull() | (F.col("ah_checksum") != F.col("expected"))).select(
        "kh_merchant", "merchant_code", "ah_checksum", "expected"
    )


def _vault_loads(spark: SparkSession):
    return [row.spec() for row in packaged_manifest("vault")]


def source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged source of every vault load: NULL and repeated keys, NULL checksums, bad system or flag."""
    controls = ControlColumns()
    frames = []
    for spec in _vault_loads(spark):
        source = read_table(spark, data_dir, spec.source_table)
        keys = [spec.source_key] + ([controls.sub_sequence] if len(spec.key_columns()) > 1 else [])
        profile = source_profile(
            source,
            keys,
            checksum=None if spec.table_type.insert_only else controls.checksum,
            system=controls.source_system if spec.table_type.insert_only else None,
            flag=None if spec.table_type.insert_only else controls.current_flag,
        )
        frames.append(profile.select(F.lit(spec.target_table).alias("target_table"), "*"))
    return _union(frames)


def stage_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, distinct keys and common keys of each staged source and its target, before loading."""
    frames = []
    for spec in _vault_loads(spark):
        keys = spec.key_columns()
        source = read_table(spark, data_dir, spec.source_table).withColumnRenamed(spec.source_key, spec.target_key)
        target = read_table(spark, data_dir, spec.target_table)
        frames.append(key_overlap(source, target, keys).select(F.lit(spec.target_table).alias("target_table"), "*"))
    return _union(frames)


def quarantine_rules() -> "F.Column":
    """First rule a staged transaction breaks, NULL when it is loadable."""
    week = F.lit(7 * 86_400_000_000)
    return (
        F.when(F.col("kh_wallet_transaction_detail").isNull(), "null_key")
        .when(F.col("ah_checksum").isNull(), "null_checksum")
        .when(F.col("ai_current_flag").isNull() | (F.col("ai_current_flag") != 1), "bad_flag")
        .when(F.col("ai_src_system").isNull() | ~F.col("ai_src_system").isin(1, 2), "bad_system")
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), "bad_amount")
        .when(F.unix_micros("ad_load_ts") - F.unix_micros("event_ts") > week, "late")
    )


def quarantine_bad_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged transactions into a clean staging table and a quarantine table with reasons."""
    judged = read_table(spark, data_dir, "txn_stage").withColumn("reason", quarantine_rules())
    store = TableStore(spark, new_run_root(spark, "quarantine_bad_stage_rows"))
    clean = store.write("txn_stage_clean", judged.where(F.col("reason").isNull()).drop("reason"))
    quarantined = store.write("txn_stage_quarantine", judged.where(F.col("reason").isNotNull()))
    cols = ["kh_wallet_transaction_detail", "transaction_id", "reason"]
    return (
        spark.read.parquet(clean).select(*cols[:2], F.lit(None).cast("string").alias("reason"))
        .unionByName(spark.read.parquet(quarantined).select(*cols))
    )


def duplicate_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction detail keys staged more than once, and whether their copies agree."""
    stage = read_table(spark, data_dir, "txn_stage").where(F.col("kh_wallet_transaction_detail").isNotNull())
    return (
        stage.groupBy("kh_wallet_transaction_detail")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.countDistinct("ah_checksum").cast("bigint").alias("n_checksums"),
            F.min("ad_load_ts").alias("first_load_ts"),
            F.max("ad_load_ts").alias("last_load_ts"),
        )
        .where(F.col("n_rows") >= 2)
    )


def hub_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant hub keys stored more than once for the same source system."""
    hub = read_table(spark, data_dir, "merchant_hub")
    return repeated_keys(hub, ["kh_merchant", "ai_src_system"], skip_null=["kh_merchant"])


def multiple_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satellite keys with more than one current version, in all three satellites."""
    frames = []
    for table, key, sub in [
        ("merchant_sat", "kh_merchant", None),
        ("account_contact_sat", "kh_wallet_account", "ax_sub_sequence"),
        ("txn_link_sat", "kh_wallet_transaction_detail", None),
    ]:
        keys = [key] + ([sub] if sub else [])
        current = read_table(spark, data_dir, table).where(F.col("ai_current_flag") == 1)
        counted = (
            current.where(all_present(keys))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_current"))
            .where(F.col("n_current") >= 2)
        )
        frames.append(
            counted.select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("hash_key"),
                (F.col(sub) if sub else F.lit(None)).cast("bigint").alias("sub_sequence"),
                "n_current",
            )
        )
    return _union(frames)


def orphan_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction links whose merchant or account parent has no hub row under any system."""
    link = read_table(spark, data_dir, "txn_link")
    frames = []
    for parent, key, hub in [("merchant", "kh_merchant", "merchant_hub"), ("account", "kh_wallet_account", "account_hub")]:
        orphans = missing_parents(link.select("kh_wallet_transaction_detail", key), read_table(spark, data_dir, hub), key, key)
        frames.append(
            orphans.select("kh_wallet_transaction_detail", F.lit(parent).alias("parent"), F.col(key).alias("parent_key"))
        )
    return _union(frames)


def satellite_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant satellite keys (NULL as one) that no merchant hub row carries."""
    per_key = (
        read_table(spark, data_dir, "merchant_sat")
        .groupBy("kh_merchant")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(F.col("ai_current_flag") == 1).cast("bigint").alias("n_current"),
        )
    )
    return missing_parents(per_key, read_table(spark, data_dir, "merchant_hub"), "kh_merchant", "kh_merchant")


def contact_member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contact slot of staged accounts against the vault's current slots: new, missing, changed, same."""
    keys = ["kh_wallet_account", "ax_sub_sequence"]
    stage = read_table(spark, data_dir, "account_contact_stage").where(F.col("kh_wallet_account").isNotNull())
    accounts = stage.select("kh_wallet_account").distinct()
    staged = stage.where(all_present(keys)).groupBy(*keys).agg(
        F.lit(True).alias("_staged"), F.min("ah_checksum").alias("_s_lo"), F.max("ah_checksum").alias("_s_hi")
    )
    current = (
        read_table(spark, data_dir, "account_contact_sat")
        .where((F.col("ai_current_flag") == 1) & all_present(keys))
        .join(accounts, "kh_wallet_account", "left_semi")
        .groupBy(*keys)
        .agg(F.lit(True).alias("_current"), F.min("ah_checksum").alias("_c_lo"), F.max("ah_checksum").alias("_c_hi"))
    )
    both = staged.join(current, keys, "full")
    all_equal = (F.col("_s_lo") == F.col("_s_hi")) & (F.col("_s_hi") == F.col("_c_lo")) & (F.col("_c_lo") == F.col("_c_hi"))
    differs = F.col("_s_lo").isNotNull() & F.col("_c_lo").isNotNull() & ~all_equal
    change = (
        F.when(F.col("_current").isNull(), "new")
        .when(F.col("_staged").isNull(), "missing")
        .when(differs, "changed")
        .otherwise("same")
    )
    return both.select(*keys, change.alias("change"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- the same results stated in SQL ---------------------------------------

def _h(*exprs: str) -> str:
    parts = [f"CASE WHEN ({e}) IS NULL THEN '-' ELSE CAST(length({e}) AS VARCHAR) || ':' || ({e}) END" for e in exprs]
    return f"md5(concat_ws('|', {', '.join(parts)}))"


_MERCHANT_CHECKSUM_SQL = _h(
    "legal_name", "trade_name", "mcc", "city", "state_code", "status", "CAST(CAST(commission_rate AS DECIMAL(38,4)) AS VARCHAR)"
)

STAGED_MERCHANT_HASHES_SQL = (
    f"SELECT merchant_code, {_h('upper(trim(merchant_code))')} AS kh_merchant, {_MERCHANT_CHECKSUM_SQL} AS ah_checksum,"
    " CAST(1 AS INTEGER) AS ai_current_flag, ai_src_system FROM merchant_stage"
)
WRONG_MERCHANT_CHECKSUMS_SQL = (
    f"SELECT kh_merchant, merchant_code, ah_checksum, expected FROM (SELECT *, {_MERCHANT_CHECKSUM_SQL} AS expected"
    " FROM merchant_stage) WHERE ah_checksum IS NULL OR ah_checksum <> expected"
)

_LOADS = [
    ("merchant_hub", "merchant_stage", "merchant_hub", ["kh_merchant"], True),
    ("account_hub", "account_stage", "account_hub", ["kh_wallet_account"], True),
    ("txn_link", "txn_stage", "txn_link", ["kh_wallet_transaction_detail"], True),
    ("merchant_same_as", "merchant_match_stage", "merchant_same_as", ["kh_merchant_same_as"], True),
    ("merchant_sat", "merchant_stage", "merchant_sat", ["kh_merchant"], False),
    ("account_contact_sat", "account_contact_stage", "account_contact_sat", ["kh_wallet_account", "ax_sub_sequence"], False),
    ("txn_link_sat", "txn_stage", "txn_link_sat", ["kh_wallet_transaction_detail"], False),
]


def _profile_sql(name: str, source: str, keys: list[str], insert_only: bool) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    k = ", ".join(keys)
    dup = f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT {k} FROM {source} WHERE {not_null} GROUP BY {k} HAVING count(*) >= 2))"
    nul = "CAST(NULL AS BIGINT)"
    cs = nul if insert_only else "CAST(count(*) FILTER (WHERE ah_checksum IS NULL) AS BIGINT)"
    sysc = "CAST(count(*) FILTER (WHERE ai_src_system IS NULL OR ai_src_system <> 1) AS BIGINT)" if insert_only else nul
    flag = nul if insert_only else "CAST(count(*) FILTER (WHERE ai_current_flag IS NULL OR ai_current_flag <> 1) AS BIGINT)"
    return (
        f"SELECT '{name}' AS target_table, CAST(count(*) AS BIGINT) AS rows,"
        f" CAST(count(*) FILTER (WHERE {null_key}) AS BIGINT) AS null_keys, {dup} AS duplicate_keys,"
        f" {cs} AS null_checksums, {sysc} AS bad_system, {flag} AS bad_flag FROM {source}"
    )


def _overlap_sql(name: str, source: str, target: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    s_keys = f"SELECT DISTINCT {k} FROM {source} WHERE {nn}"
    t_keys = f"SELECT DISTINCT {k} FROM {target} WHERE {nn}"
    return (
        f"SELECT '{name}' AS target_table, (SELECT CAST(count(*) AS BIGINT) FROM {source}) AS source_rows,"
        f" (SELECT CAST(count(*) AS BIGINT) FROM {target}) AS target_rows,"
        f" (SELECT CAST(count(*) AS BIGINT) FROM ({s_keys})) AS source_keys,"
        f" (SELECT CAST(count(*) AS BIGINT) FROM ({t_keys})) AS target_keys,"
        f" (SELECT CAST(count(*) AS BIGINT) FROM ({s_keys} INTERSECT {t_keys})) AS common_keys"
    )


SOURCE_PROFILES_SQL = "\nUNION ALL\n".join(_profile_sql(n, s, k, i) for n, s, _, k, i in _LOADS)
STAGE_TARGET_OVERLAP_SQL = "\nUNION ALL\n".join(_overlap_sql(n, s, t, k) for n, s, t, k, _ in _LOADS)

QUARANTINE_REASONS_SQL = """SELECT kh_wallet_transaction_detail, transaction_id,
  CASE WHEN kh_wallet_transaction_detail IS NULL THEN 'null_key'
       WHEN ah_checksum IS NULL THEN 'null_checksum'
       WHEN ai_current_flag IS NULL OR ai_current_flag <> 1 THEN 'bad_flag'
       WHEN ai_src_system IS NULL OR ai_src_system NOT IN (1, 2) THEN 'bad_system'
       WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
       WHEN ad_load_ts - event_ts > INTERVAL 7 DAY THEN 'late' END AS reason
FROM txn_stage"""

REPEATED_STAGE_KEYS_SQL = """SELECT kh_wallet_transaction_detail, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT ah_checksum) AS BIGINT) AS n_checksums, min(ad_load_ts) AS first_load_ts, max(ad_load_ts) AS last_load_ts
FROM txn_stage WHERE kh_wallet_transaction_detail IS NOT NULL
GROUP BY kh_wallet_transaction_detail HAVING count(*) >= 2"""

REPEATED_HUB_KEYS_SQL = """SELECT kh_merchant, ai_src_system, CAST(count(*) AS BIGINT) AS n_rows
FROM merchant_hub WHERE kh_merchant IS NOT NULL GROUP BY kh_merchant, ai_src_system HAVING count(*) >= 2"""

SEVERAL_CURRENT_VERSIONS_SQL = """SELECT 'merchant_sat' AS table_name, kh_merchant AS hash_key, CAST(NULL AS BIGINT) AS sub_sequence, CAST(count(*) AS BIGINT) AS n_current
FROM merchant_sat WHERE ai_current_flag = 1 AND kh_merchant IS NOT NULL GROUP BY kh_merchant HAVING count(*) >= 2
UNION ALL
SELECT 'account_contact_sat', kh_wallet_account, ax_sub_sequence, CAST(count(*) AS BIGINT)
FROM account_contact_sat WHERE ai_current_flag = 1 AND kh_wallet_account IS NOT NULL AND ax_sub_sequence IS NOT NULL
GROUP BY kh_wallet_account, ax_sub_sequence HAVING count(*) >= 2
UNION ALL
SELECT 'txn_link_sat', kh_wallet_transaction_detail, NULL, CAST(count(*) AS BIGINT)
FROM txn_link_sat WHERE ai_current_flag = 1 AND kh_wallet_transaction_detail IS NOT NULL
GROUP BY kh_wallet_transaction_detail HAVING count(*) >= 2"""

LINKS_WITHOUT_PARENT_SQL = """SELECT l.kh_wallet_transaction_detail, 'merchant' AS parent, l.kh_merchant AS parent_key FROM txn_link l
WHERE NOT EXISTS (SELECT 1 FROM merchant_hub h WHERE h.kh_merchant = l.kh_merchant)
UNION ALL
SELECT l.kh_wallet_transaction_detail, 'account', l.kh_wallet_account FROM txn_link l
WHERE NOT EXISTS (SELECT 1 FROM account_hub h WHERE h.kh_wallet_account = l.kh_wallet_account)"""

SATELLITE_KEYS_WITHOUT_HUB_SQL = """SELECT s.kh_merchant, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE s.ai_current_flag = 1) AS BIGINT) AS n_current
FROM merchant_sat s WHERE NOT EXISTS (SELECT 1 FROM merchant_hub h WHERE h.kh_merchant = s.kh_merchant)
GROUP BY s.kh_merchant"""

CONTACT_SLOT_CHANGES_SQL = """WITH acc AS (SELECT DISTINCT kh_wallet_account FROM account_contact_stage WHERE kh_wallet_account IS NOT NULL),
st AS (SELECT * FROM account_contact_stage WHERE kh_wallet_account IS NOT NULL AND ax_sub_sequence IS NOT NULL),
cu AS (SELECT * FROM account_contact_sat WHERE ai_current_flag = 1 AND ax_sub_sequence IS NOT NULL
       AND kh_wallet_account IN (SELECT kh_wallet_account FROM acc)),
slots AS (SELECT kh_wallet_account, ax_sub_sequence FROM st UNION SELECT kh_wallet_account, ax_sub_sequence FROM cu)
SELECT k.kh_wallet_account, k.ax_sub_sequence,
  CASE WHEN NOT EXISTS (SELECT 1 FROM cu WHERE cu.kh_wallet_account = k.kh_wallet_account AND cu.ax_sub_sequence = k.ax_sub_sequence) THEN 'new'
       WHEN NOT EXISTS (SELECT 1 FROM st WHERE st.kh_wallet_account = k.kh_wallet_account AND st.ax_sub_sequence = k.ax_sub_sequence) THEN 'missing'
       WHEN EXISTS (SELECT 1 FROM st JOIN cu ON st.kh_wallet_account = cu.kh_wallet_account AND st.ax_sub_sequence = cu.ax_sub_sequence
                    WHERE st.kh_wallet_account = k.kh_wallet_account AND st.ax_sub_sequence = k.ax_sub_sequence
                      AND st.ah_checksum <> cu.ah_checksum) THEN 'changed'
       ELSE 'same' END AS change
FROM slots k"""
