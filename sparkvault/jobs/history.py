"""Reporting over the vault: current views, point-in-time reads and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.latest import least_per_key
from sparkvault.functions.time import utc_date, utc_timestamp
from sparkvault.operators.history import effectivity_ranges, repeated_checksums, version_as_of, version_numbers
from sparkvault.sources.tables import ALL_TABLES, read_table

# Moments the point-in-time reports are taken at (UTC).
MERCHANT_AS_OF = "2025-06-01 00:00:00"
LINK_AS_OF = "2026-03-01 00:00:00"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live versions of the merchant satellite."""
    return read_table(spark, data_dir, "merchant_sat").where(F.col("ai_current_flag") == 1)


def merchant_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per merchant hub key with its codes, systems and live satellite attributes."""
    hub = read_table(spark, data_dir, "merchant_hub").where(F.col("kh_merchant").isNotNull())
    keys = hub.groupBy("kh_merchant").agg(
        F.min("merchant_code").alias("merchant_code"),
        F.array_sort(F.collect_set("ai_src_system")).alias("systems"),
    )
    current = read_table(spark, data_dir, "merchant_sat").where(
        (F.col("ai_current_flag") == 1) & F.col("kh_merchant").isNotNull()
    )
    live = current.groupBy("kh_merchant").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_current"),
        F.max_by(
            F.struct("legal_name", "status", "city", "commission_rate"), F.struct("ad_load_ts", "ah_checksum")
        ).alias("_sv_live"),
    )
    return keys.join(live, "kh_merchant", "left").select(
        "kh_merchant",
        "merchant_code",
        "systems",
        F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
        *[F.col(f"_sv_live.{c}").alias(c) for c in ["legal_name", "status", "city", "commission_rate"]],
    )


def account_contact_current_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wallet account's current contact slots as one nested row."""
    current = read_table(spark, data_dir, "account_contact_sat").where(
        (F.col("ai_current_flag") == 1) & F.col("kh_wallet_account").isNotNull()
    )
    ordered = F.struct(
        F.col("ax_sub_sequence").isNull().alias("a"),
        F.col("ax_sub_sequence").alias("b"),
        F.col("contact_value").isNull().alias("c"),
        F.col("contact_value").alias("d"),
        F.col("contact_type").alias("e"),
    )
    grouped = current.groupBy("kh_wallet_account").agg(
        F.array_sort(F.collect_list(ordered)).alias("_sv_slots"),
        F.countDistinct("ax_sub_sequence").cast("bigint").alias("n_slots"),
    )
    contacts = F.transform(
        "_sv_slots",
        lambda s: F.struct(
            s["b"].alias("sub_sequence"), s["e"].alias("contact_type"), s["d"].alias("contact_value")
        ),
    )
    return grouped.select("kh_wallet_account", contacts.alias("contacts"), "n_slots")


def merchant_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each merchant hub key, the satellite version in force at the report moment."""
    keys = read_table(spark, data_dir, "merchant_hub").where(F.col("kh_merchant").isNotNull()).select("kh_merchant").distinct()
    versions = version_as_of(read_table(spark, data_dir, "merchant_sat"), "kh_merchant", utc_timestamp(MERCHANT_AS_OF))
    return keys.join(
        versions.select("kh_merchant", F.col("ad_load_ts").alias("sat_load_ts"), "ah_checksum", "status"),
        "kh_merchant",
        "left",
    )


def satellite_effectivity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant satellite version with the interval in which it was the latest loaded."""
    return effectivity_ranges(read_table(spark, data_dir, "merchant_sat"), "kh_merchant").select(
        "kh_merchant", "ah_checksum", "ai_current_flag", F.col("ad_load_ts").alias("valid_from"), "valid_to"
    )


def satellite_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version number of each link-satellite row by load time, and the key's number of versions."""
    return version_numbers(read_table(spark, data_dir, "txn_link_sat"), "kh_wallet_transaction_detail").select(
        "kh_wallet_transaction_detail", "ad_load_ts", "ah_checksum", "version_no", "n_versions"
    )


def transaction_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction link with its account and merchant business keys and its live status.

    The link row used is the earliest loaded, then least merchant key, then
    least account key (NULLs last), so repeated links give one answer.
    """
    link = read_table(spark, data_dir, "txn_link").where(F.col("kh_wallet_transaction_detail").isNotNull())
    first = least_per_key(
        link.select("kh_wallet_transaction_detail", "ad_load_ts", "kh_merchant", "kh_wallet_account"),
        ["kh_wallet_transaction_detail"],
        ["ad_load_ts", "kh_merchant", "kh_wallet_account"],
    )
    accounts = read_table(spark, data_dir, "account_hub").groupBy("kh_wallet_account").agg(
        F.min("account_number").alias("account_number")
    )
    merchants = read_table(spark, data_dir, "merchant_hub").groupBy("kh_merchant").agg(
        F.min("merchant_code").alias("merchant_code")
    )
    current = read_table(spark, data_dir, "txn_link_sat").where(
        (F.col("ai_current_flag") == 1) & F.col("kh_wallet_transaction_detail").isNotNull()
    )
    live = current.groupBy("kh_wallet_transaction_detail").agg(
        F.max(F.struct("ad_load_ts", "ah_checksum", "txn_status", "amount")).alias("_sv_live")
    )
    return (
        first.join(accounts, "kh_wallet_account", "left")
        .join(merchants, "kh_merchant", "left")
        .join(live, "kh_wallet_transaction_detail", "left")
        .select(
            "kh_wallet_transaction_detail",
            "kh_wallet_account",
            "kh_merchant",
            "account_number",
            "merchant_code",
            F.col("_sv_live.txn_status").alias("txn_status"),
            F.col("_sv_live.amount").alias("amount"),
        )
    )


def link_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link satellite as it stood at the report moment, one version per transaction."""
    versions = version_as_of(
        read_table(spark, data_dir, "txn_link_sat"), "kh_wallet_transaction_detail", utc_timestamp(LINK_AS_OF)
    )
    return versions.select("kh_wallet_transaction_detail", "ad_load_ts", "txn_status", "amount")


def hub_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and from which system each merchant key first entered the hub."""
    hub = read_table(spark, data_dir, "merchant_hub").where(F.col("kh_merchant").isNotNull())
    first = F.min(F.struct("ad_load_ts", F.col("ai_src_system").isNull().alias("n"), "ai_src_system"))
    return hub.groupBy("kh_merchant").agg(
        first.alias("_sv_first"), F.countDistinct("ai_src_system").cast("bigint").alias("n_systems")
    ).select(
        "kh_merchant",
        F.col("_sv_first.ad_load_ts").alias("first_load_ts"),
        F.col("_sv_first.ai_src_system").alias("first_system"),
        "n_systems",
    )


def multi_system_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet accounts that the hub holds under two or more source systems."""
    hub = read_table(spark, data_dir, "account_hub").where(F.col("kh_wallet_account").isNotNull())
    return (
        hub.groupBy("kh_wallet_account")
        .agg(
            F.array_sort(F.collect_set("ai_src_system")).alias("systems"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
        .where(F.size("systems") >= 2)
    )


def redundant_satellite_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant versions repeating the checksum of the version loaded just before them."""
    return repeated_checksums(read_table(spark, data_dir, "merchant_sat"), "kh_merchant").select(
        "kh_merchant", "ad_load_ts", "ah_checksum"
    )


def hub_system_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys per source system in every hub and link."""
    frames = []
    for table in ["merchant_hub", "account_hub", "txn_link", "merchant_same_as"]:
        df = read_table(spark, data_dir, table)
        key = df.columns[0]
        frames.append(
            df.groupBy("ai_src_system")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.countDistinct(key).cast("bigint").alias("keys"))
            .select(F.lit(table).alias("table_name"), "ai_src_system", "rows", "keys")
        )
    return _union(frames)


def vault_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, NULL and distinct first-column keys, and load-time range of every staged and vault table."""
    frames = []
    for table in ALL_TABLES:
        df = read_table(spark, data_dir, table)
        key = df.columns[0]
        frames.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_if(F.col(key).isNull()).cast("bigint").alias("null_keys"),
                F.countDistinct(key).cast("bigint").alias("distinct_keys"),
                F.min("ad_load_ts").alias("min_load_ts"),
                F.max("ad_load_ts").alias("max_load_ts"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return _union(frames)


def satellite_daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions loaded per UTC day into the merchant and link satellites, and how many are still live."""
    frames = []
    for table in ["merchant_sat", "txn_link_sat"]:
        frames.append(
            read_table(spark, data_dir, table)
            .groupBy(utc_date("ad_load_ts").alias("load_date"))
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("versions"),
                F.count_if(F.col("ai_current_flag") == 1).cast("bigint").alias("still_current"),
            )
            .select(F.lit(table).alias("table_name"), "load_date", "versions", "still_current")
        )
    return _union(frames)


# --- the same results stated in SQL ---------------------------------------

LIVE_MERCHANT_VERSIONS_SQL = "SELECT * FROM merchant_sat WHERE ai_current_flag = 1"

MERCHANT_CURRENT_VIEW_SQL = """WITH k AS (
  SELECT kh_merchant, min(merchant_code) AS merchant_code,
         list_sort(list(DISTINCT ai_src_system) FILTER (WHERE ai_src_system IS NOT NULL)) AS systems
  FROM merchant_hub WHERE kh_merchant IS NOT NULL GROUP BY kh_merchant),
c AS (SELECT * FROM merchant_sat WHERE ai_current_flag = 1),
pick AS (SELECT *, row_number() OVER (PARTITION BY kh_merchant ORDER BY ad_load_ts DESC, ah_checksum DESC NULLS LAST) AS rn FROM c)
SELECT k.kh_merchant, k.merchant_code, coalesce(k.systems, []) AS systems,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE c.kh_merchant = k.kh_merchant) AS n_current,
  p.legal_name, p.status, p.city, p.commission_rate
FROM k LEFT JOIN pick p ON p.kh_merchant = k.kh_merchant AND p.rn = 1"""

CONTACT_SETS_SQL = """SELECT kh_wallet_account,
  list({'sub_sequence': ax_sub_sequence, 'contact_type': contact_type, 'contact_value': contact_value}
       ORDER BY ax_sub_sequence NULLS LAST, contact_value NULLS LAST, contact_type) AS contacts,
  CAST(count(DISTINCT ax_sub_sequence) AS BIGINT) AS n_slots
FROM account_contact_sat WHERE ai_current_flag = 1 AND kh_wallet_account IS NOT NULL GROUP BY kh_wallet_account"""

MERCHANT_VERSION_AS_OF_SQL = f"""WITH k AS (SELECT DISTINCT kh_merchant FROM merchant_hub WHERE kh_merchant IS NOT NULL),
v AS (SELECT *, row_number() OVER (PARTITION BY kh_merchant ORDER BY ad_load_ts DESC, ah_checksum DESC NULLS LAST) AS rn
      FROM merchant_sat WHERE ad_load_ts <= TIMESTAMPTZ '{MERCHANT_AS_OF}+00')
SELECT k.kh_merchant, v.ad_load_ts AS sat_load_ts, v.ah_checksum, v.status FROM k LEFT JOIN v ON v.kh_merchant = k.kh_merchant AND v.rn = 1"""

EFFECTIVITY_RANGES_SQL = """SELECT s.kh_merchant, s.ah_checksum, s.ai_current_flag, s.ad_load_ts AS valid_from,
  (SELECT min(n.ad_load_ts) FROM merchant_sat n WHERE n.kh_merchant = s.kh_merchant AND n.ad_load_ts > s.ad_load_ts) AS valid_to
FROM merchant_sat s WHERE s.kh_merchant IS NOT NULL"""

LINK_VERSION_NUMBERS_SQL = """SELECT s.kh_wallet_transaction_detail, s.ad_load_ts, s.ah_checksum,
  CAST(1 + (SELECT count(DISTINCT e.ad_load_ts) FROM txn_link_sat e WHERE e.kh_wallet_transaction_detail = s.kh_wallet_transaction_detail AND e.ad_load_ts < s.ad_load_ts) AS INTEGER) AS version_no,
  CAST((SELECT count(DISTINCT e.ad_load_ts) FROM txn_link_sat e WHERE e.kh_wallet_transaction_detail = s.kh_wallet_transaction_detail) AS INTEGER) AS n_versions
FROM txn_link_sat s WHERE s.kh_wallet_transaction_detail IS NOT NULL"""

TRANSACTION_BRIDGE_SQL = """WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY kh_wallet_transaction_detail ORDER BY ad_load_ts, kh_merchant NULLS LAST, kh_wallet_account NULLS LAST) AS rn
  FROM txn_link WHERE kh_wallet_transaction_detail IS NOT NULL),
live AS (
  SELECT *, row_number() OVER (PARTITION BY kh_wallet_transaction_detail ORDER BY ad_load_ts DESC, ah_checksum DESC NULLS LAST, txn_status DESC NULLS LAST, amount DESC) AS rn
  FROM txn_link_sat WHERE ai_current_flag = 1)
SELECT f.kh_wallet_transaction_detail, f.kh_wallet_account, f.kh_merchant,
  (SELECT min(a.account_number) FROM account_hub a WHERE a.kh_wallet_account = f.kh_wallet_account) AS account_number,
  (SELECT min(m.merchant_code) FROM merchant_hub m WHERE m.kh_merchant = f.kh_merchant) AS merchant_code,
  l.txn_status, l.amount
FROM f LEFT JOIN live l ON l.kh_wallet_transaction_detail = f.kh_wallet_transaction_detail AND l.rn = 1
WHERE f.rn = 1"""

LINK_SNAPSHOT_AS_OF_SQL = f"""SELECT kh_wallet_transaction_detail, ad_load_ts, txn_status, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY kh_wallet_transaction_detail ORDER BY ad_load_ts DESC, ah_checksum DESC NULLS LAST) AS rn
  FROM txn_link_sat WHERE kh_wallet_transaction_detail IS NOT NULL AND ad_load_ts <= TIMESTAMPTZ '{LINK_AS_OF}+00') WHERE rn = 1"""

HUB_FIRST_SEEN_SQL = """WITH f AS (
  SELECT kh_merchant, ad_load_ts, ai_src_system,
    row_number() OVER (PARTITION BY kh_merchant ORDER BY ad_load_ts, ai_src_system NULLS LAST) AS rn
  FROM merchant_hub WHERE kh_merchant IS NOT NULL)
SELECT f.kh_merchant, f.ad_load_ts AS first_load_ts, f.ai_src_system AS first_system,
  (SELECT CAST(count(DISTINCT h.ai_src_system) AS BIGINT) FROM merchant_hub h WHERE h.kh_merchant = f.kh_merchant) AS n_systems
FROM f WHERE rn = 1"""

MULTI_SYSTEM_ACCOUNTS_SQL = """SELECT kh_wallet_account, list_sort(list(DISTINCT ai_src_system) FILTER (WHERE ai_src_system IS NOT NULL)) AS systems,
  CAST(count(*) AS BIGINT) AS n_rows
FROM account_hub WHERE kh_wallet_account IS NOT NULL GROUP BY kh_wallet_account HAVING count(DISTINCT ai_src_system) >= 2"""

REDUNDANT_VERSIONS_SQL = """SELECT s.kh_merchant, s.ad_load_ts, s.ah_checksum FROM merchant_sat s
WHERE s.kh_merchant IS NOT NULL AND s.ah_checksum IS NOT NULL AND EXISTS (
  SELECT 1 FROM merchant_sat p WHERE p.kh_merchant = s.kh_merchant AND p.ah_checksum = s.ah_checksum
    AND p.ad_load_ts = (SELECT max(q.ad_load_ts) FROM merchant_sat q WHERE q.kh_merchant = s.kh_merchant AND q.ad_load_ts < s.ad_load_ts))"""

HUB_SYSTEM_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, ai_src_system, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT {k}) AS BIGINT) AS keys FROM {t} GROUP BY ai_src_system"
    for t, k in [
        ("merchant_hub", "kh_merchant"),
        ("account_hub", "kh_wallet_account"),
        ("txn_link", "kh_wallet_transaction_detail"),
        ("merchant_same_as", "kh_merchant_same_as"),
    ]
)

_FIRST_COLUMNS = {
    "merchant_stage": "kh_merchant", "merchant_hub": "kh_merchant", "merchant_sat": "kh_merchant",
    "merchant_match_stage": "kh_merchant_same_as", "merchant_same_as": "kh_merchant_same_as",
    "account_stage": "kh_wallet_account", "account_hub": "kh_wallet_account",
    "account_contact_stage": "kh_wallet_account", "account_contact_sat": "kh_wallet_account",
    "txn_stage": "kh_wallet_transaction_detail", "txn_link": "kh_wallet_transaction_detail",
    "txn_link_sat": "kh_wallet_transaction_detail",
}
VAULT_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_keys,"
    f" CAST(count(DISTINCT {k}) AS BIGINT) AS distinct_keys, min(ad_load_ts) AS min_load_ts, max(ad_load_ts) AS max_load_ts FROM {t}"
    for t, k in _FIRST_COLUMNS.items()
)

SATELLITE_DAILY_LOADS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(ad_load_ts AT TIME ZONE 'UTC' AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS versions,"
    f" CAST(count(*) FILTER (WHERE ai_current_flag = 1) AS BIGINT) AS still_current FROM {t} GROUP BY 2"
    for t in ["merchant_sat", "txn_link_sat"]
)
