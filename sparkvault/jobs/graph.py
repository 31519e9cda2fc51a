"""Graph jobs: duplicate-merchant groups and account-merchant components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.latest import LATEST_TRANSACTIONS_SQL, latest_transactions
from sparkvault.operators.graph import connected_components, with_component_size
from sparkvault.sources.tables import read_table


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def merchant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(kh_merchant, group_key, group_size)`` for every merchant on a same-as pair."""
    pairs = read_table(spark, data_dir, "merchant_same_as").select("kh_merchant_master", "kh_merchant_duplicate").unionByName(
        read_table(spark, data_dir, "merchant_match_stage").select("kh_merchant_master", "kh_merchant_duplicate")
    )
    comps = connected_components(pairs, "kh_merchant_master", "kh_merchant_duplicate", cut_lineage=_checkpoint)
    return with_component_size(comps).select(
        F.col("id").alias("kh_merchant"), F.col("component").alias("group_key"), F.col("component_size").alias("group_size")
    )


def same_as_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of duplicate-merchant pairs: each merchant mapped to its group's least key."""
    return merchant_groups(spark, data_dir)


def master_merchant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled peso volume per merchant group, duplicates resolved through the same-as pairs."""
    groups = merchant_groups(spark, data_dir).select("kh_merchant", "group_key")
    txn = latest_transactions(
        read_table(spark, data_dir, "txn_stage"), ["kh_merchant", "txn_status", "currency", "amount"]
    ).where((F.col("txn_status") == "SETTLED") & (F.col("currency") == "MXN") & F.col("kh_merchant").isNotNull())
    # Per merchant first: the group mapping then joins one row per merchant, not per transaction.
    per_merchant = txn.groupBy("kh_merchant").agg(
        F.count(F.lit(1)).alias("_sv_n"), F.sum("amount").alias("_sv_amount")
    )
    mapped = per_merchant.join(groups, "kh_merchant", "left").withColumn(
        "group_key", F.coalesce("group_key", "kh_merchant")
    )
    return mapped.groupBy("group_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_merchants"),
        F.sum("_sv_n").cast("bigint").alias("n_txn"),
        F.sum("_sv_amount").cast("decimal(28,2)").alias("amount_sum"),
    )


def account_merchant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and merchants connected through shared transactions, with component and size."""
    link = read_table(spark, data_dir, "txn_link")
    account = F.struct(F.col("kh_wallet_account").alias("key"), F.lit("account").alias("type"))
    merchant = F.struct(F.col("kh_merchant").alias("key"), F.lit("merchant").alias("type"))
    both = link.where(F.col("kh_wallet_account").isNotNull() & F.col("kh_merchant").isNotNull())
    edges = both.select(account.alias("src"), merchant.alias("dst"))
    # Nodes on rows missing the other end are isolated nodes: self-loops keep them.
    lone_accounts = link.where(F.col("kh_wallet_account").isNotNull()).select(account.alias("src"), account.alias("dst"))
    lone_merchants = link.where(F.col("kh_merchant").isNotNull()).select(merchant.alias("src"), merchant.alias("dst"))
    comps = connected_components(
        edges.unionByName(lone_accounts).unionByName(lone_merchants), cut_lineage=_checkpoint
    )
    return with_component_size(comps).select(
        F.col("id.key").alias("node_key"),
        F.col("id.type").alias("node_type"),
        F.col("component.key").alias("component"),
        "component_size",
    )


# --- the same results stated in SQL ---------------------------------------

_SAME_AS_REACH = """WITH RECURSIVE p AS (
  SELECT kh_merchant_master AS a, kh_merchant_duplicate AS b FROM merchant_same_as
  UNION ALL SELECT kh_merchant_master, kh_merchant_duplicate FROM merchant_match_stage),
e AS (SELECT a, b FROM p WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM p WHERE a IS NOT NULL AND b IS NOT NULL),
reach(node, r) AS (SELECT a, a FROM e UNION SELECT reach.node, e.b FROM reach JOIN e ON reach.r = e.a),
g AS (SELECT node, min(r) AS group_key FROM reach GROUP BY node)"""

MERCHANT_GROUPS_SQL = _SAME_AS_REACH + """
SELECT node AS kh_merchant, group_key, CAST(count(*) OVER (PARTITION BY group_key) AS BIGINT) AS group_size FROM g"""

MERCHANT_GROUP_VOLUME_SQL = _SAME_AS_REACH + """,
t AS (SELECT * FROM (""" + LATEST_TRANSACTIONS_SQL + """)
  WHERE txn_status = 'SETTLED' AND currency = 'MXN' AND kh_merchant IS NOT NULL)
SELECT coalesce(g.group_key, t.kh_merchant) AS group_key, CAST(count(DISTINCT t.kh_merchant) AS BIGINT) AS n_merchants,
  CAST(count(*) AS BIGINT) AS n_txn, CAST(sum(t.amount) AS DECIMAL(28,2)) AS amount_sum
FROM t LEFT JOIN g ON g.node = t.kh_merchant GROUP BY 1"""

ACCOUNT_MERCHANT_COMPONENTS_SQL = """WITH RECURSIVE n AS (
  SELECT DISTINCT kh_wallet_account AS k, 'account' AS t FROM txn_link WHERE kh_wallet_account IS NOT NULL
  UNION SELECT DISTINCT kh_merchant, 'merchant' FROM txn_link WHERE kh_merchant IS NOT NULL),
e AS (SELECT kh_wallet_account AS ak, 'account' AS at, kh_merchant AS bk, 'merchant' AS bt FROM txn_link
        WHERE kh_wallet_account IS NOT NULL AND kh_merchant IS NOT NULL
      UNION SELECT kh_merchant, 'merchant', kh_wallet_account, 'account' FROM txn_link
        WHERE kh_wallet_account IS NOT NULL AND kh_merchant IS NOT NULL),
reach(k, t, rk, rt) AS (SELECT k, t, k, t FROM n
  UNION SELECT reach.k, reach.t, e.bk, e.bt FROM reach JOIN e ON reach.rk = e.ak AND reach.rt = e.at),
c AS (SELECT k, t, min(rk) AS component FROM reach GROUP BY k, t)
SELECT k AS node_key, t AS node_type, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size FROM c"""
