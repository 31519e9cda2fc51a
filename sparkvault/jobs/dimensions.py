"""Account dimension and transaction facts, built from the vault for reporting.

The dimension joins the account's separately loaded satellites into one history;
the facts look up each transaction's account as it was when the transaction
happened, however late either was loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.latest import LATEST_TRANSACTIONS_SQL, latest_transactions
from sparkvault.plans.store import TableStore
from sparkvault.sources.tables import read_table

LOCATION = ["city", "state_code", "postal_code"]
FINANCES = ["account_level", "credit_limit", "risk_band"]


def merged_history(satellites: dict[str, tuple[DataFrame, list[str]]], key: str, load_ts: str = "ad_load_ts") -> DataFrame:
    """One history per key from several satellites: ``key``, ``valid_from``, ``valid_to`` and all attributes.

    ``satellites`` gives each satellite and its attributes by a name of its
    own.  A satellite's version holds from its load to the next one; of
    versions loaded together the one with the greatest checksum, then
    attributes, holds.  Loads that change no attribute start no interval.  Rows
    without a key or load time are left out.
    """
    moments = None
    for name, (satellite, attributes) in satellites.items():
        version = F.struct("ah_checksum", *attributes)
        rows = satellite.where(F.col(key).isNotNull() & F.col(load_ts).isNotNull()).select(
            key, F.col(load_ts).alias("valid_from"), version.alias(name)
        )
        moments = rows if moments is None else moments.unionByName(rows, allowMissingColumns=True)
    # One row for each load time of a key, so the windows sort no repeats.
    loads = moments.groupBy(key, "valid_from").agg(*[F.max(name).alias(name) for name in satellites])
    by_time = Window.partitionBy(key).orderBy("valid_from")
    in_force = loads.select(key, "valid_from", *[F.last(name, ignorenulls=True).over(by_time).alias(name) for name in satellites])
    state = F.struct(*[F.col(f"{name}.{a}").alias(a) for name, (_, attributes) in satellites.items() for a in attributes])
    return (
        in_force.select(key, "valid_from", state.alias("state"))
        .withColumn("before", F.lag("state").over(by_time))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .select(key, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "state.*")
    )


def _account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_history(
        {
            "location": (read_table(spark, data_dir, "account_location_sat"), LOCATION),
            "finances": (read_table(spark, data_dir, "account_financial_sat"), FINANCES),
        },
        "kh_wallet_account",
    )


def account_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account dimension: one gapless history per account from its location and financial satellites."""
    store = TableStore.for_run(spark, "account_dimension_history")
    store.write("account_dimension", _account_history(spark, data_dir))
    return store.read("account_dimension")


def transaction_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction facts, each with its account's attributes as they were when it happened."""
    store = TableStore.for_run(spark, "transaction_fact_load")
    accounts = _account_history(spark, data_dir).select(
        F.col("kh_wallet_account").alias("account"), "valid_from", "valid_to", "state_code", "account_level", "risk_band"
    )
    transactions = latest_transactions(
        read_table(spark, data_dir, "txn_stage"),
        ["kh_wallet_account", "kh_merchant", "event_ts", "amount", "currency", "txn_status"],
    )
    then = (
        (F.col("kh_wallet_account") == F.col("account"))
        & (F.col("valid_from") <= F.col("event_ts"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("event_ts")))
    )
    facts = transactions.join(accounts, then, "left").select(
        "transaction_id", "kh_wallet_account", "kh_merchant", "event_ts", "amount", "currency", "txn_status",
        "state_code", "account_level", "risk_band",
    )
    store.write("transaction_fact", facts)
    return store.read("transaction_fact")


# --- the same results stated in SQL ---------------------------------------

def _in_force_sql(table: str, attributes: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["ad_load_ts", "ah_checksum", *attributes])
    return (
        f"LEFT JOIN LATERAL (SELECT {', '.join(attributes)} FROM {table} s WHERE s.kh_wallet_account = m.kh_wallet_account"
        f" AND s.ad_load_ts <= m.valid_from ORDER BY {order} LIMIT 1) ON true"
    )


ACCOUNT_HISTORY_SQL = f"""WITH m AS (
  SELECT kh_wallet_account, ad_load_ts AS valid_from FROM account_location_sat
  UNION SELECT kh_wallet_account, ad_load_ts FROM account_financial_sat),
v AS (SELECT m.*, {', '.join(LOCATION + FINANCES)} FROM m
  {_in_force_sql('account_location_sat', LOCATION)}
  {_in_force_sql('account_financial_sat', FINANCES)}
  WHERE m.kh_wallet_account IS NOT NULL AND m.valid_from IS NOT NULL),
c AS (SELECT *, row({', '.join(LOCATION + FINANCES)})::VARCHAR AS state FROM v),
d AS (SELECT *, lag(state) OVER (PARTITION BY kh_wallet_account ORDER BY valid_from) AS before FROM c)
SELECT kh_wallet_account, valid_from, lead(valid_from) OVER (PARTITION BY kh_wallet_account ORDER BY valid_from) AS valid_to,
  {', '.join(LOCATION + FINANCES)}
FROM d WHERE before IS NULL OR before <> state"""

TRANSACTION_FACTS_SQL = f"""SELECT t.transaction_id, t.kh_wallet_account, t.kh_merchant, t.event_ts, t.amount, t.currency,
  t.txn_status, a.state_code, a.account_level, a.risk_band
FROM ({LATEST_TRANSACTIONS_SQL}) t LEFT JOIN ({ACCOUNT_HISTORY_SQL}) a
  ON a.kh_wallet_account = t.kh_wallet_account AND a.valid_from <= t.event_ts
  AND (a.valid_to IS NULL OR a.valid_to > t.event_ts)"""
