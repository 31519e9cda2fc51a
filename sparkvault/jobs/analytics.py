"""Payment analytics over the staged transactions and the link satellite.

Transactions are first reduced to one staged row per transaction_id (the one
loaded last; ties by greatest checksum), an aggregate that Spark combines
map-side.  All further work is grouped aggregation, so a merchant carrying a
large share of all rows is pre-aggregated per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.latest import LATEST_TRANSACTIONS_SQL, latest_transactions
from sparkvault.functions.time import utc_date, utc_month
from sparkvault.sources.tables import read_table

_HOUR_MICROS = 3_600_000_000


def _latest(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return latest_transactions(read_table(spark, data_dir, "txn_stage"), columns)


def _peso_purchases(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    txn = _latest(spark, data_dir, ["txn_type", "txn_status", "currency", *columns])
    return txn.where(
        (F.col("txn_type") == "PURCHASE") & (F.col("txn_status") == "SETTLED") & (F.col("currency") == "MXN")
    )


def merchant_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled transaction count and exact amount per merchant, UTC event day and currency."""
    txn = _latest(spark, data_dir, ["kh_merchant", "event_ts", "currency", "txn_status", "amount"])
    return (
        txn.where(F.col("txn_status") == "SETTLED")
        .groupBy("kh_merchant", utc_date("event_ts").alias("event_date"), "currency")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"), F.sum("amount").cast("decimal(28,2)").alias("amount_sum"))
    )


def top_merchants_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the largest settled peso amount, ranked."""
    txn = _latest(spark, data_dir, ["kh_merchant", "currency", "txn_status", "amount"])
    totals = (
        txn.where((F.col("txn_status") == "SETTLED") & (F.col("currency") == "MXN"))
        .groupBy("kh_merchant")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("amount_sum"), F.count(F.lit(1)).cast("bigint").alias("n_txn"))
    )
    order = [F.col("amount_sum").desc_nulls_last(), F.col("kh_merchant").asc_nulls_last()]
    top = totals.orderBy(*order).limit(10)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "kh_merchant", "amount_sum", "n_txn"
    )


def account_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly settled peso purchase count, sum and largest amount per wallet account."""
    txn = _peso_purchases(spark, data_dir, ["kh_wallet_account", "event_ts", "amount"])
    return txn.groupBy("kh_wallet_account", utc_month("event_ts").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_txn"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_sum"),
        F.max("amount").alias("amount_max"),
    )


def late_arriving_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transaction rows loaded more than a day after their event, with the lag in hours."""
    lag = F.unix_micros("ad_load_ts") - F.unix_micros("event_ts")
    return (
        read_table(spark, data_dir, "txn_stage")
        .where(lag > F.lit(24 * _HOUR_MICROS))
        .select("transaction_id", "event_ts", "ad_load_ts", (lag / F.lit(float(_HOUR_MICROS))).alias("lag_hours"))
    )


def dispute_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled transactions that were disputed, per merchant."""
    txn = _latest(spark, data_dir, ["kh_merchant", "is_disputed"]).where(F.col("is_disputed").isNotNull())
    return txn.groupBy("kh_merchant").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_labelled"),
        F.count_if("is_disputed").cast("bigint").alias("n_disputed"),
    ).withColumn("dispute_rate", F.col("n_disputed") / F.col("n_labelled"))


def currency_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount of live transaction versions per currency and status."""
    return (
        read_table(spark, data_dir, "txn_link_sat")
        .where(F.col("ai_current_flag") == 1)
        .groupBy("currency", "txn_status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.sum("amount").cast("decimal(28,2)").alias("amount_sum"))
    )


def spend_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score of each settled peso purchase against its account's own purchases.

    Account statistics are an aggregate joined back to the purchases, so a
    very active account is combined map-side instead of windowed in one task.
    A spread of zero is recognised exactly (all amounts equal), not by a
    floating-point test.
    """
    txn = _peso_purchases(spark, data_dir, ["kh_wallet_account", "amount"])
    stats = txn.groupBy("kh_wallet_account").agg(
        F.count(F.lit(1)).alias("_sv_n"),
        F.avg(F.col("amount").cast("double")).alias("_sv_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("_sv_std"),
        F.min("amount").alias("_sv_lo"),
        F.max("amount").alias("_sv_hi"),
    )
    z = F.when(
        (F.col("_sv_n") >= 3) & (F.col("_sv_lo") != F.col("_sv_hi")),
        (F.col("amount").cast("double") - F.col("_sv_mean")) / F.col("_sv_std"),
    )
    stats = stats.withColumnRenamed("kh_wallet_account", "_sv_account")
    return txn.join(stats, F.col("kh_wallet_account").eqNullSafe(F.col("_sv_account")), "left").select(
        "transaction_id", "kh_wallet_account", "amount", z.alias("z")
    )


# --- the same results stated in SQL ---------------------------------------


MERCHANT_DAILY_VOLUME_SQL = f"""SELECT kh_merchant, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, currency,
  CAST(count(*) AS BIGINT) AS n_txn, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum
FROM ({LATEST_TRANSACTIONS_SQL}) WHERE txn_status = 'SETTLED' GROUP BY 1, 2, 3"""

TOP_MERCHANTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY amount_sum DESC, kh_merchant ASC NULLS LAST) AS INTEGER) AS rank,
  kh_merchant, amount_sum, n_txn FROM (
  SELECT kh_merchant, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum, CAST(count(*) AS BIGINT) AS n_txn
  FROM ({LATEST_TRANSACTIONS_SQL}) WHERE txn_status = 'SETTLED' AND currency = 'MXN' GROUP BY kh_merchant)
ORDER BY amount_sum DESC, kh_merchant ASC NULLS LAST LIMIT 10"""

ACCOUNT_MONTHLY_SPEND_SQL = f"""SELECT kh_wallet_account, CAST(date_trunc('month', CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS n_txn, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum, max(amount) AS amount_max
FROM ({LATEST_TRANSACTIONS_SQL}) WHERE txn_type = 'PURCHASE' AND txn_status = 'SETTLED' AND currency = 'MXN' GROUP BY 1, 2"""

LATE_TRANSACTIONS_SQL = """SELECT transaction_id, event_ts, ad_load_ts,
  (epoch_us(ad_load_ts) - epoch_us(event_ts)) / 3600000000.0 AS lag_hours
FROM txn_stage WHERE epoch_us(ad_load_ts) - epoch_us(event_ts) > 86400000000"""

DISPUTE_RATES_SQL = f"""SELECT kh_merchant, CAST(count(*) AS BIGINT) AS n_labelled,
  CAST(count(*) FILTER (WHERE is_disputed) AS BIGINT) AS n_disputed,
  count(*) FILTER (WHERE is_disputed) / count(*) AS dispute_rate
FROM ({LATEST_TRANSACTIONS_SQL}) WHERE is_disputed IS NOT NULL GROUP BY kh_merchant"""

LIVE_CURRENCY_STATUS_TOTALS_SQL = """SELECT currency, txn_status, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum
FROM txn_link_sat WHERE ai_current_flag = 1 GROUP BY currency, txn_status"""

SPEND_Z_SCORES_SQL = f"""WITH t AS (SELECT * FROM ({LATEST_TRANSACTIONS_SQL})
  WHERE txn_type = 'PURCHASE' AND txn_status = 'SETTLED' AND currency = 'MXN'),
s AS (SELECT kh_wallet_account, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS mean, stddev_pop(CAST(amount AS DOUBLE)) AS sd,
      min(amount) AS lo, max(amount) AS hi FROM t GROUP BY kh_wallet_account)
SELECT t.transaction_id, t.kh_wallet_account, t.amount,
  CASE WHEN s.n >= 3 AND s.lo <> s.hi THEN (CAST(t.amount AS DOUBLE) - s.mean) / s.sd END AS z
FROM t JOIN s ON s.kh_wallet_account IS NOT DISTINCT FROM t.kh_wallet_account"""
