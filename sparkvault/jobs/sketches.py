"""Approximate answers over the transactions, each within a stated error bound.

Distinct counts use HyperLogLog: per merchant a sketch that lists its values
while they are few, so small merchants are counted exactly and take little
memory, and per day ``approx_count_distinct`` with 1% relative standard
deviation.  Quantiles use the Greenwald-Khanna summary of
``percentile_approx``; both are mergeable partial aggregates, so each task
keeps a fixed-size sketch per group and the shuffle moves sketches, not rows.
Heavy merchants are found with an exact partial-aggregate count, which is as
cheap here and meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.time import utc_date
from sparkvault.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Binary logarithm of the registers of a merchant's sketch; 14 give a relative standard deviation of 0.8%.
SKETCH_BITS = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Share of all staged rows that makes a merchant heavy.
HEAVY_SHARE = 0.01


def approx_distinct_accounts_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct wallet accounts per merchant."""
    txn = read_table(spark, data_dir, "txn_stage").where(F.col("kh_merchant").isNotNull())
    return txn.groupBy("kh_merchant").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("kh_wallet_account", SKETCH_BITS)).cast("double").alias("approx_accounts")
    )


def approx_distinct_transactions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct transactions per UTC event day; re-sent copies count once."""
    txn = read_table(spark, data_dir, "txn_stage")
    return txn.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.approx_count_distinct("transaction_id", DISTINCT_RSD).cast("double").alias("approx_txns")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount of live versions per currency."""
    live = read_table(spark, data_dir, "txn_link_sat").where(F.col("ai_current_flag") == 1)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return live.groupBy("currency").agg(q.alias("_sv_q")).select(
        "currency",
        *[F.col("_sv_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants holding at least one percent of all staged transaction rows, with their share.

    The total is one scalar read back to the driver; the per-merchant counts
    stay distributed.
    """
    txn = read_table(spark, data_dir, "txn_stage").select("kh_merchant")
    total = txn.count()
    per_merchant = txn.where(F.col("kh_merchant").isNotNull()).groupBy("kh_merchant").agg(
        F.count(F.lit(1)).alias("_sv_n")
    )
    shares = per_merchant.select("kh_merchant", (F.col("_sv_n") / F.lit(max(total, 1))).alias("share"))
    return shares.where(F.col("share") >= HEAVY_SHARE)


# --- the same results stated in SQL ---------------------------------------

HEAVY_MERCHANT_SHARES_SQL = """SELECT kh_merchant, count(*) / (SELECT count(*) FROM txn_stage) AS share
FROM txn_stage WHERE kh_merchant IS NOT NULL GROUP BY kh_merchant
HAVING count(*) / (SELECT count(*) FROM txn_stage) >= 0.01"""
