"""Settled payment volume per day, month and overall, from daily summaries that add up.

Each day's summary holds counts, sums and sketches.  Sketches of days can be
merged, so every coarser level is answered from the summaries, however many
transactions there are, and a new day adds only its own rows to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.latest import latest_transactions
from sparkvault.functions.time import utc_date
from sparkvault.plans.store import TableStore
from sparkvault.sources.tables import read_table

#: 2**14 registers: distinct counts have a relative standard deviation of 0.8 %.
DISTINCT_BITS = 14
#: Size of a quantile sketch: the rank of a quantile is off by about 0.3 % of the rows.
QUANTILE_SIZE = 1000


def daily_summaries(transactions: DataFrame) -> DataFrame:
    """One row per UTC day, currency and type: ``n_txn``, ``amount_sum`` and sketches of accounts and amounts."""
    return transactions.groupBy(utc_date("event_ts").alias("day"), "currency", "txn_type").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_sum"),
        F.hll_sketch_agg("kh_wallet_account", DISTINCT_BITS).alias("accounts"),
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("bigint"), QUANTILE_SIZE).alias("cents"),
    )


def volume_cube(summaries: DataFrame) -> DataFrame:
    """Every level from daily summaries: each period by currency and type, by either, and in all."""
    starts = {"day": F.col("day"), "month": F.trunc("day", "month"), "all": F.lit(None).cast("date")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()])
    period = [F.col("period"), F.col("period_start")]
    currency, kind = F.col("currency"), F.col("txn_type")
    levels = [[*period, currency, kind], [*period, currency], [*period, kind], period]
    merged = (
        summaries.select(F.inline(periods), *[c for c in summaries.columns if c != "day"])
        .groupingSets(levels, *period, currency, kind)
        .agg(
            (F.grouping("currency") == 0).alias("by_currency"),
            (F.grouping("txn_type") == 0).alias("by_type"),
            F.sum("n_txn").alias("n_txn"),
            F.sum("amount_sum").cast("decimal(28,2)").alias("amount_sum"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias("approx_accounts"),
            F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("cents"), F.lit(0.5)).alias("median_cents"),
        )
    )
    return merged.select(
        "period", "period_start", "by_currency", "currency", "by_type", "txn_type", "n_txn", "amount_sum", "approx_accounts",
        (F.col("median_cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("approx_median"),
    )


def transaction_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled volume, active accounts and median amount per day, month and overall, by currency and type."""
    columns = ["kh_wallet_account", "event_ts", "amount", "currency", "txn_status", "txn_type"]
    settled = latest_transactions(read_table(spark, data_dir, "txn_stage"), columns).where(F.col("txn_status") == "SETTLED")
    store = TableStore.for_run(spark, "transaction_volume_cube")
    store.write("daily_volume", daily_summaries(settled))
    return volume_cube(store.read("daily_volume"))


# --- the exact columns stated in SQL, with bounds of the others -------------

VOLUME_CUBE_SQL = """WITH t AS (
  SELECT *, CAST(event_ts AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ad_load_ts DESC, ah_checksum DESC NULLS LAST,
      is_disputed DESC NULLS LAST, kh_merchant DESC NULLS LAST, kh_wallet_account DESC NULLS LAST, event_ts DESC, amount DESC,
      currency DESC NULLS LAST, txn_status DESC NULLS LAST, txn_type DESC NULLS LAST) AS rn FROM txn_stage)
  WHERE rn = 1 AND txn_status = 'SETTLED'),
p AS (SELECT 'day' AS period, day AS period_start, * FROM t
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM t
  UNION ALL SELECT 'all', NULL, * FROM t)
SELECT period, period_start, grouping(currency) = 0 AS by_currency, currency, grouping(txn_type) = 0 AS by_type, txn_type,
  count(*) AS n_txn, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum, count(DISTINCT kh_wallet_account) AS accounts,
  quantile_disc(amount, 0.48) AS least_median, quantile_disc(amount, 0.52) AS greatest_median
FROM p GROUP BY GROUPING SETS ((period, period_start, currency, txn_type), (period, period_start, currency),
  (period, period_start, txn_type), (period, period_start))"""
