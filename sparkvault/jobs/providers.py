"""Which provider serves each merchant, and which tariff applied when."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.time import utc_timestamp
from sparkvault.operators.audit import observe_counts
from sparkvault.operators.ordered import ordered_load
from sparkvault.operators.overlap import intervals, overlap_join, without_repeats
from sparkvault.plans.store import TableStore
from sparkvault.sources.tables import read_table

#: Rows of the feed loaded before this moment are in the vault; the others are changes yet to be loaded.
LOADED_UNTIL = "2026-07-01"


def merchant_provider_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New merchant-provider satellite: a merchant that moves to another provider closes its old link."""
    feed = read_table(spark, data_dir, "merchant_provider_feed")
    loaded = F.col("ad_load_ts") < utc_timestamp(LOADED_UNTIL)
    tagged = ordered_load(
        feed.where(loaded),
        feed.where(~loaded),
        keys=["kh_merchant"],
        content=["kh_merchant_provider", "ah_checksum"],
        order=["ad_load_ts", *[c for c in feed.columns if c not in ("ad_load_ts", "kh_merchant")]],
    )
    store = TableStore.for_run(spark, "merchant_provider_load")
    rows, seen = observe_counts(tagged, f"load-{uuid.uuid4().hex[:8]}")
    counts = lambda: {name: int(seen.get[name]) for name in ("inserted", "closed")}
    store.write_split("merchant_provider_sat", rows, F.col("ai_current_flag").eqNullSafe(1), counts=counts)
    return store.read("merchant_provider_sat")


def merchant_tariff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's provider and the provider's tariff over time, an interval for each state."""
    served = intervals(read_table(spark, data_dir, "merchant_provider_feed"), "kh_merchant", ["kh_provider"])
    rates = intervals(read_table(spark, data_dir, "merchant_sat"), "kh_merchant", ["commission_rate"]).select(
        F.col("kh_merchant").alias("kh_provider"), "valid_from", "valid_to", F.col("commission_rate").alias("fee_rate")
    )
    # Until its first tariff, and if it never has one, a provider's tariff is NULL.
    no_rate = F.lit(None).cast(rates.schema["fee_rate"].dataType)
    before = (
        served.groupBy("kh_provider")
        .agg(F.min("valid_from").alias("valid_from"))
        .join(rates.groupBy("kh_provider").agg(F.min("valid_from").alias("valid_to")), "kh_provider", "left")
        .where("valid_to IS NULL OR valid_from < valid_to")
        .withColumn("fee_rate", no_rate)
    )
    history = overlap_join(served, rates.unionByName(before), ["kh_provider"]).unionByName(
        served.where("kh_provider IS NULL").withColumn("fee_rate", no_rate)
    )
    store = TableStore.for_run(spark, "merchant_tariff_history")
    store.write("merchant_tariff", without_repeats(history, "kh_merchant", ["kh_provider", "fee_rate"]))
    return store.read("merchant_tariff")


# --- the same result stated in SQL -----------------------------------------

def _latest_before(table: str, key: str, moment: str, attribute: str, order: list[str]) -> str:
    ordered = ", ".join(f"{c} DESC NULLS LAST" for c in ["ad_load_ts", "ah_checksum", *order])
    return (
        f"(SELECT {attribute} FROM {table} x WHERE x.kh_merchant = {key} AND x.ad_load_ts <= {moment}"
        f" ORDER BY {ordered} LIMIT 1)"
    )


_FEED_ORDER = ["kh_merchant_provider", "kh_provider", "ai_current_flag", "contract_type", "as_record_source"]
_SAT_ORDER = ["ai_current_flag", "legal_name", "trade_name", "mcc", "city", "state_code", "status", "commission_rate", "as_record_source"]

MERCHANT_TARIFFS_SQL = f"""WITH moments AS (
  SELECT kh_merchant, ad_load_ts AS valid_from FROM merchant_provider_feed WHERE kh_merchant IS NOT NULL
  UNION
  SELECT f.kh_merchant, s.ad_load_ts FROM merchant_provider_feed f JOIN merchant_sat s ON s.kh_merchant = f.kh_provider
  WHERE f.kh_merchant IS NOT NULL AND s.ad_load_ts > f.ad_load_ts),
served AS (SELECT *, {_latest_before('merchant_provider_feed', 'm.kh_merchant', 'm.valid_from', 'kh_provider', _FEED_ORDER)} AS kh_provider
  FROM moments m),
rated AS (SELECT *, {_latest_before('merchant_sat', 'm.kh_provider', 'm.valid_from', 'commission_rate', _SAT_ORDER)} AS fee_rate FROM served m),
changes AS (SELECT *, lag(row(kh_provider, fee_rate)::VARCHAR) OVER (PARTITION BY kh_merchant ORDER BY valid_from) AS before FROM rated)
SELECT kh_merchant, valid_from, lead(valid_from) OVER (PARTITION BY kh_merchant ORDER BY valid_from) AS valid_to, kh_provider, fee_rate
FROM changes WHERE before IS NULL OR before <> row(kh_provider, fee_rate)::VARCHAR"""
