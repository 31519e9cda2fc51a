"""Repair the history of all satellites of the wallet-payments vault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.operators.repair import repair_history
from sparkvault.plans.store import TableStore

SATELLITE_KEYS = {
    "merchant_sat": ["kh_merchant"],
    "account_contact_sat": ["kh_wallet_account", "ax_sub_sequence"],
    "account_location_sat": ["kh_wallet_account"],
    "account_financial_sat": ["kh_wallet_account"],
    "txn_link_sat": ["kh_wallet_transaction_detail"],
}


def satellite_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every satellite repaired, and its rows without a key to ``<table>_quarantine``; return the versions left."""
    store = TableStore.for_run(spark, "satellite_history_repair", base=data_dir)
    reports = []
    for name, keys in SATELLITE_KEYS.items():
        satellite = store.read(name)
        no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        store.write(f"{name}_quarantine", satellite.where(no_key))
        store.write(name, repair_history(satellite, keys))
        reports.append(
            store.read(name).select(
                F.lit(name).alias("table_name"),
                F.col(keys[0]).alias("hash_key"),
                (F.col(keys[1]) if len(keys) > 1 else F.lit(None)).cast("bigint").alias("sub_sequence"),
                "ad_load_ts",
                "ah_checksum",
                "ai_current_flag",
            )
        )
    return reduce(DataFrame.unionByName, reports)


# --- the same result stated in SQL ----------------------------------------

def _repaired_sql(table: str, keys: list[str]) -> str:
    key, order = ", ".join(keys), "ad_load_ts NULLS FIRST, ah_checksum NULLS FIRST"
    return f"""SELECT '{table}' AS table_name, {keys[0]} AS hash_key,
  CAST({keys[1] if len(keys) > 1 else 'NULL'} AS BIGINT) AS sub_sequence, ad_load_ts, ah_checksum,
  CAST(live AND row_number() OVER (PARTITION BY {key} ORDER BY n DESC) = 1 AS INT) AS ai_current_flag
FROM (
  SELECT *, bool_or(own) OVER (PARTITION BY {key}) AS live, row_number() OVER w AS n, lag(ah_checksum) OVER w AS before
  FROM (SELECT * EXCLUDE (ai_current_flag), bool_or(coalesce(ai_current_flag = 1, false)) AS own FROM {table}
    WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} GROUP BY ALL)
  WINDOW w AS (PARTITION BY {key} ORDER BY {order}))
WHERE ah_checksum IS NULL OR before IS NULL OR ah_checksum <> before"""


REPAIRED_VERSIONS_SQL = "\nUNION ALL\n".join(_repaired_sql(t, k) for t, k in SATELLITE_KEYS.items())
