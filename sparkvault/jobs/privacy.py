"""Erase personal data from every version in the vault, and compare the vault with a copy of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.hashing import vault_hash
from sparkvault.operators.difference import differences, unpaired_rows
from sparkvault.plans.store import TableStore
from sparkvault.sources.tables import read_table

#: Satellites with personal data, and the columns that hold it; checksums are made from them.
PERSONAL = {
    "account_contact_sat": ["ah_checksum", "contact_value"],
    "account_location_sat": ["ah_checksum", "city", "postal_code"],
    "txn_link_sat": ["ah_checksum", "description", "device"],
}


def erased(satellite: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The satellite without the values of ``columns`` in rows of ``keys``, and the rows that lose any.

    Keys are matched with the satellite's first column.  The second table has
    the key, ``ad_load_ts`` and ``erased``: the columns that held a value, in
    the satellite's order.
    """
    key = satellite.columns[0]
    named = keys.select(F.col(keys.columns[0]).alias("_sv_key")).distinct().withColumn("_sv_named", F.lit(True))
    marked = satellite.join(named, F.col(key) == F.col("_sv_key"), "left")

    def cleared(column: str) -> Column:
        return F.when(F.col("_sv_named").isNull(), F.col(column)).alias(column)

    held = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in satellite.columns if c in columns]))
    lost = marked.where("_sv_named").select(F.col(key).alias("hash_key"), "ad_load_ts", held.alias("erased"))
    return marked.select(*[cleared(c) if c in columns else c for c in satellite.columns]), lost.where(F.size("erased") > 0)


def personal_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the personal data of minors from three satellites; report each row that lost a value."""
    minors = read_table(spark, data_dir, "account_stage").where(F.col("account_type") == "MINOR")
    accounts = minors.select(vault_hash(F.upper(F.trim("account_number"))).alias("kh_wallet_account")).distinct()
    payments = read_table(spark, data_dir, "txn_link").join(accounts, "kh_wallet_account", "left_semi")
    store = TableStore.for_run(spark, "personal_data_erasure")
    report = None
    for name, columns in PERSONAL.items():
        keys = payments.select("kh_wallet_transaction_detail") if name == "txn_link_sat" else accounts
        clean, lost = erased(read_table(spark, data_dir, name), keys, columns)
        store.write(name, clean)
        lost = lost.select(F.lit(name).alias("table_name"), "hash_key", "ad_load_ts", "erased")
        report = lost if report is None else report.unionByName(lost)
    return report


def copy_difference(spark: SparkSession, table: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Write the unpaired rows of a vault table and of its copy; return the differences by key."""
    store = TableStore.for_run(spark, "copy_difference")
    store.write("unpaired", unpaired_rows(table, copy, key))
    return differences(store.read("unpaired"), key, table.columns)


# --- the same results stated in SQL ---------------------------------------

def _erased_sql(table: str, key: str, keys: str, columns: list[str]) -> str:
    held = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '{c}' END" for c in columns)
    values = " OR ".join(f"{c} IS NOT NULL" for c in columns)
    return (
        f"SELECT '{table}' AS table_name, {key} AS hash_key, ad_load_ts, list_filter([{held}], lambda x: x IS NOT NULL) AS erased\n"
        f"FROM {table} WHERE {key} IN ({keys}) AND ({values})"
    )


_MINORS = (
    "SELECT md5(length(upper(trim(account_number))) || ':' || upper(trim(account_number))) FROM account_stage"
    " WHERE account_type = 'MINOR'"
)
ERASED_VALUES_SQL = "\nUNION ALL\n".join(
    [
        _erased_sql("account_contact_sat", "kh_wallet_account", _MINORS, ["ah_checksum", "contact_value"]),
        _erased_sql("account_location_sat", "kh_wallet_account", _MINORS, ["ah_checksum", "city", "postal_code"]),
        _erased_sql(
            "txn_link_sat", "kh_wallet_transaction_detail",
            f"SELECT kh_wallet_transaction_detail FROM txn_link WHERE kh_wallet_account IN ({_MINORS})",
            ["ah_checksum", "description", "device"],
        ),
    ]
)
