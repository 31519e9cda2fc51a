"""Staged sources and vault tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Staged sources, each feeding one vault table.
STAGE_TABLES = [
    "merchant_stage",
    "merchant_match_stage",
    "account_stage",
    "account_contact_stage",
    "txn_stage",
]

# Vault tables: hubs, links, same-as link and satellites.
VAULT_TABLES = [
    "merchant_hub",
    "merchant_sat",
    "merchant_same_as",
    "account_hub",
    "account_contact_sat",
    "txn_link",
    "txn_link_sat",
]

# Every table in load-manifest order (source before its target).
ALL_TABLES = [
    "merchant_stage",
    "merchant_hub",
    "merchant_sat",
    "merchant_match_stage",
    "merchant_same_as",
    "account_stage",
    "account_hub",
    "account_contact_stage",
    "account_contact_sat",
    "txn_stage",
    "txn_link",
    "txn_link_sat",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
