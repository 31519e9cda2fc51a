"""Readers for staged sources, vault tables and load manifests."""

from sparkvault.sources.tables import STAGE_TABLES, VAULT_TABLES, read_table, table_path

__all__ = ["STAGE_TABLES", "VAULT_TABLES", "read_table", "table_path"]
