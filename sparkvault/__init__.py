"""sparkvault: load and query a Data Vault raw vault with Spark DataFrames.

Loaders turn a staged source and a target table into the target's next
version: insert-only for hubs, links and same-as links, checksum-versioned
(close and insert) for satellites, multi-active satellites and link
satellites.  Every loader is a plain DataFrame plan, so Catalyst prunes
columns, pushes filters into the Parquet scans and picks the join strategy.
"""

from sparkvault.model import ControlColumns, LoadSpec, TableType

__all__ = ["ControlColumns", "LoadSpec", "TableType"]
