"""Vault tables in Spark's catalog, as source and target of the same loads as tables in folders.

Names are ``dataset.table``, and a table counts only under its own dataset.
Hubs and links are appended to.  A satellite's next version is written as a
table of its own, which then takes over the name; the version before it stays
as ``<table>__before_<load>`` until someone drops it.  Each load's counts are
kept as a property of the table, so that a run can be resumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkvault.plans.store import Counts, Version

_LOADED = "sparkvault.load."


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


class CatalogStore:
    """Tables addressed by dataset and name; offers what loads ask of a ``TableStore``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(_quoted(name))

    def read(self, name: str) -> DataFrame | None:
        return self.spark.table(_quoted(name)) if self.exists(name) else None

    def schema_of(self, name: str) -> StructType | None:
        table = self.read(name)
        return table.schema if table is not None else None

    def read_current(self, name: str, schema: StructType) -> None:
        """Catalog tables are not kept split into current and closed rows."""

    def _loads(self, name: str) -> dict[str, str]:
        if not self.exists(name):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").collect()
        return {row.key[len(_LOADED) :]: row.value for row in rows if row.key.startswith(_LOADED)}

    def versions(self, name: str) -> list[Version]:
        """One for each load that the table has had under a tag."""
        return [Version(i, name, tag, True) for i, tag in enumerate(self._loads(name), start=1)]

    def counts(self, version: Version) -> dict[str, int]:
        return json.loads(self._loads(version.path)[version.tag])

    def _remember(self, name: str, loads: dict[str, str]) -> None:
        if loads:
            properties = ", ".join(f"'{_LOADED}{tag}' = '{counts}'" for tag, counts in loads.items())
            self.spark.sql(f"ALTER TABLE {_quoted(name)} SET TBLPROPERTIES ({properties})")

    def _written(self, name: str, tag: str | None, counts: Counts | None, earlier: dict[str, str]) -> str:
        self._remember(name, earlier | ({tag: json.dumps(counts() if counts else {})} if tag else {}))
        return name

    def append(self, name: str, df: DataFrame, tag: str | None = None, counts: Counts | None = None) -> str:
        """Add rows to a table, or create it with them; return its name."""
        if self.exists(name):
            df.write.insertInto(_quoted(name))
        else:
            df.write.saveAsTable(_quoted(name))
        return self._written(name, tag, counts, {})

    def write_split(
        self, name: str, df: DataFrame, is_current: Column, tag: str | None = None, counts: Counts | None = None
    ) -> str:
        """Replace a table by its next version, of the same format and partitions; return its name."""
        if not self.exists(name):
            return self.append(name, df, tag, counts)
        earlier = self._loads(name)
        load = tag or uuid.uuid4().hex[:12]
        following, before = f"{name}__next_{load}".replace("-", "_"), f"{name}__before_{load}".replace("-", "_")
        self.spark.sql(f"CREATE TABLE {_quoted(following)} LIKE {_quoted(name)}")
        df.write.insertInto(_quoted(following))
        # The counts go with the new version before it takes over, so that a resumed run never loads it twice.
        self._written(following, tag, counts, earlier)
        self.spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(before)}")
        self.spark.sql(f"ALTER TABLE {_quoted(following)} RENAME TO {_quoted(name)}")
        return name
