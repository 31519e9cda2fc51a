"""Load manifests: a CSV with a header, one load per row, every value read as text.

Hub and link manifests carry nine columns; satellite manifests may omit
``tgt_partition_id``.  The manifest is control data (one row per load), so its
rows are brought to the driver; table data never is.
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sparkvault.model import LoadSpec, TableType

MANIFEST_COLUMNS = [
    "project",
    "src_dataset_nm",
    "src_datastore_nm",
    "src_datastore_hashkey_nm",
    "tgt_dataset_nm",
    "tgt_datastore_nm",
    "tgt_datastore_hashkey_nm",
    "tgt_partition_id",
    "table_type",
]


@dataclass(frozen=True)
class ManifestRow:
    row_no: int
    values: dict

    def get(self, name: str) -> str | None:
        value = self.values.get(name)
        if value is None:
            return None
        value = value.strip()
        return value or None

    @property
    def target(self) -> str | None:
        return self.get("tgt_datastore_nm")

    def partition_id(self) -> int | None:
        text = self.get("tgt_partition_id")
        if text is None:
            return None
        try:
            return int(text)
        except ValueError:
            return None

    def spec(self) -> LoadSpec:
        kind = TableType.parse(self.get("table_type"))
        return LoadSpec(
            source_table=self.get("src_datastore_nm") or "",
            source_key=self.get("src_datastore_hashkey_nm") or "",
            target_table=self.target or "",
            target_key=self.get("tgt_datastore_hashkey_nm") or "",
            table_type=kind,
            partition_id=self.partition_id() if kind.insert_only else None,
            source_dataset=self.get("src_dataset_nm") or "",
            target_dataset=self.get("tgt_dataset_nm") or "",
            project=self.get("project") or "",
        )


def parse_manifest(text: str) -> list[ManifestRow]:
    """The rows of a manifest's CSV text (header required), numbered from 1, header excluded."""
    return [ManifestRow(i, values) for i, values in enumerate(csv.DictReader(io.StringIO(text)), start=1)]


def read_manifest(spark: SparkSession, path: str) -> list[ManifestRow]:
    """Read a manifest CSV from any file system that Spark reads."""
    return parse_manifest(spark.read.text(path, wholetext=True).first()[0])
