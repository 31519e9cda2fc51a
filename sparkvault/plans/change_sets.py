"""Decide every load of a manifest against the tables as they are, and write what each changes.

The targets stay as they are.  Each load's changes are written as a table of
their own, with all the target's columns and an ``action``, ready for a
``MERGE`` into a transactional copy of the target: rows to insert, and rows to
close with their flag already 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sparkvault.operators.audit import change_set
from sparkvault.plans.load import plan_load
from sparkvault.plans.manifest_run import ManifestError, validate_manifest
from sparkvault.plans.store import TableStore
from sparkvault.sources.manifest import ManifestRow


@dataclass
class ChangeSets:
    """The written change set of each load by manifest row, and the loads that failed with their errors."""

    written: dict[int, DataFrame] = field(default_factory=dict)
    failed: dict[int, Exception] = field(default_factory=dict)


def write_change_sets(
    spark: SparkSession, rows: Sequence[ManifestRow], tables: TableStore, folder: str, parallelism: int = 8
) -> ChangeSets:
    """Write the change set of every manifest row below ``folder``.

    All rows are validated first.  A load that fails writes nothing and does not
    stop the others.
    """
    checks = validate_manifest(rows, tables)
    if any(check.error for check in checks):
        raise ManifestError(checks)

    def write(row: ManifestRow) -> DataFrame | Exception:
        spec = row.spec()
        try:
            changes = change_set(plan_load(tables.read(spec.target_name), tables.read(spec.source_name), spec))
            path = f"{folder}/{row.row_no}-{spec.target_table}"
            changes.write.parquet(path)
            return spark.read.schema(changes.schema).parquet(path)
        except Exception as error:  # returned with the others' results
            return error

    found = ChangeSets()
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(rows)))) as pool:
        for row, outcome in zip(rows, pool.map(write, rows)):
            (found.failed if isinstance(outcome, Exception) else found.written)[row.row_no] = outcome
    return found
