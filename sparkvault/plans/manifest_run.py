"""Run a load manifest: validate every row, then load each target, then report.

Validation covers all rows before any data is read.  Loads of different
targets run concurrently as separate Spark jobs; loads of the same target run
in manifest order, each seeing the one before.  A failed load does not stop
the others; all failures are raised together once every load has finished.

Each load's version folder is tagged with the run id and manifest row, and
Spark's commit marker makes that version appear atomically.  Re-running a run
id therefore skips the loads that already committed and applies the rest, so
a run that stopped part-way ends with the tables one uninterrupted run gives.
"""

from __future__ import annotations

import re
import uuid
from collections import OrderedDict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkvault.model import ColumnNames, TableType
from sparkvault.operators.align import missing_columns
from sparkvault.plans.load import LoadResult, load_table
from sparkvault.plans.store import TableStore
from sparkvault.sources.manifest import ManifestRow


@dataclass(frozen=True)
class RowCheck:
    row_no: int
    target: str | None
    error: str | None


class ManifestError(ValueError):
    """Some manifest rows are invalid; nothing was loaded."""

    def __init__(self, checks: Sequence[RowCheck]):
        bad = [c for c in checks if c.error]
        super().__init__("invalid manifest rows: " + ", ".join(f"{c.row_no}:{c.error}" for c in bad))
        self.checks = list(checks)


class ManifestRunError(RuntimeError):
    """Some loads failed; the others were applied."""

    def __init__(self, results: Sequence[LoadResult], failures: Sequence[tuple[int, str, BaseException]]):
        text = "; ".join(f"row {n} ({t}): {e}" for n, t, e in failures)
        super().__init__(f"{len(failures)} load(s) failed: {text}")
        self.results = list(results)
        self.failures = list(failures)


def _has(columns: Sequence[str], name: str | None) -> bool:
    return name is not None and name.lower() in {c.lower() for c in columns}


def check_row(row: ManifestRow, store: TableStore, names: ColumnNames = ColumnNames()) -> str | None:
    """First problem of one manifest row, or None."""
    try:
        kind = TableType.parse(row.get("table_type"))
    except ValueError:
        return "bad_type"
    if kind.insert_only and row.partition_id() is None:
        return "no_partition"
    spec = row.spec()
    source = store.read(spec.source_name) if spec.source_table else None
    if source is None:
        return "no_source"
    target = store.read(spec.target_name) if spec.target_table else None
    if target is None:
        return "no_target"
    source_key, target_key = row.get("src_datastore_hashkey_nm"), row.get("tgt_datastore_hashkey_nm")
    if not _has(source.columns, source_key):
        return "no_source_key"
    if not _has(target.columns, target_key):
        return "no_target_key"
    if kind is TableType.MULTI_ACTIVE_SATELLITE:
        sub = names.controls.sub_sequence
        if not _has(source.columns, names.sources.get(sub, sub)):
            return "no_source_key"
        if not _has(target.columns, sub):
            return "no_target_key"
    # The source key feeds the target key even when their names differ.
    if missing_columns(source.schema, target.schema, {target_key: source_key, **names.sources}):
        return "missing_column"
    return None


def names_of(row: ManifestRow, names: Mapping[str, ColumnNames] | None) -> ColumnNames:
    """The column names given for a row's target, by ``dataset.table`` or, for any dataset, by ``table``."""
    names = names or {}
    qualified = f"{row.get('tgt_dataset_nm')}.{row.target}"
    return names.get(qualified) or names.get(row.target) or ColumnNames()


def validate_manifest(
    rows: Sequence[ManifestRow], store: TableStore, names: Mapping[str, ColumnNames] | None = None
) -> list[RowCheck]:
    """Check every row; ``names`` as in :func:`run_manifest`."""
    return [RowCheck(r.row_no, r.target, check_row(r, store, names_of(r, names))) for r in rows]


def validation_frame(spark: SparkSession, checks: Sequence[RowCheck]) -> DataFrame:
    return spark.createDataFrame(
        [(c.row_no, c.target, c.error) for c in checks],
        "row_no int, tgt_datastore_nm string, error string",
    )


def _tag(run_id: str, row_no: int) -> str:
    return f"{run_id}-r{row_no}"


def new_run_id() -> str:
    return "run" + uuid.uuid4().hex[:12]


def run_manifest(
    spark: SparkSession,
    rows: Sequence[ManifestRow],
    store: TableStore,
    run_id: str | None = None,
    max_loads: int | None = None,
    parallelism: int = 8,
    names: Mapping[str, ColumnNames] | None = None,
) -> list[LoadResult]:
    """Validate, then load every row; return one result per row in manifest order.

    ``run_id`` names the run: loads already committed under it are skipped
    and reported with the counts they had.  ``max_loads`` stops the run after that
    many new loads, to be finished by a later call with the same ``run_id``.
    ``names`` gives, by target (``dataset.table``, or ``table`` for any dataset), the column names of targets that name them
    unlike the usual ones or unlike their source.
    """
    checks = validate_manifest(rows, store, names)
    if any(c.error for c in checks):
        raise ManifestError(checks)
    run_id = run_id or new_run_id()
    if not re.fullmatch(r"[A-Za-z0-9_]+", run_id):
        raise ValueError(f"run id must be letters, digits or underscores: {run_id!r}")

    by_target: "OrderedDict[str, list[ManifestRow]]" = OrderedDict()
    for row in rows:
        by_target.setdefault(row.spec().target_name, []).append(row)

    done: dict[int, LoadResult] = {}
    pending: list[ManifestRow] = []
    for target, target_rows in by_target.items():
        tags = {v.tag: v for v in store.versions(target) if v.committed}
        for row in target_rows:
            version = tags.get(_tag(run_id, row.row_no))
            if version is not None:
                spec = row.spec()
                done[row.row_no] = LoadResult(
                    spec.target_table,
                    spec.table_type.value,
                    **store.counts(version),
                    path=version.path,
                    target_dataset=spec.target_dataset,
                )
            else:
                pending.append(row)
    pending.sort(key=lambda r: r.row_no)
    if max_loads is not None:
        pending = pending[:max_loads]
    allowed = {r.row_no for r in pending}

    def run_target(target_rows: list[ManifestRow]) -> list[tuple[int, LoadResult | BaseException]]:
        out = []
        for row in target_rows:
            if row.row_no not in allowed:
                continue
            try:
                called = names_of(row, names)
                tag = _tag(run_id, row.row_no)
                out.append((row.row_no, load_table(spark, row.spec(), store, called.controls, called.sources, tag=tag)))
            except Exception as exc:  # reported together after all loads
                out.append((row.row_no, exc))
        return out

    groups = [g for g in by_target.values() if any(r.row_no in allowed for r in g)]
    failures: list[tuple[int, str, BaseException]] = []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(groups) or 1))) as pool:
        for outcome in pool.map(run_target, groups):
            for row_no, value in outcome:
                if isinstance(value, BaseException):
                    failures.append((row_no, next(r.target for r in rows if r.row_no == row_no), value))
                else:
                    done[row_no] = value
    results = [done[r.row_no] for r in rows if r.row_no in done]
    if failures:
        raise ManifestRunError(results, sorted(failures, key=lambda f: f[0]))
    return results


def results_frame(spark: SparkSession, results: Sequence[LoadResult], with_affected: bool = False) -> DataFrame:
    """One row per load: target_table, table_type, inserted, closed[, affected]."""
    if with_affected:
        return spark.createDataFrame(
            [(r.target_table, r.table_type, r.inserted, r.closed, r.affected) for r in results],
            "target_table string, table_type string, inserted bigint, closed bigint, affected bigint",
        )
    return spark.createDataFrame(
        [(r.target_table, r.table_type, r.inserted, r.closed) for r in results],
        "target_table string, table_type string, inserted bigint, closed bigint",
    )
