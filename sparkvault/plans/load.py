"""One typed load: read source and target, align, apply the rule, write, count."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkvault.model import ControlColumns, LoadSpec, TableType
from sparkvault.operators.align import align
from sparkvault.operators.audit import ACTION, INSERT, observe_counts
from sparkvault.operators.insert_only import insert_only_load
from sparkvault.operators.versioned import versioned_load
from sparkvault.plans.store import TableStore


class LoadError(RuntimeError):
    """A load that cannot start: missing table or key column."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


@dataclass(frozen=True)
class LoadResult:
    target_table: str
    table_type: str
    inserted: int
    closed: int
    path: str | None = None
    target_dataset: str = ""

    @property
    def affected(self) -> int:
        return self.inserted + self.closed


def _find(schema: StructType, name: str) -> StructField | None:
    for f in schema.fields:
        if f.name == name:
            return f
    lowered = name.lower()
    for f in schema.fields:
        if f.name.lower() == lowered:
            return f
    return None


def empty_target(
    spark: SparkSession, source: DataFrame, spec: LoadSpec, columns: Sequence[str] | None
) -> DataFrame:
    """An empty target for a first load: the source's columns (or ``columns``), key renamed."""
    fields = []
    for name in columns or source.columns:
        wanted = spec.source_key if name == spec.target_key else name
        f = _find(source.schema, wanted)
        if f is None:
            raise LoadError("missing_column", f"source {spec.source_table} lacks column {name}")
        fields.append(StructField(name, f.dataType, True))
    return spark.createDataFrame([], StructType(fields))


def plan_load(
    target: DataFrame,
    source: DataFrame,
    spec: LoadSpec,
    controls: ControlColumns = ControlColumns(),
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """The target's next version, tagged keep / close / insert (see operators.audit)."""
    if _find(source.schema, spec.source_key) is None:
        raise LoadError("no_source_key", f"source {spec.source_table} has no key column {spec.source_key}")
    target_key = _find(target.schema, spec.target_key)
    if target_key is None:
        raise LoadError("no_target_key", f"target {spec.target_table} has no key column {spec.target_key}")
    spec = replace(spec, target_key=target_key.name)
    mapping = dict(column_map or {})
    if spec.source_key != spec.target_key:
        mapping.setdefault(spec.target_key, spec.source_key)
    aligned = align(source, target.schema, mapping)
    kind = spec.table_type
    if kind.insert_only:
        return insert_only_load(target, aligned, spec.target_key, int(spec.partition_id), controls.source_system)
    return versioned_load(
        target,
        aligned,
        spec.key_columns(controls),
        controls,
        close_missing=kind is TableType.LINK_SATELLITE,
        conflict_message=f"load of {spec.target_table}: several source rows for one changed current row",
    )


def load_table(
    spark: SparkSession,
    spec: LoadSpec,
    store: TableStore,
    controls: ControlColumns = ControlColumns(),
    column_map: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    tag: str | None = None,
) -> LoadResult:
    """Load ``spec`` against the store's current state and write the target's next version.

    A missing source is an error.  A missing target is a first load: it is
    treated as empty, with ``columns`` (default: the source's columns).  Hubs
    and links append only their inserted rows; satellites write their whole
    next version.  The counts are observed during the write, so the load is a
    single Spark job.  Satellites are written as current rows plus new history
    rows, so the next load reads and rewrites only the current rows.  ``path``
    of the result is the folder written.
    """
    source = store.read(spec.source_name)
    if source is None:
        raise LoadError("no_source", f"source table {spec.source_name} does not exist")
    target = store.read(spec.target_name)
    if target is None:
        target = empty_target(spark, source, spec, columns)
    elif spec.table_type.versioned:
        # A satellite kept split is judged on its current slice alone; its
        # history never changes, so it is neither read nor rewritten.
        current = store.read_current(spec.target_name, target.schema)
        if current is not None:
            target = current
    tagged = plan_load(target, source, spec, controls, column_map)
    if spec.table_type.insert_only:
        # Target rows never change, so only the inserted rows are written.
        tagged = tagged.where(F.col(ACTION) == INSERT)
    table, observation = observe_counts(tagged, f"load-{uuid.uuid4().hex[:8]}")

    def counts() -> dict[str, int]:
        return {name: int(observation.get[name]) for name in ("inserted", "closed")}

    if spec.table_type.insert_only:
        path = store.append(spec.target_name, table, tag, counts)
    else:
        path = store.write_split(spec.target_name, table, F.col(controls.current_flag).eqNullSafe(1), tag, counts)
    return LoadResult(spec.target_table, spec.table_type.value, **counts(), path=path, target_dataset=spec.target_dataset)
