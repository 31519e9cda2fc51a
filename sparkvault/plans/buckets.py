"""A satellite whose current rows lie in buckets by key, so that a load writes only the buckets it touches.

    <path>/current/sv_bucket=17/...               current rows, replaced bucket by bucket
    <path>/closed/sv_load=<load>/sv_bucket=17/... the rows that each load closed, never written again

Both are plain partitioned Parquet, replaced by Spark's dynamic partition
overwrite.  A load writes the rows it closes first and its buckets after them.
Rows of a bucket carry the load that wrote them.  So a load that stopped on its
way is run again under the same name: buckets it had replaced are left as they
are, and the others get what they would have got.  Until then a reader may see
rows of that load both open and closed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from sparkvault.model import ControlColumns
from sparkvault.operators.audit import ACTION, KEEP, observe_counts
from sparkvault.operators.versioned import versioned_load

BUCKET, LOAD = "sv_bucket", "sv_load"
_FIRST = "first"


#: Bytes of a table, as its files hold them, that share a bucket.
BUCKET_BYTES = 128 << 20


def buckets_for(table: DataFrame) -> int:
    """How many buckets suit a table read from files: some for every ``BUCKET_BYTES``, and a few at least."""
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(4, -(-size // BUCKET_BYTES))


@dataclass(frozen=True)
class BucketLoad:
    """Counts of one load, and the buckets it wrote."""

    inserted: int
    closed: int
    buckets: list[int]


class BucketedSatellite:
    """A satellite at ``path``, addressed by the columns ``keys`` and dealt into ``buckets`` by their hash.

    The number of buckets is fixed when the table is created and changes no
    result.  A bucket should be what a few tasks can rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = 64,
        controls: ControlColumns = ControlColumns(),
    ):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.buckets, self.controls = list(keys), buckets, controls
        if {BUCKET, LOAD} & {f.name.lower() for f in schema}:
            raise ValueError(f"a bucketed satellite may not have columns named {BUCKET} or {LOAD}")

    def _stored(self, part: str) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add(LOAD, StringType()).add(BUCKET, IntegerType())
        return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, load: str) -> tuple[int, int]:
        """Write rows tagged with what the load does to them: closed ones first, then whole buckets of current ones."""
        inserted = closed = 0
        is_current = F.col(self.controls.current_flag).eqNullSafe(1)
        for part, wanted, partitions in (("closed", ~is_current, [LOAD, BUCKET]), ("current", is_current, [BUCKET])):
            counted, seen = observe_counts(rows.where(wanted), f"{load}-{part}")
            (
                counted.withColumn(LOAD, F.lit(load))
                .withColumn(BUCKET, self._bucket())
                .hint("rebalance", BUCKET)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partitions)
                .parquet(f"{self.path}/{part}")
            )
            # Spark keeps no counts of a plan that it found to be empty.
            if not self._stored(part).where(F.col(LOAD) == load).isEmpty():
                inserted, closed = inserted + int(seen.get["inserted"]), closed + int(seen.get["closed"])
        return inserted, closed

    def exists(self) -> bool:
        """Whether the table has been written; its current rows come last."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/current/_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def create(self, rows: DataFrame) -> None:
        """Write the table for the first time."""
        self._write(rows.select(*self.schema.names).withColumn(ACTION, F.lit(KEEP)), _FIRST)

    def read(self) -> DataFrame:
        names = self.schema.names
        return self._stored("current").select(*names).unionByName(self._stored("closed").select(*names))

    def load(
        self, source: DataFrame, load: str, rule: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    ) -> BucketLoad:
        """Apply ``source``, which has the table's columns, as changes under the name ``load``.

        ``rule(current rows, source)`` gives the next version with its actions;
        the default is the satellite load.  It may close rows of keys in the
        source only, as other buckets are not read.  If it fails, nothing is
        written.
        """
        if not re.fullmatch(r"[A-Za-z0-9_\-]+", load) or load == _FIRST:
            raise ValueError(f"bad load name {load!r}")
        if rule is None:
            conflict = f"load {load}: several source rows for one changed current row"
            rule = lambda current, changes: versioned_load(
                current, changes, self.keys, self.controls, conflict_message=conflict
            )
        # At most one row for each bucket comes to the driver.
        touched = {row[0] for row in source.select(self._bucket()).distinct().collect()}
        stored = self._stored("current").where(F.col(BUCKET).isin(list(touched)))
        finished = {row[0] for row in stored.where(F.col(LOAD) == load).select(BUCKET).distinct().collect()}
        todo = sorted(touched - finished)
        if not todo:
            return BucketLoad(0, 0, [])
        current = stored.where(F.col(BUCKET).isin(todo)).select(*self.schema.names)
        inserted, closed = self._write(rule(current, source.where(self._bucket().isin(todo))), load)
        return BucketLoad(inserted, closed, todo)
