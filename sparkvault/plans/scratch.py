"""Intermediate tables in the session's shared folder.

Writing a step's result and reading it back cuts the plan, keeps the rows when
an executor is lost, and computes the step once however often it is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.plans.store import shared_root

#: Parquet bytes of a table that every executor may hold.
BROADCAST_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a table read from files for a broadcast join if they are small; else Spark shuffles both sides.

    The other side of the join, whole documents for instance, then stays where it is.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


class Scratch:
    """Tables of one run, each in its own folder under the shared root."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/scratch/{job}-{uuid.uuid4().hex[:12]}"
        self._tables: dict[str, str] = {}

    def write(self, df: DataFrame, name: str = "t") -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._tables[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the latest table written under ``name``; nothing may read it any more."""
        path = self._tables.pop(name)
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
