"""Activity sessions per account from a stream, merged batch by batch.

A session is a maximal run of an account's events whose consecutive times
differ by at most the gap.  Each micro-batch's events are merged with the
stored sessions of the accounts they touch: old sessions enter as intervals
carrying their counts, new events as points, and the intervals are chained
again (a window over each touched account, ordered by start).  Sessions lie in
buckets by account, and a batch reads and writes only the buckets of its own
accounts.  Late events simply re-open and merge the sessions they fall into, so
no event is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from sparkvault.model import ControlColumns
from sparkvault.operators.audit import ACTION, KEEP
from sparkvault.plans.buckets import BucketedSatellite

_MEASURES = [
    StructField("session_start", TimestampType()), StructField("session_end", TimestampType()), StructField("n_txn", LongType())
]


def sessionize(intervals: DataFrame, key: str, gap_micros: int) -> DataFrame:
    """Chain ``(key, session_start, session_end, n_txn)`` intervals into sessions."""
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    w = Window.partitionBy(key).orderBy("session_start", "session_end")
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (start - reach > F.lit(gap_micros)), 1).otherwise(0)
    numbered = intervals.withColumn("_sv_open", opens).withColumn(
        "_sv_session", F.sum("_sv_open").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(key, "_sv_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_txn").cast("bigint").alias("n_txn"),
    ).select(key, "session_start", "session_end", "n_txn")


def session_table(spark: SparkSession, path: str, key: StructField, buckets: int) -> BucketedSatellite:
    """The table of sessions at ``path``, made if there is none; all its rows are current."""
    schema = StructType([key, *_MEASURES, StructField(ControlColumns().current_flag, IntegerType())])
    table = BucketedSatellite(spark, path, schema, [key.name], buckets)
    if not table.exists():
        table.create(spark.createDataFrame([], schema))
    return table


def session_batches(table: BucketedSatellite, ts: str = "event_ts", gap_minutes: int = 30):
    """``foreachBatch`` callback that merges a batch's events into stored sessions; events without key are left out."""
    key, flag = table.keys[0], table.controls.current_flag

    def merged(sessions: DataFrame, events: DataFrame) -> DataFrame:
        points = events.select(key, F.col(ts).alias("session_start"), F.col(ts).alias("session_end"), F.lit(1).cast("bigint").alias("n_txn"))
        chained = sessionize(sessions.drop(flag).unionByName(points), key, gap_minutes * 60_000_000)
        return chained.withColumn(flag, F.lit(1)).withColumn(ACTION, F.lit(KEEP))

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.load(batch.where(F.col(key).isNotNull()), f"batch-{batch_id}", merged)

    return apply
