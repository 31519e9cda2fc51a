"""Streaming hub and link loads, deduplication, windowed volume and satellite upkeep.

Hub and link loads keep the keys already loaded in Spark's streaming state
(``dropDuplicates``), and a file sink appends each batch's new rows; the
checkpoint and the sink's commit log make the pair exactly-once across
restarts.  Late or re-sent rows find their key in the state and add nothing,
whatever the batch boundaries.  The state grows with the number of keys,
which is the hub itself; a RocksDB state store keeps it on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.operators.align import align
from sparkvault.operators.ordered import ordered_load
from sparkvault.plans.buckets import BucketedSatellite


def new_hub_rows(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One stream row per distinct key tuple, the first that arrives."""
    return stream.dropDuplicates(list(keys))


def new_link_rows(
    stream: DataFrame,
    target: DataFrame,
    key: str,
    partition_id: int,
    source_system: str = "ai_src_system",
) -> DataFrame:
    """Stream rows of one system whose key the target lacks for that system, once per key.

    The stream is aligned to the target's columns; the anti join against the
    target is a stream-static join re-planned every batch, and the key
    dedup lives in the streaming state.
    """
    rows = align(stream, target.schema).where(
        (F.col(source_system) == F.lit(partition_id)) & F.col(key).isNotNull()
    )
    existing = (
        target.where(F.col(source_system) == F.lit(partition_id))
        .select(F.col(key).alias("_sv_existing"))
        .where(F.col("_sv_existing").isNotNull())
        .distinct()
    )
    fresh = rows.join(existing, F.col(key) == F.col("_sv_existing"), "left_anti")
    return fresh.dropDuplicates([key])


def hourly_totals(stream: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Per UTC hour of ``ts`` and currency: n_txn and amount_sum, every row counted.

    Run in complete mode: the state holds one row per (hour, currency), which
    grows with the time span covered, not with the rows, and no row is ever
    dropped for arriving late.
    """
    return stream.groupBy(F.window(ts, "1 hour").alias("_sv_w"), "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_txn"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_sum"),
    ).select(F.col("_sv_w.start").alias("window_start"), "currency", "n_txn", "amount_sum")


def satellite_batches(satellite: BucketedSatellite, order: Sequence[str] = ("ad_load_ts", "ah_checksum")):
    """``foreachBatch`` callback that applies each micro-batch to a satellite as changes.

    A micro-batch is not a full snapshot, so absent keys stay current.  All
    versions of a key in one batch are applied, in ``order``, so that a stream
    gives the same history however it is cut into batches.  A NULL checksum
    differs from any other.  Only the buckets that a batch touches are written,
    and a batch that runs again after a stop changes nothing twice.
    """

    def rule(current: DataFrame, changes: DataFrame) -> DataFrame:
        return ordered_load(current, changes, satellite.keys, [satellite.controls.checksum], order, satellite.controls)

    def apply(batch: DataFrame, batch_id: int) -> None:
        satellite.load(align(batch, satellite.schema), f"batch-{batch_id}", rule)

    return apply
