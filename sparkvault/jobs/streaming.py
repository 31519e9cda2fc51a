"""Streaming jobs: staged transactions read as a file stream into vault tables and reports.

Each job streams ``txn_stage`` from ``data_dir`` with an available-now trigger
(every file present is processed, in as many batches as the source makes),
keeps its checkpoint in a fresh run folder, and returns what the sink holds.
Run against the same checkpoint and sink again and only new files are
processed: that is how these jobs resume after a stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkvault.plans.buckets import BucketedSatellite, buckets_for
from sparkvault.plans.store import TableStore, new_run_root
from sparkvault.sources.tables import read_table, table_path
from sparkvault.streaming.batches import VersionedBatchUpdate
from sparkvault.streaming.early_links import EarlyLinks
from sparkvault.streaming.loads import hourly_totals, new_hub_rows, new_link_rows, satellite_batches
from sparkvault.streaming.sessions import session_batches, session_table
from sparkvault.streaming.source import stream_table

TRANSACTION_HUB_COLUMNS = ["kh_wallet_transaction", "ai_src_system", "transaction_id", "ad_load_ts", "as_record_source"]
EARLY_LINK_COLUMNS = ["kh_wallet_transaction_detail", "transaction_id", "kh_wallet_account", "ad_load_ts"]
DEDUP_COLUMNS = ["transaction_id", "kh_wallet_transaction_detail", "ah_checksum", "amount", "ad_load_ts"]


@dataclass(frozen=True)
class StreamRun:
    """Where one streaming job keeps its checkpoint and its sink."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"


def _append_to_files(df: DataFrame, run: StreamRun) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", run.sink)
        .option("checkpointLocation", run.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _each_batch(df: DataFrame, run: StreamRun, callback, mode: str = "append") -> None:
    query = (
        df.writeStream.foreachBatch(callback)
        .option("checkpointLocation", run.checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def load_transaction_hub_stream(
    spark: SparkSession, source_path: str, run: StreamRun, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream staged transactions into the transaction hub; return the hub so far."""
    stream = stream_table(spark, source_path, max_files_per_trigger).select(*TRANSACTION_HUB_COLUMNS)
    _append_to_files(new_hub_rows(stream, ["kh_wallet_transaction", "ai_src_system"]), run)
    return spark.read.parquet(run.sink)


def load_transaction_link_stream(
    spark: SparkSession, source_path: str, target: DataFrame, run: StreamRun, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream staged transactions into the transaction link; return target plus new links."""
    stream = stream_table(spark, source_path, max_files_per_trigger)
    _append_to_files(new_link_rows(stream, target, "kh_wallet_transaction_detail", 1), run)
    return target.unionByName(spark.read.schema(target.schema).parquet(run.sink))


def dedup_transaction_stream(
    spark: SparkSession, source_path: str, run: StreamRun, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass each transaction_id on once; return the sink."""
    stream = stream_table(spark, source_path, max_files_per_trigger).select(*DEDUP_COLUMNS)
    _append_to_files(stream.dropDuplicates(["transaction_id"]), run)
    return spark.read.parquet(run.sink)


def hourly_volume_stream(
    spark: SparkSession, source_path: str, run: StreamRun, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly totals per currency kept up to date as rows arrive; return the latest totals."""
    store = TableStore(spark, run.sink)
    totals = hourly_totals(stream_table(spark, source_path, max_files_per_trigger))
    _each_batch(totals, run, VersionedBatchUpdate(store, "hourly_volume", "hourly", lambda _, batch: batch), "complete")
    return store.read("hourly_volume")


def account_session_stream(
    spark: SparkSession, source_path: str, run: StreamRun, max_files_per_trigger: int | None = None, buckets: int = 64
) -> DataFrame:
    """Merge streamed transactions into per-account activity sessions; return the sessions."""
    stream = stream_table(spark, source_path, max_files_per_trigger).select("kh_wallet_account", "event_ts")
    sessions = session_table(spark, f"{run.sink}/account_sessions", stream.schema["kh_wallet_account"], buckets)
    _each_batch(stream, run, session_batches(sessions))
    return sessions.read().drop(sessions.controls.current_flag)


def satellite_stream(
    spark: SparkSession, source_path: str, base_dir: str, run: StreamRun, max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Apply streamed transactions to the link satellite batch by batch; return the satellite."""
    vault = read_table(spark, base_dir, "txn_link_sat")
    satellite = BucketedSatellite(spark, f"{run.sink}/txn_link_sat", vault.schema, ["kh_wallet_transaction_detail"], buckets)
    if not satellite.exists():
        satellite.create(vault)
    _each_batch(stream_table(spark, source_path, max_files_per_trigger), run, satellite_batches(satellite))
    return satellite.read()


def early_link_stream(
    spark: SparkSession, links_path: str, accounts_path: str, run: StreamRun, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load links once their account is known, a week after them at most; return linked and quarantined ones."""
    links = stream_table(spark, links_path, max_files_per_trigger)
    accounts = stream_table(spark, accounts_path, max_files_per_trigger)
    early = EarlyLinks(spark, run.sink, links, accounts, EARLY_LINK_COLUMNS)
    _each_batch(early.stream, run, early.apply)
    early.close()
    return early.links().unionByName(early.quarantine())


def _run(spark: SparkSession, job: str) -> StreamRun:
    return StreamRun(new_run_root(spark, job))


def streaming_hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction hub loaded from the staged stream, one row per transaction key and system."""
    return load_transaction_hub_stream(spark, table_path(data_dir, "txn_stage"), _run(spark, "streaming_hub_load"))


def streaming_link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction link extended from the staged stream, each new system-1 detail key once."""
    return load_transaction_link_stream(
        spark, table_path(data_dir, "txn_stage"), read_table(spark, data_dir, "txn_link"), _run(spark, "streaming_link_load")
    )


def streaming_transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions passed on once per transaction id."""
    return dedup_transaction_stream(spark, table_path(data_dir, "txn_stage"), _run(spark, "streaming_transaction_dedup"))


def streaming_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly transaction counts and amounts per currency by event time, late rows included."""
    return hourly_volume_stream(spark, table_path(data_dir, "txn_stage"), _run(spark, "streaming_hourly_volume"))


def streaming_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account activity sessions split by gaps over thirty minutes."""
    return account_session_stream(
        spark, table_path(data_dir, "txn_stage"), _run(spark, "streaming_account_sessions"),
        buckets=buckets_for(read_table(spark, data_dir, "txn_stage")),
    )


def streaming_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction link satellite kept up to date from the staged stream, batch by batch."""
    return satellite_stream(
        spark, table_path(data_dir, "txn_stage"), data_dir, _run(spark, "streaming_satellite_load"),
        buckets=buckets_for(read_table(spark, data_dir, "txn_link_sat")),
    )


def streaming_early_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transaction links with the moment from which their account is known, too."""
    paths = table_path(data_dir, "txn_stage"), table_path(data_dir, "account_location_sat")
    return early_link_stream(spark, *paths, _run(spark, "streaming_early_links"))


# --- the same results stated in SQL ---------------------------------------

HOURLY_VOLUME_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, currency,
  CAST(count(*) AS BIGINT) AS n_txn, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum
FROM txn_stage GROUP BY 1, 2"""

ACCOUNT_SESSIONS_SQL = """WITH e AS (
  SELECT kh_wallet_account, event_ts,
    lag(event_ts) OVER (PARTITION BY kh_wallet_account ORDER BY event_ts) AS prev
  FROM txn_stage WHERE kh_wallet_account IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY kh_wallet_account ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT kh_wallet_account, min(event_ts) AS session_start, max(event_ts) AS session_end, CAST(count(*) AS BIGINT) AS n_txn
FROM s GROUP BY kh_wallet_account, sid"""

EARLY_LINKS_SQL = """WITH known AS (
  SELECT kh_wallet_account AS account, min(ad_load_ts) AS since FROM account_location_sat GROUP BY 1)
SELECT kh_wallet_transaction_detail, transaction_id, kh_wallet_account, ad_load_ts,
  CASE WHEN since <= ad_load_ts + INTERVAL 168 HOUR THEN greatest(ad_load_ts, since) END AS ready_ts
FROM txn_stage LEFT JOIN known ON kh_wallet_account = account"""
