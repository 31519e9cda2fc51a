"""Links that arrive before the account they point to, held back until it arrives or their time is over.

Links and accounts are read as one stream.  Each micro-batch writes three
folders named after it, which a second run of the same batch replaces:

    <path>/accounts/sv_batch=7              accounts first seen in the batch, and since when they are known
    <path>/links/sv_batch=7/sv_outcome=...  links decided in it (linked, quarantined), and those still waiting
    <path>/progress/sv_batch=7              how far the account stream has come

Time is measured by the account stream.  A link is given up once that stream has
passed the link's limit, however far the links have run ahead, so neither batches
nor restarts change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINKED, QUARANTINED, WAITING = "linked", "quarantined", "waiting"
_BATCH, _OUTCOME = "sv_batch", "sv_outcome"


class EarlyLinks:
    """The link and quarantine tables under ``path``, and the links that wait.

    Both streams come in order of ``ts``.  ``columns`` are the link's columns
    to keep; ``key`` and ``ts`` are among them.  A link without key or time is
    quarantined at once.
    """

    def __init__(self, spark: SparkSession, path: str, links: DataFrame, accounts: DataFrame, columns: list[str],
                 key: str = "kh_wallet_account", ts: str = "ad_load_ts", wait_hours: int = 168):
        self.spark, self.path, self.columns, self.key, self.ts = spark, path.rstrip("/"), columns, key, ts
        self.wait = wait_hours * 3_600_000_000
        sent = links.select(*columns, F.lit(True).alias("sv_is_link"))
        known = accounts.select(key, ts, F.lit(False).alias("sv_is_link"))
        self.stream = sent.unionByName(known, allowMissingColumns=True)
        kept = ", ".join(f"`{c}` {links.schema[c].dataType.simpleString()}" for c in columns)
        self._schemas = {
            "accounts": f"sv_account {links.schema[key].dataType.simpleString()}, sv_known timestamp, {_BATCH} int",
            "links": f"{kept}, ready_ts timestamp, {_BATCH} int, {_OUTCOME} string",
            "progress": f"sv_clock timestamp, {_BATCH} int",
        }

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._schemas[table]).parquet(f"{self.path}/{table}")

    def _write(self, rows: DataFrame, table: str, batch: int, *partitions: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partitions).parquet(f"{self.path}/{table}/{_BATCH}={batch}")

    def _decided(self, links: DataFrame, known: DataFrame, clock) -> DataFrame:
        sent, since = F.unix_micros(self.ts), F.unix_micros("sv_known")
        passed: Column = F.lit(False) if clock is None else F.unix_micros(F.lit(clock)) > sent + self.wait
        outcome = (
            F.when(since - sent <= self.wait, LINKED)
            .when(since.isNotNull() | F.col(self.key).isNull() | sent.isNull() | passed, QUARANTINED)
            .otherwise(WAITING)
        )
        ready = F.when(F.col(_OUTCOME) == LINKED, F.greatest(self.ts, "sv_known"))
        joined = links.join(known, F.col(self.key) == F.col("sv_account"), "left").withColumn(_OUTCOME, outcome)
        return joined.select(*self.columns, ready.alias("ready_ts"), _OUTCOME)

    def apply(self, batch: DataFrame, number: int) -> None:
        """``foreachBatch`` callback."""
        links = batch.where("sv_is_link").select(*self.columns)
        accounts = batch.where(~F.col("sv_is_link"))
        seen = accounts.where(F.col(self.key).isNotNull() & F.col(self.ts).isNotNull())
        seen = seen.groupBy(F.col(self.key).alias("sv_account")).agg(F.min(self.ts).alias("sv_known"))
        clock = accounts.select(F.max(self.ts).alias("sv_clock"))
        if number:
            earlier = self._read("accounts").where(F.col(_BATCH) < number)
            seen = seen.join(earlier, "sv_account", "left_anti")
            clock = clock.unionByName(self._read("progress").where(F.col(_BATCH) == number - 1).select("sv_clock"))
            links = links.unionByName(self._waiting_after(number - 1))
        self._write(seen, "accounts", number)
        known = self._read("accounts").where(F.col(_BATCH) <= number).select("sv_account", "sv_known")
        latest = clock.agg(F.max("sv_clock").alias("sv_clock"))
        self._write(self._decided(links, known, latest.first().sv_clock), "links", number, _OUTCOME)
        self._write(latest, "progress", number)

    def _waiting_after(self, number: int) -> DataFrame:
        return self._read("links").where((F.col(_BATCH) == number) & (F.col(_OUTCOME) == WAITING)).select(*self.columns)

    def close(self) -> None:
        """Quarantine the links that still wait, as no more accounts are to come.

        They go into the folder of the next batch.  If the streams go on after
        all, that batch decides them anew and replaces it.
        """
        last = self._read("progress").agg(F.max(_BATCH)).first()[0]
        if last is not None:
            left = self._waiting_after(last).withColumn("ready_ts", F.lit(None).cast("timestamp"))
            self._write(left.withColumn(_OUTCOME, F.lit(QUARANTINED)), "links", last + 1, _OUTCOME)

    def links(self) -> DataFrame:
        """Links whose account came in time, with the moment from which both were there."""
        return self._read("links").where(F.col(_OUTCOME) == LINKED).select(*self.columns, "ready_ts")

    def quarantine(self) -> DataFrame:
        """Links whose account did not come in time; their ``ready_ts`` is NULL."""
        return self._read("links").where(F.col(_OUTCOME) == QUARANTINED).select(*self.columns, "ready_ts")
