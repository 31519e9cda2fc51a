"""Time-travel over satellites: versions in force, effectivity ranges, version numbers.

Every helper works on distinct (key, load time) pairs where it can: those are
aggregates that Spark combines map-side, and the small windows over them
replace sorts of all of a key's rows.  Results are joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.functions.latest import greatest_per_key


def version_as_of(sat: DataFrame, key: str, as_of: Column, ts: str = "ad_load_ts", checksum: str = "ah_checksum") -> DataFrame:
    """Per non-NULL key: the row with the greatest ``ts`` not after ``as_of`` (ties: greatest checksum)."""
    loaded = sat.where(F.col(key).isNotNull() & (F.col(ts) <= as_of))
    return greatest_per_key(loaded, [key], [ts, checksum])


def effectivity_ranges(sat: DataFrame, key: str, ts: str = "ad_load_ts") -> DataFrame:
    """Each row of a non-NULL key with valid_to = the key's next greater load time (NULL if none)."""
    rows = sat.where(F.col(key).isNotNull())
    times = rows.select(key, ts).distinct()
    nexts = times.withColumn("valid_to", F.lead(ts).over(Window.partitionBy(key).orderBy(ts)))
    return rows.join(nexts, [key, ts], "inner")


def version_numbers(sat: DataFrame, key: str, ts: str = "ad_load_ts") -> DataFrame:
    """Each row of a non-NULL key with version_no (1 + distinct earlier load times) and n_versions."""
    rows = sat.where(F.col(key).isNotNull())
    times = rows.select(key, ts).distinct()
    w = Window.partitionBy(key)
    numbered = times.select(
        key,
        ts,
        F.dense_rank().over(w.orderBy(ts)).cast("int").alias("version_no"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_versions"),
    )
    return rows.join(numbered, [key, ts], "inner")


def repeated_checksums(sat: DataFrame, key: str, ts: str = "ad_load_ts", checksum: str = "ah_checksum") -> DataFrame:
    """Rows whose non-NULL checksum equals one at the key's previous load time."""
    rows = sat.where(F.col(key).isNotNull())
    times = rows.select(key, ts).distinct()
    previous = times.withColumn("_sv_prev_ts", F.lag(ts).over(Window.partitionBy(key).orderBy(ts)))
    earlier = rows.where(F.col(checksum).isNotNull()).select(
        F.col(key).alias("_sv_k"), F.col(ts).alias("_sv_t"), F.col(checksum).alias("_sv_c")
    ).distinct()
    with_prev = rows.where(F.col(checksum).isNotNull()).join(previous, [key, ts], "inner")
    return with_prev.join(
        earlier,
        (F.col(key) == F.col("_sv_k")) & (F.col("_sv_prev_ts") == F.col("_sv_t")) & (F.col(checksum) == F.col("_sv_c")),
        "left_semi",
    ).drop("_sv_prev_ts")
