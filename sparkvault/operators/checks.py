"""Data-quality checks on staged sources and vault tables.

All are aggregates or anti joins.  Group-by checks aggregate per key first,
which Spark combines map-side, so a hot key costs one partial row per task.
Anti joins probe distinct parent keys and let NULL keys bypass the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def source_profile(
    df: DataFrame,
    keys: Sequence[str],
    checksum: str | None = None,
    system: str | None = None,
    flag: str | None = None,
) -> DataFrame:
    """One row: rows, null_keys, duplicate_keys, null_checksums, bad_system, bad_flag.

    Checks that do not apply (no checksum, system or flag column given) are NULL.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(F.col(checksum).isNull()) if checksum else F.lit(0)).alias("n_null_cs"),
        (F.count_if(F.col(system).isNull() | (F.col(system) != 1)) if system else F.lit(0)).alias("n_bad_sys"),
        (F.count_if(F.col(flag).isNull() | (F.col(flag) != 1)) if flag else F.lit(0)).alias("n_bad_flag"),
    )
    present = all_present(keys)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(present & (F.col("n") >= 2)).cast("bigint").alias("duplicate_keys"),
        (F.coalesce(F.sum("n_null_cs"), F.lit(0)) if checksum else F.lit(None)).cast("bigint").alias("null_checksums"),
        (F.coalesce(F.sum("n_bad_sys"), F.lit(0)) if system else F.lit(None)).cast("bigint").alias("bad_system"),
        (F.coalesce(F.sum("n_bad_flag"), F.lit(0)) if flag else F.lit(None)).cast("bigint").alias("bad_flag"),
    )


def key_overlap(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: source_rows, target_rows, source_keys, target_keys, common_keys (non-NULL keys).

    Both sides go through one grouping by key, so sizes, distinct keys and the
    overlap come from a single shuffle.
    """
    present = all_present(keys)
    per_key = (
        source.select(*keys, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
        .unionByName(target.select(*keys, F.lit(0).alias("_s"), F.lit(1).alias("_t")))
        .groupBy(*keys)
        .agg(F.sum("_s").alias("_ns"), F.sum("_t").alias("_nt"))
    )
    return per_key.agg(
        F.coalesce(F.sum("_ns"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_nt"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.count_if(present & (F.col("_ns") > 0)).cast("bigint").alias("source_keys"),
        F.count_if(present & (F.col("_nt") > 0)).cast("bigint").alias("target_keys"),
        F.count_if(present & (F.col("_ns") > 0) & (F.col("_nt") > 0)).cast("bigint").alias("common_keys"),
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], skip_null: Sequence[str] | None = None) -> DataFrame:
    """Keys (NULLs in ``skip_null`` excluded, others grouped) on two or more rows, with n_rows."""
    kept = df.where(all_present(skip_null or [])) if skip_null else df
    return (
        kept.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )


def missing_parents(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose ``child_key`` equals no ``parent_key``; NULL child keys always qualify."""
    probe = "_sv_parent"
    parents = parent.select(F.col(parent_key).alias(probe)).where(F.col(probe).isNotNull()).distinct()
    keyed = child.where(F.col(child_key).isNotNull()).join(
        parents, F.col(child_key) == F.col(probe), "left_anti"
    )
    return keyed.unionByName(child.where(F.col(child_key).isNull()))
