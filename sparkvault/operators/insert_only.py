"""Insert-only load for hubs, links and same-as links.

A source row is inserted unless the target already holds its key under the
loading source system.  Equality is SQL equality, so a NULL key never
matches and is inserted on every run; every copy of a new key is inserted,
and an inserted row keeps its own source system.  Target rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.operators.audit import ACTION, INSERT, KEEP

_KEY = "_sv_existing_key"


def insert_only_inserts(
    target: DataFrame,
    source: DataFrame,
    key: str,
    partition_id: int,
    source_system: str = "ai_src_system",
) -> DataFrame:
    """Source rows (already aligned to the target) that the load inserts.

    The target side is reduced to the distinct keys of one system's slice,
    combined map-side before the shuffle, so repeated or hot target keys do
    not skew the anti join.  NULL-key source rows can never match, so they
    bypass the join instead of piling into the one partition NULL hashes to.
    """
    existing = (
        target.where(F.col(source_system) == F.lit(partition_id))
        .select(F.col(key).alias(_KEY))
        .where(F.col(_KEY).isNotNull())
        .distinct()
    )
    keyed = source.where(F.col(key).isNotNull()).join(
        existing, F.col(key) == F.col(_KEY), "left_anti"
    )
    return keyed.unionByName(source.where(F.col(key).isNull()))


def insert_only_load(
    target: DataFrame,
    source: DataFrame,
    key: str,
    partition_id: int,
    source_system: str = "ai_src_system",
) -> DataFrame:
    """The target's next version, tagged ``keep`` / ``insert`` in ``_sv_action``."""
    inserts = insert_only_inserts(target, source, key, partition_id, source_system)
    return target.withColumn(ACTION, F.lit(KEEP)).unionByName(
        inserts.withColumn(ACTION, F.lit(INSERT))
    )
