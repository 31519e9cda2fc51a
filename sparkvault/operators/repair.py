"""Repair a satellite's history: no repeated versions, at most one current version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.model import ControlColumns

_LIVE, _TIE, _BEFORE = "_sv_live", "_sv_tie", "_sv_before"


def repair_history(
    satellite: DataFrame, keys: Sequence[str], controls: ControlColumns = ControlColumns(), load_ts: str = "ad_load_ts"
) -> DataFrame:
    """``satellite`` with each key's history put right; rows with a NULL key part are left out.

    Rows that differ in nothing but the current flag become one.  A version
    whose checksum repeats that of the version loaded just before it goes.  Of
    the rest only the last is current, and only if the key had a current row;
    a closed key stays closed.  Repairing a repaired satellite changes nothing.
    """
    flag, checksum = controls.current_flag, controls.checksum
    content = [c for c in satellite.columns if c != flag]
    versions = (
        satellite.dropna(subset=list(keys))
        .groupBy(*content)
        .agg(F.max(F.col(flag).eqNullSafe(1)).alias(_LIVE))
        .withColumn(_TIE, F.xxhash64(*content))
    )
    by_key = Window.partitionBy(*keys)
    by_load = by_key.orderBy(load_ts, checksum, _TIE)
    kept = (
        versions.withColumn(_LIVE, F.max(_LIVE).over(by_key))
        .withColumn(_BEFORE, F.lag(checksum).over(by_load))
        .where(F.col(checksum).isNull() | ~F.col(checksum).eqNullSafe(F.col(_BEFORE)))
    )
    last = F.lead(F.lit(True)).over(by_load).isNull()
    current = (last & F.col(_LIVE)).cast(satellite.schema[flag].dataType)
    return kept.withColumn(flag, current).select(*satellite.columns)
