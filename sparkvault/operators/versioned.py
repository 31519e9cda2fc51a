"""Checksum-versioned load for satellites, multi-active and link satellites.

All decisions use the target as it was before the load; "current" means
``flag = 1``; NULL never equals and never differs.

* A source row whose key has no current row is inserted, flag as sent.
* A current row is closed (flag 0, nothing else changes) when a source row
  of its key carries a non-NULL checksum different from its own non-NULL
  checksum; the source row is then inserted once per such closed row.
* Equal or NULL checksums change nothing.  NULL-key rows are always inserted.
* Two or more source rows on a current row, any of them differing, is a
  conflict: the plan raises an error when it runs, so nothing is written.
* With ``close_missing`` (link satellites, fed full snapshots) a current row
  whose key equals no source key is closed too; NULL keys included.

The plan never pairs source rows with target rows.  The source is reduced to
one summary row per key (count, least and greatest checksum) and joined to
the current rows, which decides each current row's fate; the closed rows are
then counted per key and joined back to the source to replicate inserts.  The
summaries are aggregates, combined map-side, so a hot key costs one row per
task before the shuffle rather than a fan-out of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.model import ControlColumns
from sparkvault.operators.audit import ACTION, CLOSE, INSERT, KEEP

_N_SRC = "_sv_n_source"
_LO = "_sv_lo_checksum"
_HI = "_sv_hi_checksum"
_MATCHED = "_sv_matched"
_CHANGED = "_sv_changed"
_N_CUR = "_sv_n_current"
_N_CLOSED = "_sv_n_closed"
_COPY = "_sv_copy"


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def versioned_load(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    controls: ControlColumns = ControlColumns(),
    close_missing: bool = False,
    conflict_message: str = "conflicting source rows for one current row",
) -> DataFrame:
    """The target's next version, tagged keep / close / insert in ``_sv_action``.

    ``source`` must already be aligned to the target's columns.
    """
    keys = list(keys)
    cs, flag = controls.checksum, controls.current_flag
    flag_type = target.schema[flag].dataType
    present = _all_present(keys)

    is_current = F.col(flag).eqNullSafe(1)
    history = target.where(~is_current)
    current = target.where(is_current)

    keyed_source = source.where(present)
    summary = keyed_source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_N_SRC),
        F.min(cs).alias(_LO),
        F.max(cs).alias(_HI),
        F.lit(True).alias(_MATCHED),
    )

    # Current rows with a complete key meet the source summary; NULL-key
    # current rows can match nothing and skip the join.
    judged = current.where(present).join(summary, keys, "left")
    changed = (
        F.col(cs).isNotNull()
        & F.col(_LO).isNotNull()
        & ((F.col(_LO) != F.col(cs)) | (F.col(_HI) != F.col(cs)))
    )
    judged = judged.withColumn(_CHANGED, changed)
    close_now = F.col(_CHANGED)
    if close_missing:
        close_now = close_now | F.col(_MATCHED).isNull()
    # The conflict check sits in both the flag and the tag, so any plan that
    # reads either (the write, the audit, the change set) fails on it.
    conflict = F.col(_CHANGED) & (F.col(_N_SRC) > 1)
    fail = F.raise_error(F.lit(conflict_message))
    new_flag = (
        F.when(conflict, fail).when(close_now, F.lit(0).cast(flag_type)).otherwise(F.col(flag))
    )
    action = F.when(conflict, fail).when(close_now, F.lit(CLOSE)).otherwise(F.lit(KEEP))
    kept = judged.select(
        *[new_flag.alias(c) if c == flag else F.col(c) for c in target.columns],
        action.alias(ACTION),
    )
    unkeyed_current = current.where(~present).withColumn(
        ACTION, F.lit(CLOSE) if close_missing else F.lit(KEEP)
    )
    if close_missing:
        unkeyed_current = unkeyed_current.withColumn(flag, F.lit(0).cast(flag_type))

    # Per key: does it have current rows, and how many of them close.  The
    # join output is already partitioned by the keys, so this adds no shuffle.
    per_key = judged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_N_CUR),
        F.count_if(F.col(_CHANGED)).alias(_N_CLOSED),
    )
    copies = (
        F.when(F.col(_N_CUR).isNull(), F.lit(1))
        .otherwise(F.coalesce(F.col(_N_CLOSED), F.lit(0)))
        .cast("int")
    )
    inserts = (
        keyed_source.join(per_key, keys, "left")
        .withColumn(_COPY, copies)
        .where(F.col(_COPY) > 0)
        .withColumn(_COPY, F.explode(F.array_repeat(F.lit(1), F.col(_COPY))))
        .select(*target.columns)
        .unionByName(source.where(~present))
        .withColumn(ACTION, F.lit(INSERT))
    )

    return (
        history.withColumn(ACTION, F.lit(KEEP))
        .unionByName(kept)
        .unionByName(unkeyed_current)
        .unionByName(inserts)
    )
