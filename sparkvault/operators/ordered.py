"""Apply changes to a satellite one after another, many per key in one load.

Each change is compared with what the key holds at that moment, which is the
change before it, or for the first one the key's current row.  So one pass over
the ordered changes gives what applying them one by one would.

The key need not be the satellite's own.  With the driving key of a link
satellite (a merchant has one provider at a time) a change of partner closes
the link to the old one, whose own key never comes again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.model import ControlColumns
from sparkvault.operators.audit import ACTION, CLOSE, INSERT, KEEP

_BEFORE, _HELD, _MOVED = "_sv_before", "_sv_held", "_sv_moved"


def ordered_load(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    content: Sequence[str],
    order: Sequence[str],
    controls: ControlColumns = ControlColumns(),
) -> DataFrame:
    """The target's next version, tagged keep / close / insert in ``_sv_action``.

    The changes of each key are taken in ``order`` (NULL lowest).  One is
    dropped if the key then has exactly one current row and all ``content``
    columns equal it; NULL equals nothing.  Else all current rows of the key are
    closed and the change becomes its current row.  Changes with a NULL in the
    key are inserted as they are and close nothing.  ``changes`` must have the
    target's columns.
    """
    flag = controls.current_flag
    flag_type = target.schema[flag].dataType
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    live = F.col(flag).eqNullSafe(1) & present

    held = target.where(live).groupBy(*keys).agg(
        F.when(F.count(F.lit(1)) == 1, F.first(F.struct(*content))).alias(_HELD)
    )
    by_key = Window.partitionBy(*keys).orderBy(*order)
    before = F.when(F.row_number().over(by_key) > 1, F.lag(F.struct(*content)).over(by_key)).otherwise(F.col(_HELD))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{_BEFORE}.{c}") for c in content])
    kept = changes.where(present).join(held, list(keys), "left").withColumn(_BEFORE, before).where(~F.coalesce(same, F.lit(False)))
    is_last = F.lead(F.lit(True)).over(by_key).isNull()
    inserts = kept.withColumn(flag, is_last.cast("int").cast(flag_type)).select(*target.columns)

    moved = kept.select(*keys).distinct().withColumn(_MOVED, F.lit(True))
    closed = F.col(_MOVED).isNotNull()
    current = target.where(live).join(moved, list(keys), "left").select(
        *[F.when(closed, F.lit(0).cast(flag_type)).otherwise(F.col(c)).alias(c) if c == flag else F.col(c) for c in target.columns],
        F.when(closed, F.lit(CLOSE)).otherwise(F.lit(KEEP)).alias(ACTION),
    )
    return (
        target.where(~live)
        .withColumn(ACTION, F.lit(KEEP))
        .unionByName(current)
        .unionByName(inserts.unionByName(changes.where(~present).select(*target.columns)).withColumn(ACTION, F.lit(INSERT)))
    )
