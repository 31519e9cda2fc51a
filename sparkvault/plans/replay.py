"""Replay staged history into a satellite one load day at a time.

Keys never influence each other under the satellite rule, so applying the
days in calendar order is the same as applying, for every key, that key's own
load days in order.  The replay therefore runs in rounds: round ``i`` applies
each key's ``i``-th load day.  The number of rounds is the largest number of
distinct load days of one key (usually two or three), not the number of
calendar days, and every round is one satellite load of the keys replayed.  NULL-key
rows are inserted whatever their day, so they all go in the first round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.functions.time import utc_date
from sparkvault.model import ControlColumns
from sparkvault.operators.audit import strip_action
from sparkvault.operators.versioned import versioned_load

_ROUND = "_sv_round"
_DAY = "_sv_day"


def replay_rounds(source: DataFrame, keys: Sequence[str], load_ts: str) -> DataFrame:
    """``source`` with the round of each row: dense rank of its UTC load date within its key.

    The ranks are computed over distinct (key, day) pairs, an aggregate that
    Spark combines map-side, and joined back; a key with many rows costs one
    pair per day, not a sort of all its rows in one task.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    dated = source.withColumn(_DAY, utc_date(load_ts))
    days = dated.where(present).select(*keys, _DAY).distinct()
    ranked = days.withColumn(_ROUND, F.dense_rank().over(Window.partitionBy(*keys).orderBy(_DAY)))
    keyed = dated.where(present).join(ranked, [*keys, _DAY], "inner")
    unkeyed = dated.where(~present).withColumn(_ROUND, F.lit(1))
    return keyed.unionByName(unkeyed).drop(_DAY)


def replay_by_day(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    load_ts: str = "ad_load_ts",
    controls: ControlColumns = ControlColumns(),
) -> DataFrame:
    """Apply ``source`` (aligned to ``target``) to ``target`` day by day, per key in date order.

    Only current rows of replayed keys can change, so they alone go through the
    rounds; each round reads its state several times and is therefore checkpointed.
    """
    staged = replay_rounds(source, keys, load_ts).checkpoint()
    partitions = int(target.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = staged.agg(F.max(_ROUND)).first()[0] or 0
    is_current = F.col(controls.current_flag).eqNullSafe(1)
    replayed = staged.select(*keys).distinct()
    current = target.where(is_current)
    untouched = target.where(~is_current).unionByName(
        current.join(replayed, list(keys), "left_anti").select(*target.columns)
    )
    state = current.join(replayed, list(keys), "left_semi").select(*target.columns)
    for i in range(1, rounds + 1):
        day_rows = staged.where(F.col(_ROUND) == i).drop(_ROUND)
        state = strip_action(
            versioned_load(
                state, day_rows, keys, controls,
                conflict_message=f"replay round {i}: several source rows of one load day for one changed current row",
            )
        )
        # A load's unions add partitions, which would multiply from round to round.
        state = state.coalesce(partitions).checkpoint()
    return untouched.unionByName(state)
