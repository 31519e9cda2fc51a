"""Join two histories on the time that their intervals share.

Intervals are dealt into stretches of time, and only those of one key and
stretch meet.  A key with a long history is so split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STRETCH = "_sv_stretch"


def intervals(
    versions: DataFrame, key: str, attributes: Sequence[str], load_ts: str = "ad_load_ts", checksum: str = "ah_checksum"
) -> DataFrame:
    """``key, valid_from, valid_to`` and ``attributes``: when each version held.

    A version holds from its load to the key's next one (``valid_to`` is NULL for the last).  Of versions loaded
    together the greatest by checksum, then by the other columns in turn, holds.  NULL is lowest.
    """
    others = [c for c in versions.columns if c not in (key, load_ts, checksum)]
    held = (
        versions.dropna(subset=[key, load_ts])
        .groupBy(key, F.col(load_ts).alias("valid_from"))
        .agg(F.max_by(F.struct(*attributes), F.struct(checksum, *others)).alias("_sv_held"))
    )
    until = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return held.select(key, "valid_from", until.alias("valid_to"), *[F.col(f"_sv_held.{a}").alias(a) for a in attributes])


def overlap_join(left: DataFrame, right: DataFrame, on: Sequence[str], stretch_days: int = 90) -> DataFrame:
    """Each pair of a left and a right interval with equal ``on`` that share time, with the time that they share.

    Both sides have ``valid_from`` (inclusive) and ``valid_to`` (exclusive, NULL if open); other columns must differ
    in name.  NULL keys match nothing.  ``stretch_days`` changes no result.
    """
    width = stretch_days * 86_400_000_000
    # Open intervals need no stretch after the last one that any interval begins in.
    last = left.select("valid_from").unionByName(right.select("valid_from")).agg(F.max(F.unix_micros("valid_from"))).first()[0]

    def stretch(micros: Column) -> Column:
        return F.floor(micros / F.lit(width))

    def dealt(side: DataFrame, name: str) -> DataFrame:
        end = F.least(F.coalesce(F.unix_micros("valid_to") - 1, F.lit(last)), F.lit(last))
        begin = F.unix_micros("valid_from")
        return side.where(begin <= F.greatest(end, begin)).select(
            *on,
            *[c for c in side.columns if c not in (*on, "valid_from", "valid_to")],
            F.col("valid_from").alias(f"_sv_from_{name}"),
            F.col("valid_to").alias(f"_sv_to_{name}"),
            F.explode(F.sequence(stretch(begin), F.greatest(stretch(end), stretch(begin)))).alias(_STRETCH),
        )

    a, b = dealt(left, "a"), dealt(right, "b")
    start = F.greatest("_sv_from_a", "_sv_from_b")
    end = F.least("_sv_to_a", "_sv_to_b")  # NULL is skipped
    both = a.join(b, [*on, _STRETCH]).where(
        (end.isNull() | (start < end)) & (stretch(F.unix_micros(start)) == F.col(_STRETCH))  # a pair counts where it begins
    )
    return both.withColumns({"valid_from": start, "valid_to": end}).drop(
        _STRETCH, "_sv_from_a", "_sv_from_b", "_sv_to_a", "_sv_to_b"
    )


def without_repeats(history: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Join neighbouring intervals of a gapless history in which no attribute changes; NULL equals NULL."""
    by_time = Window.partitionBy(key).orderBy("valid_from")
    state = F.struct(*attributes)
    starts = history.withColumn("_sv_before", F.lag(state).over(by_time)).where(~state.eqNullSafe(F.col("_sv_before")))
    return starts.select(key, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), *attributes)
