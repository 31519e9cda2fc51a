"""Find every difference between a table and its copy.

Both sides are first reduced to a digest for each of many ranges of the key's
hash, and only rows of ranges whose digests differ are compared.  So a copy
that is nearly right costs two scans and little shuffling.  A digest is the
count and the sum of the rows' 128-bit hashes, whatever the order of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of the key's hash; their digests of both sides are joined, and those that differ broadcast.
RANGES = 1 << 16

_RANGE, _N = "_sv_range", "_sv_n"
# Writes every value in full, NULL as such, so that a missing array differs from an empty one.
_IN_FULL = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _range_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(RANGES)).cast("int").alias(_RANGE)


def _digests(table: DataFrame, key: str, name: str) -> DataFrame:
    row = F.md5(F.to_json(F.struct(*table.columns), _IN_FULL))
    halves = [F.conv(F.substring(row, at, 16), 16, 10).cast("decimal(20,0)") for at in (1, 17)]
    return table.groupBy(_range_of(key)).agg(F.struct(F.count(F.lit(1)), *[F.sum(half) for half in halves]).alias(name))


def unpaired_rows(table: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Rows without an equal one on the other side, with ``_sv_n``: how many more the table has (the copy, if negative).

    NULL equals NULL, and each row pairs with one equal row at most.  Both
    sides have the same columns, none of them a map.
    """
    differing = (
        _digests(table, key, "a")
        .join(_digests(copy, key, "b"), _RANGE, "full")
        .where(~F.col("a").eqNullSafe(F.col("b")))
        .select(_RANGE)
    )
    both = table.withColumn(_N, F.lit(1)).unionByName(copy.withColumn(_N, F.lit(-1)))
    # There are RANGES rows at most, so they go to every task.
    suspects = both.withColumn(_RANGE, _range_of(key)).join(F.broadcast(differing), _RANGE, "left_semi")
    return suspects.groupBy(*table.columns).agg(F.sum(_N).alias(_N)).where(F.col(_N) != 0)


def differences(unpaired: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key, only_vault, only_copy, differing_columns`` for each key with unpaired rows.

    The columns that differ are named, in table order, where each side has one unpaired row.
    """
    ahead, behind = F.greatest(_N, F.lit(0)), F.greatest(-F.col(_N), F.lit(0))
    row = F.struct(*columns)
    by_key = unpaired.groupBy(key).agg(
        F.sum(ahead).alias("only_vault"),
        F.sum(behind).alias("only_copy"),
        F.any_value(F.when(F.col(_N) > 0, row), True).alias("a"),
        F.any_value(F.when(F.col(_N) < 0, row), True).alias("b"),
    )
    named = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]))
    one_each = (F.col("only_vault") == 1) & (F.col("only_copy") == 1)
    return by_key.select(key, "only_vault", "only_copy", F.when(one_each, named).alias("differing_columns"))
