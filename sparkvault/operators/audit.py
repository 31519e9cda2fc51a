"""Row tags that every load carries, and the counts and change sets built from them.

Each load returns the target's next version with one extra column,
``_sv_action``: ``keep`` for an unchanged target row, ``close`` for a
target row whose current flag went from 1 to 0, ``insert`` for a new row.
The new table, the change set and the audit all come from that one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

ACTION = "_sv_action"
KEEP, CLOSE, INSERT = "keep", "close", "insert"


def strip_action(tagged: DataFrame) -> DataFrame:
    return tagged.drop(ACTION)


def observe_counts(tagged: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count inserts and closes while the table is written, in the same job."""
    observation = Observation(name)
    observed = tagged.observe(
        observation,
        F.count_if(F.col(ACTION) == INSERT).alias("inserted"),
        F.count_if(F.col(ACTION) == CLOSE).alias("closed"),
    )
    return strip_action(observed), observation


def load_counts(tagged: DataFrame, target_table: str) -> DataFrame:
    """One row: target_table, inserted, closed, affected (inserted + closed)."""
    return tagged.agg(
        F.count_if(F.col(ACTION) == INSERT).cast("bigint").alias("inserted"),
        F.count_if(F.col(ACTION) == CLOSE).cast("bigint").alias("closed"),
    ).select(
        F.lit(target_table).alias("target_table"),
        "inserted",
        "closed",
        (F.col("inserted") + F.col("closed")).alias("affected"),
    )


def change_set(tagged: DataFrame) -> DataFrame:
    """Only the rows a load changes: inserted rows and closed target rows, with ``action``."""
    return tagged.where(F.col(ACTION).isin(INSERT, CLOSE)).withColumnRenamed(ACTION, "action")
