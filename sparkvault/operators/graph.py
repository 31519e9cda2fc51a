"""Connected components of an undirected graph held as an edge DataFrame.

Randomised contraction: each round every node points at the node of its closed
neighbourhood that comes first in an order drawn anew for the round, and edges
are carried over to the nodes pointed at.  Whatever the ids and the shape of
the graph, a constant share of the nodes is expected to vanish per round, so a
chain of n nodes takes a number of rounds in the order of log n, each on a
smaller graph than the one before.  The rounds' pointers are then followed
backwards, from the few last nodes to all of them.  Minima are combined
map-side, so a node with very many neighbours does not pile its edges into one
task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.plans.store import shared_root


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def _first_in_order(column: str, seed: int):
    """The node with a hash of this round before it, so that the least struct is the round's first node."""
    return F.struct(F.xxhash64(F.lit(seed), F.col(column)).alias("h"), F.col(column).alias("id"))


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    cut_lineage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``(id, component)`` for every node on an edge; ``component`` is the least id of its component.

    ``edges`` holds one row per edge; NULL ends are dropped, self-loops keep
    their node.  Node ids may be any orderable type (a struct, for typed nodes).
    ``cut_lineage`` defaults to a reliable checkpoint in the session's
    checkpoint directory.
    """
    if cut_lineage is None:
        # Each round reads the last one's rows twice, so an uncut plan doubles per round.
        shared_root(edges.sparkSession)
        cut_lineage = _checkpoint
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    both = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = both.select(F.col("a").alias("id")).distinct()
    # Every edge is held in both directions.
    live = cut_lineage(both.where(F.col("a") != F.col("b")).distinct())

    pointers: list[DataFrame] = []
    while not live.isEmpty():
        seed = len(pointers)
        pointer = cut_lineage(
            live.groupBy(F.col("a").alias("id"))
            .agg(F.min(_first_in_order("b", seed)).alias("near"))
            .select("id", F.least(F.col("near"), _first_in_order("id", seed))["id"].alias("to"))
        )
        pointers.append(pointer)
        left = pointer.select(F.col("id").alias("a"), F.col("to").alias("ta"))
        right = pointer.select(F.col("id").alias("b"), F.col("to").alias("tb"))
        live = cut_lineage(
            live.join(left, "a")
            .join(right, "b")
            .where(F.col("ta") != F.col("tb"))
            .select(F.col("ta").alias("a"), F.col("tb").alias("b"))
            .distinct()
        )
    if not pointers:
        return nodes.withColumn("component", F.col("id"))

    # A node pointed at in one round either points on in a later one or is its component's last node.
    ends_at = pointers[-1]
    for pointer in reversed(pointers[:-1]):
        onward = ends_at.select(F.col("id").alias("to"), F.col("to").alias("end"))
        followed = pointer.join(onward, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
        ends_at = cut_lineage(followed)
    roots = nodes.join(ends_at, "id", "left").select("id", F.coalesce("to", "id").alias("root"))
    least = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(least, "root").select("id", "component")


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``component_size``: nodes per component (an aggregate joined back)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return components.join(sizes, "component")
