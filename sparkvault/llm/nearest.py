"""Exact top-k search by inner product with a vector-approximation file.

Every vector is approximated by one byte a dimension: the cell it lies in.  All
cells are scanned twice.  The first scan bounds each inner product from below
and finds every query's k-th best bound among all vectors.  The second bounds
it from above and writes only vectors that reach that k-th bound, so what is
written grows with the queries and not with the products.  Exact vectors are
read best bound first, and reading ends once no bound left reaches the k-th
best score.

Equal vectors are searched for once: of each only the least ids matter, as
ties go to the lesser id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkvault.plans.scratch import Scratch

BITS = 8
#: Vectors whose cells are scanned together, and queries scanned for together.
BLOCK, QUERIES = 4096, 512
#: Every task of a scan gets all queries, so beyond this many tasks each takes up to ``TASK_VECTORS`` instead.
TASKS, TASK_VECTORS = 1024, 1 << 20
#: Blocks of queries whose bounds a task holds before it passes them on.
HELD = 1024


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A list column as rows of equal length; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _packed(batches: Iterator[pa.RecordBatch], dims: int, size: int, lows=None, widths=None) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as ``(part, nodes, data)``: their cells if bounds are given, else the vectors themselves."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            rows = batch.slice(at, size)
            data = _matrix(rows.column("vector"), dims)
            if lows is not None:
                data = ((data - lows) // widths).astype(np.uint8)
            nodes = rows.column("node").to_numpy()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([int(nodes[0]) & 0x7FFFFFFF], pa.int64()), "nodes": [nodes.tobytes()], "data": [data.tobytes()]}
            )


def _unpacked(row: dict, lows: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The positive and the negative parts of a block of queries, and the least and greatest vectors of cells."""
    cells = np.frombuffer(row["data"], dtype=np.uint8).reshape(-1, len(lows))
    vectors = np.frombuffer(row["vectors"]).reshape(-1, len(lows))
    low = cells * widths + lows
    return np.maximum(vectors, 0), np.minimum(vectors, 0), low.T, (low + widths - 1).T


def _greatest(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest values of each row, the least of them last."""
    return -np.partition(-values, k - 1, axis=1)[:, :k]


def _lower_bounds(batches: Iterator[pa.RecordBatch], k: int, lows: np.ndarray, widths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The ``k`` best lower bounds of each query among the vectors of a task."""
    best: dict[int, np.ndarray] = {}

    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": pa.array(best, pa.int64()), "best": [x.tobytes() for x in best.values()]})

    for batch in batches:
        for row in batch.to_pylist():
            up, down, low, high = _unpacked(row, lows, widths)
            before = best.get(row["block"], np.full((len(up), k), -np.inf))
            best[row["block"]] = _greatest(np.hstack([before, up @ low + down @ high]), k)
            if len(best) >= HELD:
                yield passed_on()
                best.clear()
    if best:
        yield passed_on()


def _needed(table: pa.Table, k: int) -> pa.Table:
    """Each query's ``k``-th best lower bound among all vectors, minus infinity if there are fewer."""
    bounds = np.hstack([np.frombuffer(x).reshape(-1, k) for x in table.column("best").to_pylist()])
    return pa.table({"block": table.column("block")[:1], "needed": [_greatest(bounds, k)[:, -1].tobytes()]})


def _candidates(batches: Iterator[pa.RecordBatch], lows: np.ndarray, widths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Vectors whose upper bound reaches what a query needs."""
    for batch in batches:
        for row in batch.to_pylist():
            up, down, low, high = _unpacked(row, lows, widths)
            most = up @ high + down @ low
            q, n = np.nonzero(most >= np.frombuffer(row["needed"])[:, None])
            queries, nodes = np.frombuffer(row["queries"], dtype=np.int64), np.frombuffer(row["nodes"], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(queries[q]), pa.array(nodes[n]), pa.array(most[q, n])], names=["query", "node", "most"])


def _score(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0).cast("bigint")))
    return F.aggregate(products, F.lit(0).cast("bigint"), lambda s, x: s + x)


def _kth(rows: DataFrame, k: int, by: str, name: str) -> DataFrame:
    """The ``k``-th greatest value of each query; queries with fewer have no row."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by)))
    return rows.withColumn("_place", place).where(F.col("_place") <= k).where(F.col("_place") == k).select("query", F.col(by).alias(name))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` holds for.

    Components are first made whole numbers, ``floor(scale * x)``, so scores
    are exact.  Returns ``query_id``, ``rank`` from 1, the id and ``score``;
    ties go to the lesser id.  Rows with the query's own id are not among its
    results.  Rows whose id or vector is NULL, or whose vector holds NULL, NaN
    or an infinity, take no part; repeated rows count once; a shorter vector
    counts as ending in zeros.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest")
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_col).alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    rows = scratch.write(rows.distinct(), "rows")
    # One result more than asked for, as a query may find itself.
    some = k + 1
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    least = rows.select("vector", "id").withColumn("place", place).where(F.col("place") <= some)
    nodes = least.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    nodes = scratch.write(nodes.withColumn("node", F.xxhash64("vector")), "nodes")
    asked = scratch.write(rows.where("is_query").select(F.xxhash64("vector").alias("query"), F.col("id").alias("query_id")), "queries")

    bounds = nodes.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).orderBy("pos")
    bounds = bounds.collect()  # a row for each dimension
    dims = len(bounds)
    # Zero counts as a value of all dimensions, as shorter vectors are filled up with it.
    lows = np.array([min(b.low, 0) for b in bounds], dtype=float)
    widths = np.array([math.ceil((max(b.high, 0) - min(b.low, 0) + 1) / (1 << BITS)) for b in bounds], dtype=float)

    n_nodes = nodes.count()
    groups = min(math.ceil(n_nodes / BLOCK), max(TASKS, math.ceil(n_nodes / TASK_VECTORS))) or 1
    packed = "part bigint, nodes binary, data binary"
    in_blocks = nodes.select("node", "vector").repartition(groups, "node")
    cells = in_blocks.mapInArrow(lambda b: _packed(b, dims, BLOCK, lows, widths), packed)
    cells = scratch.write(cells.withColumn("part", F.pmod("part", F.lit(groups))), "cells")
    wanted = nodes.join(asked.select(F.col("query").alias("node")).distinct(), "node", "left_semi").select("node", "vector")
    # Few tasks, so that blocks are full, but no task packs more than some blocks.
    packers = max(8, math.ceil(asked.count() / (8 * QUERIES)))
    blocks = wanted.coalesce(packers).mapInArrow(lambda b: _packed(b, dims, QUERIES), packed)
    blocks = scratch.write(blocks.select(F.xxhash64("nodes").alias("block"), F.col("nodes").alias("queries"), F.col("data").alias("vectors")), "blocks")

    def against_all(asking: DataFrame) -> DataFrame:
        parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))
        return cells.repartition(groups, "part").join(asking.withColumn("part", parts).repartition(groups, "part"), "part").drop("part")

    bounded = against_all(blocks.select("block", "vectors")).select("block", "vectors", "data")
    bounded = bounded.mapInArrow(lambda b: _lower_bounds(b, some, lows, widths), "block bigint, best binary")
    needed = scratch.write(bounded.groupBy("block").applyInArrow(lambda t: _needed(t, some), "block bigint, needed binary"), "needed")
    possible = against_all(blocks.join(needed, "block").drop("block")).mapInArrow(
        lambda b: _candidates(b, lows, widths), "query bigint, node bigint, most double"
    )
    by_bound = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("most"), "node"))
    ordered = scratch.write(possible.withColumn("place", by_bound), "ordered")
    exact = nodes.select("node", "vector")

    def read(found: DataFrame) -> DataFrame:
        own = exact.select(F.col("node").alias("query"), F.col("vector").alias("own"))
        return found.join(exact, "node").join(own, "query").select("query", "node", _score("own", "vector").alias("score"))

    first = scratch.write(read(ordered.where(F.col("place") <= 2 * some)), "first")
    certain = _kth(first, some, "score", "kth")
    rest = ordered.where(F.col("place") > 2 * some).join(certain, "query").where("most >= kth").select("query", "node")
    scores = first.unionByName(read(rest))

    # The best classes of equal vectors, ties included, then their ids.
    rank = F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))
    best = scores.withColumn("_rank", rank).where(F.col("_rank") <= some)
    ids = best.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("id"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ids = ids.withColumn("_place", F.row_number().over(by_score)).where(F.col("_place") <= some).drop("_place")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.join(ids, "query")
        .where(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
