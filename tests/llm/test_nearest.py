"""Exact search against all inner products in numpy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sparkvault.llm import nearest
from sparkvault.llm.nearest import top_k


def _expected(rows, k):
    whole = {i: np.floor(256 * np.array(v, dtype=float)).astype(int) for i, v in rows}
    out = set()
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


def test_results_match_all_products(spark, monkeypatch):
    for name, value in {"BLOCK": 100, "QUERIES": 7, "TASKS": 3, "TASK_VECTORS": 200, "HELD": 2}.items():
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.2, 12).astype(np.float32).tolist()) for i in range(700)]
    rows += [(i, rows[5][1]) for i in range(700, 1000)]  # one vector held by very many rows
    rows += [(1000 + i, [0.01 * int(x * 10) for x in rng.normal(0, 0.2, 12)]) for i in range(200)]  # many ties
    odd = [(2001, None), (2010, [1.0, None] * 6), (2020, [float("nan")] * 12), (2030, [float("inf")] * 12), (None, rows[0][1]), rows[10]]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id bigint, embedding array<double>, score int")
    got = top_k(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == _expected(rows, 5)
    assert len(got) == 5 * 120


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (3, [1.0]), (10, [-1.0, 0.5])], "vec_id bigint, embedding array<float>")
    got = [tuple(r) for r in top_k(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 3, 65536), (0, 2, 10, 0), (10, 1, 0, 0), (10, 2, 3, -65536)]
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_few_vectors_are_candidates():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-250, 250, (4000, 16)).astype(float)
    lows, widths = np.full(16, -250.0), np.full(16, 2.0)
    row = {"block": 1, "data": ((vectors - lows) // widths).astype(np.uint8).tobytes(), "vectors": vectors[:50].tobytes()}
    row |= {"queries": np.arange(50).tobytes(), "nodes": np.arange(4000).tobytes()}
    bounds = pa.Table.from_batches(nearest._lower_bounds([pa.RecordBatch.from_pylist([row])], 6, lows, widths))
    row["needed"] = nearest._needed(bounds, 6).column("needed")[0].as_py()
    found = pa.Table.from_batches(nearest._candidates([pa.RecordBatch.from_pylist([row])], lows, widths))
    pairs = set(zip(found.column("query").to_pylist(), found.column("node").to_pylist()))
    best = np.argsort(-(vectors[:50] @ vectors.T), axis=1)[:, :6]
    assert {(q, int(n)) for q in range(50) for n in best[q]} <= pairs
    assert len(pairs) < 50 * 20
