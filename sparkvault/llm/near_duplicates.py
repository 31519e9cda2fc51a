"""Near-duplicate documents by b-bit MinHash.

Every distinct set of word shingles gets 128 minima of keyed hashes.  Four
minima together form the key of one of 32 bands; sets that share a band are
candidates, and two sets with a Jaccard similarity of 0.75 miss each other in
all bands about five times in a million.  Only the low four bits of each
minimum are kept for comparing candidates: equal bits are counted over the
packed words, and the count is corrected for the sixteenth of minima that
agree by chance.

Groups of copies may be very large, so pairs are never listed.  Within a band
only a spanning forest of the sets that look similar goes on; the forests of
all bands give *clouds* of sets that may be linked.  A cloud's full shingle
sets are then compared exactly, in pairs of bounded blocks, and each block
again returns a forest of confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.words import distinct_shingles, hashed_words, mix
from sparkvault.operators.graph import connected_components
from sparkvault.plans.scratch import Scratch

BANDS, ROWS, BITS = 32, 4, 4
MINIMA = BANDS * ROWS
#: The estimate's standard error is at most 0.045; candidates may fall short of the threshold by five of them.
MARGIN = 0.22
#: Sets that are compared with each other in one task.
BLOCK = 2000

_FACTORS = np.random.default_rng(9).integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64(0x1111111111111111)


def signatures(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the sets ``values[starts[i]:starts[i + 1]]``, none of them empty."""
    minima = np.empty((len(starts), MINIMA), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        minima[:, i] = np.minimum.reduceat(values * factor, starts)
    mixed = mix(minima)
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys + minima[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
    low = mixed & np.uint64((1 << BITS) - 1)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    packed = (low.reshape(len(starts), -1, len(shifts)) << shifts).sum(axis=2, dtype=np.uint64)
    return keys, packed


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, corrected for low bits that agree by chance."""
    x = a ^ b
    x = x | (x >> np.uint64(1))
    x = x | (x >> np.uint64(2))
    same = 1 - np.bitwise_count(x & _LOW).sum(axis=-1, dtype=np.int64) / MINIMA
    chance = 1 / (1 << BITS)
    return (same - chance) / (1 - chance)


def _sketched(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column("text")):
            values, bounds = distinct_shingles(words, size)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            part = batch.slice(words.first, words.texts)
            nodes: list[bytes | None] = [None] * words.texts
            keys: list[np.ndarray | None] = [None] * words.texts
            packed: list[bytes | None] = [None] * words.texts
            if len(full):
                starts = bounds[:-1][full]
                digest = np.stack(
                    [np.add.reduceat(mix(values + np.uint64(k)), starts) for k in (1, 2)], axis=1
                )  # of the set, whatever the order
                k, p = signatures(values, starts)
                for at, i in enumerate(full):
                    nodes[i], keys[i], packed[i] = digest[at].tobytes(), k[at].view(np.int64), p[at].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("text_key"),
                    pa.array(counts, pa.int64()),
                    pa.array(nodes, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(packed, pa.binary()),
                ],
                names=["id", "text_key", "n_shingles", "node", "keys", "low_bits"],
            )


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``; small groups come many at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        last = [c[batch.num_rows - 1] for c in columns]
        if held and all(held[0].column(k)[0] == x for k, x in zip(keys, last)):
            held.append(batch)
            continue
        same = np.ones(batch.num_rows, dtype=bool)
        for column, value in zip(columns, last):
            same &= column.to_numpy(zero_copy_only=False) == value.as_py()
        cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        elif held:
            yield pa.Table.from_batches(held)
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _runs(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where groups of equal keys begin in a sorted table, and its end."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        column = table.column(key).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def _forest(packed: np.ndarray, least: float) -> list[tuple[int, int]]:
    """A spanning forest of the graph that joins signatures estimated at ``least`` or more."""
    edges, left = [], np.arange(len(packed))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = estimate(packed[left], packed[here]) >= least
            edges += [(int(here), int(x)) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return edges


_BUCKET = ["key", "i", "j"]
_LINK_TYPE = "a binary, b binary"


def _links(nodes: pa.Array, left: list[int], right: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [nodes.take(pa.array(left, pa.int64())), nodes.take(pa.array(right, pa.int64()))], names=["a", "b"]
    )


def _resembling(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table in grouped(batches, _BUCKET):
        nodes = table.column("node").combine_chunks()
        packed = np.frombuffer(b"".join(table.column("low_bits").to_pylist()), dtype=np.uint64).reshape(table.num_rows, -1)
        starts = _runs(table, _BUCKET)
        # Where each set resembles the one before it, the path through the group is its forest.
        next_to = estimate(packed[1:], packed[:-1]) >= least
        inside = np.ones(table.num_rows - 1, dtype=bool)
        inside[starts[1:-1] - 1] = False
        left, right = [], []
        broken = np.add.reduceat(np.append(inside & ~next_to, False), starts[:-1])
        whole = np.repeat(broken == 0, np.diff(starts))[1:] & inside
        at = np.flatnonzero(whole)
        left += at.tolist()
        right += (at + 1).tolist()
        for g in np.flatnonzero(broken):
            lo, hi = starts[g], starts[g + 1]
            if hi - lo > 2:
                for a, b in _forest(packed[lo:hi], least):
                    left.append(lo + a)
                    right.append(lo + b)
        yield _links(nodes, left, right)


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column("text")):
            values, bounds = distinct_shingles(words, size)
            part = batch.slice(words.first, words.texts)
            sets = [values[bounds[i] : bounds[i + 1]].tobytes() for i in range(words.texts)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("cloud", "node", "low_bits", "n")), pa.array(sets, pa.binary())],
                names=["cloud", "node", "low_bits", "n", "shingles"],
            )


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    keys = ["cloud", "i", "j"]
    least = percent / 100 - MARGIN
    for table in grouped(batches, keys):
        nodes = table.column("node").combine_chunks()
        packed = np.frombuffer(b"".join(table.column("low_bits").to_pylist()), dtype=np.uint64).reshape(table.num_rows, -1)
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        left, right = [], []
        starts = _runs(table, keys)
        for lo, hi in zip(starts[:-1], starts[1:]):
            part = np.zeros(hi - lo, dtype=np.int64) + np.arange(hi - lo)  # the linked part that each set is in so far
            for here in range(lo, hi - 1):
                rest = slice(here + 1, hi)
                looks = estimate(packed[rest], packed[here])
                fits = 100 * np.minimum(sizes[rest], sizes[here]) >= percent * np.maximum(sizes[rest], sizes[here])
                maybe = np.flatnonzero((looks >= least) & fits & (part[here + 1 - lo :] != part[here - lo]))
                for there in maybe[np.argsort(-looks[maybe])] + here + 1:
                    if part[there - lo] == part[here - lo]:
                        continue
                    a, b = sets[here], sets[there]
                    a, b = (a, b) if len(a) <= len(b) else (b, a)
                    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                    if 100 * common >= percent * (len(a) + len(b) - common):
                        part[part == part[there - lo]] = part[here - lo]
                        left.append(here)
                        right.append(there)
        yield _links(nodes, left, right)


def _in_blocks(df: DataFrame, key: str) -> DataFrame:
    """Deal each group of ``n`` rows out as pairs ``(i, j)`` of blocks, so that any two rows meet in one."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda t: F.struct(F.least(own, t).alias("i"), F.greatest(own, t).alias("j"))
    )
    return (
        df.withColumn("_pair", F.explode(pairs))
        .select("*", "_pair.i", "_pair.j")
        .drop("_pair")
        .repartition(key, "i", "j")
        .sortWithinPartitions(key, "i", "j")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` hundredths or more.

    Returns for each row of ``docs``: the id, ``n_shingles`` (distinct
    shingles), ``component_id`` (the least id that links lead to), ``kept``
    (whether this is that document), ``text_key`` (xxhash64 of the text) and
    ``component`` (an internal name of the group).  Repeated rows are in one
    group.  A text that is NULL, empty or blank has no shingles, is linked with
    nothing and kept.  A NULL id is the least only where its group has no other.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    sketches = scratch.write(
        texts.mapInArrow(
            lambda batches: _sketched(batches, shingle_words),
            f"id {id_type}, text_key bigint, n_shingles bigint, node binary, keys array<bigint>, low_bits binary",
        ),
        "sketches",
    )
    # Documents with equal shingle sets are one node; its least row stands for it.
    nodes = scratch.write(
        sketches.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("id").alias("least_id"),
            F.min(F.struct("id", "text_key", "keys", "low_bits")).alias("row"),
        ),
        "nodes",
    )

    banded = nodes.select("node", F.explode("row.keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = banded.join(shared, "key").join(nodes.select("node", "row.low_bits"), "node")
    least = percent / 100 - MARGIN
    alike = scratch.write(
        _in_blocks(buckets, "key").mapInArrow(lambda batches: _resembling(batches, least), _LINK_TYPE).distinct(), "alike"
    )

    clouds = scratch.write(connected_components(alike, "a", "b"), "clouds").select(
        F.col("id").alias("node"), F.xxhash64("component").alias("cloud")
    )
    sizes = clouds.groupBy("cloud").agg(F.count(F.lit(1)).alias("n"))
    members = clouds.join(sizes, "cloud").join(nodes.select("node", "row.id", "row.text_key", "row.low_bits"), "node")
    found = (
        texts.alias("t")
        .join(members.alias("m"), (F.col("t.text_key") == F.col("m.text_key")) & F.col("t.id").eqNullSafe(F.col("m.id")))
        .select("cloud", "node", "low_bits", "n", "text")
    )
    sets = found.mapInArrow(
        lambda batches: _shingle_sets(batches, shingle_words),
        "cloud bigint, node binary, low_bits binary, n bigint, shingles binary",
    )
    links = scratch.write(
        _in_blocks(sets, "cloud").mapInArrow(lambda batches: _confirmed(batches, percent), _LINK_TYPE), "links"
    )

    linked = connected_components(links, "a", "b").withColumnRenamed("id", "node")
    named = nodes.select("node", "least_id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = named.join(firsts, "component").select("node", "component", "component_id")
    out = sketches.select("id", "text_key", "n_shingles", "node")
    joined = out.where("node IS NOT NULL").join(groups, "node").select("id", "text_key", "n_shingles", "component", "component_id")
    alone = out.where("node IS NULL").select(
        "id", "text_key", "n_shingles", F.lit(None).cast("binary").alias("component"), F.col("id").alias("component_id")
    )
    return joined.unionByName(alone).select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        "text_key",
        "component",
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row of each group of near duplicates; rows without words all stay."""
    groups = near_duplicates(docs, id_col, text_col)
    kept = groups.where("kept").groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_text_key")).agg(F.first("component").alias("_group"))
    keyed = docs.withColumn("_key", F.xxhash64(text_col))
    rows = keyed.join(kept, keyed[id_col].eqNullSafe(kept["_id"]) & (keyed["_key"] == kept["_text_key"])).drop(
        "_id", "_key", "_text_key"
    )
    # An id may be repeated, so that several rows of a group carry its least id.
    one = rows.where("_group IS NOT NULL").dropDuplicates(["_group"])
    return one.unionByName(rows.where("_group IS NULL")).drop("_group")
