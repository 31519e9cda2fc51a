"""Sources interleaved at target weights by proportionate-fair (Pfair) scheduling.

Every source's documents are dealt into blocks of equal size.  A source of
weight w releases its j-th block at slot floor(j / w) and needs it placed by
slot ceil((j + 1) / w); always placing the released block with the earliest
deadline meets all deadlines, so at every slot each source is less than one
block away from its share.  Weights are taken as they are, as fractions of whole
numbers, so this holds however many blocks there are.

When a source runs out, the weights of the others are scaled up and a new
schedule begins there.  No row is dropped or repeated.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkvault.plans.scratch import Scratch

BLOCK_DOCS = 64
#: Blocks whose slots are sent to the workers in one row.
_SENT = 4096
#: Documents of a source that are numbered together in one task.
_NUMBERED = 4096


def earliest_deadline_first(shares: Sequence[int], blocks: Sequence[int] | None = None) -> list[array]:
    """The slots of each source, up to where one that has no block left would be next.

    Without ``blocks`` each source has as many as its share, which is one
    period of the order.
    """
    blocks = shares if blocks is None else blocks
    whole = sum(shares)
    slots = [array("q") for _ in shares]
    waiting = [(0, i) for i, share in enumerate(shares) if share]
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[i]) + 1) * whole // shares[i]), i))
        _, i = heapq.heappop(ready)
        if len(slots[i]) == blocks[i]:
            break
        slots[i].append(slot)
        heapq.heappush(waiting, (len(slots[i]) * whole // shares[i], i))
        slot += 1
    return slots


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> list[tuple[str, int, int, int, int, list[int]]]:
    """Stretches of constant weights, as ``(source, first block, blocks, first slot, slots in all, slots of the blocks)``.

    A long stretch of a source comes in several rows.
    """
    left = {s: n for s, n in blocks.items() if n > 0}
    done = dict.fromkeys(left, 0)
    out, start = [], 0
    while left:
        names = sorted(left)
        exact = [Fraction(weights[s]) for s in names]
        scale = lcm(*(w.denominator for w in exact))
        slots = earliest_deadline_first([int(w * scale) for w in exact], [left[s] for s in names])
        end = sum(map(len, slots))
        for s, own in zip(names, slots):
            for a in range(0, len(own), _SENT):
                part = own[a : a + _SENT].tolist()
                out.append((s, done[s] + a, len(part), start, end, part))
            done[s] += len(own)
            left[s] -= len(own)
        left = {s: n for s, n in left.items() if n}
        start += end
    return out


def tempered_weights(sizes: Mapping[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Weights between even ones (exponent 0) and the sources' own sizes (exponent 1)."""
    return {s: n**exponent for s, n in sizes.items()}


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """All rows of ``docs`` in mixed order, with the slot of their block as ``mix_position``.

    ``weights`` gives each source a positive weight; without it, a source
    weighs the square root of its size.  NULL is a source of its own.  Which
    documents share a block is random but the same in every run; repeated rows
    lie side by side and count once.  The driver gets one count for each source
    and plans one slot for each block.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    own = [F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text_key"), source.alias("_source")]
    rows = scratch.write(docs.select(*own).distinct(), "rows")
    sizes = {r["_source"]: r["count"] for r in rows.groupBy("_source").count().collect()}
    if weights is None:
        by_source = tempered_weights(sizes)
    else:
        by_source = {"" if s is None else f"={s}": float(w) for s, w in weights.items()}
        if unknown := [s[1:] or None for s in sizes if by_source.get(s, 0) <= 0]:
            raise ValueError(f"no positive weight for the sources {unknown}")

    # Rows are numbered in random order: within small groups of a source, after a count of the groups before.
    groups = spark.createDataFrame(
        [(s, -(-n // _NUMBERED)) for s, n in sizes.items()], "_source string, _groups bigint"
    )
    order = F.xxhash64(F.lit("mix"), "_id", "_text_key")
    dealt = scratch.write(
        rows.join(groups, "_source")
        .withColumn("_order", order)
        .withColumn("_group", F.pmod(F.xxhash64("_order"), "_groups"))
        .drop("_groups"),
        "dealt",
    )
    before = Window.partitionBy("_source").orderBy("_group")
    counts = dealt.groupBy("_source", "_group").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select("_source", "_group", (F.sum("_n").over(before) - F.col("_n")).alias("_before"))
    within = Window.partitionBy("_source", "_group").orderBy("_order", "_id")
    numbered = (
        dealt.withColumn("_nth", F.row_number().over(within) - 1)
        .join(counts, ["_source", "_group"])
        .withColumn("_block", F.floor((F.col("_before") + F.col("_nth")) / block_docs).cast("bigint"))
    )
    stretches = spark.createDataFrame(
        schedule({s: -(-n // block_docs) for s, n in sizes.items()}, by_source),
        "_source string, first bigint, n bigint, start bigint, whole bigint, slots array<bigint>",
    )
    placed = stretches.select("_source", "first", "start", F.posexplode("slots").alias("k", "slot")).select(
        "_source", (F.col("first") + F.col("k")).alias("_block"), (F.col("start") + F.col("slot")).alias("mix_position")
    )
    positions = numbered.join(placed, ["_source", "_block"]).select("_id", "_text_key", "_source", "_order", "mix_position")
    same = (
        docs[id_col].eqNullSafe(positions["_id"])
        & (F.xxhash64(docs[text_col]) == positions["_text_key"])
        & (F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit("")) == positions["_source"])
    )
    mixed = docs.join(positions, same)
    return (
        mixed.repartitionByRange("mix_position", "_order")
        .sortWithinPartitions("mix_position", "_order")
        .select(*[docs[c] for c in docs.columns], "mix_position")
    )
