"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Benchmark questions and answers are cut into windows of ten consecutive words,
and all distinct windows go into one automaton.  Each document is scanned once
by it in a normalised form (ASCII lower-cased, every other ASCII character a
blank), and what it finds is mapped back to places in the original text.

The windows are sent to every task, so their size is checked: beyond
``AUTOMATON_BYTES`` the items are split into several automata of that size, and
the documents are scanned by one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.plans.scratch import Scratch

#: Benchmark text held in one automaton; its nodes take some three hundred times as much memory.
AUTOMATON_BYTES = 1 << 19

_WORD = np.zeros(256, dtype=bool)
_WORD[0x30:0x3A] = _WORD[0x61:0x7B] = _WORD[0x80:] = True
_NORMAL = bytes(c if _WORD[c] else 0x20 for c in range(256))


def _blanked(text: bytes) -> bytes:
    """The text with A-Z lower-cased and a blank for every other character; places stay the same."""
    return text.lower().translate(_NORMAL)


class Windows:
    """The automaton over the windows of some items."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.items = [i for i, _ in items]
        found: dict[str, tuple[int, set[int]]] = {}
        for at, (_, text) in enumerate(items):
            words = _blanked(text).split()
            for i in range(max(len(words) - size + 1, min(len(words), 1))):
                window = words[i : i + size]
                key = f" {b' '.join(window).decode('latin-1')} "
                found.setdefault(key, (len(window), set()))[1].add(at)
        self.automaton = ahocorasick.Automaton()
        for key, value in found.items():
            self.automaton.add_word(key, value)
        if found:
            self.automaton.make_automaton()
        self.any = bool(found)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Ranges of words that are windows, and the items they come from."""
        if not self.any or not words:
            return [], set()
        line = f" {b' '.join(words).decode('latin-1')} "
        matches = list(self.automaton.iter(line))
        if not matches:
            return [], set()
        blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 0x20)
        last = np.searchsorted(blanks, [end for end, _ in matches]).tolist()
        items = set().union(*(which for _, (_, which) in matches))
        return [(to - size, to) for to, (_, (size, _)) in zip(last, matches)], items


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def _character_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words as ranges of the original text's characters."""
    if not runs:
        return []
    inside = np.frombuffer(_blanked(text), dtype=np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    character = np.append(0, np.cumsum(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))
    return [(int(character[edges[2 * a]]), int(character[edges[2 * b - 1]])) for a, b in runs]


_RANGE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = "n_words bigint, runs array<struct<start: int, end: int>>, spans array<struct<start: int, end: int>>, items array<string>"


def _ranges(values: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"start": a, "end": b} for a, b in runs] for runs in values], _RANGE)


def _scanned(batches: Iterator[pa.RecordBatch], items, size: int) -> Iterator[pa.RecordBatch]:
    """Scan ``text`` and add to the runs and items that earlier automata have found."""
    windows = Windows(items.value, size)
    for batch in batches:
        n_words, runs, spans, found = [], [], [], []
        for text, before, known in zip(*(batch.column(c) for c in ("text", "runs", "items"))):
            text = text.as_py() or b""
            words = _blanked(text).split()
            hits, which = windows.scan(words)
            if before := before.as_py():
                hits += [(r["start"], r["end"]) for r in before]
            n_words.append(len(words))
            runs.append(_joined(hits))
            spans.append(_character_spans(text, runs[-1]))
            found.append([*(known.as_py() or ()), *(windows.items[i] for i in which)])
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("id", "text_key", "text")),
                pa.array(n_words, pa.int64()),
                _ranges(runs),
                _ranges(spans),
                pa.array(found, pa.list_(pa.string())),
            ],
            names=["id", "text_key", "text", "n_words", "runs", "spans", "items"],
        )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """What each document shares with the benchmark, one row for each row of ``docs``.

    A window is ``window_words`` consecutive words of an item; an item of fewer
    words is one window, an item without words none.  Returned are the id,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items``, ``items_sha256`` (of the item ids found, sorted as text and
    joined by commas; an item without an id is written ``null``),
    ``contaminated``, ``spans`` (the hit passages as character ranges of the
    text) and ``text_key`` (xxhash64 of the text).  A NULL text has no words.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
        F.col(item_text_col).cast("binary").alias("text"),
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = math.ceil(size / AUTOMATON_BYTES) or 1
    empty = F.array().cast("array<struct<start: int, end: int>>")
    found = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.col(text_col).cast("binary").alias("text"),
        empty.alias("runs"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, text_key bigint, text binary, {_FOUND}"
    scratch = Scratch(spark, "decontamination")
    for block in range(blocks):
        if block:  # so that a task holds one automaton at a time
            found = scratch.write(found)
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast([(r.item, bytes(r.text)) for r in own.toLocalIterator()])
        found = found.mapInArrow(lambda batches, sent=sent: _scanned(batches, sent, window_words), schema)
    ids = F.array_sort(F.array_distinct("items"))
    hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        hit.alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
        "spans",
        "text_key",
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no window of words with the benchmark."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col).where("contaminated")
    named = hits.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs[id_col].eqNullSafe(named["_id"]) & (F.xxhash64(docs[text_col]) == named["_key"])
    return docs.join(named, same, "left_anti")
