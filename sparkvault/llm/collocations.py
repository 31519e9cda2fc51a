"""Phrases whose words occur together far more often than apart, for each language.

Frequent phrases are mined by partitioning.  The tasks are dealt into a few
shards.  A phrase that reaches the support in the whole corpus reaches that
share of it in one shard at least, so each shard is mined completely at the
lowered support, and the phrases found in any are the candidates.  Then all
candidates are counted over the whole corpus.  A longer phrase is only looked
for where all its pairs of words are candidates.

Shards are mined by hashes, which Spark groups; what candidates there are is
kept as a bit map in the shared folder, one bit for each hash.  Where two
phrases share a bit, one more is counted, and then falls to the support: the
counts that decide are those of the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.llm.folders import new_shared_folder
from sparkvault.llm.words import column_buffers, mix, pieces, span_hashes
from sparkvault.plans.scratch import Scratch

#: Shards of the corpus; the more, the lower the support within each.
SHARDS = 8
#: Words of the longest phrase.
LONGEST = 4
#: Bits of a map for each candidate, and of a whole map at most (beyond it, more phrases share a bit).
BITS_EACH, MOST_BITS = 16, 1 << 30
#: Files of a bit map.
_PARTS = 64
#: Bytes of text that are cut into words at once, and words that a task counts together.
_BYTES, _WORDS = 3 << 20, 2 << 20
_UNKNOWN = "und"

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK = _BREAK.copy()
_BLANK[[0x09, 0x20]] = True


class _Texts:
    """The words of some texts of one language: where each begins and ends, its hash, and which ones follow directly."""

    def __init__(self, column: pa.Array):
        raw, ends = column_buffers(column)
        self.data = raw[int(ends[0]) : int(ends[-1])]
        apart = np.zeros(len(self.data) + 1, dtype=bool)  # a text begins here
        apart[ends[:-1] - ends[0]] = True
        inside = ~_BLANK[self.data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1] | apart[1:-1]
        end[:-1] &= ~inside[1:] | apart[1:-1]
        self.at, self.to = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.hashes = span_hashes(self.data, self.at, self.to) if len(self.at) else np.zeros(0, dtype=np.uint64)
        part = np.cumsum(np.append(_BREAK[self.data], False) | apart)[self.at]
        self.follows = part[1:] == part[:-1] if len(part) else np.zeros(0, dtype=bool)

    def phrases(self, length: int, seed: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every phrase of ``length`` words, and the phrases' hashes."""
        n = max(len(self.hashes) - length + 1, 0)
        whole = np.ones(n, dtype=bool)
        total = np.full(n, seed + np.uint64(length), dtype=np.uint64)
        for i in range(length):
            total = mix(total + self.hashes[i : i + n])
            if i:
                whole &= self.follows[i - 1 : i - 1 + n]
        first = np.flatnonzero(whole)
        return first, total[first]

    def text(self, first: int, length: int) -> str:
        words = (self.data[a:b].tobytes().lower() for a, b in zip(self.at[first : first + length], self.to[first : first + length]))
        return b" ".join(words).decode()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, _Texts]]:
    """The texts of each language in each batch, some megabytes at a time, and a number made from the language."""
    for batch in batches:
        languages = batch.column("lang").fill_null(_UNKNOWN).dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            texts = batch.column("text").filter(pa.compute.equal(languages.indices, code)).fill_null("")
            name = np.frombuffer(language.encode(), dtype=np.uint8)
            seed = span_hashes(name, np.array([0]), np.array([len(name)]))[0] if len(name) else np.uint64(0)
            for first, last in pieces(column_buffers(texts)[1], _BYTES):
                yield language, seed, _Texts(texts.slice(first, last - first))


def _mined(docs: DataFrame, lengths: range, support: int, pairs: tuple[str, int] | None) -> DataFrame:
    """``key``: hashes of the phrases that reach their share of ``support`` in a shard.

    ``pairs`` names the bit map of frequent pairs, which all pairs of a longer phrase must be in.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.uint64(TaskContext.get().partitionId() % SHARDS)
        held: list[np.ndarray] = []

        def handed_on() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            keys = keys & ~np.uint64(SHARDS - 1) | shard
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))], ["key", "n"])

        for _, seed, texts in _by_language(batches):
            if pairs:
                first, keys = texts.phrases(2, seed)
                frequent = np.zeros(len(texts.at) + LONGEST, dtype=bool)
                frequent[first[_in_map(*pairs, keys)]] = True
            for length in lengths:
                first, keys = texts.phrases(length, seed)
                if pairs:
                    keys = keys[np.logical_and.reduce([frequent[first + i] for i in range(length - 1)])]
                held.append(keys)
            if sum(map(len, held)) >= _WORDS:
                yield handed_on()
                held = []
        if held:
            yield handed_on()

    least = -(-support // SHARDS)
    counts = docs.mapInArrow(counted, "key bigint, n int").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).select(F.col("key").bitwiseAND(F.lit(~(SHARDS - 1))).alias("key"))


def _bit(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - (bits.bit_length() - 1))).astype(np.int64)


def _write_map(keys: DataFrame, n_keys: int) -> tuple[str, int]:
    """Write the bit map of some hashes to a new shared folder, by ranges; return the folder and the map's bits."""
    bits = min(max(1 << (n_keys * BITS_EACH).bit_length(), 1 << 16), MOST_BITS)
    folder = new_shared_folder(keys.sparkSession, "phrases")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            at = _bit(batch.column("key").to_numpy().view(np.uint64), bits)
            own = at // (bits // _PARTS)
            for part in np.unique(own).tolist():
                flags = parts.setdefault(part, np.zeros(bits // _PARTS, dtype=bool))
                flags[at[own == part] % (bits // _PARTS)] = True
        system, path = fs.FileSystem.from_uri(folder)
        for part, flags in parts.items():
            unfinished = f"{path}/_{part}.{TaskContext.get().taskAttemptId()}"
            with system.open_output_stream(unfinished, compression=None) as file:
                file.write(np.packbits(flags).tobytes())
            system.move(unfinished, f"{path}/{part}")  # a task that runs again replaces the file by an equal one
        yield pa.RecordBatch.from_arrays([pa.array([len(parts)], pa.int32())], ["parts"])

    part = F.shiftrightunsigned("key", 64 - (_PARTS.bit_length() - 1))
    keys.repartition(_PARTS, part).mapInArrow(written, "parts int").agg(F.sum("parts")).first()
    return folder, bits


@lru_cache(maxsize=2)
def _read_map(folder: str, bits: int) -> np.ndarray:
    system, path = fs.FileSystem.from_uri(folder)
    size = bits // _PARTS // 8
    found = np.zeros(bits // 8, dtype=np.uint8)
    for info in system.get_file_info(fs.FileSelector(path)):
        if info.base_name.isdigit():
            with system.open_input_stream(info.path, compression=None) as file:
                found[int(info.base_name) * size : (int(info.base_name) + 1) * size] = np.frombuffer(file.read(), dtype=np.uint8)
    return found


def _in_map(folder: str, bits: int, keys: np.ndarray) -> np.ndarray:
    at = _bit(keys, bits)
    return (_read_map(folder, bits)[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def _counted_in_full(docs: DataFrame, candidates: tuple[str, int]) -> DataFrame:
    """``lang, phrase, length, n`` of every word and every candidate over the whole corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, seed, texts in _by_language(batches):
            for length in range(1, LONGEST + 1):
                first, keys = texts.phrases(length, seed)
                if length > 1:
                    named = _in_map(*candidates, keys)
                    first, keys = first[named], keys[named]
                _, at, n = np.unique(keys, return_index=True, return_counts=True)
                phrases = [texts.text(i, length) for i in first[at].tolist()]
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([language] * len(phrases), pa.string()),
                        "phrase": pa.array(phrases, pa.string()),
                        "length": pa.array(np.full(len(phrases), length, dtype=np.int32)),
                        "n": pa.array(n.astype(np.int64)),
                    }
                )

    rows = docs.mapInArrow(counted, "lang string, phrase string, length int, n bigint")
    return rows.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, support: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words that occur ``support`` times or more, and the number of all words, for each language.

    ``lang, phrase, length, n`` and ``lang, n``.  Words are runs of characters
    other than blanks and tabs, with A-Z lower-cased; a phrase crosses no line
    end and none of ``. , ; : ! ?``.  A NULL text has no words, and texts
    without a language have ``und``.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = docs.select("lang", "text")
    found = scratch.write(_mined(texts, range(2, 3), support, None).distinct(), "pairs")
    pairs = _write_map(found, found.count())
    longer = scratch.write(_mined(texts, range(3, LONGEST + 1), support, pairs).distinct(), "longer")
    candidates = found.unionByName(longer)
    counts = _counted_in_full(texts, _write_map(candidates, candidates.count()))
    # Rare words count towards the number of all words, and for nothing else.
    rare = (F.col("n") < support) & (F.col("length") == 1)
    kept = scratch.write(
        counts.where((F.col("n") >= support) | rare)
        .groupBy("lang", F.when(rare, None).otherwise(F.col("phrase")).alias("phrase"), "length")
        .agg(F.sum("n").alias("n")),
        "counts",
    )
    return kept.where("phrase IS NOT NULL"), kept.where("length = 1").groupBy("lang").agg(F.sum("n").alias("n"))


def _wide(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(27,0)")


def collocations(docs: DataFrame, support: int = 30, most: int = 2000) -> DataFrame:
    """The first ``most`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase (``a`` occurrences) is cut where its two parts (``l`` and ``r``
    occurrences) hold together least; its score is then twice ``a`` against
    ``l + r``, in millionths.  A phrase goes if a longer one that holds it has
    four fifths of its occurrences or more.  Ties are ordered by ``a``, then by
    the phrase.  Columns other than ``text`` and ``lang`` are not read.
    """
    frequent, totals = frequent_phrases(docs, support)
    phrases = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    longer = phrases.where("length > 2")
    spans = F.expr("flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1), s -> struct(s, m))))")
    inside = (
        longer.select("lang", "words", "n", F.inline(spans).alias("s", "m"))
        .groupBy("lang", part(F.col("s"), F.col("m")).alias("phrase"))
        .agg(F.max("n").alias("longer_n"))
    )
    standing = phrases.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer_n").isNull() | (_wide("longer_n") * 100 < _wide("n") * 80)
    )

    cuts = standing.select(
        "lang", "phrase", F.col("n").alias("a"), "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    ).select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    of_left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    of_right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.call_function("div", _wide("a") * 2_000_000, _wide("l") + _wide("r"))
    weakest = (
        cuts.join(of_left, ["lang", "left"])
        .join(of_right, ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
