"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Pairs of neighbouring words are counted by Spark, first within tasks and then
by ranges of the first word's hash.  Each range is stored as arrays sorted by
hash in the session's shared folder.  Workers map these files into memory, so
a task holds only the pages that its own words touch, and all workers of a
machine share them.

Words are runs of characters other than blanks, with A-Z lower-cased; each text
ends in one more token.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.folders import new_shared_folder
from sparkvault.llm.words import hashed_words, mix
from sparkvault.plans.scratch import Scratch

#: Text whose word pairs share a file.
SHARD_BYTES = 16 << 20
#: Tokens that a task counts or looks up together.
TOKENS = 1 << 20
_FLUSH = 4 << 20

_BEGIN, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_LOW = np.uint64((1 << 48) - 1)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The file of each hash; files hold ascending ranges of the first 16 bits."""
    return ((hashes >> np.uint64(48)) * np.uint64(shards) >> np.uint64(16)).astype(np.int64)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each pair that begins like the first word's hash, so that it lies in the same file."""
    return (first & ~_LOW) | (mix(first + np.uint64(3) * second) & _LOW)


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of a column: every token, the one before it, and where texts begin."""
    for words in hashed_words(column):
        before = np.insert(words.hashes, words.bounds[:-1], _BEGIN)
        tokens = np.insert(words.hashes, words.bounds[1:], _END)
        yield before, tokens, words.bounds[:-1] + np.arange(words.texts)


def _summed(keys: tuple[np.ndarray, ...], *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order (the first key leads), with the sums of their values."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    if not len(order):
        return (*keys, *values)
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    at = np.flatnonzero(new)
    return (*(k[at] for k in keys), *(np.add.reduceat(v[order], at) for v in values))


def _dealt(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The part of sorted hashes that belongs to each file."""
    own = _shard(hashes, shards)
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else []
    for a, b in zip(starts, [*starts[1:], len(own)]):
        yield int(own[a]), slice(a, b)


def _counted(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        before, tokens = (np.concatenate(x) for x in zip(*held))
        first, second, n = _summed((before, tokens), np.ones(len(tokens), dtype=np.int64))
        for shard, part in _dealt(first, shards):
            heads, at = np.unique(first[part], return_index=True)
            runs = np.diff(np.append(at, part.stop - part.start))
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "first": [heads.tobytes()],
                    "runs": [runs.astype(np.uint32).tobytes()],
                    "second": [second[part].tobytes()],
                    "n": [n[part].astype(np.uint32).tobytes()],
                }
            )

    size = 0
    for batch in batches:
        for before, tokens, _ in _tokens(batch.column("text")):
            held.append((before, tokens))
            size += len(tokens)
            if size >= _FLUSH:
                yield from flush()
                held, size = [], 0
    if held:
        yield from flush()


def _save(folder: str, name: str, array: np.ndarray) -> None:
    system, path = fs.FileSystem.from_uri(folder)
    data = io.BytesIO()
    np.save(data, array)
    temporary = f"{path}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(temporary, compression=None) as file:
        file.write(data.getbuffer())
    system.move(temporary, f"{path}/{name}.npy")  # a task that runs again replaces the file by an equal one


@lru_cache(maxsize=None)
def _load(folder: str, name: str) -> np.ndarray:
    """An array of the model, mapped into memory; empty if the model has no such file."""
    system, path = fs.FileSystem.from_uri(folder)
    file = f"{path}/{name}.npy"
    if system.get_file_info(file).type == fs.FileType.NotFound:
        return np.zeros((0, 4) if name.startswith("first-n") else 0, dtype=np.uint64)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(file, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as local:  # the mapping outlives the name
        with system.open_input_stream(file, compression=None) as source:
            while chunk := source.read(1 << 24):
                local.write(chunk)
        local.flush()
        return np.load(local.name, mmap_mode="r")


def _counts_of(n: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(n, 5).astype(np.int64), minlength=6)[1:5]


def _column(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=dtype)


_PAIRS = "shard int, first binary, runs binary, second binary, n binary"
_WORDS = "shard int, word binary, pairs binary, n binary, stats array<bigint>"
_STATS = "stats array<bigint>"


def _store_pairs(table: pa.Table, folder: str, shards: int) -> pa.Table:
    """Write a range of pairs; returns what each second word gathers from it."""
    shard = table.column("shard")[0].as_py()
    first = np.repeat(_column(table, "first", np.uint64), _column(table, "runs", np.uint32))
    first, second, n = _summed((first, _column(table, "second", np.uint64)), _column(table, "n", np.uint32).astype(np.int64))
    keys = _pair_keys(first, second)
    order = np.argsort(keys)
    _save(folder, f"pair-{shard}", keys[order])
    _save(folder, f"pair-n-{shard}", np.minimum(n[order], (1 << 32) - 1).astype(np.uint32))
    heads, total, *types = _summed((first,), n, *((n == i).astype(np.int64) for i in (1, 2)), (n > 2).astype(np.int64))
    _save(folder, f"first-{shard}", heads)
    _save(folder, f"first-n-{shard}", np.stack([total, *types], axis=1))
    word, pairs, n_word = _summed((second,), np.ones(len(n), dtype=np.int64), n)
    rows = [
        {"shard": s, "word": word[p].tobytes(), "pairs": pairs[p].astype(np.uint32).tobytes(), "n": n_word[p].tobytes(), "stats": None}
        for s, p in _dealt(word, shards)
    ]
    rows[0]["stats"] = _counts_of(n).tolist()
    schema = [("shard", pa.int32()), ("word", pa.binary()), ("pairs", pa.binary()), ("n", pa.binary()), ("stats", pa.list_(pa.int64()))]
    return pa.Table.from_pylist(rows, pa.schema(schema))


def _store_words(table: pa.Table, folder: str) -> pa.Table:
    """Write a range of words; returns its tokens, words, pairs and how many words end 1, 2, 3 and 4 pairs."""
    shard = table.column("shard")[0].as_py()
    word, pairs, n = _summed(
        (_column(table, "word", np.uint64),), _column(table, "pairs", np.uint32).astype(np.int64), _column(table, "n", np.int64)
    )
    _save(folder, f"word-{shard}", word)
    _save(folder, f"word-n-{shard}", np.stack([pairs, n], axis=1))
    more = int((pairs > 2).sum())
    stats = [int(n.sum()), len(word), int(pairs.sum()), *_counts_of(pairs).tolist(), more]
    return pa.Table.from_pylist([{"stats": stats}], pa.schema([("stats", pa.list_(pa.int64()))]))


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return tuple(min(max(x, 0.05), i - 0.05) for i, x in enumerate(raw, 1))


@dataclass(frozen=True)
class NgramModel:
    """Where a model's arrays lie, and its totals."""

    folder: str
    shards: int
    tokens: int = 0
    words: int = 0
    pairs: int = 0
    pair_discounts: tuple[float, float, float] = (0.5, 1.0, 1.5)
    word_discounts: tuple[float, float, float] = (0.5, 1.0, 1.5)
    #: How many words end 1, 2 and more distinct pairs.
    word_types: tuple[int, int, int] = field(default=(0, 0, 0))

    def _find(self, name: str, keys: np.ndarray, width: int) -> np.ndarray:
        """The stored values of ascending keys, 0 where there is none."""
        out = np.zeros((len(keys), width), dtype=np.int64)
        for shard, part in _dealt(keys, self.shards):
            stored = _load(self.folder, f"{name}-{shard}")
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[part]), len(stored) - 1)
                values = _load(self.folder, f"{name}-n-{shard}")[at].reshape(-1, width)
                out[part] = np.where((stored[at] == keys[part])[:, None], values, 0)
        return out

    def probabilities(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after the one before it, and the token's own count in training."""
        cut = lambda n, d: n - np.where(n > 2, d[2], np.where(n == 2, d[1], np.where(n == 1, d[0], 0.0)))
        words, which = np.unique(tokens, return_inverse=True)
        pairs, count = self._find("word", words, 2).T
        spare = np.dot(self.word_discounts, self.word_types) / self.pairs if self.pairs else 1.0
        alone = cut(pairs, self.word_discounts) / max(self.pairs, 1) + spare / (self.words + 1)
        heads, head = np.unique(before, return_inverse=True)
        total, *types = self._find("first", heads, 4).T
        rest = np.where(total > 0, np.dot(self.pair_discounts, types) / np.maximum(total, 1), 1.0)
        keys, pair = np.unique(_pair_keys(before, tokens), return_inverse=True)
        seen = cut(self._find("pair", keys, 1)[:, 0], self.pair_discounts)[pair]
        return seen / np.maximum(total, 1)[head] + rest[head] * alone[which], count[which]


def train(docs: DataFrame, text_col: str = "text") -> NgramModel:
    """Count all texts of ``docs`` and store the model; a NULL text counts as an empty one.

    The model's files stay in the session's shared folder; only totals reach
    the driver.
    """
    spark = docs.sparkSession
    folder = new_shared_folder(spark, "ngram-model")
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = min(size // SHARD_BYTES + 1, 1 << 16)
    counted = texts.mapInArrow(lambda batches: _counted(batches, shards), _PAIRS)
    scratch = Scratch(spark, "ngram-counts")
    words = scratch.write(counted.groupBy("shard").applyInArrow(lambda t: _store_pairs(t, folder, shards), _WORDS), "words")
    of_pairs = [r.stats for r in words.where("stats IS NOT NULL").select("stats").toLocalIterator()]
    stats = [r.stats for r in words.groupBy("shard").applyInArrow(lambda t: _store_words(t, folder), _STATS).toLocalIterator()]
    scratch.drop("words")
    if not stats:
        return NgramModel(folder, shards)
    tokens, n_words, pairs, n1, n2, n3, n4, more = np.sum(stats, axis=0).tolist()
    return NgramModel(
        folder, shards, tokens, n_words, pairs, discounts(*np.sum(of_pairs, axis=0).tolist()), discounts(n1, n2, n3, n4), (n1, n2, more)
    )


def _scored(batches: Iterator[pa.RecordBatch], model: NgramModel) -> Iterator[pa.RecordBatch]:
    def scores(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        likely, count = model.probabilities(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))
        starts = np.concatenate([s + at for (_, _, s), at in zip(held, np.cumsum([0, *(len(h[1]) for h in held[:-1])]))])
        base = np.log10((count + 1) / (model.tokens + model.words + 1))
        sizes = np.diff(np.append(starts, len(likely)))
        yield from zip(sizes, np.add.reduceat((count > 0).astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(np.log10(likely), starts))

    for batch in batches:
        rows, held, size = [], [], 0
        for piece in _tokens(batch.column("text")):
            held.append(piece)
            size += len(piece[1])
            if size >= TOKENS:
                rows += scores(held)
                held, size = [], 0
        if held:
            rows += scores(held)
        n, known, base, score = zip(*rows) if rows else ((), (), (), ())
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(score, pa.float64())],
            names=[*kept, "n_tokens", "n_known", "base_score", "score"],
        )


def score(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely the model finds each row's text.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (those met in
    training), ``train_tokens``, ``base_score`` (log10 probability by single
    words with one added to each count), ``score`` (log10 probability by the
    model) and ``perplexity``.  NULL and empty texts are the end alone.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"_id {docs.schema[id_col].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double"
    return rows.mapInArrow(lambda batches: _scored(batches, model), schema).select(
        F.col("_id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
