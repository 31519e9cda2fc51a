"""Language identification by error-correcting output codes.

Each language has a codeword of bits, and one binary classifier predicts each
bit from a text's letter n-grams.  A classifier weighs an n-gram by how much
more often the languages with the bit set use it than the others do, which
needs only n-gram counts by language: one aggregate over all labelled texts.
A text gets the language whose codeword its predicted bits lose least against,
bits that tell the languages apart well counting more.

That only compares the languages learned.  Whether a text is in any of them is
told by how likely its runs of three letters are in the language found, against
how likely they are in the texts that taught it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.words import column_buffers, pieces

UNDETERMINED = "und"
#: Texts whose best language is less likely than this are ambiguous.
LEAST_SCORE = 0.4
#: Texts whose runs are less likely than usual by this many standard deviations of a single run are in another language.
MOST_MISFIT = 1.8
#: Short texts may lie lower by this many standard errors.
_SLACK = 4.0

#: Buckets for runs of one, two and three bytes.
_SIZES = (1 << 8, 1 << 13, 1 << 14)
_STARTS = np.cumsum([0, *_SIZES])
BUCKETS = int(_STARTS[-1])

#: The bucket of three blanks, which are in no language.
_BLANK = int(np.uint32(0x202020 * 0x9E3779B1 & 0xFFFFFFFF) >> np.uint32(32 - 14))

_LETTER = np.full(256, 0x20, dtype=np.uint8)  # other characters than letters are blanks
for _c in (*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)):
    _LETTER[_c] = _c


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For pieces of a column of lower-cased texts: the first text, where texts begin, and the buckets by run length."""
    raw, ends = column_buffers(column)
    for first, last in pieces(ends):
        starts = ends[first:last] - ends[first]
        # Two blanks before each text keep its runs apart from those of the text before.
        data = np.insert(_LETTER[raw[ends[first] : ends[last]]], np.repeat(starts, 2), 0x20)
        one = data.astype(np.uint32)
        two = one.copy()
        two[1:] |= one[:-1] << np.uint32(8)
        three = two.copy()
        three[2:] |= one[:-2] << np.uint32(16)
        factor = np.uint32(0x9E3779B1)
        yield (
            first,
            starts + 2 * np.arange(last - first),
            [one, two * factor >> np.uint32(32 - 13), three * factor >> np.uint32(32 - 14)],
        )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, starts, runs in _grams(batch.column("text")):
            names = langs[first : first + len(starts)]
            lengths = np.diff(np.append(starts, len(runs[0])))
            for name in set(names):
                own = np.repeat([n == name for n in names], lengths)
                total = totals.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                for start, size, run in zip(_STARTS, _SIZES, runs):
                    total[start : start + size] += np.bincount(run[own], minlength=size)
    for name, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())],
            names=["lang", "bucket", "n"],
        )


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1: all ways to split a few languages in two, else random splits far apart."""
    if n < 2:
        return np.zeros((n, 0))
    if n <= 7:
        splits = [[1 if k >> i & 1 else -1 for i in range(n)] for k in range(1, 1 << n) if k & 1 and k != (1 << n) - 1]
        return np.array(splits).T
    rng = np.random.default_rng(8)
    bits = 16 * int(np.ceil(np.log2(n)))
    tries = [np.where(rng.random((n, bits)).argsort(axis=0) < n // 2, 1, -1) for _ in range(20)]
    return max(tries, key=lambda c: (c @ c.T - 2 * bits * np.eye(n)).max() * -1)


@dataclass
class LanguageModel:
    """Bit classifiers and codewords; ``weights`` has a row for each n-gram bucket and a column for each bit."""

    langs: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    #: For each language the log share of each run of three, and the mean and deviation of these over its own texts.
    likely: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language of each row of bit margins (1: typical of the bit) and its likelihood."""
        if not len(self.langs) or not len(margins):
            return np.zeros(len(margins), dtype=int), np.zeros(len(margins))
        loss = np.logaddexp(0, -4 * margins[:, None, :] * self.codes[None]) @ self.trust
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / odds.sum(axis=1)

    def fits(self, langs: np.ndarray, run: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether each text, of which ``run`` has the runs of three from ``starts`` on, is typical of its language."""
        if not len(self.langs) or not len(starts):
            return np.ones(len(starts), dtype=bool)
        lengths = np.diff(np.append(starts, len(run)))
        n = np.maximum(np.add.reduceat((run != _BLANK).astype(np.int64), starts), 1)
        found = np.add.reduceat(self.likely[np.repeat(langs, lengths), run], starts, dtype=np.float64) / n
        return found >= self.usual[langs] - self.spread[langs] * (MOST_MISFIT + _SLACK / np.sqrt(n))


def fit(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from all rows that have a text and a language.

    What reaches the driver is one count for each language and n-gram bucket,
    however many rows there are.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.lower(text_col).alias("text")
    )
    counts = rows.mapInArrow(_counted, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names = table.column("lang").to_numpy()
    langs = sorted(set(names))
    seen = np.zeros((len(langs), BUCKETS))
    seen[np.searchsorted(langs, names) if langs else [], table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    share = np.hstack(
        [(x := seen[:, a:b] + 0.5) / x.sum(axis=1, keepdims=True) for a, b in zip(_STARTS[:-1], _STARTS[1:])]
    )
    codes = codewords(len(langs))
    bits = codes.shape[1]
    weights, trust = np.zeros((BUCKETS, bits)), np.zeros(bits)
    for b in range(bits):
        with_bit, without = share[codes[:, b] > 0].mean(axis=0), share[codes[:, b] < 0].mean(axis=0)
        odds = np.log(with_bit / without)
        typical = (share @ odds) * codes[:, b]  # how far each language's own texts lie on their side
        scale = max(float(np.median(typical)), 1e-9)
        weights[:, b] = odds / scale
        trust[b] = max(float(typical.min()) / scale, 0.05)
    own = seen[:, _STARTS[2] :].copy()
    own[:, _BLANK] = 0
    likely = np.log((own + 0.5) / (own + 0.5).sum(axis=1, keepdims=True))
    likely[:, _BLANK] = 0
    n = np.maximum(own.sum(axis=1), 1)
    usual = (own * likely).sum(axis=1) / n
    spread = np.sqrt(np.maximum((own * likely**2).sum(axis=1) / n - usual**2, 0))
    return LanguageModel(langs, codes, weights, trust / trust.sum() * 7 if bits else trust, likely.astype(np.float32), usual, spread)


def _identified(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    model = sent.value
    for batch in batches:
        best, score, fits = [], [], []
        for _, starts, runs in _grams(batch.column("text")):
            lengths = np.diff(np.append(starts, len(runs[0])))
            sums = np.zeros((len(starts), model.weights.shape[1]))
            for start, size, run in zip(_STARTS, _SIZES, runs):
                for b in range(sums.shape[1]):
                    sums[:, b] += np.add.reduceat(model.weights[start : start + size, b][run], starts)
            at, likely = model.decode(sums / lengths[:, None])
            best += at.tolist()
            score += likely.tolist()
            fits += model.fits(at, runs[2], starts).tolist()
        kept = [c for c in batch.schema.names if c not in ("text", "has_letter")]
        known = [bool(x) and bool(model.langs) for x in batch.column("has_letter").to_pylist()]
        langs = [model.langs[i] if k else UNDETERMINED for i, k in zip(best, known)]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in kept),
                pa.array(langs, pa.string()),
                pa.array([s if k else 0.0 for s, k in zip(score, known)], pa.float64()),
                pa.array(fits, pa.bool_()),
            ],
            names=[*kept, "lang_pred", "score", "fits"],
        )


def _judged(docs: DataFrame, model: LanguageModel, id_col: str, text_col: str) -> DataFrame:
    """What ``identify`` returns, and whether the text ``fits`` the language found."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.coalesce(F.lower(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    )
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, text_key bigint, lang_pred string, score double, fits boolean"
    found = rows.mapInArrow(lambda batches: _identified(batches, sent), schema)
    return found.select(
        F.col("id").alias(id_col), "lang_pred", "score", (F.col("score") < LEAST_SCORE).alias("ambiguous"), "text_key", "fits"
    )


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each row's text: the id, ``lang_pred``, ``score``, ``ambiguous`` and ``text_key``.

    ``lang_pred`` is ``und``, with a score of 0, where the text is NULL or has
    no letter, or where no language was learned.  ``score`` is the likelihood
    of the language among those learned; below ``LEAST_SCORE`` the text is
    ambiguous.
    """
    return _judged(docs, model, id_col, text_col).drop("fits")


def in_known_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages learned, without doubt."""
    doubtful = _judged(docs, model, id_col, text_col).where("ambiguous OR NOT fits")
    named = doubtful.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs[id_col].eqNullSafe(named["_id"]) & (F.xxhash64(docs[text_col]) == named["_key"])
    return docs.join(named, same, "left_anti")
