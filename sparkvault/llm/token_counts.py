"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

For each text an array holds, at place ``n - 1``, how many tokens its first
``n`` characters give when they are encoded alone.  Questions of length, such
as whether a text fits a budget, how much of it fits, or how many tokens a part
costs, are then lookups: nothing is encoded again.

The counts come from a dynamic programme.  The encoding of a prefix is that of
a shorter prefix and one more token, and just one token fits there: the one
that the merges keep apart from the token before it.  So each prefix takes a
few lookups, and a text time in proportion to its length.  Texts fall into
units that do not depend on their surroundings (a run without white space and
the blank before it, or a run of white space); a worker computes each distinct
unit once.

A text that is NULL or empty has an empty array, and 0 tokens.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Units and pairs of tokens that a worker remembers before it starts afresh.
REMEMBERED = 1 << 19
#: Longer units are computed each time that they occur.
LONGEST_REMEMBERED = 64
#: Characters whose counts are handed on together.
CHARACTERS = 4 << 20

_SPACE = r"\t-\r \x85\xa0  -     　"
_UNIT = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WIDE_SPACE = re.compile(f"[{_SPACE}]{{2,}}")
_ASCII_PIECE = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
# These are one piece as a whole, but two while their last letter is missing.
_CONTRACTIONS = {"'re", "'ve", "'ll"}


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts of all prefixes under the vocabulary of one ``tokenizer.json``."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("prefix counts need a byte-level BPE vocabulary that leaves texts as they are")
        self._splitter = Tokenizer.from_str(vocabulary).pre_tokenizer
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        # The merge that makes each token; single letters come before all merges.
        self._made = {letter: (-1, letter, letter) for letter in _byte_letters().values()}
        for rank, (left, right) in enumerate(pairs):
            self._made.setdefault(left + right, (rank, left, right))
        self._letters = _byte_letters()
        self._specials = [t["content"] for t in spec["added_tokens"]]
        self._special = re.compile("|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))) if self._specials else None
        self._endings = ahocorasick.Automaton()
        self._tokens = ["", *self._made]
        for number, token in enumerate(self._tokens):
            if token:
                self._endings.add_word(token, (number, len(token)))
        self._endings.make_automaton()
        # Pairs of token numbers, by whether their texts stay two tokens.
        self._apart: set[int] = set()
        self._joined: set[int] = set()
        self._pieces: dict[str, list[int]] = {}
        self._units: dict[str, bytes] = {}

    def _merged(self, letters: str) -> list[str]:
        """The tokens of a few letters, by the merges in order of rank."""
        parts = list(letters)
        while len(parts) > 1:
            rank, at = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, pair: int) -> bool:
        """Whether the text of two tokens is encoded as these two; the first may be none."""
        left, right = self._tokens[pair >> 32], self._tokens[pair & 0xFFFFFFFF]
        stays = self._border_holds(left, right) if left else self._merged(right) == [right]
        (self._apart if stays else self._joined).add(pair)
        return stays

    def _border_holds(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border of two tokens.

        Their merges are undone from the last one back.  At each point the parts beside the border would have been
        joined, had their own merge come before the next one of either; of equal merges the left one comes first.
        """
        made, ranks = self._made, self._ranks
        left_next = right_next = len(ranks)
        while True:
            joined = ranks.get((left, right))
            if joined is not None and joined < left_next and joined <= right_next:
                return False
            left_rank, _, left_end = made[left]
            right_rank, right_begin, _ = made[right]
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                left, left_next = left_end, left_rank
            else:
                right, right_next = right_begin, right_rank

    def _piece(self, piece: str) -> list[int]:
        """Counts after each character of a piece that merges may join as a whole."""
        known = self._pieces.get(piece)
        if known is not None:
            return known
        letters = piece if piece.isalpha() and piece.isascii() else piece.encode().decode("latin-1").translate(self._letters)
        # The number of each prefix's last token, and how many tokens the prefix has.
        last, counts = [-1] * (len(letters) + 1), [0] * (len(letters) + 1)
        last[0] = 0
        apart = self._apart
        for at, (token, length) in self._endings.iter(letters):  # the tokens that end at each letter, letter by letter
            end = at + 1
            if last[end] < 0:
                start = end - length
                pair = last[start] << 32 | token
                if pair in apart or pair not in self._joined and self._stay_apart(pair):
                    last[end], counts[end] = token, counts[start] + 1
        if len(apart) + len(self._joined) > REMEMBERED:
            apart.clear()
            self._joined.clear()
        if len(letters) == len(piece):
            found = counts[1:]
        else:
            found = [counts[end] for end in accumulate([len(character.encode()) for character in piece])]
        if piece in _CONTRACTIONS:
            found[1] = 2
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self._pieces) >= REMEMBERED:
                self._pieces.clear()
            self._pieces[piece] = found
        return found

    def _split(self, unit: str) -> list[str]:
        """The pieces of a unit that merges do not cross."""
        if unit.isascii():
            return _ASCII_PIECE.findall(unit)
        return [unit[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(unit)]

    def _unit(self, unit: str) -> bytes:
        """Counts after each character of a unit, as 32-bit integers."""
        found = self._units.get(unit)
        if found is None:
            counts: list[int] = []
            before = 0
            for piece in self._split(unit):
                own = self._piece(piece)
                counts += [before + n for n in own] if before else own
                before = counts[-1]
            found = array("i", counts).tobytes()
            if len(unit) <= LONGEST_REMEMBERED:
                if len(self._units) >= REMEMBERED:
                    self._units.clear()
                self._units[unit] = found
        return found

    def _plain(self, text: str) -> np.ndarray:
        """Counts for a text in which special tokens are ordinary text."""
        known = self._units
        units = [known.get(unit) or self._unit(unit) for unit in _UNIT.findall(text)]
        if not units:
            return np.zeros(0, dtype=np.int32)
        counts = np.frombuffer(b"".join(units), dtype=np.int32).copy()
        lengths = np.fromiter(map(len, units), dtype=np.int64, count=len(units)) >> 2
        ends = np.cumsum(lengths)
        before = np.cumsum(counts[ends - 1], dtype=np.int32) - counts[ends - 1]
        counts += np.repeat(before, lengths)
        # The last blank of a run goes with the word behind it; a prefix that ends there has no such word yet.
        for run in _WIDE_SPACE.finditer(text):
            start, end = run.span()
            if end == len(text):
                break
            own = int.from_bytes(self._unit(run.group())[-4:], "little")
            counts[end - 1] = own + (counts[start - 1] if start else 0)
        return counts

    def counts(self, text: str | None) -> np.ndarray:
        """How many tokens the first 1, 2, ... characters of a text give."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        special = self._special and self._special.search(text)
        if not special:
            return self._plain(text)
        parts, before, start = [], 0, 0
        while special:
            # Until its last character is there, a special token's text is text like any other.
            part = self._plain(text[start : special.end()])
            settled = int(part[special.start() - start - 1]) if special.start() > start else 0
            part[-1] = settled + 1
            parts.append(part + before)
            before += settled + 1
            start = special.end()
            special = self._special.search(text, start)
        return np.concatenate([*parts, self._plain(text[start:]) + before]).astype(np.int32)


def prefix_tokens(spark: SparkSession, text: Column | str, vocabulary_file: str) -> Column:
    """The token counts of all prefixes of a text column, as an array of integers.

    ``vocabulary_file`` is a ``tokenizer.json`` of a byte-level BPE model.  It
    is read here and sent to the workers; it holds a vocabulary, whatever the
    size of the data.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(vocabulary.value)
        for column in columns:
            held: list[np.ndarray] = []
            size = 0
            for text in column:
                held.append(counter.counts(text.as_py()))
                size += len(held[-1])
                if size >= CHARACTERS:
                    yield _lists(held)
                    held, size = [], 0
            yield _lists(held)

    return F.arrow_udf("array<int>")(counted)(text)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def tokens_of_all(prefixes: Column) -> Column:
    """Tokens of the whole text."""
    return F.when(F.size(prefixes) > 0, F.element_at(prefixes, -1)).otherwise(0).cast("bigint")


def tokens_of_first(prefixes: Column, characters: Column | int) -> Column:
    """Tokens of the first ``characters`` characters (of the whole text, if it has no more)."""
    at = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(prefixes))
    return F.when(at > 0, F.element_at(prefixes, at)).otherwise(0).cast("bigint")


def characters_within(prefixes: Column, budget: int) -> Column:
    """Length of the longest prefix that gives ``budget`` tokens at most."""
    fits = F.transform(F.reverse(prefixes), lambda n: n <= budget)
    at = F.array_position(fits, True)
    return F.when(at > 0, F.size(prefixes) - at + 1).otherwise(0).cast("int")
