"""Runs of lines that repeat across a corpus, found by a suffix array and cut from later copies.

The corpus is a set of sequences of line ids.  Prefix doubling sorts the
suffixes of all sequences by their first 1, 2, 4, ... lines: each level ranks
the pairs of ranks that lie half its length apart.  Suffixes of equal rank are
an interval of the suffix array whose common prefix is at least that long; a
suffix alone in its interval leaves the doubling, as no longer run can repeat
from there.

A run counts from ``min_words`` words on.  Whatever the length of a maximal
repeated run, the shortest runs of enough words that begin or end at its lines
cover it, and they name the interval they lie in by two ranks that overlap.
So levels up to ``min_words`` lines are enough, however long copied passages
are.  All of it is DataFrame operations; groups of copies are only ever reduced
to their first member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkvault.plans.scratch import Scratch, broadcast_if_small

_DOC = ["id", "text_key"]
# Scripts without blanks between words; two of their characters count as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD = rf"[{_UNSPACED}]{{1,2}}|[^\s{_UNSPACED}]+"


def _ranked(pairs: DataFrame, scratch: Scratch, level: int) -> DataFrame:
    """Ranks, in sorted order, of the pairs ``(a, b)`` that occur more than once."""
    repeated = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b")
    # Written at once: the numbers must not change if a task runs again.
    return scratch.write(repeated.orderBy("a", "b").withColumn("rank", F.monotonically_increasing_id()), f"ranks{level}")


def _sequences(docs: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """One row for each document that may hold a repeated run, with parallel arrays over its lines.

    ``at`` and ``until`` are the first line of the text that an entry stands
    for and the one after its last (blank lines belong to the line before);
    ``words`` counts the words before each entry, and at last all of them;
    ``r0`` ranks the lines, NULL for a line found once.
    """
    line = F.trim("line")
    lines = scratch.write(
        docs.select(*_DOC, F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .where(line != "")
        .select(
            *_DOC,
            "at",
            F.xxhash64(line).alias("a"),
            F.hash(line).cast("bigint").alias("b"),
            F.greatest(F.regexp_count(line, F.lit(_WORD)), F.lit(1)).alias("n_words"),
        )
        .dropDuplicates([*_DOC, "at"]),
        "lines",
    )
    ranked = lines.join(_ranked(lines, scratch, 0), ["a", "b"], "left")
    by_line = Window.partitionBy(*_DOC).orderBy("at")
    entries = ranked.select(
        *_DOC,
        F.struct(
            "at",
            F.lead("at").over(by_line).alias("until"),
            (F.sum("n_words").over(by_line) - F.col("n_words")).cast("int").alias("words"),
            F.col("n_words").cast("int").alias("own"),
            "rank",
        ).alias("entry"),
    )
    grouped = entries.groupBy(*_DOC).agg(F.array_sort(F.collect_list("entry")).alias("e"))
    # The most words in a row of repeated lines.
    longest = F.aggregate(
        "e",
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("most")),
        lambda s, x: F.struct(
            F.when(x["rank"].isNull(), 0).otherwise(s["run"] + x["own"]).alias("run"),
            F.greatest(s["most"], F.when(x["rank"].isNull(), 0).otherwise(s["run"] + x["own"])).alias("most"),
        ),
    )["most"]
    last = F.element_at("e", -1)
    kept = grouped.where(longest >= min_words).select(
        *_DOC,
        F.col("e.at").alias("at"),
        F.col("e.until").alias("until"),
        F.concat(F.col("e.words"), F.array(last["words"] + last["own"])).alias("words"),
        F.col("e.rank").alias("r0"),
    )
    return scratch.write(kept.withColumn("windows", _windows(min_words)).drop("words"), "sequences")


def _windows(min_words: int):
    """The shortest runs of enough words that begin or end at each line, as ``(start, length)``."""
    n = F.size("at")
    counted = lambda a, b: F.get("words", b) - F.get("words", a)
    lengths = lambda most: F.sequence(F.lit(1), F.least(F.lit(min_words), most))
    forward = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            i.alias("start"), F.get(F.filter(lengths(n - i), lambda m: counted(i, i + m) >= min_words), F.lit(0)).alias("length")
        ),
    )
    backward = F.transform(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda e: F.struct(
                e.alias("end"), F.get(F.filter(lengths(e), lambda m: counted(e - m, e) >= min_words), F.lit(0)).alias("length")
            ),
        ),
        lambda x: F.struct((x["end"] - x["length"]).alias("start"), x["length"].alias("length")),
    )
    whole = lambda w: w["length"].isNotNull()
    return F.array_distinct(F.filter(F.concat(forward, backward), whole))


def _double(sequences: DataFrame, level: int, scratch: Scratch) -> DataFrame:
    """Add ``r<level>``: ranks of the suffixes by their first ``2 ** level`` lines."""
    half, before = 1 << (level - 1), f"r{level - 1}"
    pairs = (
        sequences.where(F.exists("windows", lambda w: w["length"] >= 2 * half))
        .select(*_DOC, F.posexplode(F.arrays_zip(F.col(before).alias("a"), F.slice(before, half + 1, F.size(before)).alias("b"))))
        .select(*_DOC, "pos", F.col("col.a").alias("a"), F.col("col.b").alias("b"))
    )
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    live, over = pairs.where(both), pairs.where(~both)
    ranked = live.join(_ranked(live, scratch, level), ["a", "b"], "left").select(*_DOC, "pos", "rank")
    found = (
        ranked.unionByName(over.select(*_DOC, "pos", F.lit(None).cast("bigint").alias("rank")))
        .groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_text_key"))
        .agg(F.array_sort(F.collect_list(F.struct("pos", "rank"))).alias("_ranks"))
    )
    same = sequences["id"].eqNullSafe(found["_id"]) & (sequences["text_key"] == found["_text_key"])
    return scratch.write(
        sequences.join(found, same, "left").withColumn(f"r{level}", F.col("_ranks.rank")).drop("_id", "_text_key", "_ranks"),
        f"level{level}",
    )


def _later_copies(sequences: DataFrame, levels: int) -> DataFrame:
    """Line ranges ``[from, to)`` of windows that an earlier place holds as well; ``to`` is NULL at a text's end."""
    place = F.struct(*_DOC, "start")
    # A window is named by the longest level that fits it: the ranks at its start and at its end.
    left, right = F, F
    for level in reversed(range(levels)):
        size = 1 << level
        fits = F.col("length") >= size
        left = left.when(fits, F.get(f"r{level}", F.col("start")))
        right = right.when(fits, F.get(f"r{level}", F.col("start") + F.col("length") - size))
    # The lookups run before the windows are dealt out, so the arrays aren't shuffled.
    found = (
        sequences.select("*", F.explode("windows").alias("w"))
        .select("*", "w.start", "w.length")
        .select(
            *_DOC,
            "start",
            "length",
            F.get("at", F.col("start")).alias("from"),
            F.get("until", F.col("start") + F.col("length") - 1).alias("to"),
            left.alias("left"),
            right.alias("right"),
        )
        .where("left IS NOT NULL AND right IS NOT NULL")
    )
    firsts = (
        found.groupBy("length", "left", "right").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    return found.join(firsts, ["length", "left", "right"]).where(~place.eqNullSafe(F.col("first"))).select(*_DOC, "from", "to")


def cut_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from the text; adds ``n_lines_cut``.

    A run is one or more consecutive lines (compared without blanks around
    them) that hold ``min_words`` words or more together.  Of its copies the
    one in the document with the least id stays, or the first within a
    document; a NULL id is less than all others.  Rows with equal id and text
    are one document and are cut alike.  NULL and empty texts stay as they are;
    a text of which nothing is left is empty.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    sequences = _sequences(keyed.where(F.col("text").isNotNull()), min_words, scratch)
    longest = sequences.agg(F.max(F.array_max(F.transform("windows", lambda w: w["length"])))).first()[0] or 1
    levels = longest.bit_length()
    for level in range(1, levels):
        sequences = _double(sequences, level, scratch)
    cuts = (
        _later_copies(sequences, levels)
        .groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_text_key"))
        .agg(F.collect_set(F.struct("from", "to")).alias("_cuts"))
    )
    cuts = broadcast_if_small(scratch.write(cuts, "cuts"))
    lines = F.split(text_col, "\n", -1)
    gone = F.array_distinct(
        F.flatten(F.transform("_cuts", lambda r: F.sequence(r["from"], F.coalesce(r["to"], F.size(lines)) - 1)))
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    same = docs[id_col].eqNullSafe(cuts["_id"]) & (F.xxhash64(docs[text_col]) == cuts["_text_key"])
    joined = docs.join(cuts, same, "left")
    return (
        joined.withColumn("_lines", F.when(F.col("_cuts").isNotNull(), lines))
        .withColumn("_gone", F.when(F.col("_cuts").isNotNull(), gone))
        .withColumn(
            text_col,
            F.when(
                F.col("_cuts").isNotNull(), F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
            ).otherwise(F.col(text_col)),
        )
        .withColumn("n_lines_cut", F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint"))
        .select(*docs.columns, "n_lines_cut")
    )
