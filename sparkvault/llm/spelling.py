"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter makes one of the
other.  They are found exactly through two tries, one of the words and one of
the words read backwards.  A word without its letter ``i`` is named by a pair of
integers, the node of what comes before ``i`` in the first trie and that of what
comes after it in the second.  Words that share such a pair differ in that
letter; a word whose own two halves make the pair lacks it.  So Spark joins
pairs of integers, and no word is compared with another.  At most one word for
each letter of the alphabet, and one more, share a pair.

A word's form is its nearest frequent spelling: the near word that occurs most
often, if that is twice as often as the word itself or more.  Its root is where
following the forms ends.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.plans.scratch import Scratch


#: Distinct words that a task holds before it hands its counts on.
_HELD = 1 << 19
#: Letters that an integer holds; the nodes of longer parts are numbered.
_PACKED = 7


def count_words(docs: DataFrame, least_letters: int = 5, text: str = "text") -> DataFrame:
    """``word, n``: how often each word of ``least_letters`` letters or more occurs in all texts.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, with only A to Z lower-cased.  NULL has none.
    """
    long = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_letters)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def handed_on() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                # A byte for each character; those outside Latin-1 part words as "?" does.
                found.update(long.findall((value.as_py() or "").encode("latin-1", "replace").lower()))
                if len(found) >= _HELD:
                    yield handed_on()
                    found.clear()
        if found:
            yield handed_on()

    return docs.select(text).mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _with_nodes(words: DataFrame, spelled: Column, name: str) -> DataFrame:
    """Add the trie nodes of ``spelled``: one number for each of its beginnings, the empty one first.

    Short beginnings are their own number, letter by letter.  Words that share
    more than that meet in one task in order, so that each takes over the nodes
    which it shares with the word before it.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # Numbered nodes are negative, so that they never equal a packed beginning.
        following = -1 - (TaskContext.get().partitionId() << 40)
        last, nodes = b"", [0]
        for batch in batches:
            lists = []
            for value in batch.column(batch.num_columns - 1):
                word = value.as_py().encode("latin-1")
                shared = 0
                for a, b in zip(last, word):
                    if a != b:
                        break
                    shared += 1
                nodes = nodes[: shared + 1]
                for length in range(shared + 1, len(word) + 1):
                    if length <= _PACKED:
                        nodes.append(nodes[-1] << 8 | word[length - 1])
                    else:
                        nodes.append(following)
                        following -= 1
                last = word
                lists.append(nodes)
            columns = [*batch.columns[:-1], pa.array(lists, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], name])

    dealt = words.withColumn("_spelled", spelled).repartition(F.substring("_spelled", 1, _PACKED)).sortWithinPartitions("_spelled")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema.fields)
    return dealt.mapInArrow(numbered, f"{schema}, {name} array<bigint>")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for each word of ``word, n`` that has a near one.

    ``best`` is the near word that occurs most often, as ``(-n, word)``; of equals, the first in code-point order.
    """
    tries = _with_nodes(_with_nodes(words, F.col("word"), "ahead"), F.reverse("word"), "back")
    length = F.size("ahead") - 1
    # A letter is left out, or none is: the two halves then make the word itself.
    without = F.transform(
        F.sequence(F.lit(0), length - 1),
        lambda i: F.struct(
            F.get("ahead", i).alias("ahead"),
            F.get("back", length - 1 - i).alias("back"),
            F.lit(True).alias("lacks"),
            # Of a run of equal letters, leaving out any gives the same; the first one counts.
            ((i == 0) | (F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))).alias("counts"),
        ),
    )
    whole = F.transform(
        F.sequence(F.lit(0), length),
        lambda i: F.struct(
            F.get("ahead", i).alias("ahead"), F.get("back", length - i).alias("back"), F.lit(False).alias("lacks"), F.lit(True).alias("counts")
        ),
    )
    places = tries.select("word", F.struct((-F.col("n")).alias("n"), "word").alias("rank"), F.inline(F.concat(without, whole)))

    pair = Window.partitionBy("ahead", "back")
    by_rank = pair.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lacking = F.when(F.col("lacks"), F.col("rank"))
    longer = F.when(F.col("lacks") & F.col("counts"), F.col("rank"))
    first, second = F.nth_value(lacking, 1, True).over(by_rank), F.nth_value(lacking, 2, True).over(by_rank)
    shorter = F.when(F.col("counts"), F.min(F.when(~F.col("lacks"), F.col("rank"))).over(pair))
    replaced = F.when(first == F.col("rank"), second).otherwise(first)
    found = places.select(
        "word",
        F.when(F.col("lacks"), F.count(lacking).over(pair) - 1 + shorter.isNotNull().cast("int"))
        .otherwise(F.count(longer).over(pair))
        .alias("near"),
        F.when(F.col("lacks"), F.least(replaced, shorter)).otherwise(F.min(longer).over(pair)).alias("best"),
    )
    return found.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Where following ``form`` from each ``word`` ends.

    Each round doubles how far a word points.  A form occurs twice as often as its word or more, so a way has no more
    steps than a count has bits, and a few rounds reach every end.
    """
    ways = scratch.write(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "ways")
    while not ways.where("moved").isEmpty():
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = scratch.write(
            ways.join(onward, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "ways",
        )
    return ways.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word that occurs ``least_count`` times or more in all texts.

    ``form`` and ``form_n`` are NULL if no near word occurs twice as often; ``root`` is then the word itself.
    An empty table, or one without such words, gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.write(count_words(docs, least_letters, text).where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words), "word", "left")
    form_n = -F.col("best.n")
    is_form = form_n >= 2 * F.col("n")
    known = scratch.write(
        near.select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, form_n).alias("form_n"),
        ),
        "known",
    )
    roots = _roots(known.where("form IS NOT NULL"), scratch)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
