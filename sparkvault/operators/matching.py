"""Duplicate-merchant matching by normalised name keys.

Two merchants match when a blocking key built from their names is equal.
Inside one key every member is a duplicate of every other, so the matcher
pairs each member with the key's oldest merchant only (a star, linear in the
group) and leaves the rest to the same-as closure, instead of emitting all
pairs of a possibly huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented letters and their plain forms (lower case), for accent-blind keys.
ACCENTED = "áàäâãéèëêíìïîóòöôõúùüûñç"
PLAIN = "aaaaaeeeeiiiiooooouuuunc"

# Words of Mexican legal-form suffixes ("S.A. de C.V.", "SAPI de C.V.",
# "S. de R.L.", "Hnos.", "y Asociados", "S.C.", "A.C."), after punctuation is removed.
LEGAL_FORM_WORDS = ["s", "a", "sa", "de", "c", "v", "cv", "sapi", "r", "l", "rl", "hnos", "y", "asociados", "sc", "ac"]


def plain_text(col: Column) -> Column:
    """Lower case, accents removed, punctuation to spaces, spaces collapsed and trimmed."""
    lowered = F.translate(F.lower(col), ACCENTED, PLAIN)
    spaced = F.regexp_replace(lowered, r"[^a-z0-9]+", " ")
    return F.trim(spaced)


def name_core(col: Column) -> Column:
    """Words of a business name without legal-form words, joined by single spaces."""
    words = F.split(plain_text(col), " ")
    core = F.array_join(F.array_except(words, F.array(*[F.lit(w) for w in LEGAL_FORM_WORDS + [""]])), " ")
    return F.when(F.length(core) > 0, core)


def name_similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length over plain texts (1.0 for equal texts)."""
    pa, pb = plain_text(a), plain_text(b)
    longest = F.greatest(F.length(pa), F.length(pb))
    return F.when(longest == 0, F.lit(1.0)).otherwise(1.0 - F.levenshtein(pa, pb) / longest)


def star_pairs(members: DataFrame, key: str, node: str, order: Sequence[str]) -> DataFrame:
    """``(master, duplicate)`` for every member of a key group except its least member under ``order``."""
    ranked = members.where(F.col(key).isNotNull())
    anchor = ranked.groupBy(key).agg(F.min(F.struct(*order, F.col(node).alias("_sv_node"))).alias("_sv_anchor"))
    return (
        ranked.join(anchor, key)
        .select(F.col("_sv_anchor._sv_node").alias("master"), F.col(node).alias("duplicate"))
        .where(F.col("master") != F.col("duplicate"))
    )
