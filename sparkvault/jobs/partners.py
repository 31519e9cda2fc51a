"""Merchants that a partner knows by name alone, found in the vault.

Names are compared by their core: letters and digits without accents, case,
punctuation or legal form.  Cores one edit apart still match.  Two texts are at
most one edit apart only if leaving out at most one character of each can make
them equal, so candidates meet in a plain equi-join on those shortened texts
and no name is compared with all others.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.sources.tables import read_table

# Endings that state a legal form, as they read once only letters are left.
LEGAL_ENDINGS = ["sadecv", "sapidecv", "sderl", "yasociados", "hnos"]

# Characters that decompose into an ASCII letter and marks.
_ACCENTED = {
    chr(c): unicodedata.normalize("NFD", chr(c))[0]
    for c in range(0xC0, 0x2200)
    if unicodedata.normalize("NFD", chr(c))[0].isascii() and unicodedata.normalize("NFD", chr(c))[0].isalpha()
}


def merchant_core(name: Column) -> Column:
    """The letters and digits that tell one merchant's name from another's; may be empty."""
    plain = F.lower(F.translate(name, "".join(_ACCENTED), "".join(_ACCENTED.values())))
    kept = F.regexp_replace(plain, "[^a-z0-9]", "")
    return F.regexp_replace(kept, f"({'|'.join(LEGAL_ENDINGS)})$", "")


def _without(text: Column, at: Column) -> Column:
    """A text without its character number ``at``; the whole text at 0."""
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def _shortened(texts: DataFrame, text: str, node: str, at: str) -> DataFrame:
    """Hashes ``part`` of each text and of all texts that lack one of its characters, the one at ``at``."""
    parts = F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.struct(i, F.xxhash64(_without(F.col(text), i))))
    return texts.select(node, F.inline(parts).alias(at, "part"))


def close_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ``left.core`` and ``right.core`` at most one edit apart: ``core``, ``other``, ``edits``.

    Shortened texts meet as hashes, and each pair found is compared once: a
    long text has as many shortened ones as characters, too many to carry it
    along with each or to count its edits every time.
    """
    ones = left.select("core").distinct().withColumn("one", F.xxhash64("core"))
    twos = right.select(F.col("core").alias("other")).distinct().withColumn("two", F.xxhash64("other"))
    # A replaced character is missing at the same place in both texts, an inserted one in the longer text alone.
    one_edit = "(i = j OR i = 0 OR j = 0) AND (one <> two OR i + j = 0)"
    met = _shortened(ones, "core", "one", "i").join(_shortened(twos, "other", "two", "j"), "part").where(one_edit)
    pairs = met.groupBy("one", "two").agg(F.min(F.struct("i", "j")).alias("at")).join(ones, "one").join(twos, "two")
    equal = _without(F.col("core"), F.col("at.i")) == _without(F.col("other"), F.col("at.j"))
    return pairs.where(equal).select("core", "other", (F.col("core") != F.col("other")).cast("int").alias("edits"))


def partner_merchant_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vault merchants that each merchant of the partner's list may be, by name, and how many edits apart."""
    listed = read_table(spark, data_dir, "merchant_partner_stage").select(
        "partner_merchant_id", merchant_core(F.col("merchant_name")).alias("core")
    )
    known = (
        read_table(spark, data_dir, "merchant_sat")
        .where("ai_current_flag = 1 AND kh_merchant IS NOT NULL")
        .select("kh_merchant", merchant_core(F.col("legal_name")).alias("core"))
        .where("core <> ''")
        .distinct()
    )
    named = listed.where("core <> ''").distinct()
    found = (
        named.join(close_texts(named, known), "core")
        .join(known.withColumnRenamed("core", "other"), "other")
        .groupBy("partner_merchant_id", "kh_merchant")
        .agg(F.min("edits").alias("edits"))
    )
    ids = listed.select("partner_merchant_id").distinct()
    matched = found.select(F.col("partner_merchant_id").alias("matched")).distinct()
    unknown = ids.join(matched, F.col("partner_merchant_id").eqNullSafe(F.col("matched")), "left_anti")
    return found.unionByName(unknown, allowMissingColumns=True)


# --- the same result stated in SQL ----------------------------------------

_CORE_SQL = (
    "regexp_replace(regexp_replace(lower(strip_accents({})), '[^a-z0-9]', '', 'g'), '(" + "|".join(LEGAL_ENDINGS) + ")$', '')"
)

PARTNER_MERCHANTS_SQL = f"""WITH p AS (SELECT DISTINCT partner_merchant_id, {_CORE_SQL.format('merchant_name')} AS core
  FROM merchant_partner_stage),
k AS (SELECT DISTINCT kh_merchant, {_CORE_SQL.format('legal_name')} AS core
  FROM merchant_sat WHERE ai_current_flag = 1 AND kh_merchant IS NOT NULL),
f AS (SELECT partner_merchant_id, kh_merchant, CAST(min(levenshtein(p.core, k.core)) AS INT) AS edits
  FROM p JOIN k ON p.core <> '' AND k.core <> '' AND levenshtein(p.core, k.core) <= 1 GROUP BY ALL)
SELECT * FROM f
UNION ALL
SELECT DISTINCT partner_merchant_id, NULL, NULL FROM p
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.partner_merchant_id IS NOT DISTINCT FROM p.partner_merchant_id)"""
