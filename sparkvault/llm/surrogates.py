"""Personal data replaced by keyed surrogates of the same kind.

Mail addresses, phone, card, account, identity and network numbers, access
tokens and names are found by patterns.  Each distinct one gets a
surrogate drawn from a keyed hash: the same everywhere for the same key, of the
same length and punctuation, and for names of the same gender and script.  A
surrogate that two originals would share, or that is itself an original, is
drawn again, so different people stay different.

A name is what follows a title, or a known first name with the capitalised words
after it.  Names are replaced word by word, and wherever the text repeats them:
"Anna Weber ... Weber" still speaks of one person.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.first_names import MEN, WOMEN
from sparkvault.plans.scratch import Scratch, broadcast_if_small

_PATTERNS = {
    # The last label of the domain stays as it is.
    "mail": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}@(?:[\p{L}0-9-]{1,63}\.){0,8}[\p{L}0-9-]{1,63}(?=\.\p{L}{2})",
    "token": r"(?<![\p{L}0-9])[0-9a-fA-F]{32,128}(?![\p{L}0-9])",
    "account": r"(?<![\p{L}0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}0-9])",
    "network": r"(?<![\p{L}0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{L}0-9]|\.[0-9])",
    "card": r"(?<![\p{L}0-9])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}0-9])",
    "identity": r"(?<![\p{L}0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}0-9-])",
    "phone": r"(?<![\p{L}0-9+])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,5}\)[ .-]?)?[0-9]{2,5}(?:[ .-]?[0-9]{2,5}){1,4}"
    r"|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|\([2-9][0-9]{2}\) ?[0-9]{3}[ .-]?[0-9]{4}|[2-9][0-9]{9}"
    # National numbers with a leading 0: area code and number, pairs of digits, or all in one.
    r"|(?:\(0[1-9][0-9]{0,4}\) ?|0[1-9][0-9]{0,4}(?: ?/ ?|[ -]))(?:[0-9]{5,8}|[0-9]{3,4}[ -][0-9]{3,5}|[0-9]{2,3}(?:[ -][0-9]{2,3}){2,3})"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|0[1-9][0-9]{8,10})(?![\p{L}0-9])",
}
_WOMEN = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Госпожа|г-жа"
_MEN = "Mr|Herr|Monsieur|Señor|Sr|Господин|г-н"
# The repeats give nothing back, so that a run of any length takes no stack.
_NAME = r"\p{Lu}\p{L}*+(?:[’'-]\p{Lu}\p{L}*+)*+"
_TITLED = rf"(?<!\p{{L}})(?:{_WOMEN}|{_MEN}|Dr|Prof)\.? {_NAME}(?: {_NAME}){{0,2}}"


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, by their first letters so that few are tried at each place."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted(words, reverse=True):
        by_letter.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())


_KNOWN = rf"(?=\p{{Lu}})(?<![\p{{L}}’'-])(?:{_any_of(WOMEN + MEN)})(?:-{_NAME})?(?!\p{{L}})(?: {_NAME}){{0,2}}"
_CODES = "|".join(f"(?:{p})" for p in _PATTERNS.values())
#: What a text is cut at: numbers and addresses, and words that may be names.
_CUT = rf"{_CODES}|(?<!\p{{L}}){_NAME}"

#: Syllables that surrogate names begin with, and their endings by gender; surnames are of either.
_SYLLABLES = {
    "latin": "ba ca da fe ga ha jo ka le ma no pa ra so ta vi".split(),
    "cyrillic": "ба ва да ге жа за ки ла ме но па ра се ту фе ха".split(),
}
_ENDINGS = {
    ("latin", "woman"): "lia nna rina tta".split(),
    ("latin", "man"): "ldo nn rik tus".split(),
    ("latin", "name"): "ller nd rsen tt".split(),
    ("cyrillic", "woman"): "лия нна рина тта".split(),
    ("cyrillic", "man"): "лий нн рик тон".split(),
    ("cyrillic", "name"): "ленко нюк рук тко".split(),
}
_WORD_SIGN = r"[^\p{L}0-9]"
#: Draws after which surrogates grow longer, as those of the original's length may be used up.
_PATIENT = 8


def _may_have_some(text: Column) -> Column:
    """A quick test that every text with personal data passes, and few others."""
    found = text.contains("@") | text.rlike("[0-9][ .-]?[0-9]") | text.rlike("[0-9a-fA-F]{32}")
    for title in f"{_WOMEN}|{_MEN}|Dr|Prof".split("|"):
        found |= text.contains(title)
    found |= text.rlike(_KNOWN)
    return F.coalesce(found, F.lit(False))


def _draw(key: str, *parts: Column | str) -> Column:
    """A number from a keyed hash of the parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") if isinstance(p, Column) else F.col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("bigint")


def _pick(choices: list[str], number: Column) -> Column:
    return F.get(F.array(*[F.lit(c) for c in choices]), (number % len(choices)).cast("int"))


def _surrogate(key: str, attempt: int) -> Column:
    """A surrogate for ``original``, the lower-cased letters and digits of an entity of ``kind``."""
    more = max(0, attempt - _PATIENT)
    places = F.sequence(F.lit(1), F.length("original") + more)
    digits, letters, cyrillic = "0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"

    def sign(i: Column) -> Column:
        own, number = F.substring("original", i, F.lit(1)), _draw(key, "kind", "original", F.lit(attempt), i)
        return (
            F.when(F.col("kind") == "token", _pick(list("0123456789abcdef"), number))
            .when(own.rlike("[0-9]") | (own == ""), _pick(list(digits), number))
            .when(own.rlike(r"\p{IsCyrillic}"), _pick(list(cyrillic), number))
            .otherwise(_pick(list(letters), number))
        )

    def octet(own: Column, i: Column) -> Column:
        number = _draw(key, "kind", "original", F.lit(attempt), i)
        longer = F.length(own) == 3 if not more else F.lit(True)
        return F.when(longer, 100 + number % 156).when(F.length(own) == 2, 10 + number % 90).otherwise(number % 10).cast("string")

    def name(script: str) -> Column:
        syllables = [
            _pick(_SYLLABLES[script], _draw(key, "original", F.lit(attempt), F.lit(i))) for i in range(2 + attempt // 2)
        ]
        number = _draw(key, "original", F.lit(attempt), F.lit("end"))
        end = F.when(F.col("kind") == "woman", _pick(_ENDINGS[script, "woman"], number)).when(
            F.col("kind") == "man", _pick(_ENDINGS[script, "man"], number)
        )
        return F.concat(*syllables, end.otherwise(_pick(_ENDINGS[script, "name"], number)))

    is_name = F.col("kind").isin("woman", "man", "name")
    return (
        F.when(is_name & F.col("original").rlike(r"\p{IsCyrillic}"), name("cyrillic"))
        .when(is_name, name("latin"))
        .when(F.col("kind") == "network", F.array_join(F.transform(F.split("original", r"\."), octet), "."))
        .otherwise(F.array_join(F.transform(places, sign), ""))
    )


def draw_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """A ``surrogate`` for each distinct ``(kind, original)``: no two alike, and none an original."""
    entities = scratch.write(entities.distinct(), "entities")
    taken = entities.select(F.col("original").alias("surrogate"))
    drawn, waiting, attempt = None, entities, 0
    while not waiting.isEmpty():
        tried = scratch.write(waiting.withColumn("surrogate", _surrogate(key, attempt)), f"tried{attempt}")
        first = tried.groupBy("surrogate").agg(F.min(F.struct("kind", "original")).alias("first"))
        good = scratch.write(
            tried.join(first.join(taken, "surrogate", "left_anti"), "surrogate")
            .where(F.struct("kind", "original") == F.col("first"))
            .select("kind", "original", "surrogate"),
            f"good{attempt}",
        )
        drawn = good if drawn is None else drawn.unionByName(good)
        waiting = waiting.join(good, ["kind", "original"], "left_anti")
        taken = taken.unionByName(good.select("surrogate"))
        attempt += 1
    return entities.withColumn("surrogate", F.lit("")) if drawn is None else drawn


def _kind(found: Column) -> Column:
    """The first pattern that a found piece fits as a whole; NULL for a word."""
    kind = F.lit(None).cast("string")
    for name in reversed(_PATTERNS):
        whole = {
            "mail": "@",
            "token": r"^[0-9a-fA-F]{32,}$",
            "account": r"^[A-Z]{2}[0-9]{2}[ A-Z0-9]{10}",
            "network": r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$",
            "card": r"^[0-9](?:[ -]?[0-9]){12,18}$",
            "identity": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
            "phone": r"^[+(0-9][0-9 .()/-]+$",
        }[name]
        kind = F.when(found.rlike(whole), F.lit(name)).otherwise(kind)
    return kind


def _shaped(found: str, surrogate: str) -> Column:
    """The surrogate's signs in place of the letters and digits found, in their case."""

    def sign(i: Column) -> Column:
        own = F.substring(found, i, F.lit(1))
        at = F.length(F.regexp_replace(F.substring(F.col(found), F.lit(1), i), _WORD_SIGN, ""))
        new = F.substring(surrogate, at, F.lit(1))
        return F.when(own.rlike(_WORD_SIGN), own).when(own.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    signs = F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), sign), "")
    used = F.length(F.regexp_replace(found, _WORD_SIGN, ""))
    return F.concat(signs, F.substring(F.col(surrogate), used + 1, F.length(surrogate)))


def _names(texts: DataFrame) -> DataFrame:
    """The words of names in each text, with the gender that a title or the first name itself gives to first names."""
    titled = texts.select("key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_TITLED), F.lit(0)))).alias("found"))
    words = F.slice(F.split("found", " "), 2, 3)
    gender = F.when(F.col("found").rlike(f"^(?:{_WOMEN})[. ]"), "woman").when(F.col("found").rlike(f"^(?:{_MEN})[. ]"), "man")
    titled = titled.select("key", gender.alias("gender"), F.size(words).alias("n"), F.posexplode(words)).select(
        "key",
        F.lower("col").alias("original"),
        F.when(F.col("pos") < F.col("n") - 1, F.coalesce("gender", F.lit("name"))).otherwise("name").alias("kind"),
    )
    known = texts.select("key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_KNOWN), F.lit(0)))).alias("found"))
    first = F.regexp_extract("col", r"^\p{L}+", 0)
    known = known.select("key", F.posexplode(F.split("found", " "))).select(
        "key",
        F.lower("col").alias("original"),
        F.when(F.col("pos") > 0, "name").when(first.isin(WOMEN), "woman").otherwise("man").alias("kind"),
    )
    # A gender that is known anywhere in the text counts everywhere in it.
    gendered = F.max(F.when(F.col("kind") != "name", F.col("kind")))
    return titled.unionByName(known).groupBy("key", "original").agg(F.coalesce(gendered, F.lit("name")).alias("kind"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates for the personal data in its text; adds ``n_replaced``.

    ``key`` decides which surrogates are drawn: keep it secret, and use it
    again where different runs must agree.  Rows without personal data, NULL
    and empty texts among them, stay as they are.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    maybe = _may_have_some(F.col(text_col))
    # Equal texts are treated once.
    texts = scratch.write(
        docs.where(maybe).where(F.col(text_col).rlike(f"{_CODES}|{_TITLED}|{_KNOWN}")).groupBy(F.md5(F.col(text_col)).alias("key")).agg(F.first(text_col).alias("text")), "texts"
    )
    names = scratch.write(_names(texts), "names")
    found = texts.select("key", F.posexplode(F.regexp_extract_all("text", F.lit(_CUT), F.lit(0))).alias("pos", "found"))
    found = found.withColumn("kind", _kind(F.col("found")))
    plain = F.when(F.col("kind") == "network", F.col("found")).otherwise(F.lower(F.regexp_replace("found", _WORD_SIGN, "")))
    codes = found.where("kind IS NOT NULL").withColumn("original", plain)
    # A word is replaced if it is part of a name anywhere in its text.
    words = found.where("kind IS NULL").drop("kind").withColumn("original", F.lower("found"))
    named = words.join(names, ["key", "original"])
    mentions = scratch.write(
        codes.select("key", "pos", "found", "kind", "original").unionByName(named.select("key", "pos", "found", "kind", "original")),
        "mentions",
    )
    drawn = draw_surrogates(mentions.select("kind", "original"), key, scratch)

    is_name = F.col("kind").isin("woman", "man", "name")
    all_upper = (F.length("found") > 1) & (F.upper("found") == F.col("found"))
    new = (
        F.when(is_name, F.when(all_upper, F.upper("surrogate")).otherwise(F.initcap("surrogate")))
        .when(F.col("kind") == "network", F.col("surrogate"))
        .otherwise(_shaped("found", "surrogate"))
    )
    replaced = mentions.join(drawn, ["kind", "original"]).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("pos", new.alias("new")))).alias("new")
    )
    # The pieces between cuts and the cuts themselves, with new ones where there are any.
    cuts = texts.select("key", F.posexplode(F.regexp_extract_all("text", F.lit(_CUT), F.lit(0))).alias("pos", "found"))
    kept = cuts.join(mentions.select("key", "pos"), ["key", "pos"], "left_anti").select("key", F.struct("pos", F.col("found").alias("new")).alias("cut"))
    changed = replaced.select("key", F.explode("new").alias("cut"), F.size("new").alias("n"))
    whole = (
        changed.unionByName(kept.withColumn("n", F.lit(0)))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("cut")).alias("cuts"), F.max("n").alias("n"))
    )
    pieces = F.zip_with(F.split("text", _CUT, -1), F.col("cuts.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    done = scratch.write(texts.join(whole, "key").select(F.col("key").alias("_key"), F.array_join(pieces, "").alias("_new"), F.col("n").alias("_n")), "done")
    done = broadcast_if_small(done)
    return (
        docs.where(maybe)
        .join(done, F.md5(docs[text_col]) == done["_key"], "left")
        .withColumn(text_col, F.coalesce("_new", text_col))
        .withColumn("n_replaced", F.coalesce("_n", F.lit(0)).cast("bigint"))
        .select(*docs.columns, "n_replaced")
        .unionByName(docs.where(~maybe).withColumn("n_replaced", F.lit(0).cast("bigint")))
    )
