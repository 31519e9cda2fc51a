"""Surrogates in made-up texts: nothing original stays, and form, identity and difference are kept."""

import re

from sparkvault.llm.surrogates import draw_surrogates, replace_personal_data
from sparkvault.plans.scratch import Scratch

SCHEMA = "doc_id bigint, text string, key string"
# People, numbers and tokens are invented for this test.
TEXTS = {
    1: "Write to Anna.Weber7@mail2.example.com or ring +1 (017) 555-7713, 017 555 7713.",
    2: "anna.weber7@MAIL2.example.com wrote. Card 4111-2222 3333-4444, ID 123-45-6789.",
    3: 'Host 97.51.17.173 used token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and DE44 5001 0517 5407 3249 31.',
    4: "Yesterday Mrs Anna Weber met Herr Weber. WEBER spoke, Anna's dog slept; the weber of old did not.",
    5: "Господин Иван Петров и госпожа. Петров ушёл. Госпожа Ольга Петрова тоже.",
    6: "Nothing here: version 1.2.3, in 2026-01-02, 12345 items, $3.50. The End. Dr. no",
    7: None,
    8: "",
}


def _run(spark, key="k"):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*TEXTS.items(), (1, TEXTS[1]), (None, TEXTS[2])]], SCHEMA)
    out = replace_personal_data(docs, key)
    assert out.columns == ["doc_id", "text", "key", "n_replaced"] and out.count() == 10
    return {r.doc_id: r.text for r in out.collect()}


def test_originals_are_gone_and_the_form_stays(spark):
    got = _run(spark)
    for original in ("Anna", "eber7", "555", "7713", "4111", "6789", "97.51", "04db", "5001", "Weber", "WEBER", "Иван", "Петров", "Ольга"):
        assert not any(original in (t or "") for t in got.values()), original
    assert {i: got[i] for i in (6, 7, 8)} == {i: TEXTS[i] for i in (6, 7, 8)}
    shape = lambda t: re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", t)))
    assert [shape(got[i]) for i in (1, 2)] == [shape(TEXTS[i]) for i in (1, 2)]
    assert re.match(r'Host (1?\d?\d|2[0-5]\d)(\.\d+){3} used token = "[0-9a-f]{40}" and [A-Z]{2}\d\d \d{4}', got[3])
    mail = lambda t: re.search(r"\S+@\S+", t)[0].lower()
    assert mail(got[1]) == mail(got[2]) == mail(got[None])
    names = re.match(r"Yesterday Mrs (\w+(?:lia|nna|rina|tta)) (\w+) met Herr (\w+)\. (\w+) spoke, (\w+)'s dog slept; the weber of old did not\.", got[4])
    assert names[2] == names[3] == names[4].capitalize() and names[1] == names[5] and names[4].isupper()
    people = re.match(r"Господин ([а-яА-Я]+) (\w+) и госпожа\. (\w+) ушёл\. Госпожа (\w+) (\w+) тоже\.", got[5])
    assert people[2] == people[3] != people[5]


def test_untitled_names_and_national_numbers(spark):
    # People and numbers are invented for this test.
    names = "Anna Weber lives in Bonn with Jean-Luc. Weber met Thomas, and Ольга Петрова came; Hannah's cat slept. Marked Annals."
    numbers = ["(555)123-4567", "5551234567", "030 1234567", "020 7946 0958", "(030) 1234567", "0171/1234567", "01 23 45 67 89", "07911123456", "(212) 5550187"]
    plain = "On 01.02.2024 or 2024-01-02 we sold 1700000000 and 0123 pieces, 12345678 in all, at 10:05 05-06."
    rows = [(0, names, "")] + [(i, f"Call {n}, please.", "") for i, n in enumerate(numbers, 1)] + [(99, plain, "")]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, SCHEMA), "k").collect()}
    women, men = "(?:lia|nna|rina|tta)", "(?:ldo|nn|rik|tus)"
    found = re.fullmatch(
        rf"(\w+{women}) (\w+) lives in Bonn with Jean-Luc\. (\w+) met (\w+{men}), and (\w+) (\w+) came; (\w+{women})'s cat slept\. Marked Annals\.", got[0].text
    )
    assert found and found[2] == found[3] and not {"Anna", "Weber", "Thomas", "Ольга", "Петрова", "Hannah"} & set(found.groups()), got[0].text
    for i, number in enumerate(numbers, 1):
        text = got[i].text
        assert got[i].n_replaced == 1 and number not in text, text
        assert re.sub("[0-9]", "9", text) == re.sub("[0-9]", "9", f"Call {number}, please."), text
    assert (got[99].text, got[99].n_replaced) == (plain, 0)


def test_the_key_decides(spark):
    assert _run(spark) == _run(spark)
    assert _run(spark)[1] != _run(spark, "other")[1]


def test_surrogates_stay_distinct_where_room_is_short(spark):
    entities = spark.range(400).selectExpr("'phone' AS kind", "lpad(id, 3, '0') AS original")
    got = draw_surrogates(entities, "k", Scratch(spark, "test")).collect()
    new, old = {r.surrogate for r in got}, {r.original for r in got}
    assert len(new) == len(old) == 400 and not new & old


def test_empty_table(spark):
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "k").count() == 0


def test_very_long_runs_that_look_like_names(spark):
    # Made up: a name of a million letters, and text as long without any.
    texts = ["A-" * 500_000 + "A", "Dr " + "Ab'" * 300_000 + "C", "a" * 1_000_000]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: len(r.text) > 0 for r in replace_personal_data(docs, "k").collect()} == {0: True, 1: True, 2: True}
