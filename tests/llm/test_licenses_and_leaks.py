"""Licence notices within other text, and benchmark questions that were told anew or cut."""

from sparkfolio.llm import decontamination
from sparkfolio.llm.decontamination import find_leaks
from sparkfolio.llm.license_scan import NOTICES, find_licenses

# Made-up questions for the test.
QUESTION = ("if Anna buys 12 apples for 3 euros each on the market and carries them home in a basket while Bert follows with "
            "a cart that holds 40 pears how many pieces of fruit will they have when both arrive at the old house")
LIST = "Paris Rome Berlin Madrid Vienna Prague Warsaw Lisbon Dublin Athens Oslo Helsinki 1990 1995 2000 2005 2010 2015"


def licenses(spark, *texts):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, dice double")
    found = {i: set() for i in range(len(texts))}
    for r in find_licenses(docs).collect():
        found[r.doc_id].add((r.license, r.notices))
    return [found[i] for i in range(len(texts))]


def test_notices_within_other_text(spark):
    gpl2 = next(text for name, text in NOTICES if name == "GPL-2.0" and "either" in text)
    in_comment = gpl2.replace("; ", ";\n * ")
    assert licenses(
        spark,
        "The tool reads tables and writes reports. Released under the MIT License. It is fast.",
        f"/* Some program\n * {in_comment}\n */ int main() {{}}",
        "Licensed under CC BY-SA 4.0.\nMore text.\n\nLicensed under CC BY-SA 4.0.",
        "// SPDX-License-Identifier: ISC",
        "This project is licensed under the terms of the Apache license",
        None, "", "license", "the " * 300_000,
    ) == [{("MIT", 1)}, {("GPL-2.0", 1)}, {("CC-BY-SA-4.0", 2)}, {("ISC", 1)}, set(), set(), set(), set(), set()]


def test_every_wording_names_its_own_licence_only(spark):
    found = licenses(spark, *(f"Some words before. {text} Some words after." for _, text in NOTICES))
    assert [{name for name, _ in names} for names in found] == [{name} for name, _ in NOTICES]


def test_questions_told_anew_or_cut(spark):
    words = QUESTION.split()
    texts = {
        "same": "so it is asked " + QUESTION,
        "longer name": "well " * 11 + QUESTION.replace("Anna", "Maria Lopez").replace("Bert", "Jan de Vries").replace("12", "17"),
        "added word": QUESTION.replace("a cart", "a small cart"),
        "excerpt": "and then " + " ".join(words[3:33]) + " but nothing else of it",
        "dense": "they name " + LIST.lower() + " again",
        "other": "if the market has apples and pears then many people will have fruit when they arrive at the old house",
        "empty": "", "null": None,
    }
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts.values())], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(1, QUESTION), (2, LIST), (3, None), (4, "")], "item_id long, text string")
    names = list(texts)
    found = {(names[r.doc_id], r.item_id): r.verbatim for r in find_leaks(docs, benchmark).collect()}
    assert found == {("same", 1): True, ("longer name", 1): False, ("added word", 1): True, ("excerpt", 1): True, ("dense", 2): True}


def test_leaks_are_found_without_shuffling_texts(spark, monkeypatch):
    """Texts made up for the test: looked up by id, they give the same leaks as the words that hits take along."""
    texts = [QUESTION, "well " * 11 + QUESTION.replace("Anna", "Maria Lopez"), "x " * 40 + LIST, " ".join(QUESTION.split()[9:]), "", None]
    benchmark = spark.createDataFrame([(1, QUESTION), (2, LIST), (3, None), (None, QUESTION)], "item_id long, text string")
    single = spark.createDataFrame([*enumerate(texts), (None, QUESTION), (None, LIST)], "doc_id long, text string")
    # The second text with id 1 has no window in common with the question, only runs of words at the same place.
    repeated = single.union(spark.createDataFrame([(0, QUESTION), (1, "well " * 11 + "if Anna buys some " + "pears " * 30), (5, LIST)], single.schema))
    found = find_leaks(single, benchmark)
    assert not [x for x in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in x and "doc_id" in x]
    few = [sorted(map(tuple, find_leaks(docs, benchmark).collect())) for docs in (single, repeated)]
    assert {(r[0], r[1]) for r in few[0]} == {(0, 1), (1, 1), (2, 2), (3, 1)} and {(r[0], r[1]) for r in few[1]} == {(0, 1), (1, 1), (2, 2), (3, 1), (5, 2)}
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    assert [sorted(map(tuple, find_leaks(docs, benchmark).collect())) for docs in (single, repeated)] == few
