"""The text-corpus operators on small made-up rows: odd values, empty tables and clashing columns."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.llm import (decontamination, exact_dedup, golomb, license_scan, line_dedup, ngram_join, packing, quality,
                            toxicity, url_filter, warc)

DOCS = "doc_id long, text string, source string, n_chars double, score double, component_id long, keep_id long, n long"


def made_up(rng: random.Random, words: int) -> str:
    """Made-up sentences."""
    return ". ".join(" ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(8)) for _ in range(words // 8))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [made_up(rng, 120) for _ in range(6)]
    near = base[0].split()
    near[60] = "changed"
    return [*base, base[1], base[1] + " \n", " ".join(near), "two words", "TWO  words", "", " \t", None, "ßé " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with copies, a near copy and odd rows; the extra columns are named like those of results."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", None, 1.0, 7, 7, 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)] + [(12, None, None)], "doc_id long, quality int, toxic int")


def test_every_operator_takes_empty_tables(spark, docs, labels):
    none, no_labels = docs.limit(0), labels.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (ngram_join.find_near_copies(none), exact_dedup.group_copies(none), line_dedup.drop_repeats(none),
                   license_scan.find_licenses(none), packing.pack_documents(none), toxicity.score_toxicity(none, no_labels),
                   quality.score_quality(none, no_labels), url_filter.judge_urls(pages), decontamination.find_leaks(docs, benchmark)):
        assert result.collect() == []


def test_near_copies_match_brute_force(docs, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = min(low[i], low[j])
    rows = ngram_join.find_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    assert low[8] == 0


def test_copies_keep_the_longest_text(docs):
    rows = {r.doc_id: r for r in exact_dedup.group_copies(docs).collect()}
    assert len(rows) == docs.count()
    assert [(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in (1, 6, 7)] == [(7, 3, False), (7, 3, False), (7, 3, True)]
    assert [rows[i].keep_id for i in (11, 12, 13)] == [12, 12, 12]
    assert rows[9].kept and rows[10].kept  # letter case counts


@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_golomb_round_trip(size):
    values = np.unique(np.random.default_rng(size).integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
    assert (golomb.decode(len(values), *golomb.encode(values)) == values).all()


def test_repeated_passages_stay_once(spark):
    rng = random.Random(2)
    passage, own = made_up(rng, 64) + ". ", [made_up(rng, 40) + ". " for _ in range(3)]
    docs = spark.createDataFrame([(1, own[0] + passage), (2, own[1] + passage + own[2]), (3, None), (4, ""), (5, "Short.")], "doc_id long, text string")
    rows = {r.doc_id: r for r in line_dedup.drop_repeats(docs).collect()}
    assert rows[1].text == own[0] + passage and rows[2].text == own[1] + own[2]
    assert (rows[3].text, rows[4].text, rows[5].text) == (None, "", "Short.")


def test_repeated_passages_with_odd_ids(spark):
    rng = random.Random(9)
    passage, own = made_up(rng, 64), made_up(rng, 400)
    rows = [(1, f"{own} {passage}"), (1, "Short."), (2, f"{passage} {made_up(rng, 40)}"), (2, "Short."), (2, f"{made_up(rng, 400)} {passage}"), (None, passage)]
    got = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.removed_words) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 0), (2, 64), (2, 64)]  # both long rows of 2 hold the passage of 1


def test_winnowing_guarantees_a_fingerprint():
    words = np.random.default_rng(3).integers(0, 3, 200).astype(np.uint64)
    chosen = set(zip(*map(np.ndarray.tolist, line_dedup.winnow(words)), strict=True))
    # Every long enough part, read on its own, has only fingerprints that the whole has there too.
    for i in range(200):
        for j in range(i + 1, min(i + 60, 201)):
            part = list(zip(*map(np.ndarray.tolist, line_dedup.winnow(words[i:j])), strict=True))
            assert bool(part) == (j - i >= line_dedup.LEAST_WORDS)
            assert {(x, i + place) for x, place in part} <= chosen


def test_a_passage_inside_sentences_is_found(spark):
    rng = random.Random(8)
    plain = lambda n: made_up(rng, n).replace(".", "")
    # 51 words that start and end inside sentences of 24 more words on either side.
    passage = f"{plain(24)} {plain(8)}. {plain(16)} end of it"
    sides = [(plain(24), plain(24)) for _ in range(3)]
    docs = spark.createDataFrame([(i, f"{a} {passage} {b}.") for i, (a, b) in enumerate(sides)], "doc_id long, text string")
    rows = line_dedup.drop_repeats(docs).orderBy("doc_id").collect()
    assert [r.removed_words for r in rows] == [0, 51, 51]
    assert [r.text for r in rows[1:]] == [f"{a} {b}." for a, b in sides[1:]]


def test_lines_are_cut_at_breaks_and_after_sentences():
    text = "\n\nOne two... three?! Four 3.14 five.\n\n six\nseven. "
    assert line_dedup.split_lines(text) == ["\n\n", "One two... ", "three?! ", "Four 3.14 five.\n\n ", "six\n", "seven. "]
    assert line_dedup.split_lines("") == []


def test_a_repeated_long_sentence_is_found(spark):
    rng = random.Random(5)
    long = made_up(rng, 64).replace(".", "") + ". "
    docs = spark.createDataFrame([(i, made_up(rng, 30) + ". " + long + made_up(rng, 30) + ".") for i in range(3)], "doc_id long, text string")
    assert [r.removed_words for r in line_dedup.drop_repeats(docs).orderBy("doc_id").collect()] == [0, 64, 64]


def test_archives_are_read_exactly_once(spark, tmp_path):
    long = "<p>é</p>" * 400
    # A payload that holds the magic number of gzip is no record of its own.
    pages = spark.createDataFrame([(1, "http://a/", long), (2, None, long), (3, "http://b/\n", None), (4, "x", ""), (5, "y", "short"), (6, "z", "short"),
                                   (7, "q", "\x1f\x8b\x08" * 9)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}")
    for split in (97, 1 << 20):
        rows = {r.page_id: r for r in warc.read_archives(archives, f"file://{tmp_path}", split).collect()}
        assert len(rows) == warc.read_archives(archives, f"file://{tmp_path}", split).count() == 7
        assert (rows[1].record_type, rows[1].refers_to, rows[1].payload_bytes) == ("revisit", 2, len(long.encode()))
        assert rows[2].payload.decode() == long and rows[1].payload_digest == rows[2].payload_digest
        assert [rows[i].record_type for i in (3, 4, 5, 6, 7)] == ["response"] * 5


def test_grammar_tells_what_is_meant():
    read = toxicity.read_clause
    assert read(["target", "word", "insult"]) == ["targeted insult"]
    assert read(["negation", "word", "insult"]) == ["negated"]
    assert read(["reported", "word", "insult"]) == ["reported"]
    assert read(["threat", "word"]) == [] and read(["threat", "target"]) == ["threat"]


def test_toxicity_learns_insults(spark):
    rng = random.Random(4)
    # Made-up texts; "grumsel" with any ending is the insult to be learned.
    rows = [(i, made_up(rng, 80) + (f" {made_up(rng, 8)} grumsel{rng.choice('abcdefgh')} {made_up(rng, 8)}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (999, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")).collect()}
    assert [got[i].predicted for i, _, _ in rows] == [y for _, _, y in rows]
    assert got[999].predicted == 0 and got[1].held_out == (zlib.crc32(b"1") % 3 == 1)


def test_machine_sums_all_pairs():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3, 6))
    model = quality.FactorisationMachine(0.1, rng.normal(size=6), rng.normal(size=(6, 2)), np.zeros(6), np.ones(6))
    pairs = [sum(row[i] * row[j] * model.vectors[i] @ model.vectors[j] for i in range(6) for j in range(i)) for row in x]
    assert np.allclose(model.score(x), 1 / (1 + np.exp(-(0.1 + x @ model.weights + pairs))))


def test_quality_on_held_out_rows(spark):
    rng = random.Random(6)
    docs = [(i, made_up(rng, 80) if i % 2 else "spam " * rng.randint(20, 90), float(i)) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    rows = quality.score_quality(spark.createDataFrame([*docs, (999, None, None)], "doc_id long, text string, n_chars double"), labels).collect()
    assert len(rows) == 301 and np.mean([r.predicted == r.doc_id % 2 for r in rows if r.held_out and r.doc_id < 300]) > 0.95


def test_pieces_hold_each_token_once(docs, texts):
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows = packing.pack_documents(docs, targets={"s0": 0.7, "s1": 0.3}).collect()
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(ids[at : at + r.length].tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        total = sum(n for _, n in own)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert total <= packing.SEQUENCE and total & (total - 1) == 0


def test_windows_reach_their_targets():
    sent = packing.fill_windows(np.array([50_000, 30_000, 20_000]), np.array([0.5, 0.3, 0.2]), np.zeros(3), 1000)
    assert (sent.sum(axis=1) == 1000).all() and (abs(sent - [500, 300, 200]) <= 2).all()


def test_urls_follow_rules_then_the_model(spark):
    urls = ["http://A.org/x", "http://a.example.org/es/1", "http://example.org/en/12", "http://badexample.org/es/", "http://x.com/fr/9", "http://x.com/de/9",
            "http://x.net/fr/7", "http://x.net/de/7", None, "no scheme", "http://org?x"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = [tuple(r) for r in url_filter.judge_urls(pages).orderBy("page_id").select("host", "rule", "verdict").collect()]
    assert rows[:6] == [("a.org", "org/", "allow"), ("a.example.org", "example.org/es/", "block"), ("example.org", "example.org/en/1", "block"),
                        ("badexample.org", "org/", "allow"), ("x.com", "com/fr/", "allow"), ("x.com", "com/de/", "block")]
    assert [r[2] for r in rows[6:8]] == ["allow", "block"]
    assert rows[8:] == [("", None, "allow"), ("", None, "allow"), ("org", None, rows[10][2])]


def test_urls_that_differ_in_digits_or_script_are_told_apart(spark, monkeypatch):
    rules = (("allow", "a.org", "/"), ("block", "b.org", "/"))
    urls = [f"http://{host}.org/{word}/{end}" for host, words in (("a", ("222", "мир")), ("b", ("111", "кот"))) for word in words for end in "xyz" * 5]
    urls += ["http://c.net/222/x", "http://c.net/111/x", "http://c.net/мир/x", "http://c.net/кот/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.verdict for r in rows[-4:]] == ["allow", "block", "allow", "block"]
    monkeypatch.setattr(url_filter, "BROADCAST_ROWS", 20)  # most grams are joined by a shuffle
    again = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert np.allclose([r.score for r in again], [r.score for r in rows])


def test_notices_match_by_word_pairs(spark):
    docs = spark.createDataFrame([(1, "Some text.\nreleased under the MIT license!"), (2, "Licensed under CC BY 4.0."), (3, "license"), (4, None), (5, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.license, r.dice) for r in license_scan.find_licenses(docs).collect()) == [(1, "MIT", 1.0), (2, "CC-BY-4.0", 1.0)]


def test_leaks_with_other_names_and_numbers(spark):
    question = "if Anna buys 12 apples for 3 euros each and sells them to Bert for 50 euros how much does Anna earn"
    changed = question.replace("Anna", "Carla").replace("12", "17").replace("Bert", "Dora")
    mixed = changed[::-1].replace("alraC", "nhoJ", 1)[::-1]  # the last name is another one: the slots disagree
    docs = spark.createDataFrame([(1, "so " * 7 + question), (2, changed + " or not"), (3, mixed), (4, "nothing of the kind is asked here at all"), (5, None)], "doc_id long, text string")
    rows = decontamination.find_leaks(docs, spark.createDataFrame([(9, question), (10, None)], "item_id long, text string"))
    assert {(r.doc_id, r.verbatim) for r in rows.collect() if r.item_id == 9} >= {(1, True), (2, False)}
    assert rows.where(F.col("doc_id") > 3).isEmpty()
