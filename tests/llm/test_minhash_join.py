"""Near copies by MinHash against a comparison of all pairs.  All texts are made up for the tests."""

import random

import pytest

from sparkfolio.llm import minhash_join


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def lowest_reachable(sets):
    """For each set the lowest number that it reaches by links of similarity 0.8 or more."""
    low = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and low[i] != low[j]:
                low = [min(low[i], low[j]) if x in (low[i], low[j]) else x for x in low]
    return low


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("aeiourstln", k=5)) for _ in range(n)]
    passage, out = words(80), []
    for _ in range(60):  # texts that share a passage but not enough of it
        out.append(passage + words(rng.randint(15, 60)))
    for _ in range(25):  # chains of texts with a few more changes each time
        text = words(rng.randint(30, 200))
        for _ in range(12):
            text = [*text]
            text[rng.randrange(len(text))] = "changed"
            out.append(text)
    out = [" ".join(t) for t in out] + ["two words", "TWO \t words", "", " \n", None, "ßé " * 4000, "one", "a b c d", "a b c d e"]
    rng.shuffle(out)
    return out


def test_components_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(texts)], "doc_id long, text string, component_id long, node long").repartition(3)
    got = sorted(minhash_join.find_near_copies(docs).collect())
    sets = [shingles(t) for t in texts]
    low = lowest_reachable(sets)
    assert [tuple(r) for r in got] == [(i, len(s), low[i], low[i] == i) for i, s in enumerate(sets)]


def test_empty_table(spark):
    assert minhash_join.find_near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
