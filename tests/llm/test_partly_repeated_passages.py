"""Repeated passages of which earlier texts hold only parts, against a brute-force search.  All texts are made up for the test."""

import random

import numpy as np

from sparkfolio.llm.line_dedup import HASHED_BYTES, LEAST_WORDS, count_lines, drop_repeats, hash_texts, split_lines


def kept_words(texts):
    """Each text's words outside all stretches of enough words that occur at an earlier position."""
    seen, out = set(), []
    for text in texts:
        words, gone = text.split(), set()
        for i in range(len(words) - LEAST_WORDS + 1):
            stretch = tuple(words[i : i + LEAST_WORDS])
            if stretch in seen:
                gone.update(range(i, i + LEAST_WORDS))
            seen.add(stretch)
        out.append([w for i, w in enumerate(words) if i not in gone])
    return out


def test_whole_copies_go_even_if_the_first_text_holds_a_part(spark):
    rng = random.Random(7)
    plain = lambda n: ["".join(rng.choices("aeiourstln", k=6)) for _ in range(n)]
    texts = []
    for _ in range(60):
        passage, start = plain(rng.randint(25, 60)), rng.randint(0, 8)
        part = passage[start : start + rng.randint(15, 30)]
        # Parts and whole copies in any order, also twice in one text.
        own = [[part], [passage], [part, passage], [passage], [passage, part, passage]]
        rng.shuffle(own)
        texts += [" ".join(w for piece in pieces for w in [*plain(12), *piece, *plain(5)]) for pieces in own]
    texts += ["word " * 300, "word " * 200, "a b " * 90, "", " "]
    rows = drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text.split() for r in rows] == kept_words(texts)


def test_texts_hashed_together_keep_their_own_words():
    texts = ["", "a b a", " ", "\n b\tä b ", "word " * HASHED_BYTES, "x" * 300, "b"]
    alone = [next(hash_texts([text])) for text in texts]
    assert [len(words) for words in alone] == [len(text.split()) for text in texts]
    assert all(map(np.array_equal, alone, hash_texts(texts)))
    assert alone[1][0] == alone[1][2] != alone[1][1] == alone[6][0]


def test_lines_are_counted_as_they_are_split():
    for text in ("", "\n\n", "One two... three?! Four 3.14 five.\n\n six\nseven. ", "No end", "End.", "End.\n"):
        assert count_lines(text) == len(split_lines(text))


def test_a_text_that_repeats_only_itself_is_cut(spark):
    passage, rest = (" ".join("".join(random.Random(seed).choices("aeiourstln", k=6 * 30))[i : i + 6] for i in range(0, 180, 6)) for seed in (1, 2))
    rows = [(1, f"{passage} and {passage}"), (2, rest), (None, f"{rest} and {rest}")]
    got = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_words for r in got} == {1: 30, 2: 0, None: 30}
