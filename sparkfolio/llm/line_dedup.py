"""Repeated passages, deleted from all documents but the first, by winnowing word hashes.

Each stretch of ``LEAST_WORDS`` words gives fingerprints: the lowest hash of ``GRAM``
neighbouring words in it.  So any repeated run of so many words has one in common,
wherever in a sentence it starts.  A fingerprint at two positions of the corpus matches
them with each other.  One at more positions does not tell which of them hold the whole
run, so it is matched with the first that has the same words around it or, where there is
none, the stretches that it stands for are each matched with the first equal one.  Matches are extended both ways word by word, and all runs of at least
``LEAST_WORDS`` equal words are deleted.

Every deleted word has an equal one at an earlier position, so the first copy of each
passage always stays.  Fingerprints are joined first, and only the words of documents
that are first with a shared one travel to the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed

#: Words of a repeated run that is deleted, at least.
LEAST_WORDS = 25
#: Words of a fingerprint.
GRAM = 8
#: Words that a stretch has beside its fingerprint.
BESIDE = LEAST_WORDS - GRAM
#: Documents found by a broadcast of their ids, at most (8 bytes each); more are found by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Bytes of text that are hashed at once; short texts are put together.
HASHED_BYTES = 1 << 16

#: Where a line ends: a mark with white space after it, or a line break.
BREAK = re.compile(r"[.!?\n](?:\s+|(?<=\n))")
#: A random number for each byte, and the odd number whose powers weigh their places.
BYTES = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


def split_lines(text: str) -> list[str]:
    """The lines of ``text`` with what ends them; together they are the text."""
    ends = [m.end() for m in BREAK.finditer(text)]
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)], strict=True) if a < b]


def count_lines(text: str) -> int:
    """How many lines :func:`split_lines` gives."""
    parts = BREAK.split(text)
    return len(parts) - (not parts[-1])


@cache
def powers(bits: int) -> np.ndarray:
    """The first ``2**bits`` powers of ``BASE``."""
    return np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, BASE)]).cumprod(dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with every bit depending on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_starts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end; they are parted by ASCII white space."""
    inside = np.frombuffer(data, np.uint8) > 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_joined(texts: list[bytes]) -> list[np.ndarray]:
    """A hash of each word, for each of ``texts``."""
    data = b" ".join(texts)
    starts, ends = word_starts(data)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    codes, sizes = np.frombuffer(data, np.uint8), ends - starts
    first = np.cumsum(sizes) - sizes
    places = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    words = mixed(np.add.reduceat(BYTES[codes[codes > 32]] * powers(int(sizes.max()).bit_length())[places], first))
    bounds = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts])).tolist()
    return [words[a:b] for a, b in zip([0, *bounds[:-1]], bounds, strict=True)]


def hash_groups(texts: Iterable[str]) -> Iterator[list[np.ndarray]]:
    """A hash of each word, for each of ``texts``, in groups that are hashed together."""
    held, size = [], 0
    for text in texts:
        held.append(text.encode())
        size += len(held[-1])
        if size >= HASHED_BYTES:
            yield hash_joined(held)
            held, size = [], 0
    if held:
        yield hash_joined(held)


def hash_texts(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """A hash of each word, for each of ``texts``."""
    return chain.from_iterable(hash_groups(texts))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbouring words, put together from runs of 1, 2, 4 and more words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    hashes, done, run, width = np.zeros(len(words), np.uint64), 0, words, 1
    while True:
        step = np.uint64(pow(int(BASE), width, 1 << 64))
        if size & width:
            count = len(words) - done - width + 1
            hashes = hashes[:count] * step + run[done : done + count]
            done += width
        if done == size:
            return mixed(hashes)
        run, width = run[:-width] * step + run[width:], 2 * width


def winnow_group(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprints, places, numbers of their texts, joined words) of texts with these word hashes, each fingerprint at every place.

    Places count in the joined words, where ``BESIDE`` zeros are before, between and after the texts.
    """
    beside, lengths = np.zeros(BESIDE, np.uint64), np.array([len(words) for words in texts])
    joined = np.concatenate([beside, *chain.from_iterable((words, beside) for words in texts)])
    ends = np.cumsum(lengths + BESIDE)
    grams = hash_runs(joined, GRAM)
    least = lowest(grams, BESIDE + 1)
    # Only stretches within a text count.
    enough, edges = lengths >= LEAST_WORDS, np.zeros(len(least), np.int8)
    edges[(ends - lengths)[enough]] = 1
    edges[ends[enough] - LEAST_WORDS + 1] = -1
    least *= np.cumsum(edges, dtype=np.int8).view(np.uint8)
    # A gram is chosen if it is the lowest of any stretch that it lies in.
    highest = ~lowest(np.concatenate([~beside, ~least, ~beside]), BESIDE + 1)
    places = np.flatnonzero((grams == highest) & (highest > 0))
    return grams[places].view(np.int64), places, np.searchsorted(ends, places, side="right"), joined


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprints, places) of a text with these word hashes, each fingerprint at every place."""
    prints, places, *_ = winnow_group([words])
    return prints, places - BESIDE


def repeated_runs(own: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """[start, end) of the runs of enough equal words."""
    edges = np.flatnonzero(np.diff(own == first, prepend=False, append=False)).reshape(-1, 2)
    return [(int(a), int(b)) for a, b in edges[edges[:, 1] - edges[:, 0] >= LEAST_WORDS]]


def runs_within(words: np.ndarray) -> set[tuple[int, int]]:
    """The runs of a document that repeat an earlier part of the same document."""
    hashes = hash_runs(words, LEAST_WORDS)
    repeated = np.ones(len(hashes), bool)
    repeated[np.unique(hashes, return_index=True)[1]] = False
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2)
    return {(a, b + LEAST_WORDS - 1) for a, b in edges.tolist()}


def read_prints(texts: DataFrame) -> DataFrame:
    """doc_id, length in words, fingerprints, their places and contexts, for every document with any.

    A context is a hash of all words that a stretch with this fingerprint can hold.  A fingerprint
    with several places in a document is there twice, with the first and the last, and context 0.
    """

    def read(words: list[np.ndarray]) -> Iterator[tuple]:
        prints, places, texts, joined = winnow_group(words)
        order = np.lexsort((prints, texts))
        prints, places, texts = prints[order], places[order], texts[order]
        changes = (prints[1:] != prints[:-1]) | (texts[1:] != texts[:-1])
        opens, closes = np.append(True, changes)[: len(prints)], np.append(changes, True)[: len(prints)]
        around = hash_runs(joined, LEAST_WORDS)
        contexts = mixed(around[places - BESIDE] * BASE + around[places]).astype(np.uint32) | np.uint32(1)
        contexts = np.where(opens & closes, contexts, 0).astype(np.uint32).view(np.int32)
        starts = np.cumsum([BESIDE, *(len(x) + BESIDE for x in words)])[:-1]
        places, outer = (places - starts[texts]).astype(np.int32), opens | closes
        prints, places, contexts = prints[outer], places[outer], contexts[outer]
        bounds = np.searchsorted(texts[outer], np.arange(len(words) + 1)).tolist()
        for x, a, b in zip(words, bounds[:-1], bounds[1:], strict=True):
            yield len(x), prints[a:b], places[a:b], contexts[a:b]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = chain.from_iterable(map(read, hash_groups(rows["text"])))
            out = [(doc, *x) for doc, x in zip(rows["doc_id"], found, strict=True) if len(x[1])]
            yield pd.DataFrame(out, columns=["doc_id", "length", "prints", "places", "contexts"])

    return texts.mapInPandas(run, "doc_id long, length int, prints array<long>, places array<int>, contexts array<int>")


def read_stretches(texts: DataFrame) -> DataFrame:
    """doc_id, hashes and first places of the stretches of ``texts`` whose fingerprint is in the column ``common``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc, words, common in zip(rows["doc_id"], hash_texts(rows["text"]), rows["common"], strict=True):
                if len(words) >= LEAST_WORDS:
                    places = np.flatnonzero(np.isin(lowest(hash_runs(words, GRAM), BESIDE + 1).view(np.int64), common))
                    hashes, first = np.unique(hash_runs(words, LEAST_WORDS)[places].view(np.int64), return_index=True)
                    out.append((doc, hashes, places[first].astype(np.int32)))
            yield pd.DataFrame(out, columns=["doc_id", "prints", "places"])

    return texts.mapInPandas(run, "doc_id long, prints array<long>, places array<int>")


def with_first(prints: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """``prints`` (doc_id, place and others) whose ``key`` occurs more than once (n), beside its first_doc and first_place."""
    first = checkpointed(prints.groupBy(key).agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
                         .where("n > 1").select(*key, "n", F.col("first.doc_id").alias("first_doc"), F.col("first.place").alias("first_place")))
    return prints.join(first, key, how)


def split_matches(prints: DataFrame, matched: str, rest: F.Column) -> tuple[DataFrame, DataFrame]:
    """(doc_id, first_doc and shifts of the ``prints`` that are ``matched``; doc_id and a list of ``rest`` of the others)."""
    is_matched = F.coalesce(F.expr(matched), F.lit(False))
    both = checkpointed(prints.groupBy("doc_id", F.when(is_matched, F.col("first_doc")).alias("first_doc"))
                        .agg(F.collect_set(F.when(is_matched, F.col("place") - F.col("first_place"))).alias("shifts"),
                             F.collect_list(F.when(~is_matched, rest)).alias("rest")))
    return both.where("first_doc is not null").drop("rest"), both.where("first_doc is null").select("doc_id", "rest")


def among(texts: DataFrame, ids: DataFrame, how: str = "left_semi", *columns: F.Column) -> DataFrame:
    """The ``texts`` whose doc_id is in ``ids``, with ``left_anti`` those whose is not, or with ``left`` all, those in ``ids`` with ``columns``."""
    ids = ids.select("doc_id", *columns).distinct()
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "doc_id", how)


def read_words(texts: DataFrame) -> DataFrame:
    """first_doc and first_words, four bytes for each word of the text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"first_doc": rows["doc_id"], "first_words": [x.astype(np.uint32).tobytes() for x in hash_texts(rows["text"])]})

    return texts.mapInPandas(run, "first_doc long, first_words binary")


def find_earlier(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents that may repeat themselves, those that may repeat others, and for each of the latter
    a row for every earlier document: doc_id, shifts, ahead and first_words.

    ``first_words`` are the earlier document's words from number ``ahead`` on, and
    ``shifts`` how much later a shared fingerprint is in this document.
    """
    read = checkpointed(read_prints(texts))
    lengths = checkpointed(read.groupBy("doc_id").agg(F.max("length").alias("length"), F.max(F.array_contains("contexts", 0)).alias("again")))
    prints = read.select("doc_id", F.inline(F.arrays_zip(F.col("prints").alias("hash"), F.col("places").alias("place"), F.col("contexts").alias("context"))))
    shared = with_first(prints, ["hash"]).where("n > 2 or first_doc <> doc_id")
    pairs, many = split_matches(shared, "n = 2", F.struct("hash", "place", "context"))
    alike = with_first(many.select("doc_id", F.inline("rest")), ["hash", "context"], "left")
    copies, common = split_matches(alike, "context <> 0 and first_doc <> doc_id", F.col("hash"))
    stretches = checkpointed(read_stretches(among(texts, common).join(common, "doc_id").select("doc_id", "text", F.col("rest").alias("common"))))
    places = stretches.select("doc_id", F.inline(F.arrays_zip(F.col("prints").alias("hash"), F.col("places").alias("place"))))
    parts = (with_first(places, ["hash"]).where("first_doc <> doc_id")
             .groupBy("doc_id", "first_doc").agg(F.collect_set(F.col("place") - F.col("first_place")).alias("shifts")))
    matches = checkpointed(pairs.unionByName(copies).unionByName(parts)
                           .groupBy("doc_id", "first_doc").agg(F.array_distinct(F.flatten(F.collect_list("shifts"))).alias("shifts"))
                           .join(lengths.drop("again"), "doc_id"))

    # Only the stretch beside this document is needed, and only it travels on.
    ahead = F.greatest(-F.array_max("shifts"), F.lit(0))
    first = read_words(among(texts, matches.select(F.col("first_doc").alias("doc_id"))))
    return lengths.where("again"), matches, matches.join(first, "first_doc").select(
        "doc_id", "shifts", ahead.alias("ahead"),
        F.substring("first_words", 4 * ahead + 1, 4 * (F.col("length") - F.array_min("shifts") - ahead)).alias("first_words"))


def runs_beside(words: np.ndarray, shifts: np.ndarray, ahead: int, first: np.ndarray) -> list[tuple[int, int]]:
    """The runs of ``words`` that repeat the words ``first`` of an earlier document."""
    found = []
    for shift in shifts.tolist():
        skip, over = max(shift + ahead, 0), max(-shift - ahead, 0)
        n = max(0, min(len(words) - skip, len(first) - over))
        found += [(a + skip, b + skip) for a, b in repeated_runs(words[skip : skip + n], first[over : over + n])]
    return found


def cut_runs(text: str, runs: set[tuple[int, int]]) -> tuple[int, int, str]:
    """(removed lines, removed words, remaining text) of ``text`` without the words in ``runs``."""
    data = text.encode()
    starts, _ = word_starts(data)
    gone = np.zeros(len(starts), bool)
    for a, b in runs:
        gone[a:b] = True
    lines = np.cumsum([len(x.encode()) for x in split_lines(text)])
    line = np.searchsorted(lines, starts, side="right")
    emptied = np.setdiff1d(line[gone], line[~gone])
    # A word goes with the white space after it.
    edges = np.append(starts, len(data))[np.flatnonzero(np.diff(gone, prepend=False, append=False))].tolist()
    kept = b"".join(data[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(data)], strict=True))
    return len(emptied), int(gone.sum()), kept.decode()


def drop_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, lines, removed_lines, removed_words and the remaining text of every row of ``docs`` (doc_id, text).

    The first position is that in the document with the smallest doc_id.  Lines end at
    line breaks and after sentences; those that lose all their words count as removed.
    NULL text stays NULL and empty text empty.  A doc_id should be unique: rows that
    repeat one are not compared with each other.
    """

    def finish(held: list[tuple]) -> pd.DataFrame:
        out = [(doc, count_lines(text or ""), *(cut_runs(text, runs) if runs else (0, 0, text))) for doc, text, _, runs in held]
        return pd.DataFrame(out, columns=["doc_id", "lines", "removed_lines", "removed_words", "text"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A document's text comes first, then a row for each earlier document.
        done, held = [], []
        for rows in batches:
            hashed = hash_texts(text or "" for text in rows["text"][rows["shifts"].isna()])
            for doc, text, again, shifts, ahead, first in rows.itertuples(index=False):
                if shifts is None:
                    if held and held[0][0] != doc:
                        done += held
                        held = []
                    words = next(hashed)
                    held.append((doc, text, words, runs_within(words) if again else set()))
                else:
                    for _, _, words, runs in held:
                        runs.update(runs_beside(words.astype(np.uint32), shifts, int(ahead), np.frombuffer(first, np.uint32)))
            yield finish(done)
            done = []
        yield finish(held)

    def cut_own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            hashed = hash_texts(text or "" for text in rows["text"][rows["again"]])
            yield finish([(doc, text, None, runs_within(next(hashed)) if again else None) for doc, text, again in rows.itertuples(index=False)])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    itself, repeating, earlier = find_earlier(texts.where("text <> '' and doc_id is not null"))
    # Most documents hold no fingerprint twice, so they repeat nothing of themselves.
    texts = among(texts, itself, "left", F.lit(True).alias("again")).select(
        "doc_id", "text", (F.col("again").isNotNull() | F.col("doc_id").isNull()).alias("again"))
    # Other documents stay where they are: only what they repeat of themselves is deleted.
    moved = (among(texts, repeating).unionByName(earlier, allowMissingColumns=True).repartition("doc_id")
             .sortWithinPartitions("doc_id", F.col("shifts").isNotNull()))
    others = among(texts, repeating, "left_anti")
    out = "doc_id long, lines int, removed_lines int, removed_words int, text string"
    return moved.mapInPandas(cut, out).unionByName(others.mapInPandas(cut_own, out))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
