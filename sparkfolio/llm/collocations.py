"""Collocations: phrases of two and three words that occur together more often than their parts let expect.

Counting runs inside the tasks, over numbers instead of words.

1. A task numbers its words and ranks the numbers by how often they occur, so that common words have
   small ones.  Pairs of ranks fall into square tiles.  Crowded tiles are counted by direct address, all
   others as sorted coordinates with their counts.
2. Counts are added up over all tasks, which gives the frequent pairs.
3. For longer phrases the frequent pairs become the units: they are numbered and ranked anew, and each is
   paired with the word that follows it, in tiles as before.

A filter of fixed size tells tasks which pairs may be frequent.  It lets some others through, which only
costs time, and never holds a frequent one back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed

#: Occurrences that make a phrase a candidate, and phrases returned per language.
FREQUENT, TOP = 10, 2000
#: Share of a phrase's occurrences inside one longer phrase, in percent, from which it is dropped.
ABSORBED = 50

#: Bytes of text that are split at once, and words that a task numbers before it hands on its counts.
SLICE, BATCH = 1 << 21, 1 << 20
#: Phrases handed on in one piece.
PIECE = 1 << 15
#: Ranks along the side of a tile, and pairs from which a tile is counted by direct address.
SIDE, CROWDED = 1024, 1 << 16
#: Bits of the filter of frequent pairs.
FILTER = 1 << 26

#: Ends of pieces become a byte that no text holds.
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\xff" * 10)
END = b"\xff"


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The lower-cased words of a text with ``END`` between pieces, a few megabytes at a time."""
    data = (text or "").encode("utf-8").lower().translate(ENDS)
    start = 0
    while start < len(data):
        stop = data.find(END, start + SLICE) + 1 or len(data)
        yield [END, *data[start:stop].replace(END, b" \xff ").split()]
        start = stop


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of numbers from 0, and how often each occurs."""
    if not len(first):
        return first, second, first
    ranks, words = [], []
    for column in (first, second):
        order = np.argsort(-np.bincount(column), kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        ranks.append(rank[column])
        words.append(order)
    tiles = (len(words[1]) - 1) // SIDE + 1
    tile = ranks[0] // SIDE * tiles + ranks[1] // SIDE
    numbers, size = np.unique(tile, return_counts=True)
    crowded = numbers[size >= CROWDED]
    found = []
    for number in crowded:
        inside = tile == number
        table = np.bincount(ranks[0][inside] % SIDE * SIDE + ranks[1][inside] % SIDE)
        cells = np.flatnonzero(table)
        found.append((number // tiles * SIDE + cells // SIDE, number % tiles * SIDE + cells % SIDE, table[cells]))
    sparse = ~np.isin(tile, crowded)
    keys, times = np.unique(ranks[0][sparse] * len(words[1]) + ranks[1][sparse], return_counts=True)
    found.append((keys // len(words[1]), keys % len(words[1]), times))
    a, b, times = (np.concatenate(column) for column in zip(*found, strict=True))
    return words[0][a], words[1][b], times


class Phrases:
    """The words of one language in one task, as numbers in the order of the texts."""

    def __init__(self, lang: str):
        self.lang, self.parts = lang, []
        self.numbers = defaultdict(count().__next__)
        self.numbers[END]

    def add(self, words: list[bytes]) -> int:
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        return len(words)

    @cached_property
    def words(self) -> np.ndarray:
        """The words in the order of their numbers, once all are added."""
        return np.array(list(self.numbers), object)

    def name(self, *columns: np.ndarray) -> Iterator[bytes]:
        """The phrases whose words have these numbers."""
        for start in range(0, len(columns[0]), PIECE):
            yield from map(b" ".join, zip(*(self.words[c[start : start + PIECE]] for c in columns), strict=True))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All words and the places where a pair begins."""
        ids = np.concatenate(self.parts).astype(np.int64)
        return ids, np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))

    def count_short(self) -> Iterator[pa.RecordBatch]:
        """Words and pairs with their counts, and the number of all words as that of the empty phrase."""
        ids, at = self.pairs()
        times = np.bincount(ids, minlength=len(self.numbers))[1:]
        yield self.batch(0, [""], times.sum(keepdims=True))
        yield from self.tables(times, np.arange(1, len(self.numbers)))
        a, b, times = count_pairs(ids[at], ids[at + 1])
        yield from self.tables(times, a, b)

    def count_long(self, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Phrases of three words, both of whose pairs pass the filter, with their counts."""
        ids, at = self.pairs()
        keys, unit = np.unique(ids[at] * len(self.numbers) + ids[at + 1], return_inverse=True)
        prefix = self.lang.encode() + b" "
        bits = np.fromiter((xxhash.xxh64_intdigest(prefix + p, 42) % FILTER for p in self.name(keys // len(self.numbers), keys % len(self.numbers))), np.int64, len(keys))
        passed = (frequent[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1)).astype(bool)[unit]
        both = np.flatnonzero(passed[:-1] & passed[1:] & (at[1:] == at[:-1] + 1))
        units, unit = np.unique(unit[both], return_inverse=True)
        pair, last, times = count_pairs(unit, ids[at[both] + 2])
        pair = keys[units[pair]] if len(pair) else pair
        yield from self.tables(times, pair // len(self.numbers), pair % len(self.numbers), last)

    def tables(self, times: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(times), PIECE):
            phrases = self.name(*(c[start : start + PIECE] for c in columns))
            yield self.batch(len(columns), [p.decode() for p in phrases], times[start : start + PIECE])

    def batch(self, words: int, phrases: list[str], times: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([self.lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), words, np.int32)),
                   pa.array(phrases, pa.string()), pa.array(times.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "times"])


def count_phrases(docs: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """lang, words, phrase and times over all ``docs`` (lang, text).

    Counts words and pairs, or phrases of three words if a filter of frequent pairs is given.  Words are
    counted together as the empty phrase, too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def hand_on(langs: dict[str, Phrases]) -> Iterator[pa.RecordBatch]:
        while langs:
            phrases = langs.popitem()[1]
            yield from phrases.count_short() if shared.value is None else phrases.count_long(shared.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, held = {}, 0
        for rows in batches:
            for lang, text in zip(rows.column("lang"), rows.column("text"), strict=True):
                lang = lang.as_py()
                for words in split_words(text.as_py()):
                    held += langs.setdefault(lang, Phrases(lang)).add(words)
                    if held >= BATCH:
                        yield from hand_on(langs)
                        held = 0
        yield from hand_on(langs)

    # Tasks have combined their counts already: dealt out first, the rest is added up once, after the shuffle.
    parts = docs.mapInArrow(run, "lang string, words int, phrase string, times long").repartition("lang", "words", "phrase")
    return parts.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))


def build_filter(pairs: DataFrame) -> np.ndarray:
    """The filter of the given pairs (lang, phrase); its size doesn't depend on theirs."""
    bit = F.pmod(F.xxhash64(F.concat_ws(" ", "lang", "phrase")), F.lit(FILTER))
    rows = pairs.select(bit.alias("bit")).groupBy(F.expr("shiftright(bit, 6)").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER // 64, np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def score(together: str, left: str, right: str) -> Column:
    """Millionths of ``together`` squared over ``left`` times ``right``, exact up to 10**16 occurrences."""
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    product = wide(together) * wide(together)
    return F.call_function("div", (product * F.lit(1000000).cast("decimal(7,0)")).cast("decimal(38,0)"), (wide(left) * wide(right)).cast("decimal(38,0)"))


def cut_phrases(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` with the counts l and r of the parts at the lowest-scoring cut, and its score."""
    words = F.split("phrase", " ")
    head = lambda k: F.array_join(F.slice(words, 1, k), " ")
    tail = lambda k: F.array_join(F.slice(words, k + 1, F.size(words) - k), " ")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select("*", head(F.col("k")).alias("head"), tail(F.col("k")).alias("tail"))
    side = lambda name, times: known.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    scored = cuts.join(side("head", "l"), ["lang", "head"]).join(side("tail", "r"), ["lang", "tail"]).withColumn("score", score("a", "l", "r"))
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def rank(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language by score, then a, then phrase; ranked in shares first, so that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.drop("share")


def find_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n and score.

    A-Z count as a-z.  Words lie between spaces and tabs; phrases don't go beyond ``.,;:!?`` and line breaks.
    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut where they fit worst, ``n`` all words
    of the language, and ``score`` is a * a / (l * r) in millionths.  Phrases that mostly occur inside one
    longer phrase are left out.  A NULL lang is ``und``; NULL and empty texts have no words.
    """
    docs = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), docs["text"].cast("string").alias("text"))
    short = checkpointed(count_phrases(docs).where(F.col("times") >= FREQUENT))
    long = checkpointed(count_phrases(docs, build_filter(short.where("words = 2"))).where(F.col("times") >= FREQUENT))

    inside = F.explode(F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", "")))
    longer = long.select("lang", inside.alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    kept = short.where("words = 2").join(longer, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < ABSORBED * F.col("times"))
    phrases = cut_phrases(kept.select("lang", "phrase", F.col("times").alias("a")).union(long.select("lang", "phrase", "times")), short)
    totals = short.where("words = 0").select("lang", F.col("times").alias("n"))
    return rank(phrases, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of the documents table."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: The same result by counting all phrases in SQL.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
numbered AS (SELECT lang, row_number() OVER () AS piece, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda x: x <> '') AS w FROM pieces),
words AS (SELECT lang, piece, unnest(w) AS w1, generate_subscripts(w, 1) AS i FROM numbered),
runs AS (
  SELECT lang, w1, lead(w1, 1) OVER piece_order AS w2, lead(w1, 2) OVER piece_order AS w3
  FROM words WINDOW piece_order AS (PARTITION BY piece ORDER BY i)),
phrases AS (
  SELECT lang, 1 AS k, w1 AS phrase FROM runs
  UNION ALL SELECT lang, 2, w1 || ' ' || w2 FROM runs WHERE w2 IS NOT NULL
  UNION ALL SELECT lang, 3, w1 || ' ' || w2 || ' ' || w3 FROM runs WHERE w3 IS NOT NULL),
n AS (SELECT lang, count(*) AS n FROM words GROUP BY lang),
f AS MATERIALIZED (SELECT lang, k, phrase, lang || ' ' || phrase AS id, count(*)::HUGEINT AS f FROM phrases GROUP BY ALL HAVING count(*) >= 10),
cuts AS (
  SELECT c.lang, c.k AS size, c.phrase, c.f AS a, cut, string_split(c.phrase, ' ') AS w
  FROM f AS c, range(1, 3) AS cuts(cut) WHERE c.k > 1 AND cut < c.k),
scored AS (
  SELECT cuts.lang, cuts.phrase, a, cut, l.f AS l, r.f AS r, 1000000 * a * a // (l.f * r.f) AS score
  FROM cuts
  JOIN f AS l ON l.id = cuts.lang || ' ' || array_to_string(w[:cut], ' ')
  JOIN f AS r ON r.id = cuts.lang || ' ' || array_to_string(w[cut + 1:], ' ')),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
longer AS (
  SELECT lang, inner_phrase, max(a) AS a
  FROM (SELECT lang, a, unnest([array_to_string(w[:2], ' '), array_to_string(w[2:], ' ')]) AS inner_phrase FROM cuts WHERE size = 3)
  GROUP BY ALL)
SELECT lang, row_number() OVER best AS rank, phrase, lowest.a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM lowest JOIN n USING (lang) LEFT JOIN longer ON longer.lang = lowest.lang AND inner_phrase = phrase
WHERE longer.a IS NULL OR 100 * longer.a < 50 * lowest.a
WINDOW best AS (PARTITION BY lowest.lang ORDER BY score DESC, lowest.a DESC, phrase)
QUALIFY rank <= 2000
"""
