"""Benchmark questions in documents, also with other numbers, names or units.

Texts are read in two ways.  As templates, numbers, names and units after a number
become typed placeholders, which finds questions told anew.  As plain words in lower
case, they show copies and excerpts of questions that are mostly names and numbers.

Windows of either reading are joined by hash.  The documents' windows do not overlap
while those of the questions start at every word, so each stretch of two windows less
a word has a window in common.

A hit takes along the words that stand where the question would, so texts are not shuffled.
It is then aligned with the whole question.  Runs of words that agree count, those
a few words further on or back too, as a longer name or an added word moves the rest.
The slots must be filled consistently: the same name in the question stands for the
same name in the document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed

#: Words of a template's window that are no placeholders, at least.
LITERALS = 3
#: Share of a question that must agree with the document.
AGREEMENT = 0.6
#: Plain words that are a leak whatever their share of the question.
EXCERPT = 25
#: Words by which parts of a question may have moved against each other.
MOVED = 4
#: Share of a question's different slot values that may be filled in two ways.
CONFLICTS = 0.25
#: Windows of questions that are broadcast, at most (24 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

TOKEN = r"\p{L}+|\d+(?:[.,]\d+)*"
#: Capitalised words in a row are one name.
NAME = r"\p{Lu}\p{Ll}\p{L}*+(?:\s\p{Lu}\p{Ll}\p{L}*+)*+"
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "days", "years", "euro", "euros", "dollars",
         "usd", "eur", "percent", "inches", "feet", "miles", "pounds", "meters", "metres", "hours", "minutes", "seconds")


def tokens(text: Column, pattern: str) -> Column:
    """Words, numbers and whatever else ``pattern`` takes; NULL has none."""
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(pattern), F.lit(0))


def template(words: Column) -> Column:
    """``words`` with placeholders for numbers, units after a number, and capitalised words."""
    number = lambda w: w < ":"  # the character after 9; letters come later
    small = lambda w: F.lower(w)

    def placeholder(w: Column, i: Column) -> Column:
        return (F.when(number(w), "<number>")
                .when(small(w).isin(*UNITS) & F.coalesce(number(F.get(words, i - 1)), F.lit(False)), "<unit>")
                .when((w != small(w)) & (w != F.upper(w)), "<name>")
                .otherwise(small(w)))

    return F.transform(words, placeholder)


def lower_case(words: Column) -> Column:
    return F.transform(words, F.lower)


@dataclass(frozen=True)
class Reading:
    """A way to compare texts: their tokens, what of them must agree, and in how long windows and runs."""

    pattern: str
    form: Callable[[Column], Column]
    window: int
    run: int
    excerpt: int | None = None


RETOLD = Reading(f"{NAME}|{TOKEN}", template, window=5, run=3)
COPIED = Reading(TOKEN, lower_case, window=8, run=8, excerpt=EXCERPT)


def windows(of: Column, length: int, step: int) -> Column:
    """Structs (position, hash) of the windows of ``length`` words that start every ``step`` words."""
    starts = F.when(F.size(of) >= length, F.sequence(F.lit(0), F.size(of) - length, F.lit(step)))
    return F.transform(starts, lambda i: F.struct(i.alias("position"), F.xxhash64(F.slice(of, i + 1, length)).alias("hash")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, agreement and verbatim for each benchmark text that a document holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``agreement`` is
    the share of the question found in place, and ``verbatim`` tells whether that part
    has no gap and the benchmark's own names and numbers; words added between do not
    count.  NULL and empty texts hold nothing.  A pair has one row, that with the best agreement, however often the text is repeated.
    Questions of fewer than 9 words can be missed: they are too short to tell a leak
    from chance.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).where(docs["doc_id"].isNotNull())
    questions = benchmark.select(benchmark["item_id"].alias("item_id"), benchmark["text"].alias("text"))
    single = texts.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
    found = leaks_by(RETOLD, texts, questions, single).unionByName(leaks_by(COPIED, texts, questions, single))
    return found.groupBy("doc_id", "item_id").agg(F.max("agreement").alias("agreement"), F.max("verbatim").alias("verbatim"))


def leaks_by(reading: Reading, texts: DataFrame, questions: DataFrame, single: bool) -> DataFrame:
    """The leaks that one way of reading shows.  ``single``: no two texts have the same id."""
    items = questions.select("item_id", tokens(F.col("text"), reading.pattern).alias("item_words"))
    items = checkpointed(items.withColumn("item_form", reading.form(F.col("item_words")))
                         .withColumn("longest", F.max(F.size("item_words")).over(Window.partitionBy("item_id"))))
    literal = lambda w: ~w.startswith("<")
    asked = (items.select("item_id", "item_form", "longest", F.inline(windows(F.col("item_form"), reading.window, 1)))
             .where(F.size(F.filter(F.slice("item_form", F.col("position") + 1, reading.window), literal)) >= LITERALS)
             .select("item_id", "longest", F.col("position").alias("item_position"), "hash"))
    few = asked.count() <= BROADCAST_ROWS
    words = texts.select("doc_id", tokens(F.col("text"), reading.pattern).alias("words"))
    # Windows are computed before they are dealt into rows: so the words are copied for hits only, not for every window.
    parts = (words.withColumn("form", reading.form(F.col("words"))).withColumn("windows", windows(F.col("form"), reading.window, reading.window))
             .select("doc_id", "words", F.col("windows.position").alias("position"), F.col("windows.hash").alias("hash")))
    each = F.inline(F.arrays_zip("position", "hash"))
    place = ["doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"), "longest"]
    if few and single:
        hits = parts.select("doc_id", "words", each).join(F.broadcast(asked), "hash").select(*place, "words")
        return check_hits(reading, with_found(hits).distinct(), items)
    # Windows that are shuffled can't take words along, and texts with the same id share their hits: look the words up by id.
    hits = checkpointed(parts.select("doc_id", each).join(F.broadcast(asked) if few else asked, "hash").select(*place).distinct())
    hit = texts.join(hits.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", tokens(F.col("text"), reading.pattern).alias("words"))
    return check_hits(reading, with_found(hit.join(hits, "doc_id")), items)


def with_found(hits: DataFrame) -> DataFrame:
    """``hits`` with the words ``found`` where the question would stand, instead of all ``words`` of the text."""
    before = F.greatest(-F.col("shift"), F.lit(0))  # words of the question before the document's first
    found = F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.col("longest") - before)
    return hits.select("doc_id", "item_id", "shift", found.alias("found"))


def check_hits(reading: Reading, hits: DataFrame, items: DataFrame) -> DataFrame:
    """The ``hits`` (doc_id, item_id, shift, found) that agree with enough of the question and fill its slots consistently."""
    before = F.greatest(-F.col("shift"), F.lit(0))
    pairs = hits.join(items, "item_id").select("doc_id", "item_id", "shift", "item_words", "item_form", before.alias("before"),
                                               F.slice("found", F.lit(1), F.size("item_words") - before).alias("found"))
    pairs = pairs.withColumn("form", reading.form(F.col("found"))).withColumn("ours", F.slice("item_form", F.col("before") + 1, F.size("found")))
    part = lambda of, i: F.slice(of, i + 1, reading.run)
    runs = F.filter(F.when(F.size("found") >= reading.run, F.sequence(F.lit(0), F.size("found") - reading.run)),
                    lambda i: part("form", i) == part("ours", i))
    agreeing = F.array_distinct(F.flatten(F.transform(runs, lambda i: F.sequence(i, i + reading.run - 1))))
    same = F.transform(agreeing, lambda i: F.struct(
        (i + F.col("before")).alias("position"), F.get("ours", i).startswith("<").alias("slot"),
        F.get("item_words", i + F.col("before")).alias("asked"), F.get("found", i).alias("value")))
    nearby = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(-MOVED, MOVED)
    pairs = (pairs.select("doc_id", "item_id", "shift", F.size("item_words").alias("n"), same.alias("same"))
             .where(F.size("same") > 0)
             .select("doc_id", "item_id", "n", F.array_distinct(F.flatten(F.collect_list("same").over(nearby))).alias("same")))

    positions = F.array_distinct(F.transform("same", lambda x: x["position"]))
    slots = F.filter("same", lambda x: x["slot"])
    fillings = F.size(F.array_distinct(F.transform(slots, lambda x: F.struct(x["asked"], x["value"]))))
    values = F.size(F.array_distinct(F.transform(slots, lambda x: x["asked"])))
    gapless = F.array_max(positions) - F.array_min(positions) + 1 == F.size(positions)
    enough = F.size(positions) >= F.least(AGREEMENT * F.col("n"), F.lit(reading.excerpt))
    return (pairs.where(enough & (fillings - values <= CONFLICTS * values))
            .select("doc_id", "item_id", (F.size(positions) / F.col("n")).alias("agreement"),
                    (gapless & F.forall(slots, lambda x: x["asked"] == x["value"])).alias("verbatim")))


def find_document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark texts that each document holds."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
