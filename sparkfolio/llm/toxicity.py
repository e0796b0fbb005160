"""Toxicity by a weighted grammar of clauses: who is insulted or threatened, and is it meant.

Words become symbols (insult, threat, target, negation, reported speech).  Small
finite-state transducers, one for each of these notions, are composed into one that
reads a clause once and names what it finds: a plain or a targeted insult, a threat
against someone, or one that is negated or only reported.  A document's score is the
sum of what its clauses weigh.

The word lists below are a start.  Insults are learned: word stems that labelled toxic
documents use in many different contexts and other documents do not.  Contexts are
counted, not documents, because copies of one toxic text would otherwise make
all of its words look toxic.  The weight of each finding is learned as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.labelled import held_out, training_sample
from sparkfolio.session import checkpointed

#: Labelled documents of each class to learn from, at most.
TRAINING_ROWS = 4000
#: Lengths of stems, contexts that a stem needs, and how much more common it must be in toxic text.
STEM_LENGTHS, LEAST_CONTEXTS, LEAST_RATIO = range(3, 11), 12, 20.0
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
#: Log odds of a document in which nothing is found.
BIAS = -3.0

WORDS = {
    "threat": "kill murder strangle stab töten umbringen ermorden tuer assassiner matar asesinar",
    "target": "you your yourself he she they him them du ihr tu toi eux usted ustedes ellos",
    "object": "dich dir euch te vous os",
    "negation": "not never no nor without nicht kein keine nie pas jamais sans nunca sin jamás",
    "reported": "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: What a clause may hold, with the log odds assumed until labels say otherwise.
FINDINGS = {"insult": 5.0, "doubtful insult": 2.0, "targeted insult": 6.0, "threat": 5.0, "negated": 1.0, "reported": 1.0}

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")

#: A transducer maps (state, symbol) to (next state, symbol); other pairs change nothing.
Transducer = dict[tuple[int, str], tuple[int, str]]

REPORTED: Transducer = {(0, "reported"): (1, "word"), (1, "insult"): (1, "reported"), (1, "threat"): (1, "reported")}
#: A negation reaches three words ahead.
NEGATED: Transducer = {(s, "negation"): (3, "word") for s in range(4)} | {
    (s, x): (s - 1, "negated" if x in ("insult", "threat") else x) for s in (1, 2, 3)
    for x in ("word", "insult", "threat", "target", "object", "reported")}
TARGETED: Transducer = {(0, "target"): (1, "word"), (1, "insult"): (1, "targeted insult")}
#: A threat counts once its target is known.  Only a pronoun that is an object can be its target before
#: it ("ich werde dich umbringen"): others there are those who act ("they kill").
THREATENED: Transducer = {(0, "threat"): (1, "word"), (1, "target"): (0, "threat"), (1, "object"): (2, "threat"),
                          (0, "object"): (2, "target"), (2, "object"): (2, "target")}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that does what ``second`` makes of the output of ``first``."""
    symbols = {"word", *WORDS, *FINDINGS}
    states = lambda t: {0, *(s for s, _ in t), *(s for s, _ in t.values())}
    width, out = max(states(second)) + 1, {}
    for a in states(first):
        for b in states(second):
            for x in symbols:
                a2, y = first.get((a, x), (a, x))
                b2, z = second.get((b, y), (b, y))
                if (a2 * width + b2, z) != (a * width + b, x):
                    out[a * width + b, x] = (a2 * width + b2, z)
    return out


GRAMMAR = compose(compose(compose(REPORTED, NEGATED), THREATENED), TARGETED)


def read_clause(symbols: list[str]) -> list[str]:
    """What the grammar finds in one clause."""
    state, found = 0, []
    for symbol in symbols:
        state, out = GRAMMAR.get((state, symbol), (state, symbol))
        if out in FINDINGS:
            found.append(out)
    return found


def findings(text: str, stems: dict[str, str], symbols: dict[str, str]) -> list[str]:
    """What the grammar finds in the clauses of ``text``."""
    def symbol(word: str) -> str:
        found = {stems.get(word[:n], "") for n in STEM_LENGTHS if n <= len(word)}
        return symbols.get(word) or max(found, key=["", "doubtful insult", "insult"].index, default="")

    text = text.lower()
    known = {w: s for w in set(WORD.findall(text)) if (s := symbol(w))}
    if not {"insult", "doubtful insult", "threat"} & set(known.values()):
        return []
    return [x for clause in CLAUSE.split(text) for x in read_clause([known.get(w, "word") for w in WORD.findall(clause)])]


def learn_stems(sample: DataFrame) -> dict[str, str]:
    """The insulting word stems of ``sample`` (text, y), doubtful if other texts have them too.

    There are no more than the bounded sample has words.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    near = lambda i: F.concat_ws(" ", F.get("words", i - 1), F.get("words", i + 1))
    each = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(near(i)).alias("near")))
    used = sample.select("y", words.alias("words")).select("y", F.inline(each))
    counts = used.distinct().groupBy("word").agg(F.count_if(F.col("y") == 1).alias("toxic"), F.count_if(F.col("y") == 0).alias("clean"))
    lengths = F.sequence(F.lit(min(STEM_LENGTHS)), F.least(F.length("word"), F.lit(max(STEM_LENGTHS))))
    stems = (counts.where(F.length("word") >= min(STEM_LENGTHS))
             .select("toxic", "clean", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    totals = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    ratio = ((F.col("toxic") + 0.5) / (F.col("all_toxic") + 1)) / ((F.col("clean") + 0.5) / (F.col("all_clean") + 1))
    found = (stems.where(F.col("toxic") >= LEAST_CONTEXTS).crossJoin(F.broadcast(totals)).where(ratio >= LEAST_RATIO).collect())
    kept = longest_stems({r["stem"]: r["toxic"] for r in found})
    return {r["stem"]: "doubtful insult" if r["clean"] else "insult" for r in found if r["stem"] in kept}


def longest_stems(uses: dict[str, int]) -> set[str]:
    """``uses`` without stems that are nearly always continued by one and the same letter."""
    continued = {t[:-1] for t, n in uses.items() if n >= 0.9 * uses.get(t[:-1], math.inf)}
    return set(uses) - continued


def learn_weights(sample: DataFrame, stems: dict[str, str], symbols: dict[str, str]) -> dict[str, float]:
    """Log odds that each finding adds: how often it is in toxic and in other documents."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame([(x, y) for t, y in zip(rows["text"], rows["y"], strict=True) for x in set(findings(t, stems, symbols))],
                               columns=["finding", "y"])

    counts = {(r[0], r[1]): r[2] for r in sample.select("text", "y").mapInPandas(find, "finding string, y int").groupBy("finding", "y").count().collect()}
    size = {r[0]: r[1] for r in sample.groupBy("y").count().collect()}
    share = lambda x, y: (counts.get((x, y), 0) + 1) / (size.get(y, 0) + 2)
    return {x: math.log(share(x, 1) / share(x, 0)) if counts.get((x, 0), 0) + counts.get((x, 1), 0) >= 20 else w for x, w in FINDINGS.items()}


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and findings for every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and toxic (0 or 1; NULL is ignored).  Without labels the
    word lists and weights above decide.  NULL and empty texts hold no clause
    and get the lowest score.  Repeated rows are scored alike.
    """
    symbols = {w: s for s, words in WORDS.items() for w in words.split()}
    sample = checkpointed(training_sample(docs, labels, "toxic", TRAINING_ROWS))
    stems = learn_stems(sample)
    weights = learn_weights(sample, stems, symbols)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [findings(t or "", stems, symbols) for t in rows["text"]]
            odds = [min(30.0, BIAS + sum(weights[x] for x in f)) for f in found]
            rows["score"] = [1 / (1 + math.exp(-max(-30.0, x))) for x in odds]
            rows["findings"] = found
            yield rows[["doc_id", "held_out", "score", "findings"]]

    out = docs.select(docs["doc_id"].cast("long").alias("doc_id"), held_out(docs["doc_id"]).alias("held_out"), docs["text"].cast("string").alias("text"))
    return (out.mapInPandas(score, "doc_id long, held_out boolean, score double, findings array<string>")
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "findings"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the toxic column of the labels table."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
