"""Near copies by MinHash: documents whose sets of 4-word shingles have a Jaccard similarity of 0.8 or more.

Each coordinate of a signature keeps the least of all hashes under its own permutation, so two sets
agree in a coordinate with a chance equal to their similarity.

1. Documents with equal sets are one node from here on.
2. Nodes are posted under each coordinate and its value.  Values that only one node has settle most
   documents: with too many of them, it cannot agree with another in enough coordinates.
3. Two nodes that agree in enough coordinates also share one of the rarest values of either, its prefix.
   Only prefixes are merged; longer lists are skipped, and agreement is counted on the signatures.
4. For the nodes left, shingles that only one of them has are counted exactly, and nodes with too many drop out.
5. Each list is merged against one member, its hub.  Those that agree with it in enough coordinates are
   confirmed on full sets, and linked ones become one component.  Members still apart are paired with each
   other only if what is known leaves room: a coordinate differs if only one of the two agrees there with
   the hub, or if the value of either is its own alone, and shingles of one node alone are in no other.

A pair is missed only if it agrees in fewer than ``LEAST`` of ``COORDINATES`` coordinates, which happens
to one in a million pairs of similarity 0.8, and to fewer of more similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.components import connected_components
from sparkfolio.llm.ngram_join import mix
from sparkfolio.session import checkpointed

#: Words of a shingle, and the least similarity in percent.
WORDS, PERCENT = 4, 80
#: Length of a signature, and coordinates in which linked documents agree at least.
COORDINATES, LEAST = 48, 25

#: Odd numbers, one for each permutation, and one for each word of a shingle.
TURNS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
PLACES = mix(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """The ascending 64-bit hashes of the distinct shingles; a text with fewer words is one, and one without words none.

    Words lie between white space (space, tab, line breaks), and A-Z count as a-z.
    """
    words = (text or "").encode("utf-8").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(hashes) - WORDS + 1
    if n < 1:
        return mix(np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64))[: len(words)]
    return np.unique(mix(sum(mix(hashes[i : i + n] + PLACES[i]) * PLACES[i] for i in range(WORDS))))


def sign(shingles: np.ndarray) -> np.ndarray:
    """The least shingle hash under each permutation, told apart by coordinate."""
    return mix(np.array([(shingles * turn).min() for turn in TURNS], np.uint64) + TURNS)


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, and set_hash and signature (NULL if there are no shingles) of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_set(t) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets],
                                "set_hash": pd.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], "Int64"),
                                "signature": [sign(s).view(np.int64) if len(s) else None for s in sets]})

    return docs.mapInPandas(run, "doc_id long, n_shingles long, set_hash long, signature array<long>")


def post(nodes: DataFrame) -> DataFrame:
    """node, coordinate and value of every posting."""
    return nodes.select("node", F.posexplode("signature").alias("coordinate", "value"))


def open_nodes(nodes: DataFrame) -> DataFrame:
    """node, signature and ``alone``, a bit for each coordinate whose value no other node has, of nodes that may have a partner."""
    single = post(nodes).groupBy("value").agg(F.min("node").alias("node"), F.max("node").alias("other"), F.first("coordinate").alias("coordinate")).where("node = other")
    alone = single.groupBy("node").agg(F.bit_or(F.expr("shiftleft(1L, coordinate)")).alias("alone"))
    return (nodes.join(alone, "node", "left").withColumn("alone", F.coalesce("alone", F.lit(0).cast("long")))
            .where(COORDINATES - F.bit_count("alone") >= LEAST).select("node", "signature", "alone"))


def prefixes(nodes: DataFrame) -> DataFrame:
    """node and value of the postings that are merged: the rarest of each node, without its own alone."""
    postings = post(nodes)
    times = postings.groupBy("value").agg(F.count("*").alias("times")).where("times > 1")
    ranked = postings.join(times, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "value")))["value"].alias("values"))
    return ranked.select("node", F.explode(F.expr(f"slice(values, 1, greatest(size(values) - {LEAST} + 1, 0))")).alias("value"))


def agreement(left: str, right: str) -> Column:
    """A bit for each coordinate in which two signatures agree."""
    bits = F.zip_with(left, right, lambda a, b: (a == b).cast("long"))
    return F.aggregate(F.reverse(bits), F.lit(0).cast("long"), lambda bits, bit: bits * 2 + bit)


def compare(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """a, b and their ``agreed`` coordinates for each of the ``pairs`` (a, b) of nodes."""
    side = lambda node, signature: nodes.select(F.col("node").alias(node), F.col("signature").alias(signature))
    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").select("a", "b", agreement("left", "right").alias("agreed"))


def read_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and shingles of the documents that ``nodes`` names."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"node": rows["doc_id"], "shingles": [shingle_set(t).view(np.int64) for t in rows["text"]]})

    return docs.join(nodes, F.col("doc_id") == F.col("node"), "left_semi").mapInPandas(run, "node long, shingles array<long>").dropDuplicates(["node"])


def may_link(common, size):
    """Whether sets of together ``size`` shingles can be similar enough with ``common`` ones in common."""
    return 100 * common >= PERCENT * (size - common)


def drop_singular(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``nodes`` with ``size`` and ``shared``, the shingles that another of them has too, if those are enough for a link."""
    owners = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    single = owners.where("node = other").groupBy("node").agg(F.count("*").alias("single"))
    sizes = sets.select("node", F.size("shingles").cast("long").alias("size")).join(single, "node", "left")
    shared = sizes.select("node", "size", (F.col("size") - F.coalesce("single", F.lit(0))).alias("shared"))
    return nodes.join(shared.where(may_link(F.col("shared"), F.col("size") + F.col("shared"))), "node")


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """a, b, the number of ``common`` shingles and whether the full sets are similar enough, for each of the ``pairs`` (a, b) of nodes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["common"] = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(rows["left"], rows["right"], strict=True)], np.int64)
            rows["linked"] = may_link(rows["common"], rows["left"].map(len) + rows["right"].map(len))
            yield rows[["a", "b", "common", "linked"]]

    side = lambda node, name: sets.select(F.col("node").alias(node), F.col("shingles").alias(name))
    return checkpointed(pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").mapInPandas(run, "a long, b long, common long, linked boolean"))


def link_nodes(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, component) of the ``nodes`` (node, signature) that are linked."""
    nodes = checkpointed(open_nodes(nodes))
    sets = checkpointed(read_sets(docs, nodes))
    nodes = checkpointed(drop_singular(nodes, sets))
    lists = checkpointed(prefixes(nodes).join(nodes.select("node", (F.col("size") - F.col("shared")).alias("single")), "node"))
    hubs = lists.groupBy("value").agg(F.min(F.struct("single", "node"))["node"].alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = lists.join(hubs, "value").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    stars = checkpointed(compare(members, nodes))
    enough = F.bit_count("agreed") >= LEAST
    confirmed = confirm(stars.where(enough).select("a", "b"), sets)
    links = confirmed.where("linked").select("a", "b")
    components = connected_components(links)

    placed = checkpointed(stars.join(confirmed, ["a", "b"], "left").join(nodes.drop("signature"), F.col("b") == F.col("node"))
                          .select(F.col("a").alias("hub"), "node", "agreed", "alone", "size", "shared", "common")
                          .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    one, other = placed.alias("one"), placed.alias("other")
    differing = F.bit_count(F.col("one.agreed").bitwiseXOR(F.col("other.agreed")).bitwiseOR(F.col("one.alone")).bitwiseOR(F.col("other.alone")))
    # What two nodes have in common lies in the hub or outside it; where the hub was not counted, only shared shingles bound it.
    split = F.least("one.common", "other.common") + F.least(F.col("one.shared") - F.col("one.common"), F.col("other.shared") - F.col("other.common"))
    counted = F.col("one.common").isNotNull() & F.col("other.common").isNotNull()
    most = F.when(counted, split).otherwise(F.least("one.shared", "other.shared"))
    rest = (one.join(other, (F.col("one.hub") == F.col("other.hub")) & (F.col("one.node") < F.col("other.node"))
                     & (F.col("one.component") != F.col("other.component")) & (differing <= COORDINATES - LEAST)
                     & may_link(most, F.col("one.size") + F.col("other.size")))
            .select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct())
    more = confirm(checkpointed(compare(rest, nodes).where(enough).select("a", "b")), sets).where("linked").select("a", "b")
    return components if more.isEmpty() else connected_components(links.union(more))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a document reaches by links, itself included, and
    ``kept`` marks the document of that id.  NULL, empty and blank texts have no shingles and are
    linked with nothing.  A doc_id is expected to name one text; rows that repeat it each have their row.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    rows = checkpointed(describe(docs))
    nodes = checkpointed(rows.where("set_hash is not null").groupBy("set_hash").agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("first"))
                         .select("set_hash", F.col("first.doc_id").alias("node"), F.col("first.signature").alias("signature")))
    components = nodes.select("set_hash", "node").join(link_nodes(nodes, docs), "node", "left").select("set_hash", F.coalesce("component", "node").alias("component_id"))
    found = rows.drop("signature").join(components, "set_hash", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table with the group of near copies that each document is in."""
    return find_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
