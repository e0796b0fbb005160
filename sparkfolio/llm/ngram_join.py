"""Near copies: documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

The join is exact and never forms all pairs of a group.

1. Documents with equal sets are one node from here on.
2. A document links only if at least 80 % of its n-grams occur elsewhere.  A fixed
   share of all n-grams, chosen by hash, is counted; whoever has too many unique ones
   among them alone has no partner, which settles most documents.
3. For the rest all n-grams are counted.  Two linked sets share one of their rarest
   n-grams, the prefix: so many that missing them all would leave too few in common.
4. Rare prefix n-grams are index keys as they are.  A document whose prefix reaches
   frequent ones extends it to its whole set and indexes combinations: the set is dealt
   into more parts than two linked sets can differ in, so they agree in one whole part.
5. Members of a key are verified against one of them, the hub, and linked ones become one
   component.  Members that are still in different components are verified against
   each other only if what they share with the hub leaves room for a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.components import connected_components
from sparkfolio.session import checkpointed

#: Words of an n-gram, and the least similarity in percent.
WORDS, PERCENT = 5, 80
#: Share of all n-grams that the first count covers.
COUNTED = 0.35
#: Documents that may have an n-gram before it counts as frequent.
RARE = 8

ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str | None) -> np.ndarray:
    """The ascending 64-bit hashes of the distinct n-grams; a shorter text is one, and one without words none.

    Words lie between white space (space, tab, line breaks), and A-Z count as a-z.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(hashes) < WORDS:
        return mix(np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64))[: len(words)]
    n = len(hashes) - WORDS + 1
    return np.unique(mix(sum(mix(hashes[i : i + n] + ODD[i]) * ODD[i] for i in range(WORDS))))


def least_shared(n):
    """N-grams that a set of ``n`` must share with another to be linked to it."""
    return -(-PERCENT * n // 100)


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_hash (NULL if empty) of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [ngram_set(t) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets],
                                "set_hash": pd.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], "Int64")})

    return docs.mapInPandas(run, "doc_id long, n_shingles long, set_hash long")


def count_unique(docs: DataFrame) -> DataFrame:
    """set_hash and the number of its n-grams, among the counted share, that no other set has."""
    # 48 bits tell n-grams apart; two that look alike only count as not unique, which is safe.
    limit = np.uint64(int(COUNTED * 2**64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 1000):
                sets = {xxhash.xxh3_64_intdigest(s.tobytes()): s[s < limit] >> np.uint64(16) for t in rows["text"].iloc[start : start + 1000] if len(s := ngram_set(t))}
                hashes = np.array(list(sets), np.uint64) - np.uint64(1 << 63)
                yield pd.DataFrame({"ngram": np.concatenate([*sets.values(), np.array([], np.uint64)]).view(np.int64),
                                    "set_hash": np.repeat(hashes.view(np.int64), [len(s) for s in sets.values()])})

    owners = docs.select("text").mapInPandas(run, "ngram long, set_hash long").groupBy("ngram").agg(
        F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("other"))
    return owners.where("set_hash = other").groupBy("set_hash").agg(F.count("*").alias("alone"))


def index_keys(ngrams: np.ndarray, shared: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The keys under which a set is found; none if too few of its n-grams occur elsewhere.

    ``shared`` are those that do, rarest first, each in ``times`` sets.
    """
    n = len(ngrams)
    prefix = n - least_shared(n) + 1 - (n - len(shared))
    if prefix <= 0:
        return np.array([], np.uint64)
    rare = times[:prefix] <= RARE
    keys = [shared[:prefix][rare]]
    if not rare.all():
        size = int(np.log(n) / np.log(100 / PERCENT))
        for group in (size, size + 1):  # linked sets are of the same or of neighbouring sizes
            largest = (100 / PERCENT) ** (group + 1)
            parts = int(2 * largest * (100 - PERCENT) / (100 + PERCENT)) + 1
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, (mix(ngrams) % np.uint64(parts)).astype(np.int64), mix(ngrams + ODD[3]))
            keys.append(mix(mix(sums + np.uint64(group)) + np.arange(parts, dtype=np.uint64)))
    return np.concatenate(keys)


def index_sets(sets: DataFrame) -> DataFrame:
    """node, ngrams, alone and keys of those ``sets`` (node, ngrams) that may have a partner.

    ``alone`` counts the n-grams that only this node has.
    """
    ngrams = sets.select("node", F.explode("ngrams").alias("ngram"))
    times = checkpointed(ngrams.groupBy("ngram").agg(F.count("*").alias("times")).where("times > 1"))
    shared = ngrams.join(times, "ngram").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "ngram"))).alias("shared"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["keys"] = [index_keys(s.view(np.uint64), g.view(np.uint64), t).view(np.int64)
                            for s, g, t in zip(rows["ngrams"], rows["shared"], rows["times"], strict=True)]
            rows["alone"] = rows["ngrams"].map(len) - rows["shared"].map(len)
            yield rows.loc[rows["keys"].map(len) > 0, ["node", "ngrams", "alone", "keys"]]

    return (sets.join(shared, "node").select("node", "ngrams", F.col("shared.ngram").alias("shared"), F.col("shared.times").alias("times"))
            .mapInPandas(run, "node long, ngrams array<long>, alone long, keys array<long>"))


def linked(size, other_size, common):
    """Whether sets of these sizes with ``common`` n-grams in common are linked."""
    return 100 * common >= PERCENT * (size + other_size - common)


def count_common(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, common, linked) for each of the ``pairs`` (a, b) of nodes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["common"] = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(rows["left"], rows["right"], strict=True)], np.int64)
            rows["linked"] = linked(rows["left"].map(len), rows["right"].map(len), rows["common"])
            yield rows[["a", "b", "common", "linked"]]

    side = lambda node, ngrams: sets.select(F.col("node").alias(node), F.col("ngrams").alias(ngrams))
    return (pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
            .mapInPandas(run, "a long, b long, common long, linked boolean"))


def link_sets(sets: DataFrame) -> DataFrame:
    """(node, component) of the nodes of ``sets`` (node, ngrams) that are linked."""
    sets = checkpointed(index_sets(sets))
    index = sets.select("node", F.size("ngrams").alias("size"), "alone", F.explode("keys").alias("key"))
    hubs = index.groupBy("key").agg(F.min(F.struct("alone", "node")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    hubs = checkpointed(hubs.select("key", F.col("hub.node").alias("hub")))
    members = checkpointed(index.join(hubs, "key").where("node <> hub").select("hub", "node", "size", "alone").distinct())
    stars = checkpointed(count_common(members.select(F.col("hub").alias("a"), F.col("node").alias("b")), sets))
    links = stars.where("linked").select("a", "b")
    components = connected_components(links)

    # What is left: nodes that share a key, and so a hub, but are in different components.  N-grams
    # that two of them have in common are either in the hub or elsewhere too: this bounds their number.
    placed = (members.join(stars, (F.col("hub") == F.col("a")) & (F.col("node") == F.col("b"))).join(components, "node", "left")
              .select("hub", "node", "size", F.coalesce("component", "node").alias("component"), F.col("common").alias("inside"),
                      (F.col("size") - F.col("alone") - F.col("common")).alias("outside")))
    placed = checkpointed(placed)
    one, other = placed.alias("one"), placed.alias("other")
    most = F.least("one.inside", "other.inside") + F.least("one.outside", "other.outside")
    rest = (one.join(other, (F.col("one.hub") == F.col("other.hub")) & (F.col("one.node") < F.col("other.node"))
                     & (F.col("one.component") != F.col("other.component")) & linked(F.col("one.size"), F.col("other.size"), most))
            .select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct())
    more = checkpointed(count_common(checkpointed(rest), sets).where("linked").select("a", "b"))
    return components if more.isEmpty() else connected_components(links.union(more))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a document reaches by links, itself
    included.  NULL, empty and blank texts have no n-grams and are linked with nothing.
    Rows that repeat a doc_id each have their row.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    rows = checkpointed(describe(docs))
    nodes = checkpointed(rows.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n")))
    may_link = F.coalesce("alone", F.lit(0)) <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100)
    open_nodes = nodes.join(count_unique(docs), "set_hash", "left").where(may_link).select("node")

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"node": part["doc_id"], "ngrams": [ngram_set(t).view(np.int64) for t in part["text"]]})

    texts = docs.join(checkpointed(open_nodes), F.col("doc_id") == F.col("node"), "left_semi")
    sets = checkpointed(texts.mapInPandas(hashes, "node long, ngrams array<long>").dropDuplicates(["node"]))
    components = nodes.join(link_sets(sets), "node", "left").select("set_hash", F.coalesce("component", "node").alias("component_id"))
    return rows.join(checkpointed(components), "set_hash", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def find_near_copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table with the group of near copies that each document is in."""
    return find_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
