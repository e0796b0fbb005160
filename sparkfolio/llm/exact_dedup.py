"""Exact deduplication of texts by an exchange of compressed fingerprints.

Documents are dealt into blocks.  Each block sends the owners of fingerprint
ranges its sorted, Golomb-coded fingerprints; an owner answers every block with a
bitmap of those that other blocks have too.  Only documents with such a
fingerprint, the suspects, are compared byte by byte, so the text of documents
without a copy is never shuffled.

A block names each of its fingerprints once and equal texts are combined before
they are shuffled, so copies of one text in a third of all rows stay cheap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.golomb import decode, encode
from sparkfolio.session import checkpointed

#: White space that does not tell texts apart.
SPACE = "\t\n\x0b\f\r "
#: Documents of a block and fingerprints of an owner, about: so many fit in one task.  Every block writes to
#: every owner, so large ones keep the messages few: 40 million for 50 billion documents.
BLOCK_ROWS, OWNER_ROWS = 4_000_000, 16_000_000


def compact(text) -> F.Column:
    """The text without white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACE, "")


def shared_fingerprints(prints: DataFrame, owners: int) -> DataFrame:
    """The fingerprints of ``prints`` (block, fingerprint) that more than one row has, by block."""
    step = np.uint64((1 << 64) // owners + 1)
    starts = np.arange(1, owners, dtype=np.uint64) * step

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["fingerprint"].to_numpy().view(np.uint64))
        sent = []
        for owner, own in enumerate(np.split(values, np.searchsorted(values, starts))):
            if len(own):
                width, code = encode(own - np.uint64(owner) * step)
                sent.append((rows["block"].iat[0], owner, len(own), width, code))
        return pd.DataFrame(sent, columns=["block", "owner", "n", "width", "code"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [decode(*x) for x in zip(rows["n"], rows["width"], rows["code"], strict=True)]
        values, times = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[times > 1]
        rows["bitmap"] = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
        return rows[["block", "owner", "bitmap"]]

    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values, times = np.unique(rows["fingerprint"].to_numpy().view(np.uint64), return_counts=True)
        ranges = np.split(values, np.searchsorted(values, starts))
        for owner, bitmap in zip(answers["owner"], answers["bitmap"], strict=True):
            own = ranges[owner]
            shared = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(own))
            times[np.searchsorted(values, own)] += shared
        found = values[times > 1]
        return pd.DataFrame({"fingerprint": found.view(np.int64), "block": rows["block"].iat[0] if len(rows) else 0})

    blocks = prints.groupBy("block")
    sent = blocks.applyInPandas(send, "block long, owner long, n long, width long, code binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "block long, owner long, bitmap binary")
    return blocks.cogroup(answers.groupBy("block")).applyInPandas(mark, "fingerprint long, block long")


def group_copies(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs`` (doc_id, text).

    Texts are equal if they are so without white space; NULL counts as empty.
    Of equal texts the one with the most code points stays, then the one with the
    smallest doc_id.  Rows that repeat a doc_id and its text are one group and all
    of them are marked as kept.
    """
    text = docs["text"].cast("string")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.sha2(compact(text), 256).alias("text_sha256"),
                       F.coalesce(F.length(text), F.lit(0)).alias("length"))
    rows = checkpointed(rows)
    count, least = rows.count(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, owners = max(least, count // BLOCK_ROWS + 1), max(least, count // OWNER_ROWS + 1)
    key = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    # 60 hexadecimal bits, shifted to spread over the whole range of 64 bits.
    rows = rows.withColumn("fingerprint", F.shiftleft(key, 4)).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    shared = shared_fingerprints(rows.select("block", "fingerprint"), owners)
    suspects = checkpointed(rows.join(shared, ["block", "fingerprint"], "left_semi").select("doc_id", "text_sha256"))

    # The longest text first, then the smallest doc_id: as one number pair that combines before the shuffle.
    texts = (docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"))
             .join(suspects.select("doc_id").distinct(), "doc_id", "left_semi")
             .groupBy(compact(F.col("text")).alias("bytes"))
             .agg(F.max(F.struct(F.coalesce(F.length("text"), F.lit(0)).alias("length"), (-F.col("doc_id")).alias("id"))).alias("best"),
                  F.count("*").alias("group_size")))
    groups = texts.where("group_size > 1").select(F.sha2("bytes", 256).alias("text_sha256"), (-F.col("best.id")).alias("keep_id"), "group_size")
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def group_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return group_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
