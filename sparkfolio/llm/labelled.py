"""Labelled documents: which rows a model may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third of all, chosen by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, y) of at most ``most`` labelled documents of each class that are not held out.

    The sample is the same in every run: the documents whose hashed ids are lowest.
    """
    known = labels.select(labels["doc_id"], labels[label].cast("int").alias("y")).where(~held_out(F.col("doc_id")))
    chosen = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    text = F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text")
    return docs.select(docs["doc_id"], text).join(chosen[0].union(chosen[1]), "doc_id")
