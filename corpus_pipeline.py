"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

``STAGES`` lists the stages in order.  Each takes the session, the documents that its
predecessor kept and the folder of the other tables; all but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.llm.decontamination import find_leaks
from sparkfolio.llm.exact_dedup import group_copies
from sparkfolio.llm.ngram_join import find_near_copies
from sparkfolio.llm.packing import pack_documents
from sparkfolio.llm.toxicity import score_toxicity
from sparkfolio.session import join_path, shared_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return without(docs, score_toxicity(docs, labels).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without(docs, group_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id."""
    return without(docs, find_near_copies(docs).where("component_id <> doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return without(docs, find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return pack_documents(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_leaks),
    ("pack sequences", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    folder = join_path(shared_dir(spark), "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
