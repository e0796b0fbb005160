"""Very long white space, and archives read by many tasks or cut off.  All texts and pages are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfolio.llm import packing, warc


def test_long_white_space_gives_the_vocabularys_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    encoding, whole = packing.load_encoding(path), Tokenizer.from_file(path)
    for text in (" " * 2_000_000, "a" + " " * 1_200_000 + "b", "x.\n" + "\n" * 1_200_000 + " y", (" \n\t　" * 300_000) + "!", " " * 9999 + "z",
                 "one" + "\n" * 12_000 + "two" + " " * 12_000, " " * 12_000 + "\x1c word"):
        assert packing.encode(encoding, text) == whole.encode(text, add_special_tokens=False).ids, text[:5]


def test_many_tasks_read_one_archive(spark, scratch_dir):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://made.up/").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 512), 12).alias("html"))
    archives = warc.write_archives(pages.coalesce(1), f"{scratch_dir}/archives")
    records = warc.read_archives(archives, f"{scratch_dir}/archives", split_bytes=archives.first()["bytes"] // 50)
    assert sorted(r["page_id"] for r in records.select("page_id").collect()) == list(range(400))
    assert records.select(F.spark_partition_id()).distinct().count() > 10


def test_cut_archive_raises(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://made.up/", os.urandom(3000).hex())], "page_id long, url string, html string")
    path = warc.write_archives(pages, f"{scratch_dir}/archives").where("bytes > 0").first()["path"]
    with open(path.removeprefix("file:"), "rb") as file:
        data = file.read()
    with open(f"{scratch_dir}/cut.warc.gz", "wb") as file:
        file.write(data[:-500])
    with open(f"{scratch_dir}/cut.warc.gz", "rb") as file, pytest.raises(EOFError):
        list(warc.records_in(file, 0, len(data)))
