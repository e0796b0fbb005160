"""Collocations against the same counts in SQL, and small tables.  All texts built here are made up for the tests."""

import random

import duckdb
import numpy as np
import pandas as pd
import pytest
from support import assert_same

from sparkfolio.llm import collocations


def sql_result(df, docs):
    con = duckdb.connect()
    con.register("documents", docs)
    assert_same(df, con, collocations.COLLOCATIONS_SQL)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_tables_match_sql(spark, data_dirs, size):
    if size not in data_dirs:
        pytest.skip(f"no {size} tables")
    sql_result(collocations.find_document_collocations(spark, data_dirs[size]), pd.read_parquet(f"{data_dirs[size]}/documents.parquet"))


def test_small_batches_slices_and_tiles_change_nothing(spark, monkeypatch):
    rng = random.Random(2)
    said = ["In Situ", "in\tsitu", "a priori", "x", "ß", "x x", "x x x x", "new york city", "city.", "é\x00b", "a\x1cb", "\r", "!", ""]
    texts = [" ".join(rng.choices(said, k=rng.randint(0, 60))) for _ in range(300)] + [None, "", " ", "word " * 5000]
    docs = spark.createDataFrame([(rng.choice(["en", "de", None]), t, "x", 1) for t in texts], "lang string, text string, phrase string, n long")
    monkeypatch.setattr(collocations, "SLICE", 50)
    monkeypatch.setattr(collocations, "BATCH", 1000)
    monkeypatch.setattr(collocations, "PIECE", 7)
    monkeypatch.setattr(collocations, "SIDE", 4)
    monkeypatch.setattr(collocations, "CROWDED", 30)
    sql_result(collocations.find_collocations(docs), docs.toPandas())


def test_pairs_are_counted_alike_in_all_tiles(monkeypatch):
    monkeypatch.setattr(collocations, "SIDE", 8)
    monkeypatch.setattr(collocations, "CROWDED", 100)
    first, second = np.random.default_rng(1).geometric(0.05, (2, 5000))
    a, b, times = collocations.count_pairs(first, second)
    want = np.unique(np.stack([first, second]), axis=1, return_counts=True)
    assert sorted(zip(a, b, times)) == sorted(zip(*want[0], want[1]))


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
