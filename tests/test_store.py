"""Stored tables stay readable when a job stops, and a rerun leaves one copy.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from sparkfolio.sources import TableStore


class Stopped(Exception):
    pass


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, f"{scratch_dir}/tables")


def rows(df):
    return sorted(r["x"] for r in df.collect())


def copies(store, name):
    """Rows in all files of a table, whichever version they belong to."""
    return store.spark.read.option("recursiveFileLookup", True).schema("x long").parquet(f"{store.root}/{name}").count()


def test_stop_while_writing(spark, store):
    store.save(spark.range(5).toDF("x"), "t")
    broken = spark.range(0, 7, 1, 7).select(F.when(F.col("id") == 6, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        store.save(broken, "t")
    assert rows(store.load("t")) == list(range(5))
    assert rows(store.save(spark.range(7).toDF("x"), "t")) == list(range(7))
    assert copies(store, "t") == 7


def test_stop_between_switch_and_clean_up(spark, store, monkeypatch):
    store.save(spark.range(5).toDF("x"), "t")

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store, "retire", stop)
        store.save(spark.range(6).toDF("x"), "t")
    assert rows(store.load("t")) == list(range(6))
    assert rows(store.save(spark.range(7).toDF("x"), "t")) == list(range(7))
    assert copies(store, "t") == 7


def test_first_stop_leaves_no_table(spark, store):
    with pytest.raises(Exception, match="stopped"):
        store.save(spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("x")), "t")
    assert not store.exists("t")


def test_a_table_may_be_computed_from_its_earlier_version(spark, store):
    old = store.save(spark.range(3).toDF("x"), "t")
    assert rows(store.save(old.select((F.col("x") + 1).alias("x")), "t")) == [1, 2, 3]
    assert rows(store.save(store.load("t").where("x > 1"), "t")) == [2, 3]
    assert copies(store, "t") == 2
