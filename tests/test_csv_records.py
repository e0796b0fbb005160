"""CSV files whose quoted fields hold line breaks, cut into byte ranges at any place."""

import random

import pytest

from sparkfolio.sources import load_csv
from sparkfolio.sources.csv_records import read_records

SCHEMA = "id int, text string, note string"


@pytest.fixture()
def small_ranges(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "150")
    yield
    spark.conf.set(name, before)


def test_records_over_many_ranges(spark, scratch_dir, small_ranges):
    rng = random.Random(3)
    # Made-up fields: line breaks, doubled quotes, commas, and one field longer than several ranges.
    words = ["a", 'say ""hi""', "\n", "\n\n", "x, y", "\r\n", "é", '""', " "]
    fields = ["".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(120)]
    fields[50] = "long\n" * 150
    for number, end in enumerate(["\n", "\r\n"]):
        with open(f"{scratch_dir}/{number}.csv", "w", newline="") as file:
            file.write(f'id,"te\nxt",note{end}' + "".join(f'{i},"{field}",{"" if i % 3 else "n"}{end}' for i, field in enumerate(fields)))
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = load_csv(spark, scratch_dir, schema, multi_line=True)
    want = sorted((i, field.replace('""', '"'), None if i % 3 else "n") for i, field in enumerate(fields) for _ in range(2))
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[0]) == want
    assert read_records(spark, scratch_dir).rdd.getNumPartitions() > 10


def test_no_records(spark, scratch_dir):
    with open(f"{scratch_dir}/empty.csv", "w") as file:
        file.write("id,text,note\n")
    assert load_csv(spark, scratch_dir, spark.createDataFrame([], SCHEMA).schema, multi_line=True).collect() == []
