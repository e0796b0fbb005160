"""Records of CSV files with line breaks in quoted fields, read by many tasks a file.

A line break ends a record if an even number of quotes stands before it.  Files are read
as lines in byte ranges.  The quotes of each range are counted first, which tells the
ranges that begin within a field.  Each range then joins its own lines into records; the
few that reach over its ends are put together at last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed

#: What a text is: the rest of a record from an earlier range, a record, or the start of one that a later range ends.
REST, WHOLE, START = 0, 1, 2
PARTS = "file string, block long, kind int, first boolean, record string"


def join_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records and parts of records from the lines (file, block, line, inside) of byte ranges, in their order.

    ``first`` marks the first record of a file.  Besides a batch, only the record
    that is still open is held in memory.
    """
    place, kind, held, first = None, WHOLE, [], False

    def rows(kind: int, records: list[str]) -> pd.DataFrame:
        nonlocal first
        marks = [first and kind != REST] + [False] * (len(records) - 1)
        first = False
        return pd.DataFrame({"file": place[0], "block": place[1], "kind": kind, "first": marks, "record": records})

    for frame in frames:
        for found, lines in frame.groupby(["file", "block"], sort=False):
            if found != place:
                if held:
                    yield rows(START if kind == WHOLE else REST, ["\n".join(held)])
                place, held, first = found, [], found[1] == 0
                inside = bool(lines["inside"].iloc[0])
                kind = REST if inside else WHOLE
            after = (lines["line"].str.count('"').cumsum() + inside) % 2 == 1
            number = (~after.shift(fill_value=inside)).cumsum()  # 0: lines of the record that is open
            records = lines["line"].groupby(number).agg("\n".join)
            inside = bool(after.iloc[-1])
            if records.index[0] == 0:
                held.append(records.iloc[0])
                records = records.iloc[1:]
                if len(records) or not inside:
                    yield rows(kind, ["\n".join(held)])
                    kind, held = WHOLE, []
            if len(records) and inside:
                held = [records.iloc[-1]]
                records = records.iloc[:-1]
            if len(records):
                yield rows(WHOLE, records.tolist())
    if held:
        yield rows(START if kind == WHOLE else REST, ["\n".join(held)])


def read_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """One row (record) per CSV record of the files at ``path``, without headers and blank lines.

    The lines are written to the shared folder once, so that both passes see the same byte ranges.
    """
    lines = checkpointed(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))
    quotes = lines.groupBy("file", "block").agg(F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.select("file", "block", (F.sum("quotes").over(earlier) % 2 == 1).alias("inside")).where("inside")
    # at most one row per byte range, which is far below a thousandth of the data
    parts = (lines.join(F.broadcast(inside), ["file", "block"], "left")
             .select("file", "block", "line", F.coalesce("inside", F.lit(False)).alias("inside")).mapInPandas(join_lines, PARTS))

    in_order = Window.partitionBy("file").orderBy("block", "kind")
    cut = parts.where(F.col("kind") != WHOLE).withColumn("number", F.count_if(F.col("kind") == START).over(in_order))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("block", "kind", "record"))), lambda part: part["record"])
    joined = cut.groupBy("file", "number").agg(F.max("first").alias("first"), F.array_join(texts, "\n").alias("record"))
    records = parts.where(F.col("kind") == WHOLE).select("first", "record").unionByName(joined.select("first", "record"))
    records = records.where(~F.col("first")) if header else records
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where(F.trim("record") != "")
