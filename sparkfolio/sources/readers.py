"""Typed readers for Parquet and CSV sources.

Every table is read with its declared schema.  ``strict=True`` additionally
compares the file's own schema with the declaration before any data is read,
because Spark fills a declared column that the file lacks with NULLs instead of
failing, and a load job must fail on such a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkfolio.session import join_path
from sparkfolio.sources.csv_records import read_records
from sparkfolio.sources.schemas import ALL_TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A source does not fit its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return join_path(data_dir, f"{name}.parquet")


def check_schema(actual: StructType, declared: StructType, source: str) -> None:
    """Raise when a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: StructType,
                 strict: bool = False) -> DataFrame:
    """Read Parquet with a declared schema; ``strict`` checks the footer first."""
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str | TableSpec,
               strict: bool = False) -> DataFrame:
    """Read one named source table from a folder of ``<name>.parquet`` files."""
    spec = ALL_TABLES[table] if isinstance(table, str) else table
    return read_parquet(spark, table_path(data_dir, spec.name), spec.schema, strict)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its own files (no declaration)."""
    return spark.read.parquet(table_path(data_dir, name))


#: Marker no real CSV field holds; with it as ``nullValue`` a quoted empty
#: field stays an empty string while an unquoted empty field reads as NULL.
_NULL_SENTINEL = "\u0000<null>\u0000"


#: Timestamps in CSV files, to the microsecond.
CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def save_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that :func:`load_csv` reads back unchanged: NULL is an empty field, empty text is quoted."""
    (df.write.option("header", True).option("quoteAll", False).option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", CSV_TIME).option("timestampFormat", CSV_TIME).csv(path))


def load_csv(spark: SparkSession, path: str, schema: StructType,
             header: bool = True, multi_line: bool = False) -> DataFrame:
    """Load CSV by column position with a declared schema.

    Doubled quotes inside a quoted field are one quote character, a malformed
    value fails the read (``FAILFAST``), CRLF line ends are accepted, and the
    header line is skipped without being matched to column names.  Fields with
    line breaks need ``multi_line``, which finds the records of a file in many tasks.
    """
    options = {"quote": '"', "escape": '"', "mode": "FAILFAST", "nullValue": _NULL_SENTINEL, "emptyValue": "",
               "timestampNTZFormat": CSV_TIME, "timestampFormat": CSV_TIME}
    if not multi_line:
        return spark.read.schema(schema).options(header=header, enforceSchema=True, **options).csv(path)
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    row = F.from_csv("record", F.lit(declared), options | {"multiLine": "true"})
    return read_records(spark, path, header).select(row.alias("row")).select("row.*")
