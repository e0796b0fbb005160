"""Idempotent table store on the cluster's shared folder.

Each table has two slots, of which one holds the current version.  A new version is
written once, into the other slot, and becomes the current one in a single step: when
Spark has written all its files, it adds the mark ``_SUCCESS``, and the slot with the
latest mark counts.  The earlier version is then emptied.

So a job that stops at any point leaves the old or the new version readable, and the
next run writes over whatever the other slot holds, which leaves one copy of the table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkfolio.session import join_path, shared_dir

SLOTS = ("a", "b")


class TableStore:
    """Named Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str) -> "TableStore":
        """The store for ``namespace`` below the session's shared folder."""
        return cls(spark, join_path(shared_dir(spark), "tables", namespace))

    def published(self, folder: str) -> int:
        """When the version in ``folder`` was completed; 0 if there is none."""
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(folder, "_SUCCESS"))
        files = mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return files.getFileStatus(mark).getModificationTime() if files.exists(mark) else 0

    def slots(self, name: str) -> tuple[str, str]:
        """The folders of the current and of the other version."""
        first, second = (join_path(self.root, name, slot) for slot in SLOTS)
        return (second, first) if self.published(second) > self.published(first) else (first, second)

    def exists(self, name: str) -> bool:
        return self.published(self.slots(name)[0]) > 0

    def path(self, name: str) -> str:
        """Where the current version lies."""
        return self.slots(name)[0]

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a table, replacing any earlier version, and return the stored one.

        ``df`` may read the earlier version.
        """
        current, other = self.slots(name)
        fresh = other if self.published(current) else current
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(fresh, partitionBy=partition_by)
        if fresh != current:
            self.retire(current, df.schema)
        return self.load(name, df.schema)

    def retire(self, folder: str, schema: StructType) -> None:
        """Replace an earlier version by no rows and no mark."""
        (self.spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder))

    def remove_made(self, folder: str) -> None:
        """Delete a folder that the caller has made in this run."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def load(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def save_all(self, tables: dict[str, DataFrame], parallelism: int = 8) -> dict[str, DataFrame]:
        """Write several independent tables at once and return the stored copies.

        Each write is its own Spark job; submitting them from a small thread
        pool lets the scheduler run their tasks side by side, which keeps a
        cluster busy when every table alone is small.
        """
        if not tables:
            return {}
        with ThreadPoolExecutor(max_workers=min(parallelism, len(tables))) as pool:
            futures = {name: pool.submit(self.save, df, name) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}
