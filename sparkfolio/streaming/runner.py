"""Running a streaming aggregation to an idempotent result table.

Each stream keeps its checkpoint and its result below the session's shared
folder, in a directory named after the stream and its source location.  The
aggregate is written in ``complete`` mode through ``foreachBatch``, replacing
the result table on every micro-batch: a batch replayed after a failure
rewrites the same full state, so the table never double counts.  Because the
checkpoint records which source files were processed, a stream stopped
midway resumes where it stopped, and running it again when no new files have
arrived leaves the result unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkfolio.session import join_path, shared_dir


def file_stream(spark: SparkSession, folder: str, schema: StructType,
                pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (those matching ``pattern``), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_home(spark: SparkSession, name: str, source_key: str) -> str:
    """Folder holding the checkpoint and result of one stream over one source."""
    digest = hashlib.sha1(source_key.encode("utf-8")).hexdigest()[:16]
    return join_path(shared_dir(spark), "streams", f"{name}-{digest}")


def run_until_caught_up(spark: SparkSession, aggregate: DataFrame, name: str,
                        source_key: str, home: str | None = None) -> DataFrame:
    """Process every available input file, then return the stored result table.

    ``aggregate`` is a streaming aggregation; it runs with the ``availableNow``
    trigger, in as many micro-batches as the source options ask for.
    """
    # The output schema is part of the key, so a changed aggregate never
    # resumes from a checkpoint whose state it cannot read.
    home = home or stream_home(spark, name, f"{source_key}|{aggregate.schema.simpleString()}")
    result = join_path(home, "result")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (aggregate.writeStream.outputMode("complete")
             .foreachBatch(write)
             .option("checkpointLocation", join_path(home, "checkpoint"))
             .queryName(f"{name}_{hashlib.sha1(home.encode()).hexdigest()[:8]}")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_result(spark, result, aggregate.schema)


def read_result(spark: SparkSession, result: str, schema: StructType) -> DataFrame:
    """The stored result, or an empty table when no batch has run yet."""
    try:
        return spark.read.schema(schema).parquet(result)
    except Exception as err:  # the folder exists only after the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
