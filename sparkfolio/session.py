"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Settings every job in this library is written for.  Adaptive execution
#: coalesces small shuffle partitions and splits skewed join partitions at run
#: time, which matters because single users and meals can hold a large share of
#: all order lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (distinct users per month, running sums) kept in RocksDB
    # on local disk and checkpointed, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "sparkfolio",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the cluster has not named one, so
    a shared folder configured by the platform always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not named_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def named_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the settings or the program; the same in every session.

    Spark's own ``getCheckpointDir`` ends in a folder that is new in each
    session, so a folder set by the program is that folder's parent.
    """
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not named and (current := spark.sparkContext.getCheckpointDir()):
        named = current.rstrip("/").rpartition("/")[0]
    return named.rstrip("/") if named else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts live below it, so they
    survive the loss of any executor and a later session finds them again.
    Without that setting a cluster job fails; a local session, whose only
    machine is also its driver, gets a temporary folder of its own.
    """
    if not named_dir(spark):
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that the "
                               "driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkfolio-"))
    return named_dir(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, with its lineage cut."""
    folder = shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def join_path(base: str, *parts: str) -> str:
    """Join path segments for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
