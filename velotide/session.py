"""Session settings and scratch storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


#: Rows that a scan holds at a time.  A feed document can take hundreds of
#: kilobytes, so Spark's usual 4,096 rows would fill gigabytes in each task.
SCAN_ROWS = 128


def bound_scans(spark: SparkSession) -> None:
    """Let Parquet scans hold few enough rows for whole feed documents; a
    smaller number that is already set stays."""
    name = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(name, str(min(SCAN_ROWS, int(spark.conf.get(name)))))


def split_scans(spark: SparkSession) -> None:
    """Let a scan task read at most eight megabytes of a file.  Sightings compress
    very well, and a task that deals out more of them than it can hold spills."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8m")


def scan_tasks(spark: SparkSession) -> int:
    """How many tasks may scan whole feed documents at a time: one for every four
    cores.  A file can keep all bodies of a row group in one page, which takes a
    gigabyte or more in each task that reads it."""
    return max(1, spark.sparkContext.defaultParallelism // 4)


def bound_python_batches(spark: SparkSession) -> None:
    """Let Spark pass at most eight megabytes of rows to Python at a time.  Each
    batch is held on both sides, once for every core."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def pin_session(spark: SparkSession) -> None:
    """Settings that results depend on: stored times are UTC instants, day and
    hour buckets are UTC buckets, and JSON objects may repeat a key.  Scans are
    bounded as well."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    bound_scans(spark)
    split_scans(spark)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "velotide") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew-join
    handling, no web UI."""
    spark = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: spark.checkpoint.dir, or a
    folder in the warehouse where that is not set.  Both are shared storage on
    a cluster; jobs never pick a machine-local folder themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch").rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/velotide/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write df to Parquet under the checkpoint root, with the given options, and
    read it back.

    This cuts lineage (recovery after executor loss restarts from the files,
    not from the raw input) and gives the planner true file-size statistics,
    so later joins against it choose broadcast or shuffle from its real size.
    Spark drops the shuffle files of the write when it ends.
    """
    spark = df.sparkSession
    path, cleanup = scratch_path(spark, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        df.write.mode("errorifexists").options(**(options or {})).parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)
