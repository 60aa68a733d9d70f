"""SparkSession setup and the default configuration that the jobs are tuned for."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.waypost.taskRows"
_DEFAULT_TASK_ROWS = 500_000

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions at run time, even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark reports average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Compressed HTML and JSON are CPU-heavy per byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Pages can exceed 100 KB, so the default batch of 4096 rows could use half a gigabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Unlike the default encoding, this one supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With one partition per state, listing on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Avoid recompiling the same generated code in jobs with many stages or iterations.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution will detect and split skewed join partitions."""
    get_conf = spark.conf.get
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(get_conf(flag).lower() != "true" for flag in required_flags):
        return False
    high_compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    reports_skew = float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    return reports_skew or get_shuffle_partitions(spark) <= high_compression_threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores with at most about `TASK_ROWS_SETTING` rows per task.

    Spark sizes tasks by input bytes, which underestimates the work when a task multiplies its rows.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a built-in Spark configuration value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If contexts overlap across threads, only the one that changed the value restores it.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def build_session(
    app_name: str = "waypost", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`; spark-submit sets master and resources."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
