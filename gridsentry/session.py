"""Spark session setup, default configuration and execution helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = (
        SparkSession.builder.appName("gridsentry")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A service runs the same plans on every trigger. Generated code is reused only if it all
        # fits in the codegen cache and the streaming queries share a class loader.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply tuning defaults for options that are not already set. They do not affect results."""
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        # Split a skewed sensor across tasks when a join is too large to broadcast.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # File-open overhead dominates a small batch that spans many chunks, so use all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Let AQE size the partitions of cached DataFrames too.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Spark's default timestamp encoding has no min/max statistics for row group skipping.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Run partition discovery with about one task per core instead of one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(parallelism, 16)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_location(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="gridsentry-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    checkpoint_location(rows.sparkSession)
    return rows.checkpoint()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition input before expensive per-row work, unless it has more partitions than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps to finish, then raises the first error in argument order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
