"""Spark session setup, configuration and the cluster's shared scratch directory."""

import re
import secrets
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # By default, partition discovery would launch one listing task per daily partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Backfills and streams run the same plans for every batch. These settings let each plan be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("ratemill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that overrides the session's settings with those required for table writes."""
    return scoped_settings(
        spark,
        {
            # Spark's default timestamp encoding has no usable statistics, which prevents data skipping on timestamps.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Use a unique staging directory, or the next append would also commit a killed job's completed tasks.
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
            # Writes rely on adaptive query execution (AQE) to split large partitions across tasks.
            "spark.sql.adaptive.enabled": "true",
            # A small write can span hundreds of table partitions, which a single task would write sequentially.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        },
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with tasks in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ratemill-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run jobs concurrently to make use of idle cores. The jobs must write to different tables or partitions.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    # Threads share the session's settings, so the first job to finish must not restore the original values.
    with write_settings(spark), ThreadPoolExecutor(
        min(len(jobs), MAX_CONCURRENT_JOBS)
    ) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
