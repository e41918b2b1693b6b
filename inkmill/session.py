"""Spark session defaults and helpers for parallelism and caching."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's defaults are tuned for narrow rows. Images and messages are wide and compress about 20x,
# so each megabyte on disk takes much more work, and each batch much more memory, than Spark expects.
WIDE_ROW_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Make glibc retain freed array memory in Python workers, so that solvers reuse it instead of
# incurring page faults on every iteration.
WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(128 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(256 << 20),
}

# About 800 MB of images.
MAX_ROWS_PER_TASK = 1_000_000


def _apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default Spark config and worker environment without overriding existing values."""
    for key, value in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for name, value in WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    return spark


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = (
        SparkSession.builder.appName("inkmill")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # The next two settings cut planning time for the many small jobs run on every trigger.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return _apply_defaults(builder.getOrCreate())


def task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = MAX_ROWS_PER_TASK
) -> int:
    """Return the number of tasks needed for about ``rows_per_task`` rows each.

    The result is clamped to between one and eight tasks per core, unless more are needed to stay
    within ``MAX_ROWS_PER_TASK``.
    """
    cores = spark.sparkContext.defaultParallelism
    target_tasks = min(math.ceil(n_rows / rows_per_task), 8 * cores)
    return max(cores, target_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
