"""Spark session setup, configuration overrides and parallelism helpers."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    # Adaptive query execution (AQE) splits skewed join and output partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark reports average block sizes above 2,000 shuffle partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Catalogue files hold one song each. At the default of 4 MB a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming and iterative jobs rerun the same plans, so keep the generated code cached and shared.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Rows are cached only briefly, between a count and a write, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.ui.enabled": "false",
}

# Below this row count, the overhead of an extra task outweighs the gain in parallelism.
_MIN_ROWS_PER_TASK = 20_000

# Spark sizes tasks by compressed bytes, and events are about 15 times larger in memory than in Parquet.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}
_ROWS_PER_SMALL_TASK = 1_000_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Maps each overridden (session, setting) to its reference count and the original value to restore.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_active_overrides_lock = Lock()


def start_session(
    app_name: str = "tunehouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on the session time zone or ANSI mode."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def compute_task_count(
    spark: SparkSession, row_count: int, max_rows_per_task: int
) -> int:
    """Return the number of tasks to use: up to one per core, or more if needed to respect ``max_rows_per_task``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / max_rows_per_task))


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it when the last thread using the override exits."""

    def update_ref_count(delta: int) -> None:
        with _active_overrides_lock:
            ref_count, original = _active_overrides.pop((spark, setting), None) or (
                0,
                spark.conf.get(setting, None),
            )
            if ref_count + delta:
                _active_overrides[spark, setting] = ref_count + delta, original
                spark.conf.set(setting, value)
            elif original is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original)

    update_ref_count(1)
    try:
        yield
    finally:
        update_ref_count(-1)


@contextmanager
def small_tasks(spark: SparkSession, shuffled_rows: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes so tasks can sort or aggregate in memory. Lower existing limits are kept.

    AQE coalesces aggregation partitions but never splits them, so shuffles start
    with enough partitions for ``shuffled_rows``.
    """
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with ExitStack() as overrides:
        for setting, max_bytes in _SMALL_TASK_BYTES.items():
            if to_bytes(spark.conf.get(setting)) >= max_bytes:
                overrides.enter_context(overriding(spark, setting, str(max_bytes)))
        if shuffled_rows > _ROWS_PER_SMALL_TASK:
            current = spark.conf.get(
                _INITIAL_PARTITIONS_SETTING, None
            ) or spark.conf.get("spark.sql.shuffle.partitions")
            num_partitions = max(
                int(current), math.ceil(shuffled_rows / _ROWS_PER_SMALL_TASK)
            )
            overrides.enter_context(
                overriding(spark, _INITIAL_PARTITIONS_SETTING, str(num_partitions))
            )
        yield


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], T]], at_most: int | None = None
) -> list[T]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``jobs``. If any job fails, the first failure is raised
    after all jobs have finished. ``at_most`` limits the number of concurrent jobs.
    """
    with ThreadPoolExecutor(at_most or max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
