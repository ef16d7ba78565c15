"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from threading import Event, Thread
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tunehouse.session import overriding

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_INTERVAL_SECONDS = 10


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nobody has used, under the folder named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        base_dir = _get_local_temp_dir()
    return f"{base_dir.rstrip('/')}/tunehouse-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and read them back, so they are computed only once.

    This truncates the lineage like a checkpoint, but also allows downstream column pruning and
    gives the planner accurate size statistics.
    """
    return _write_and_read(
        rows, generate_scratch_path(rows.sparkSession, "rows"), partition_by
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return aggregate metrics collected in the same pass."""
    observed, observation = _observe(rows, metrics)
    return materialize(observed), observation.get


@contextmanager
def checkpointing(spark: SparkSession) -> Iterator[None]:
    """Enable checkpointing for iterative ML algorithms and clean up obsolete shuffle files.

    Spark ML estimators silently skip checkpointing unless the SparkContext has a checkpoint directory.
    Shuffle files upstream of a checkpoint are only removed after a driver GC, which may not run for
    30 minutes, so a background thread triggers it periodically.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(generate_scratch_path(spark, "checkpoints"))
    stop_event = Event()

    def run_periodic_gc() -> None:
        while not stop_event.wait(_CLEANUP_INTERVAL_SECONDS):
            spark._jvm.System.gc()

    Thread(target=run_periodic_gc, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()


class Workspace:
    """Context manager for a job's temporary tables.

    Tables are written to directories created by the workspace and deleted when the ``with`` block
    exits. Shuffle files are cleaned up as soon as each table is written, so a multi-step job only
    needs shuffle disk space for one step at a time.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._made.values())

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a temporary table that is deleted when the ``with`` block exits."""
        location = generate_scratch_path(self._spark, "work")
        with _enable_shuffle_cleanup(self._spark):
            self._made[location] = _write_and_read(rows, location)
        return self._made[location]

    def store_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :func:`materialize_with_metrics`, but delete the table when the ``with`` block exits."""
        observed, observation = _observe(rows, metrics)
        return self.store(observed), observation.get

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a result that is retained after the ``with`` block exits."""
        with _enable_shuffle_cleanup(self._spark):
            return materialize(rows)

    def release(self, *tables: DataFrame) -> None:
        """Delete temporary tables early, ignoring any that this workspace does not track."""
        for location in [
            location
            for location, stored_df in self._made.items()
            if any(stored_df is table for table in tables)
        ]:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(location)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
            del self._made[location]


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tunehouse-")


def _write_and_read(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(location, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable eager cleanup of shuffle files, which otherwise remain until a driver GC."""
    return overriding(spark, _SHUFFLE_CLEANUP_SETTING, "true")
