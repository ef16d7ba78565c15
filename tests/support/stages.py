"""Per-stage row counts and memory usage from Spark's status store."""

from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Metrics summed across a stage's tasks."""

    rows_read: int
    rows_written: int
    memory_bytes: int


def collect_stage_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> list[StageMetrics]:
    """Run a job and return the metrics for each of its stages."""
    context = spark._jsc.sc()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(spark.sparkContext.statusTracker().getJobIdsForGroup())

    def get_stage_metrics(stage_id: int) -> StageMetrics:
        try:
            stage = context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In a long session, the status store evicts skipped stages first, and those did no work.
            if "No stage with id" in str(error):
                return StageMetrics(0, 0, 0)
            raise
        return StageMetrics(
            stage.inputRecords(), stage.outputRecords(), stage.peakExecutionMemory()
        )

    previous_job_ids = get_job_ids()
    job()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo, get_job_ids() - previous_job_ids
    )
    return list(
        map(get_stage_metrics, {stage for info in jobs for stage in info.stageIds})
    )


def rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of input rows read."""
    return sum(stage.rows_read for stage in collect_stage_metrics(spark, job))
