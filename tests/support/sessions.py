"""SparkSession helpers for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tunehouse.session import start_session

_JAVA_OPTIONS = (
    # Test inputs are tiny, so fast JIT compilation matters more than optimized code.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    # Without its native library, Hadoop spawns a process for every local file it writes.
    "-Djdk.lang.Process.launchMechanism=vfork",
)


def create_local_session(shared_dir: Path) -> SparkSession:
    """Create a local session in a time zone with daylight saving to expose time-zone-dependent results."""
    session = start_session(
        "tests",
        {
            # Allow two attempts per task so that tests can inject a task failure.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(_JAVA_OPTIONS),
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.warehouse.dir": str(shared_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
