"""Shuffle metrics measured from the files a job writes to local disk."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its total shuffle size in bytes."""
    return sum(_collect_new_file_sizes(spark, job, ".data"))


def measure_shuffle_partitions(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the maximum partition count across its shuffles."""
    return max(_collect_new_file_sizes(spark, job, ".index")) // 8 - 1


def _collect_new_file_sizes(
    spark: SparkSession, job: Callable[[], object], suffix: str
) -> list[int]:
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def scan_shuffle_files() -> dict[str, int]:
        sizes = {}
        for directory, _, names in (
            entry for root in local_dirs for entry in os.walk(root)
        ):
            for name in names:
                if name.startswith("shuffle_") and name.endswith(suffix):
                    with suppress(FileNotFoundError):
                        sizes[name] = os.path.getsize(f"{directory}/{name}")
        return sizes

    existing_files, seen_files = scan_shuffle_files(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        # Poll while the job runs, because Spark may clean up shuffle files before it ends.
        while wait([future], timeout=0.05).not_done:
            seen_files |= scan_shuffle_files()
        future.result()
    return [
        size
        for name, size in (seen_files | scan_shuffle_files()).items()
        if name not in existing_files
    ]
