"""Compact the small files produced by appends and streaming writes, without changing any rows."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from tunehouse.operators.joins import union_all
from tunehouse.session import run_concurrently
from tunehouse.storage import Table, TableSpec, Warehouse
from tunehouse.storage.scratch import Workspace

TARGET_FILE_BYTES = 128 << 20

# About 200 MB per sort for rows the size of event records.
ROWS_PER_SORT = 400_000

_SAMPLED_KEYS_PER_SORT = 200
_MAX_CONCURRENT_SORTS = 4


def compact(
    warehouse: Warehouse,
    spec: TableSpec,
    target_bytes: int = TARGET_FILE_BYTES,
    rows_per_sort: int = ROWS_PER_SORT,
) -> list[str]:
    """Merge files under a quarter of the target size until each partition has at most one; return purgeable paths.

    Other files are untouched. Each merge is a single commit, and rows keep their original commit
    version, so readers and incremental jobs are unaffected. Merged rows compress better and may produce
    a file that is still small, so several passes may be needed. Regardless of the target size, each task
    sorts only about ``rows_per_sort`` rows.
    """
    table = warehouse.existing(spec)
    while batches := [
        batch
        for files in find_small_files(table, target_bytes)
        for batch in _group_files_into_batches(files, target_bytes)
    ]:
        rewrites = [
            (table.partition_of(batch[0]), _merge_files(table, batch, rows_per_sort))
            for batch in batches
        ]
        table.swap(
            [file for batch in batches for file in batch], table.write_shares(rewrites)
        )
    return table.unused_paths()


def find_small_files(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[dict[str, int]]:
    """Return a path-to-size mapping of small files, oldest first, for each partition that has any."""
    partitions = defaultdict(dict)
    for file, size in table.files().items():
        if size < target_bytes / 4:
            partitions[table.partition_of(file)][file] = size
    return list(partitions.values())


@contextmanager
def _merge_files(
    table: Table, files: list[str], rows_per_sort: int
) -> Iterator[DataFrame]:
    """Yield a batch of files as one sorted partition. Tasks read the files directly to avoid a shuffle.

    A batch too large for a single sort is sorted and materialized by key range. The write task
    then only has to concatenate the ranges in order.
    """
    df = table.read_for_rewrite(files).drop("_file", "_row")
    if sort_key := table.spec.sort_key:
        ranges = _split_into_sorted_ranges(
            df,
            sort_key,
            _sample_keys(table.read_placed(files), sort_key, rows_per_sort),
        )
    else:
        ranges = [df.coalesce(1)]
    if len(ranges) == 1:
        yield ranges[0]
        return
    with Workspace(table.spark) as workspace:
        materialized = run_concurrently(
            table.spark,
            [partial(workspace.store, range_df) for range_df in ranges],
            at_most=_MAX_CONCURRENT_SORTS,
        )
        yield union_all(range_df.coalesce(1) for range_df in materialized).coalesce(1)


def _sample_keys(df: DataFrame, sort_key: str, rows_per_sort: int) -> list[str | None]:
    """Sample candidate range boundaries in Spark's sort order, as strings to avoid time zone conversion."""
    sampled = df.select(sort_key).sample(
        min(1.0, _SAMPLED_KEYS_PER_SORT / rows_per_sort), seed=0
    )
    keys = sampled.select(
        make_valid_utf8(col(sort_key).cast("string")).alias("text")
    ).coalesce(1)
    return [
        key
        for (key,) in keys.sortWithinPartitions(
            col("text").cast(df.schema[sort_key].dataType)
        ).collect()
    ]


def _split_into_sorted_ranges(
    df: DataFrame, sort_key: str, sampled_keys: list[str | None]
) -> list[DataFrame]:
    """Split rows into ascending key ranges of one partition each. Scans skip pages outside their range.

    Nulls and hot keys get dedicated ranges, which need no sorting regardless of size.
    """

    def sort_range(range_df: DataFrame) -> DataFrame:
        return range_df.coalesce(1).sortWithinPartitions(sort_key)

    key_col = col(sort_key)
    key_counts = Counter(sampled_keys)
    ranges = []
    remaining_df = df
    for key in dict.fromkeys(
        sampled_keys[_SAMPLED_KEYS_PER_SORT::_SAMPLED_KEYS_PER_SORT]
    ):
        if key is None:
            ranges.append(df.filter(key_col.isNull()).coalesce(1))
            remaining_df = df.filter(key_col.isNotNull())
            continue
        boundary = lit(key).cast(df.schema[sort_key].dataType)
        ranges.append(
            sort_range(remaining_df.filter(key_col.isNull() | (key_col < boundary)))
        )
        if key_counts[key] > _SAMPLED_KEYS_PER_SORT / 4:
            ranges.append(df.filter(key_col == boundary).coalesce(1))
            remaining_df = df.filter(key_col > boundary)
        else:
            remaining_df = df.filter(key_col >= boundary)
    return [*ranges, sort_range(remaining_df)]


def _group_files_into_batches(
    files: dict[str, int], target_bytes: int
) -> list[list[str]]:
    """Group adjacent files into the fewest evenly sized batches that roughly fit the target size."""
    total_bytes = sum(files.values())
    cumulative_bytes = 0
    batches = defaultdict(list)
    for file, size in files.items():
        batches[
            cumulative_bytes * math.ceil(total_bytes / target_bytes) // total_bytes
        ].append(file)
        cumulative_bytes += size
    return [batch for batch in batches.values() if len(batch) > 1]
