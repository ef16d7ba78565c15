"""Consecutive row numbers and ranks, computed without moving a whole table or group into one task.

Rows that will be read again are first written to Parquet. A row's number is then its index within its
file plus the row count of all preceding files. Both depend only on the stored files, so a retried task
assigns the same numbers, which ``monotonically_increasing_id`` after a shuffle does not guarantee.
"""

import json
import re
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from tunehouse.functions.columns import ColumnOrName
from tunehouse.operators.joins import skew_join
from tunehouse.storage.scratch import materialize

# About 100 MB of file names, enough for over 100 TB of rows.
_MAX_BROADCAST_FILES = 1_000_000
_ROWS_PER_PARTITION = 1 << 33
_PART_FILE = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def number_rows(
    rows: DataFrame, name: str, start: int = 0, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start``, sorted by ``order`` if given, otherwise without a shuffle."""
    return number_stored_rows(
        materialize(rows.orderBy(*order) if order else rows), name, start
    )


def number_stored_rows(stored_rows: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Like :func:`number_rows`, but number a scan of whole files from a single Parquet write, in write order."""
    with_metadata = stored_rows.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    # Collects one row per file, which is no larger than the file listing Spark already holds for the scan.
    row_counts = _counts(with_metadata, col("_file"))
    files = sorted(
        row_counts, key=lambda file: tuple(map(int, _PART_FILE.match(file).groups()))
    )
    offsets = list(accumulate((row_counts[file] for file in files), initial=start))[:-1]
    offset_lookup = stored_rows.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(files, pa.string()),
                "_first": pa.array(offsets, pa.int64()),
            }
        )
    )
    if len(files) <= _MAX_BROADCAST_FILES:
        offset_lookup = broadcast(offset_lookup)
    row_number = expr(
        "coalesce(_first, raise_error('no rows were counted in ' || _file)) + _index"
    )
    return (
        with_metadata.join(offset_lookup, "_file", "left")
        .withColumn(name, row_number)
        .drop("_file", "_index", "_first")
    )


def number_for_write(
    cached_rows: DataFrame, name: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Number and count cached rows that will be written exactly once. Each partition gets a contiguous range.

    A lost partition is recomputed with the same rows, possibly in a different order. This is safe because
    only one task attempt's file is committed. A partition with more rows than were counted fails the write.
    """
    row_counts = _counts(cached_rows, spark_partition_id())
    offsets = list(
        accumulate(
            (
                row_counts.get(partition_id, 0)
                for partition_id in range(max(row_counts, default=0) + 1)
            ),
            initial=start,
        )
    )
    bounds = from_json(lit(json.dumps(offsets)), "array<bigint>")
    partition_id = spark_partition_id()
    numbered = cached_rows.withColumn(
        name,
        get(bounds, partition_id) + monotonically_increasing_id() % _ROWS_PER_PARTITION,
    )
    validated_number = when(col(name) < get(bounds, partition_id + 1), col(name))
    return (
        numbered.withColumn(
            name, validated_number.otherwise(raise_error("more rows than were counted"))
        ),
        offsets[-1] - start,
    )


def rank_in_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    **aggregates: Column,
) -> DataFrame:
    """Compute ``row_number`` within groups that may be too large for a window. Keys must not be null.

    Each row also gets its group's named ``aggregates``, without an extra shuffle.
    """
    numbered = number_rows(rows, "_position", order=[*keys, *order])
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_position").alias("_start"),
        *[aggregate.alias(alias) for alias, aggregate in aggregates.items()],
    )
    ranked = skew_join(numbered, group_stats, keys).withColumn(
        name, expr("_position - _start + 1")
    )
    return ranked.drop("_position", "_start")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced first.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= limit)


def _counts(rows: DataFrame, key: Column) -> dict:
    key_counts = rows.select(key.alias("key")).groupBy("key").count().toArrow()
    return dict(zip(*key_counts.to_pydict().values()))
