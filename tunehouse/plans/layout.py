"""Strict file layout: each distribution key value is stored in exactly one sorted file.

Regular loads only sort within each staging file, because shuffling all events is expensive and no
warehouse job benefits from it. The strict layout is for consumers that need all rows for a key to
be co-located. As a result, a hot key produces one large file.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from tunehouse.session import compute_task_count
from tunehouse.storage import Table, TableSpec

ROWS_PER_FILE = 4_000_000
# Measured as the uncompressed size of the rows a task sorts.
BYTES_PER_FILE = 256 << 20


def write_distributed(
    df: DataFrame,
    spec: TableSpec,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    bytes_per_file: int = BYTES_PER_FILE,
) -> DataFrame:
    """Write ``df`` to a new folder in the strict layout and return a DataFrame over the written files.

    A single task fetches and sorts each file, so the file count is chosen to meet both size targets on average.
    """
    spark = df.sparkSession
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    num_rows, num_bytes = df.agg(
        count("*"), F.sum(sum(byte_lengths, lit(8 * len(df.columns))))
    ).first()
    num_files = max(
        compute_task_count(spark, num_rows, rows_per_file),
        math.ceil((num_bytes or 0) / bytes_per_file),
    )
    df.repartition(num_files, spec.distribution_key).sortWithinPartitions(
        spec.sort_key
    ).write.parquet(path)
    return spark.read.schema(spec.ddl).parquet(path)


def verify_layout(scan_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a one-row summary of a Parquet scan: key statistics, keys split across files, and unsorted files."""
    return _measure_layout(
        scan_df.selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
        ),
        spec,
    )


def verify_table(table: Table) -> DataFrame:
    """Return the :func:`verify_layout` summary for a table's committed files."""
    return _measure_layout(table.read_placed(), table.spec)


def _measure_layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    key_positions = df.selectExpr(
        f"`{spec.sort_key}` AS key", "xxhash64(_file) AS file", "_row AS row"
    )
    key_stats = key_positions.groupBy("key").agg(
        count("*").alias("rows"), expr("min(file) <> max(file) AS is_split")
    )
    key_summary = key_stats.selectExpr(
        f"'{spec.name}' AS table_name",
        "coalesce(sum(rows), 0) AS row_count",
        "count(key) AS distinct_keys",
        "min(key) AS min_key",
        "max(key) AS max_key",
        "count_if(is_split) AS split_keys",
    )

    # Check the sort order within each run of rows on the map side, so only run boundaries are shuffled.
    key_type = key_positions.schema["key"].dataType.simpleString()
    runs = key_positions.mapInArrow(
        _summarize_file_runs,
        f"file bigint, row bigint, first_key {key_type}, last_key {key_type}, descends boolean",
    )
    # Wrap keys in structs so that comparisons match the sort order, with nulls first.
    previous_last_key = lag(struct(col("last_key").alias("key"))).over(
        Window.partitionBy("file").orderBy("row")
    )
    checked_runs = runs.withColumn(
        "misplaced", struct(col("first_key").alias("key")) < previous_last_key
    )
    file_stats = checked_runs.groupBy("file").agg(
        expr("bool_or(descends OR misplaced) AS is_unsorted")
    )
    return key_summary.crossJoin(
        file_stats.selectExpr(
            "count_if(is_unsorted) AS unsorted_files", "count(*) AS file_count"
        )
    )


def _summarize_file_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the start position, first and last keys, and an unsorted flag per run of consecutive rows in a file."""
    for batch in filter(len, batches):
        file_ids = batch["file"].to_numpy()
        row_indices = batch["row"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (np.diff(row_indices) != 1)
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            run = batch[start:end]
            previous_keys = run["key"][:-1]
            next_keys = run["key"][1:]
            out_of_order = pc.less(next_keys, previous_keys)
            if pa.types.is_floating(next_keys.type):
                out_of_order = pc.or_(
                    out_of_order,
                    pc.and_not(pc.is_nan(previous_keys), pc.is_nan(next_keys)),
                )
            yield pa.record_batch(
                {
                    "file": run["file"][:1],
                    "row": run["row"][:1],
                    "first_key": run["key"][:1],
                    "last_key": run["key"][-1:],
                    "descends": [
                        pc.coalesce(out_of_order, previous_keys.is_valid()).true_count
                        > 0
                    ],
                }
            )
