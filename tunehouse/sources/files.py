"""List and read files by key prefix, using object store semantics.

A file's key is its path relative to a root. Prefixes match literally and need no trailing slash:
``song_data`` matches both ``song_data/A/x.json`` and ``song_data_old/y.json``. All matching files are
included regardless of name, and compressed files are decompressed. Listing and reading both run on
executors, so millions of single-song files never pass through one machine.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    min_by,
    octet_length,
    sequence,
    when,
    zeroifnull,
)

from tunehouse.functions.epoch import to_timestamp
from tunehouse.operators.joins import union_all
from tunehouse.sources.objects import (
    COMPRESSED_FILE_PATTERN,
    ENTRY_SCHEMA,
    LINE_SCHEMA,
    SPLIT_SCHEMA,
    Bucket,
)
from tunehouse.storage.folders import Folder
from tunehouse.storage.scratch import materialize_with_metrics

BYTES_PER_SPLIT = 128 << 20
# Opening a file takes about as long as reading and parsing this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10
_FOLDERS_PER_TASK = 8


def list_objects(spark: SparkSession, root: str, *prefixes: str) -> DataFrame:
    """List the ``object_key``, ``bucket``, ``size_bytes`` and ``last_modified`` of files matching any prefix.

    No files are opened. ``bucket`` is the root, which must exist. The tree is traversed breadth-first
    until there are enough folders for every core to list whole subtrees recursively.
    """
    root_folder = Folder(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    if not root_folder.exists(""):
        raise FileNotFoundError(f"there is no folder {root}")
    files_by_level = []
    folders = spark.sql("SELECT '' AS object_key")
    count = 1
    while count:
        walk = partial(
            Bucket(root_folder.location).entries,
            prefixes or [""],
            count >= parallelism * _FOLDERS_PER_TASK,
        )
        batches = folders.select("object_key").repartition(
            math.ceil(count / _FOLDERS_PER_TASK)
        )
        entries, metrics = materialize_with_metrics(
            batches.mapInArrow(walk, ENTRY_SCHEMA), folders=count_if("is_folder")
        )
        files_by_level.append(entries.filter("NOT is_folder"))
        folders = entries.filter("is_folder")
        count = metrics["folders"]
    return union_all(files_by_level).select(
        "object_key",
        lit(root_folder.location).alias("bucket"),
        "size_bytes",
        to_timestamp("modified_ms").alias("last_modified"),
    )


def read_objects(
    objects: DataFrame, root: str, split_bytes: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Read the listed files into rows of ``object_key``, ``line_no`` (1-based) and ``raw_line``.

    Lines are streamed to downstream operators without being materialized or shuffled. Large files
    are read in splits, after a first pass that only counts the newlines in each split. A read
    failure is reported as a row with a null ``raw_line``.
    """
    spark = objects.sparkSession
    bucket = Bucket(Folder(objects.sparkSession, root).location)
    cost_bytes = (
        objects.agg(F.sum(zeroifnull("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0]
        or 0
    )
    bytes_per_task = max(
        min(split_bytes, cost_bytes // spark.sparkContext.defaultParallelism),
        _FILE_OPEN_COST_BYTES,
    )
    num_tasks = max(math.ceil(cost_bytes / bytes_per_task), 1)

    is_splittable = ~col("object_key").rlike(COMPRESSED_FILE_PATTERN) & (
        col("size_bytes") > 0
    )
    last_byte = when(is_splittable, col("size_bytes") - 1).otherwise(0)
    splits = objects.withColumn(
        "start", explode(sequence(lit(0), last_byte, lit(split_bytes)))
    ).select(
        "object_key",
        "start",
        when(col("start") + split_bytes <= last_byte, col("start") + split_bytes).alias(
            "end"
        ),
    )
    line_counts = (
        splits.filter("end IS NOT NULL")
        .repartition(num_tasks)
        .mapInArrow(bucket.count_breaks, SPLIT_SCHEMA)
    )
    preceding_window = (
        Window.partitionBy("object_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_with_offsets = union_all(
        [line_counts, splits.filter("end IS NULL")]
    ).withColumn("breaks", zeroifnull(F.sum("breaks").over(preceding_window)))
    return (
        splits_with_offsets.repartition(num_tasks)
        .mapInArrow(bucket.lines, LINE_SCHEMA)
        .withColumn("raw_line", col("raw_line").cast("string"))
    )


def read_lines(
    spark: SparkSession, root: str, prefix: str, split_bytes: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Read every file under the prefix with :func:`read_objects`."""
    return read_objects(list_objects(spark, root, prefix), root, split_bytes)


def summarize_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Return the line count, UTF-8 byte count (excluding line endings) and first line of each non-empty file."""
    return (
        read_lines(spark, root, prefix)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(octet_length("raw_line")).alias("byte_count"),
            min_by("raw_line", "line_no").alias("first_line"),
        )
    )


def read_json_records(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Read the JSON records under the prefix into one DataFrame, inferring the schema across all files.

    Intended for exploring an unfamiliar source. Pass a full object key as the prefix to read a single file.
    """
    return spark.read.json(
        read_lines(spark, root, prefix).select("raw_line").dropna().rdd.keys()
    )
