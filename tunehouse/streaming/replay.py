"""Replay of an input table as a stream, for backfilling or testing a streaming job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tunehouse.sources.inputs import Inputs
from tunehouse.storage import TableSpec
from tunehouse.storage.scratch import generate_scratch_path

_FILES_PER_BATCH = 4


def replay(
    inputs: Inputs,
    spec: TableSpec,
    columns: Sequence[str] = (),
    num_batches: int = 3,
    max_bytes: int = 16 << 30,
) -> DataFrame:
    """Stream a table, or selected columns, targeting ``num_batches`` micro-batches, or more to fit ``max_bytes`` each.

    A file stream consumes whole files. The table's files are read directly unless there are fewer than
    ``num_batches``, in which case the rows are first copied, unchanged, into smaller files.
    """
    spark = inputs.spark
    folder = inputs.path(spec)
    df = inputs.read(spec).select(*(columns or spec.columns))
    if len(df.inputFiles()) < num_batches:
        folder = generate_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches / _FILES_PER_BATCH)
        ).parquet(folder)
    num_files, max_file_size = (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr("count(*)", "max(length)")
        .first()
    )
    files_per_batch = max(
        1, min(math.ceil(num_files / num_batches), max_bytes // (max_file_size or 1))
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
