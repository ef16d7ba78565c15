"""Helpers for passing text to Python workers and joining the results back, regardless of other input columns."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tunehouse.llm.arrays import iter_batch_slices, release_memory_after

DOC_KEY = ["doc", "n_bytes"]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size.

    With the 64 MB default, each batch is held in several off-heap buffers, using about 300 MB per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``id`` and ``text`` with a non-null ``DOC_KEY`` shared only by rows with the same ID and text."""
    limit_arrow_batch_size(docs.sparkSession)
    key_cols = [
        expr.alias(name) for name, expr in zip(DOC_KEY, _key(docs, id_col, text_col))
    ]
    return docs.select(
        *key_cols, docs[id_col].alias("id"), docs[text_col].alias("text")
    )


def join_results(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``results``, which must be unique on ``DOC_KEY``, onto ``docs``, replacing same-named columns.

    Uses a shuffle hash join with ``results`` as the build side to avoid sorting the document text.
    """
    result_cols = [name for name in results.columns if name not in DOC_KEY]
    join_conditions = [
        expr == results[name]
        for name, expr in zip(DOC_KEY, _key(docs, id_col, text_col))
    ]
    joined = docs.drop(*result_cols).join(
        results.hint("shuffle_hash"), join_conditions, "left"
    )
    return joined.drop(*[results[name] for name in DOC_KEY])


def select_one_row_per_key(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs`` for each ``DOC_KEY`` in ``keys``."""
    key_col = make_temp_column_name()
    keyed_docs = docs.withColumn(
        key_col,
        struct(
            *[
                expr.alias(name)
                for name, expr in zip(DOC_KEY, _key(docs, id_col, text_col))
            ]
        ),
    )
    selected_keys = keys.select(struct(*DOC_KEY).alias(key_col)).hint("shuffle_hash")
    return (
        keyed_docs.join(selected_keys, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing same-named columns."""
    temp_col = make_temp_column_name()
    with_struct = docs.withColumn(temp_col, fields)
    field_names = with_struct.schema[temp_col].dataType.fieldNames()
    return with_struct.withColumns(
        {name: with_struct[temp_col][name] for name in field_names}
    ).drop(temp_col)


def map_texts(
    text: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int,
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF, in batches of about ``batch_bytes``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(
            function(texts[row_slice])
            for texts in batches
            for row_slice in iter_batch_slices(texts, batch_bytes)
        )

    # Mark the UDF nondeterministic so a filter on its result is not pushed below the projection, evaluating it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


def _key(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    return [
        xxhash64(docs[id_col], docs[text_col]),
        coalesce(octet_length(docs[text_col]), lit(0)),
    ]
