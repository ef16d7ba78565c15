"""Column profiling and duplicate key detection for dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, octet_length, when

from tunehouse.functions.text import is_finite


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return null counts, exact distinct counts, byte lengths and ranges for each string or numeric column.

    The table is scanned once. Partial aggregation combines equal values before the shuffle, so
    low-cardinality columns are very cheap to profile.
    """
    stack_args = [
        (
            f"{position}, `{name}`, double(NULL)"
            if dtype == "string"
            else f"{position}, string(NULL), double(`{name}`)"
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    value_counts = (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, text, number)"
        )
        .groupBy("position", "text", "number")
        .agg(count("*").alias("copies"))
    )
    # A null placeholder with a count of 0 guarantees one output row per column, even for an empty table.
    placeholders = df.sparkSession.range(0, len(stack_args), 1, 1).selectExpr(
        "int(id) AS position", "0L AS copies"
    )

    is_null = col("text").isNull() & col("number").isNull()
    is_string = lit([dtype == "string" for _, dtype in df.dtypes])[col("position")]
    finite_value = when(is_finite("number"), col("number"))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            lit(table_name).alias("table_name"),
            lit(df.columns)[col("position")].alias("column_name"),
            F.sum("copies").alias("row_count"),
            F.sum(when(is_null, col("copies"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(is_string, expr("sum(IF(text = '', copies, 0))")).alias("empty_count"),
            F.max(octet_length("text")).alias("max_bytes"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
        .drop("position")
    )


def find_duplicate_keys(
    dimension: DataFrame, dimension_name: str, key_column: str
) -> DataFrame:
    """Return a dimension's duplicate keys, showing whether their rows are exact duplicates or conflict."""
    # A column conflicts if it has multiple distinct values, or a mix of null and non-null values.
    conflict_exprs = [
        f"int(count(`{column}`) > 0 AND (count(`{column}`) < count(*) OR min(`{column}`) <> max(`{column}`)))"
        for column in dimension.columns
        if column != key_column
    ]
    versions = dimension.groupBy(*dimension.columns).agg(count("*").alias("_copies"))
    key_stats = versions.groupBy(
        lit(dimension_name).alias("dimension"), col(key_column).alias("key_value")
    ).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("versions"),
        expr(" + ".join(conflict_exprs)).alias("conflicting_columns"),
    )
    return key_stats.filter("row_count > 1")
