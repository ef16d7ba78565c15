"""Reports on load errors, from either an imported log or the warehouse's ``load_errors`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, when

DETAIL_COLUMNS = (
    "starttime",
    "filename",
    "line_number",
    "colname",
    "type",
    "position",
    "raw_line",
    "raw_field_value",
    "err_code",
    "err_reason",
)
BRIEF_COLUMNS = ("colname", "type", "raw_field_value", "err_reason")


def get_recent_errors(log: DataFrame, limit: int = 4, brief: bool = False) -> DataFrame:
    """Return the latest errors. Errors from the same load share a start time, so the other columns break ties."""
    sorted_errors = log.select(*DETAIL_COLUMNS).orderBy(
        desc("starttime"), *map(asc_nulls_last, DETAIL_COLUMNS[1:])
    )
    return sorted_errors.limit(limit).select(
        *(BRIEF_COLUMNS if brief else DETAIL_COLUMNS)
    )


def summarize_recurring_errors(log: DataFrame) -> DataFrame:
    """Count affected loads, files and lines by column and error code, including lines that failed in multiple loads."""
    keys = ["colname", "err_code"]
    line_keys = ["filename", "line_number"]
    # Grouping sets count loads, files and lines in one pass. This relies on these columns never being null.
    grouped = log.groupingSets(
        [[*keys, "load_id"], [*keys, "filename"], [*keys, *line_keys]],
        *keys,
        "load_id",
        *line_keys
    )
    counts = grouped.agg(
        count("*").alias("errors"),
        (F.min("load_id") < F.max("load_id")).alias("recurs"),
        F.min("starttime").alias("first_seen"),
        F.max("starttime").alias("last_seen"),
    )
    is_line_level = col("line_number").isNotNull()
    return counts.groupBy(*keys).agg(
        F.sum(when(is_line_level, col("errors"))).alias("errors"),
        count("load_id").alias("loads"),
        count_if(col("filename").isNotNull() & ~is_line_level).alias("files"),
        count_if(is_line_level).alias("failed_lines"),
        count_if(is_line_level & col("recurs")).alias("recurring_lines"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
