"""Skew-resistant window operations for groups of any size.

A standard window sorts an entire group in one task. These operators split each group into slices
of consecutive rows, usually by time. They apply one window within each slice and a second over a
few rows per slice to propagate results across slice boundaries. ``slice_by`` must be
non-decreasing in the sort order, and keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from tunehouse.operators.joins import skew_join


def with_lead_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    value_col: str,
    lead_cols: Sequence[str],
) -> DataFrame:
    """Add ``lead(value_col, n)`` within each group as the n-th of ``lead_cols``. ``value_col`` must not be null."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy("_slice", "_place")

    def build_leads(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(value_col, offset).over(window)
            for offset, name in enumerate(lead_cols, 1)
        }

    sliced_df = df.withColumn("_slice", slice_by).withColumns(
        {"_place": row_number().over(slice_window), **build_leads(slice_window)}
    )
    sliced_df = sliced_df.withColumn("_at_end", col(lead_cols[-1]).isNull())
    boundary_df = sliced_df.filter(col("_at_end") | (col("_place") <= len(lead_cols)))
    trailing_df = boundary_df.withColumns(build_leads(group_window)).filter("_at_end")
    return (
        sliced_df.filter("NOT _at_end")
        .unionByName(trailing_df)
        .select(*df.columns, *lead_cols)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    sliced_df = df.withColumn("_slice", slice_by)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *keys,
            "_slice",
            coalesce(F.sum("_total").over(preceding_window), lit(0)).alias("_carried"),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(slice_offsets, [*keys, "_slice"])
        .withColumn(output_col, col("_carried") + F.sum(value_col).over(slice_window))
        .drop("_slice", "_carried")
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slice_by: Column,
    output_col: str,
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all distinct values of a group in a single task's memory.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    cum_counts = running_total(
        value_counts, keys, [value_col], slice_by, "_copies", "_reached"
    )
    middle_df = skew_join(cum_counts, group_sizes, keys).filter(
        "2 * _reached >= _size AND 2 * (_reached - _copies) <= _size"
    )
    return middle_df.groupBy(*keys).agg(avg(value_col).alias(output_col))


def value_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, slice_by: Column, value_col: str
) -> DataFrame:
    """Collapse consecutive equal values into one row per run (gaps and islands).

    The input must have one non-null value per group and time. Returns the keys, ``value_col``,
    ``run`` (1-based), ``run_start`` and ``run_end`` (the next run's start, or null for the last run).
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    candidate_starts = (
        df.withColumn("_slice", slice_by)
        .withColumn("_previous", lag(value_col).over(slice_window))
        .filter(~col(value_col).eqNullSafe(col("_previous")))
    )
    is_change = col("_previous").isNotNull()

    # The first row of a slice starts a run only if the previous slice ended with a different value.
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs_started = col("_changes") + col("_opens").cast("int")
    first_run_start = when(col("_opens"), col("_first_time")).otherwise(
        col("_first_change")
    )
    slice_summaries = (
        candidate_starts.groupBy(*keys, "_slice")
        .agg(
            min_by(value_col, time_col).alias("_first"),
            max_by(value_col, time_col).alias("_last"),
            F.min(time_col).alias("_first_time"),
            F.min(when(is_change, col(time_col))).alias("_first_change"),
            count_if(is_change).alias("_changes"),
        )
        .withColumn(
            "_opens", ~col("_first").eqNullSafe(lag("_last").over(group_window))
        )
        .select(
            *keys,
            "_slice",
            "_opens",
            (F.sum(runs_started).over(group_window) - runs_started).alias(
                "_runs_before"
            ),
            F.min(first_run_start).over(following_window).alias("_next_start"),
        )
    )
    return (
        candidate_starts.join(slice_summaries, [*keys, "_slice"])
        .filter(is_change | col("_opens"))
        .select(
            *keys,
            value_col,
            (col("_runs_before") + row_number().over(slice_window)).alias("run"),
            col(time_col).alias("run_start"),
            coalesce(lead(time_col).over(slice_window), col("_next_start")).alias(
                "run_end"
            ),
        )
    )
