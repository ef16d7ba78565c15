"""Heavy-hitter tracks and session length quantiles, estimated directly from the event log."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
)

from tunehouse.events import SESSION_KEY, is_listen, is_paid, get_session_events
from tunehouse.functions.epoch import SECOND_MS, to_week_start

# Per-partition sketches are first merged into this many groups, which bounds the fan-in of the final merge.
_MERGE_GROUPS = 256

# The frequent-items sketch overestimates by at most _ERROR_FACTOR * row count / number of counters.
_ERROR_FACTOR = 3.5


def find_heavy_hitter_tracks(
    events: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find tracks with at least ``min_share`` of all listens, in one pass and without shuffling track rows.

    There are no false negatives. Counts are never underestimated, and are overestimated by less than
    ``max_error`` of all listens, so tracks within that margin of the threshold may be false positives.
    """
    num_counters = math.ceil(_ERROR_FACTOR / max_error)
    max_tracks = math.ceil(1 / (min_share - max_error))
    tracks = (
        events.filter(is_listen())
        .dropna(subset=["artist", "song"])
        .select(
            to_json(array("artist", "song")).alias("track"),
            spark_partition_id().alias("task"),
        )
    )
    partial_sketches = tracks.groupBy(col("task") % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(track, {num_counters}) AS sketch"),
        count("*").alias("listens"),
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("listens").alias("total_listens"),
    )
    track = from_json("item", "array<string>")
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_tracks}))", "total_listens"
        )
        .filter(col("count") / col("total_listens") >= min_share)
        .select(track[0], track[1], "count", "total_listens")
        .toDF("artist", "song", "listens_estimate", "total_listens")
    )


def estimate_session_length_quantiles(
    events: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the weekly p50, p90 and p99 session lengths for free and paid sessions.

    Each estimate is an observed session length with a relative rank error of at most about ``1 / accuracy``.
    """
    sessions = (
        get_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            to_week_start(F.min("ms")).alias("week_start"),
            (count_if(is_paid()) > 0).alias("is_paid"),
            ((F.max("ms") - F.min("ms")) / SECOND_MS).alias("seconds"),
        )
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return sessions.groupBy("week_start", "is_paid").agg(
        count("*").alias("sessions"),
        *[
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ],
    )
