"""Artist audience sketches that can be merged without rescanning the plays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tunehouse.functions.epoch import to_date
from tunehouse.functions.text import is_non_empty
from tunehouse.plays import build_weighted_plays
from tunehouse.storage import TableSpec
from tunehouse.storage.scratch import materialize

# 2**14 buckets give a standard error of 0.8%. A HyperLogLog sketch then uses at most 16 KB and a
# theta sketch 256 KB; sketches of small audiences use a few bytes per listener.
_LOG2_CELLS = 14

DAILY_AUDIENCES = TableSpec(
    "daily_audiences",
    {
        "artist_id": "string",
        "play_date": "date",
        "plays": "bigint",
        "listeners": "binary",
    },
)


def daily_audiences(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the exact play count and a HyperLogLog sketch of listeners for each artist and day."""
    return (
        _get_plays_with_user_id(events, songs)
        .groupBy("artist_id", to_date("ms").alias("play_date"))
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_agg("user_id", _LOG2_CELLS).alias("listeners"),
        )
    )


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up play counts and estimated distinct listeners per artist, by month ('YYYY-MM') and overall ('all')."""
    month = substring(col("play_date").cast("string"), 1, 7)
    agg_exprs = [
        F.sum("plays").alias("plays"),
        hll_union_agg("listeners").alias("listeners"),
    ]
    return (
        daily_sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("artist_id", "period")
        .agg(*agg_exprs)
        .select(
            "artist_id",
            "period",
            "plays",
            hll_sketch_estimate("listeners").alias("listeners_estimate"),
        )
    )


def estimate_audience_overlaps(
    events: DataFrame, songs: DataFrame, top_n: int = 50
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the most played artists.

    Theta sketches support both union and intersection. The self-join pairs sketches rather than
    individual listeners, so the cost after the scan depends only on ``top_n``.
    """
    user_artist_plays = materialize(
        _get_plays_with_user_id(events, songs)
        .groupBy("artist_id", "user_id")
        .agg(F.sum("plays").alias("plays"))
    )
    artist_totals = user_artist_plays.groupBy("artist_id").agg(
        F.sum("plays").alias("plays")
    )
    top_artists = artist_totals.orderBy(desc("plays"), "artist_id").limit(top_n)
    indexed_artists = top_artists.select(
        "artist_id", row_number().over(Window.orderBy("artist_id")).alias("seat")
    )
    sketches = (
        user_artist_plays.join(broadcast(indexed_artists), "artist_id")
        .groupBy("artist_id", "seat")
        .agg(theta_sketch_agg("user_id", _LOG2_CELLS).alias("audience"))
    )
    right_sketches = sketches.filter("seat > 1").selectExpr(
        "artist_id AS artist_b",
        "explode(sequence(1, seat - 1)) AS seat",
        "audience AS other_audience",
    )
    return sketches.join(right_sketches, "seat").select(
        col("artist_id").alias("artist_a"),
        "artist_b",
        theta_sketch_estimate(
            theta_union("audience", "other_audience", _LOG2_CELLS)
        ).alias("union_estimate"),
        theta_sketch_estimate(theta_intersection("audience", "other_audience")).alias(
            "shared_estimate"
        ),
    )


def _get_plays_with_user_id(events: DataFrame, songs: DataFrame) -> DataFrame:
    return build_weighted_plays(events, songs).filter(is_non_empty("user_id"))
