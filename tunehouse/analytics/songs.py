"""Song reports: play counts, weekly charts and the long-tail distribution of plays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    row_number,
)

from tunehouse.functions.epoch import to_start_time, to_week_start
from tunehouse.functions.text import empty_to_null
from tunehouse.operators.numbering import number_rows, top_per_group
from tunehouse.plays import TRACK_KEY, match_tracks, count_plays, filter_valid_listens
from tunehouse.storage.scratch import materialize


def count_song_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays and listeners for every catalogue song. Duplicate catalogue rows do not inflate the counts."""
    play_stats = (
        match_tracks(
            filter_valid_listens(events), songs.select(*TRACK_KEY, "song_id").distinct()
        )
        .groupBy("song_id")
        .agg(
            count("*").alias("plays"),
            count_distinct(empty_to_null("user_id")).alias("listeners"),
            to_start_time(F.min("ms")).alias("first_played"),
            to_start_time(F.max("ms")).alias("last_played"),
        )
    )
    return (
        songs.select("song_id")
        .distinct()
        .join(play_stats, "song_id", "left")
        .fillna(0, ["plays", "listeners"])
    )


def build_weekly_chart(
    events: DataFrame, songs: DataFrame, size: int = 40
) -> DataFrame:
    """Return each week's most played songs, with the previous week's rank and weeks on the chart.

    The previous rank may be far outside the top ``size``. It is computed by counting higher-ranked
    songs, which avoids a full sort of each week's songs.
    """
    weekly_plays = materialize(
        count_plays(events, songs, week_start=to_week_start("ms"))
        .groupBy("week_start", "song_id")
        .agg(F.sum("plays").alias("plays"))
    )
    # At most ``size`` rows per calendar week, which bounds the broadcasts below.
    chart = top_per_group(
        weekly_plays, ["week_start"], [desc("plays"), "song_id"], size, "chart_rank"
    )

    previous_week = weekly_plays.withColumn("week_start", date_add("week_start", 7))
    previous_plays = previous_week.join(
        broadcast(chart.select("week_start", "song_id")), ["week_start", "song_id"]
    )
    previous_ranks = (
        previous_week.toDF("week_start", "rival_id", "rival_plays")
        .join(broadcast(previous_plays), "week_start")
        .filter("rival_plays > plays OR (rival_plays = plays AND rival_id <= song_id)")
        .groupBy("week_start", "song_id")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    weeks_on_chart = row_number().over(
        Window.partitionBy("song_id").orderBy("week_start")
    )
    return chart.join(previous_ranks, ["week_start", "song_id"], "left").select(
        "week_start",
        "chart_rank",
        "song_id",
        "plays",
        "previous_rank",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def compute_long_tail(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank every catalogue song by plays and compute the cumulative share of plays at each rank."""
    counts = (
        count_plays(events, songs)
        .select("song_id", "plays")
        .unionByName(songs.selectExpr("song_id", "0L AS plays"))
        .groupBy("song_id")
        .agg(F.sum("plays").alias("plays"))
    )
    ranked = number_rows(counts, "song_rank", start=1, order=[desc("plays"), "song_id"])

    # Songs with equal play counts form a tier. n plays yield fewer than sqrt(2n) + 1 tiers (1.4 million
    # for a trillion plays), so the tiers are small enough for a single-partition window and a broadcast.
    running_window = Window.orderBy(desc("plays"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tier_plays = col("plays") * col("count")
    tiers = (
        ranked.groupBy("plays")
        .count()
        .select(
            "plays",
            F.sum("count").over(running_window).alias("last_rank"),
            F.sum(tier_plays).over(running_window).alias("plays_through_tier"),
            F.sum("count").over(full_window).alias("all_songs"),
            F.sum(tier_plays).over(full_window).alias("all_plays"),
        )
    )
    return ranked.join(broadcast(tiers), "plays").selectExpr(
        "song_id",
        "plays",
        "song_rank",
        "plays_through_tier - plays * (last_rank - song_rank) AS cumulative_plays",
        "try_divide(cumulative_plays, all_plays) AS cumulative_share",
        "int((100 * song_rank + all_songs - 1) div all_songs) AS percentile",
    )
