"""Artist reports: monthly audience, popularity by location, audience similarity and geographic proximity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from tunehouse.events import is_paid
from tunehouse.functions.epoch import to_month_start
from tunehouse.functions.geo import is_valid_coordinate
from tunehouse.functions.text import is_non_empty
from tunehouse.operators.joins import skew_join
from tunehouse.operators.nearest import nearest_neighbours
from tunehouse.operators.numbering import top_per_group
from tunehouse.operators.similarity import top_jaccard_neighbours
from tunehouse.plays import build_weighted_plays
from tunehouse.storage.scratch import materialize_with_metrics


def compute_monthly_audience(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate plays, paid plays, seconds played, listeners and new listeners by artist and month."""
    per_listener = (
        build_weighted_plays(events, songs)
        .groupBy("artist_id", "user_id", to_month_start("ms").alias("play_month"))
        .agg(
            F.sum("plays").alias("plays"),
            F.sum(when(is_paid(), col("plays")).otherwise(0)).alias("paid_plays"),
            F.sum(col("plays") * col("duration")).alias("seconds_played"),
        )
        .withColumn(
            "first_month",
            F.min("play_month").over(Window.partitionBy("artist_id", "user_id")),
        )
    )
    return per_listener.groupBy("artist_id", "play_month").agg(
        *[
            F.sum(metric).alias(metric)
            for metric in ("plays", "paid_plays", "seconds_played")
        ],
        count_if(is_non_empty("user_id")).alias("listeners"),
        count_if(
            is_non_empty("user_id") & (col("first_month") == col("play_month"))
        ).alias("new_listeners"),
    )


def rank_artists_by_location(
    events: DataFrame, songs: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the most played artists per listener location; ``lift`` is the ratio of local to overall play share."""
    counts, metrics = materialize_with_metrics(
        build_weighted_plays(events.filter(is_non_empty("location")), songs)
        .groupBy("location", "artist_id")
        .agg(F.sum("plays").alias("plays")),
        all_plays=F.sum("plays"),
    )
    top_artists = top_per_group(
        counts, ["location"], [desc("plays"), "artist_id"], limit, "artist_rank"
    )
    for key in ("location", "artist_id"):
        top_artists = skew_join(
            top_artists,
            counts.groupBy(key).agg(F.sum("plays").alias(f"{key}_plays")),
            key,
        )
    local_share = col("plays") / col("location_plays")
    overall_share = col("artist_id_plays") / lit(metrics["all_plays"])
    return top_artists.select(
        "location",
        "artist_rank",
        "artist_id",
        "plays",
        local_share.alias("local_share"),
        (local_share / overall_share).alias("lift"),
    )


def find_similar_artists(
    events: DataFrame, songs: DataFrame, limit: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return the most similar artists for each artist, by Jaccard similarity of their listener sets."""
    plays = build_weighted_plays(events, songs).filter(is_non_empty("user_id"))
    neighbours = top_jaccard_neighbours(
        plays.selectExpr("artist_id AS item", "user_id AS member"), limit, min_shared
    )
    return neighbours.toDF(
        "artist_id",
        "similar_rank",
        "similar_artist_id",
        "shared_listeners",
        "similarity",
    )


def find_nearby_artists(
    songs: DataFrame, limit: int = 5, max_km: float = 50.0
) -> DataFrame:
    """Return the nearest neighbours of each artist with valid coordinates, using their most frequent coordinates."""
    artist_locations = (
        songs.filter(is_valid_coordinate("artist_latitude", "artist_longitude"))
        .selectExpr(
            "artist_id AS id",
            "artist_latitude AS latitude",
            "artist_longitude AS longitude",
        )
        .groupBy("id", "latitude", "longitude")
        .count()
        .groupBy("id")
        .agg(F.min(struct(-col("count"), "latitude", "longitude")).alias("home"))
        .select("id", "home.latitude", "home.longitude")
    )
    return nearest_neighbours(artist_locations, limit, max_km).toDF(
        "artist_id", "near_rank", "near_artist_id", "distance_km"
    )
