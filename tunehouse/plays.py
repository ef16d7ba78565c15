"""Match listens to the song catalog.

Events have no song id, so listens are joined on exact title, artist name and duration. A play is
a listen with a user id, a session id and a valid timestamp, joined to one matching catalog row.
The catalog contains duplicates, so one listen can produce several plays.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tunehouse.events import is_listen, get_timestamped_events
from tunehouse.functions.text import is_finite, to_double
from tunehouse.operators.joins import salted_join, skew_join

TRACK_KEY = ("title", "artist_name", "duration")

# Staging columns that determine whether an event is a play.
LISTEN_COLUMNS = ("page", "userid", "sessionid", "ts", "artist", "song", "length")


def with_track_key(listens: DataFrame) -> DataFrame:
    """Add the track join key to each listen, using the catalog's column names.

    An unparseable length becomes NaN, which no matchable song has. With null, the optimizer would
    add a not-null filter before the join, parsing every length a second time.
    """
    duration = coalesce(to_double("length"), lit(math.nan))
    return listens.withColumns(
        {"title": col("song"), "artist_name": col("artist"), "duration": duration}
    )


def filter_matchable_songs(songs: DataFrame) -> DataFrame:
    """Return the catalog rows with non-null join keys and a finite duration."""
    cleaned = songs.withColumn("duration", when(is_finite("duration"), col("duration")))
    return cleaned.filter(" AND ".join(f"{name} IS NOT NULL" for name in TRACK_KEY))


def match_tracks(
    listens: DataFrame, songs: DataFrame, has_copies: bool = True
) -> DataFrame:
    """Join listens to all rows of ``songs`` with the same track key, splitting skewed keys across tasks.

    Pass ``has_copies=False`` to use a cheaper join when the listens are already aggregated or deduplicated.
    """
    join = salted_join if has_copies else skew_join
    return join(with_track_key(listens), filter_matchable_songs(songs), TRACK_KEY)


def filter_valid_listens(events: DataFrame) -> DataFrame:
    """Return the listens with all values required by the fact table. An empty-string user id is valid."""
    return get_timestamped_events(events).filter(
        is_listen() & col("user_id").isNotNull() & col("session_id").isNotNull()
    )


def build_weighted_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one row per listen, song and artist, with the number of matching catalog rows as its ``plays`` weight.

    Reports sum the weight, which avoids fan-out from duplicate catalog rows.
    """
    return match_tracks(
        filter_valid_listens(events), count_catalog_duplicates(songs)
    ).withColumnRenamed("copies", "plays")


def count_plays(events: DataFrame, songs: DataFrame, **grain: Column) -> DataFrame:
    """Return partial ``plays`` counts by ``song_id``, ``artist_id`` and the event expressions in ``grain``.

    Listens are pre-aggregated by track before the join, so the shuffle scales with the number of
    tracks played rather than events. Callers sum ``plays`` at the grain they need.
    """
    listen_counts = (
        filter_valid_listens(events)
        .withColumns(grain)
        .groupBy("song", "artist", "length", *grain)
        .count()
    )
    matched = match_tracks(
        listen_counts, count_catalog_duplicates(songs), has_copies=False
    )
    return matched.select(
        "song_id", "artist_id", *grain, expr("count * copies AS plays")
    )


def count_catalog_duplicates(songs: DataFrame) -> DataFrame:
    """Count the catalog rows per track key, song id and artist id as ``copies``."""
    return songs.groupBy(*TRACK_KEY, "song_id", "artist_id").agg(
        count("*").alias("copies")
    )
