"""Dimensions with exactly one row per key, so joining them to plays causes no fan-out."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct, when

from tunehouse.events import current_users, user_state
from tunehouse.functions.geo import is_valid_coordinate
from tunehouse.functions.text import empty_to_null
from tunehouse.schema import ARTIST, SONG, USERS
from tunehouse.storage import Table, TableSpec, Warehouse

CURRENT_USERS = TableSpec(
    "current_users",
    {**USERS.columns, "updated_at": "timestamp_ntz"},
    required=("user_id",),
)
CURRENT_SONGS = TableSpec("current_songs", SONG.columns, required=SONG.required)
ARTIST_MASTER = TableSpec(
    "artist_master",
    {**ARTIST.columns, "name_variants": "bigint", "songs": "bigint"},
    required=ARTIST.required,
)


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert events into the current users table. A late-arriving older event never overwrites a newer row.

    Returns every user after the merge, with ``change``: 'inserted', 'updated' or 'unchanged'.
    """
    table = warehouse.ensure(CURRENT_USERS)
    return _upsert(
        table, current_users(events), "user_id", user_state("updated_at"), greatest
    )


def upsert_songs(warehouse: Warehouse, songs: DataFrame) -> DataFrame:
    """Upsert catalogue records into the current songs table. An incoming song replaces the entire stored row.

    Incoming records are deduplicated by id, keeping the greatest by year, title, artist and duration.
    Returns every song after the merge, with ``change`` as in :func:`upsert_users`.
    """
    attributes = struct("year", "title", "artist_id", "duration")
    updates = (
        songs.groupBy("song_id")
        .agg(F.max(attributes).alias("details"))
        .select("song_id", "details.*")
    )
    return _upsert(
        warehouse.ensure(CURRENT_SONGS), updates, "song_id", attributes, coalesce
    )


def build_artist_master(songs: DataFrame) -> DataFrame:
    """Return one row per artist, with the most frequent name, location and coordinates in their records.

    Empty strings and invalid coordinates are ignored. Ties are broken by the smallest value.
    """
    coordinates = struct(
        col("artist_latitude").alias("latitude"),
        col("artist_longitude").alias("longitude"),
    )
    attributes = {
        "name": empty_to_null("artist_name"),
        "location": empty_to_null("artist_location"),
        "place": when(
            is_valid_coordinate("artist_latitude", "artist_longitude"), coordinates
        ),
    }
    grouping_columns = [*attributes, "song_id"]
    value_counts = (
        songs.withColumns(attributes)
        .groupingSets(
            [["artist_id", column] for column in grouping_columns],
            "artist_id",
            *grouping_columns
        )
        .agg(count("*").alias("votes"))
    )

    def most_frequent(column: str) -> Column:
        return F.min(when(col(column).isNotNull(), struct(-col("votes"), column)))[
            column
        ].alias(column)

    artists = value_counts.groupBy("artist_id").agg(
        *map(most_frequent, attributes),
        count("name").alias("name_variants"),
        count("song_id").alias("songs")
    )
    return artists.select(
        "artist_id", "name", "location", "place.*", "name_variants", "songs"
    )


def _upsert(
    table: Table,
    updates: DataFrame,
    key: str,
    attributes: Column,
    resolve: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge ``updates`` with the table and overwrite it. Both have one row per key, so the join has no skew."""
    stored = table.read().select(key, attributes.alias("stored"))
    joined = stored.join(
        updates.select(key, attributes.alias("delivered")), key, "full"
    )
    change = (
        when(col("stored").isNull(), "inserted")
        .when(col("merged") == col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumn("merged", resolve(col("delivered"), col("stored")))
    draft = table.write(merged.select(key, "merged.*", change.alias("change")))
    table.replace(draft)
    return table.preview(draft)
