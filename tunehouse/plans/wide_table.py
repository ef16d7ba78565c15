"""Denormalized reporting table of plays with song, artist and current user attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import nullifzero

from tunehouse.events import current_users
from tunehouse.functions.epoch import to_month_start, to_start_time
from tunehouse.operators.joins import salted_join
from tunehouse.plays import match_tracks, filter_valid_listens
from tunehouse.storage import TableSpec

SONGPLAY_WIDE = TableSpec(
    "songplay_wide",
    {
        "play_month": "date",
        "start_time": "timestamp_ntz",
        "user_id": "string",
        "session_id": "string",
        "level": "string",
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "artist_name": "string",
        "duration": "double",
        "release_year": "int",
        "current_level": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
    },
    sort_key="start_time",
    partition_by="play_month",
)


def build_wide_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the denormalized table with exactly one row per play.

    Song and artist attributes come from the matched catalog row, because duplicate rows in the
    dimension tables would cause join fan-out.
    """
    users = current_users(events).selectExpr(
        "user_id", "level AS current_level", "first_name", "last_name", "gender"
    )
    listens = filter_valid_listens(events)
    plays = match_tracks(listens, songs).drop("first_name", "last_name", "gender")
    derived_columns = {
        "play_month": to_month_start("ms"),
        "start_time": to_start_time("ms"),
        "release_year": nullifzero("year"),
    }
    plays_with_users = salted_join(
        plays, users, ["user_id"], "left", estimate_on=listens
    )
    return plays_with_users.withColumns(derived_columns).select(*SONGPLAY_WIDE.columns)
