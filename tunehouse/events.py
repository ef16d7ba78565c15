"""Shared views of the staged event log. All support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tunehouse.functions.columns import fingerprint
from tunehouse.functions.epoch import is_epoch_ms, to_timestamp
from tunehouse.functions.text import is_non_empty

# Values that the app writes to the log.
LISTEN_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
FREE_LEVEL = "free"
PAID_LEVEL = "paid"

SESSION_KEY = ("user_id", "session_id")

_WAREHOUSE_NAMES = {
    "firstname": "first_name",
    "iteminsession": "item_in_session",
    "lastname": "last_name",
    "sessionid": "session_id",
    "useragent": "user_agent",
    "userid": "user_id",
}


def is_listen() -> Column:
    """Check whether the event marks the start of a track."""
    return col("page") == LISTEN_PAGE


def is_paid() -> Column:
    """Check whether the user was on the paid tier at event time."""
    return col("level") == PAID_LEVEL


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events on all columns and return only ``columns``.

    The remaining columns are replaced by a hash fingerprint to reduce shuffle size.
    """
    return (
        events.select(*columns, fingerprint(events.columns).alias("_event"))
        .distinct()
        .drop("_event")
    )


def with_warehouse_names(events: DataFrame) -> DataFrame:
    """Rename staging columns to match the derived tables, e.g. ``userid`` to ``user_id``."""
    return events.withColumnsRenamed(_WAREHOUSE_NAMES)


def get_timestamped_events(events: DataFrame) -> DataFrame:
    """Return events with a valid timestamp, parsed into ``ms``, using warehouse column names."""
    return (
        with_warehouse_names(events)
        .filter(is_epoch_ms("ts"))
        .withColumn("ms", col("ts").try_cast("bigint"))
    )


def user_events(events: DataFrame) -> DataFrame:
    """Return the timestamped events of logged-in users."""
    return get_timestamped_events(events).filter(is_non_empty("user_id"))


def get_session_events(events: DataFrame) -> DataFrame:
    """Return user events with a session ID. IDs are not unique across users, hence the composite ``SESSION_KEY``."""
    return user_events(events).filter(col("session_id").isNotNull())


def user_state(time_col: str) -> Column:
    """Build a struct of user attributes whose maximum is the user's latest state.

    Structs sort by time first. The attributes break ties, so the result is independent of arrival order.
    """
    return struct(time_col, "level", "first_name", "last_name", "gender")


def current_users(events: DataFrame) -> DataFrame:
    """Return one row per user, taking all attributes and ``updated_at`` from their latest event."""
    latest = (
        user_events(events)
        .groupBy("user_id")
        .agg(F.max(user_state("ms")).alias("state"))
    )
    return latest.select(
        "user_id",
        "state.first_name",
        "state.last_name",
        "state.gender",
        "state.level",
        to_timestamp("state.ms").alias("updated_at"),
    )
