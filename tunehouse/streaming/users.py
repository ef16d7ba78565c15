"""The latest record for each user, kept up to date from the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tunehouse.events import user_events, user_state
from tunehouse.functions.epoch import to_timestamp
from tunehouse.schema import USERS
from tunehouse.storage import TableSpec, Warehouse
from tunehouse.streaming.batches import upsert_batch, build_foreach_batch_writer

# May store several unmerged rows per user; read it through `live_users`.
LIVE_USERS = TableSpec(
    "live_users",
    {
        **USERS.columns,
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "events": "bigint",
    },
)


def track_users(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each micro-batch into the users table, writing rows only for the users in that batch."""
    updates_df = user_events(events).select(
        *USERS.columns,
        to_timestamp("ms").alias("first_seen"),
        to_timestamp("ms").alias("last_seen"),
        lit(1).alias("events"),
    )
    return build_foreach_batch_writer(
        updates_df,
        warehouse,
        LIVE_USERS,
        lambda batch: upsert_batch(
            warehouse.table(LIVE_USERS), batch, _merge_user_records
        ),
    )


def live_users(warehouse: Warehouse) -> DataFrame:
    """Return one row per user with their latest attributes, first and last seen timestamps, and event count."""
    return _merge_user_records(warehouse.read(LIVE_USERS))


def _merge_user_records(rows: DataFrame) -> DataFrame:
    users_df = rows.groupBy("user_id").agg(
        F.max(user_state("last_seen")).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("events").alias("events"),
    )
    return users_df.select("*", "latest.*").select(*LIVE_USERS.columns)
