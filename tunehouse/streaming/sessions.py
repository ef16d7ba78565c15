"""Sessionization of listens by inactivity gap. A late listen can extend a stored session or merge two."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tunehouse.events import is_listen, is_paid, user_events
from tunehouse.functions.epoch import MINUTE_MS, period_index, to_timestamp
from tunehouse.storage import TableSpec, Warehouse
from tunehouse.streaming.batches import Batch, upsert_batch, build_foreach_batch_writer

# A gap longer than this between two listens ends the session.
SESSION_GAP_MS = 30 * MINUTE_MS

# Stores partial sessions from each micro-batch; read it through `listening_sessions`.
LISTENING_SESSIONS = TableSpec(
    "listening_sessions",
    {
        "user_id": "string",
        "first_ms": "bigint",
        "last_ms": "bigint",
        "listens": "bigint",
        "paid_listens": "bigint",
    },
)


def track_sessions(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Treat every listen as a single-event session, then merge and upsert the sessions in each micro-batch."""
    listens_df = user_events(events.filter(is_listen())).select(
        "user_id",
        col("ms").alias("first_ms"),
        col("ms").alias("last_ms"),
        lit(1).alias("listens"),
        when(is_paid(), 1).otherwise(0).alias("paid_listens"),
    )

    def process_batch(batch: Batch) -> None:
        upsert_batch(warehouse.table(LISTENING_SESSIONS), batch, _merge_sessions)

    return build_foreach_batch_writer(
        listens_df, warehouse, LISTENING_SESSIONS, process_batch
    )


def listening_sessions(warehouse: Warehouse) -> DataFrame:
    """Return one row per user and session, with the timestamps of its first and last listen."""
    return _merge_sessions(warehouse.read(LISTENING_SESSIONS)).select(
        "user_id",
        to_timestamp("first_ms").alias("started_at"),
        to_timestamp("last_ms").alias("ended_at"),
        "listens",
        "paid_listens",
    )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    aggregations = [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("listens").alias("listens"),
        F.sum("paid_listens").alias("paid_listens"),
    ]
    # Spans that start in the same half-hour bucket always merge. Pre-aggregating them before the shuffle
    # limits the window's input to 48 rows per day, even for the most active user.
    bucketed_df = spans.groupBy(
        "user_id", period_index("first_ms", SESSION_GAP_MS).alias("slot")
    ).agg(*aggregations)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end_ms = F.max("last_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "after_pause", col("first_ms") - previous_end_ms > SESSION_GAP_MS
        )
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(*aggregations)
        .drop("session")
    )
