"""Exact hourly counts of events, listens, errors and users, accounting for duplicate and late events."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tunehouse.events import is_listen, get_timestamped_events
from tunehouse.functions.columns import FINGERPRINT_TYPE, fingerprint
from tunehouse.functions.epoch import HOUR_MS, to_date, to_timestamp, to_week_start
from tunehouse.functions.http import is_error_status
from tunehouse.functions.text import is_non_empty
from tunehouse.storage import TableSpec, Warehouse
from tunehouse.streaming.batches import Batch, upsert_batch, build_foreach_batch_writer

_ACTIVITY_KEY = ("hour_start", "level")
_COUNT_COLUMNS = ("events", "listens", "errors", "users")

# Stores partial counts; read it through `hourly_activity`.
HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
)

# Deduplication state: one digest per distinct event, and one per user, hour and level, already counted.
ACTIVITY_DEDUP_STATE = TableSpec(
    "hourly_activity_counted",
    {"week": "date", "day": "date", "digest": FINGERPRINT_TYPE},
    sort_key="day",
    partition_by="week",
)


def track_hourly_activity(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate each micro-batch against the stored state and add the new rows to the hourly counts."""
    warehouse.ensure(ACTIVITY_DEDUP_STATE)

    def process_batch(batch: Batch) -> None:
        state_table = warehouse.table(ACTIVITY_DEDUP_STATE)
        if batch.is_in(state_table):
            return
        batch_dates = batch.distinct_values(struct("week", "day"))
        weeks = {row["week"] for row in batch_dates}
        # Read only the batch's days. The semi-join then limits the stored digests to those in the batch.
        state_df = state_table.read(weeks).filter(
            col("day").isin([row["day"] for row in batch_dates])
        )
        deduplicated_df = batch.rows.distinct()
        seen_digests_df = state_df.select("digest").join(
            deduplicated_df.select("digest"), "digest", "left_semi"
        )
        new_df = deduplicated_df.join(seen_digests_df, "digest", "left_anti")

        # Commit the digests last, so that a retry before then identifies the same rows as new.
        draft = state_table.write(new_df)
        increments = replace(
            batch, rows=state_table.preview(draft).drop("day", "digest")
        )
        upsert_batch(warehouse.table(HOURLY_ACTIVITY), increments, _sum_counts)
        state_table.append(draft, **batch.mark)

    return build_foreach_batch_writer(
        _compute_increments(events), warehouse, HOURLY_ACTIVITY, process_batch
    )


def hourly_activity(warehouse: Warehouse) -> DataFrame:
    """Return distinct event, listen, error and user counts per hour and level."""
    return _sum_counts(warehouse.read(HOURLY_ACTIVITY))


def _compute_increments(events: DataFrame) -> DataFrame:
    """Emit two digest-keyed increments per event: one for the event, and one for its user in that hour and level."""
    timestamped_df = get_timestamped_events(events)
    bucketed_df = timestamped_df.withColumns(
        {"week": to_week_start("ms"), "hour_start": to_timestamp("ms", HOUR_MS)}
    )

    def build_increment(dedup_key: list[str], **conditions: Column) -> Column:
        indicators = [
            when(conditions.get(name, lit(False)), 1).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ]
        return struct(fingerprint(dedup_key).alias("digest"), *indicators)

    event_increment = build_increment(
        timestamped_df.columns,
        events=lit(True),
        listens=is_listen(),
        errors=is_error_status("status"),
    )
    user_increment = build_increment(
        ["hour_start", "level", "user_id"], users=is_non_empty("user_id")
    )
    return bucketed_df.select(
        *_ACTIVITY_KEY,
        "week",
        to_date("ms").alias("day"),
        inline(array(event_increment, user_increment))
    )


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_ACTIVITY_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
