"""Daily activity summary, partitioned by date so that an incoming batch rewrites only the affected partitions."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, count_distinct, count_if

from tunehouse.events import is_listen, is_paid, get_timestamped_events
from tunehouse.functions.columns import fingerprint
from tunehouse.functions.epoch import to_date
from tunehouse.functions.text import empty_to_null
from tunehouse.plans.staging import read_staged_days
from tunehouse.schema import STAGING_EVENTS
from tunehouse.storage import TableSpec, Warehouse
from tunehouse.storage.scratch import materialize_with_metrics

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    {
        "event_date": "date",
        "events": "bigint",
        "listens": "bigint",
        "paid_listens": "bigint",
        "active_users": "bigint",
    },
    partition_by="event_date",
)


def build_daily_summary(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the entire summary table from ``events``."""
    warehouse.table(DAILY_SUMMARY).replace(_summarize(_select_summary_inputs(events)))


def refresh_daily_summary(
    warehouse: Warehouse, new_events: DataFrame
) -> list[datetime.date]:
    """Recompute the summary for the dates present in ``new_events``, and return those dates.

    Only those dates are read from staging. Events are deduplicated, so the staging table
    may already contain the new events.
    """
    new_events, metrics = materialize_with_metrics(
        _select_summary_inputs(new_events), days=collect_set("event_date")
    )
    days = sorted(metrics["days"])
    events = _select_summary_inputs(
        read_staged_days(warehouse.existing(STAGING_EVENTS), days)
    ).unionByName(new_events)
    warehouse.existing(DAILY_SUMMARY).replace_partitions(_summarize(events))
    return days


def _select_summary_inputs(events: DataFrame) -> DataFrame:
    """Select the columns the summary needs, plus an event fingerprint for deduplication."""
    fingerprinted = get_timestamped_events(
        events.withColumn("event", fingerprint(list(STAGING_EVENTS.columns)))
    )
    return fingerprinted.select(
        to_date("ms").alias("event_date"), "event", "page", "level", "user_id"
    )


def _summarize(events: DataFrame) -> DataFrame:
    return (
        events.distinct()
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(is_listen()).alias("listens"),
            count_if(is_listen() & is_paid()).alias("paid_listens"),
            count_distinct(empty_to_null("user_id")).alias("active_users"),
        )
    )
