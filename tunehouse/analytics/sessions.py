"""App session reports: activity summaries and concurrent sessions per account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct

from tunehouse.events import (
    SESSION_KEY,
    deduplicate_events,
    is_listen,
    get_session_events,
)
from tunehouse.functions.epoch import HOUR_MS, period_index, to_timestamp
from tunehouse.functions.text import digits_to_bigint, empty_to_null
from tunehouse.operators.sequences import running_total
from tunehouse.storage.scratch import materialize


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each session: start and end times, listens, entry and exit pages, and sequence number gaps."""
    first_event = F.min(struct("ms", "page"))
    last_event = F.max(struct("ms", "page"))
    return (
        get_session_events(
            deduplicate_events(
                events, "userid", "sessionid", "ts", "page", "iteminsession"
            )
        )
        .withColumn("item", digits_to_bigint("item_in_session", 9))
        .groupBy(*SESSION_KEY)
        .agg(
            to_timestamp(first_event["ms"]).alias("started_at"),
            to_timestamp(last_event["ms"]).alias("ended_at"),
            count("*").alias("events"),
            count_if(is_listen()).alias("listens"),
            first_event["page"].alias("entry_page"),
            last_event["page"].alias("exit_page"),
            expr("coalesce(max(item) + 1 - count(DISTINCT item), 0) AS lost_events"),
        )
    )


def find_overlapping_sessions(events: DataFrame) -> DataFrame:
    """Find users whose sessions overlap in time; pairs from different locations suggest a shared account.

    A sweep line counts pairs without a self-join: each new session overlaps exactly the sessions
    open when it starts. The sweep has three scopes per user: ``all`` sessions, sessions with a
    location (``located``), and sessions per location (``local``). ``distant_pairs`` is the
    ``located`` pair count minus the ``local`` pair count.
    """
    sessions = (
        get_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ms").alias("first"),
            F.max("ms").alias("last"),
            F.min(empty_to_null("location")).alias("location"),
        )
    )
    partition_cols = ["user_id", "scope", "place"]
    deltas = materialize(
        sessions.selectExpr(
            "*",
            "stack(3, 'all', '', 'located', '', 'local', location) AS (scope, place)",
        )
        .filter("scope = 'all' OR location IS NOT NULL")
        .selectExpr(*partition_cols, "stack(2, first, 1, last + 1, -1) AS (ms, step)")
        .groupBy(*partition_cols, "ms")
        .agg(expr("count_if(step = 1) AS opened"), F.sum("step").alias("change"))
    )
    open_counts = running_total(
        deltas, partition_cols, ["ms"], period_index("ms", HOUR_MS), "change", "open"
    )
    return (
        open_counts.withColumn(
            "pairs", expr("opened * (open - opened) + opened * (opened - 1) div 2")
        )
        .groupBy("user_id")
        .agg(
            expr("sum(opened) FILTER (WHERE scope = 'all') AS sessions"),
            expr("sum(pairs) FILTER (WHERE scope = 'all') AS overlapping_pairs"),
            expr(
                "sum(CASE scope WHEN 'located' THEN pairs WHEN 'local' THEN -pairs ELSE 0 END) AS distant_pairs"
            ),
            F.max("open").alias("max_concurrent"),
        )
        .filter("overlapping_pairs > 0")
    )
