"""Attribution of each submitted upgrade to the upgrade page views in the preceding hour."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import DataStreamWriter

from tunehouse.events import SUBMIT_UPGRADE_PAGE, UPGRADE_PAGE, user_events
from tunehouse.functions.epoch import HOUR_MS, period_index, to_timestamp, to_week_start
from tunehouse.storage import TableSpec, Warehouse
from tunehouse.streaming.batches import Batch, build_foreach_batch_writer

LOOKBACK_MS = HOUR_MS

UPGRADE_STEPS = TableSpec(
    "upgrade_steps",
    {"week": "date", "user_id": "string", "ms": "bigint", "is_submit": "boolean"},
    partition_by="week",
)

UPGRADE_ATTRIBUTIONS = TableSpec(
    "upgrade_attributions",
    {
        "week": "date",
        "user_id": "string",
        "submitted_at": "timestamp_ntz",
        "views": "bigint",
        "last_view_at": "timestamp_ntz",
    },
    partition_by="week",
)


def track_attributions(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each micro-batch's views and submissions, then recompute attribution for the affected weeks."""
    warehouse.ensure(UPGRADE_ATTRIBUTIONS)
    upgrade_events_df = user_events(
        events.filter(col("page").isin(UPGRADE_PAGE, SUBMIT_UPGRADE_PAGE))
    ).select(
        to_week_start("ms").alias("week"),
        "user_id",
        "ms",
        (col("page") == SUBMIT_UPGRADE_PAGE).alias("is_submit"),
    )

    def process_batch(batch: Batch) -> None:
        steps_table = warehouse.table(UPGRADE_STEPS)
        if not batch.is_in(steps_table):
            steps_table.append(batch.rows, **batch.mark)
        weeks = batch.distinct_values(
            explode(array("week", to_week_start(col("ms") + LOOKBACK_MS)))
        )
        prior_weeks = [week - datetime.timedelta(weeks=1) for week in weeks]
        attributions_df = _attribute_upgrades(
            steps_table.read([*prior_weeks, *weeks])
        ).filter(col("week").isin(weeks))
        warehouse.table(UPGRADE_ATTRIBUTIONS).replace_partitions(attributions_df)

    return build_foreach_batch_writer(
        upgrade_events_df, warehouse, UPGRADE_STEPS, process_batch
    )


def upgrade_attributions(warehouse: Warehouse) -> DataFrame:
    """Return one row per submission, with its attributed view count and latest view time."""
    return warehouse.read(UPGRADE_ATTRIBUTIONS).drop("week")


def _attribute_upgrades(steps_df: DataFrame) -> DataFrame:
    """Attribute views using a running sum per user and hour, avoiding a range join of views to submissions.

    A view counts from its own timestamp, inclusive. It is copied into the next hourly bucket, where it expires.
    """
    deltas_df = (
        steps_df.distinct()
        .withColumn("slot", period_index("ms", LOOKBACK_MS))
        .selectExpr(
            "user_id",
            "is_submit",
            f"""stack(3, slot, ms, int(NOT is_submit), false,
                         slot + 1, ms, 1, true,
                         slot + 1, ms + {LOOKBACK_MS + 1}, -1, true) AS (slot, ms, change, is_carried)""",
        )
        .filter("NOT (is_submit AND is_carried)")
    )
    running_window = Window.partitionBy("user_id", "slot").orderBy("ms")
    running_totals_df = deltas_df.withColumns(
        {
            "views": F.sum("change").over(running_window),
            "last_view_ms": F.max(when(col("change") == 1, col("ms"))).over(
                running_window
            ),
        }
    )
    return running_totals_df.filter("is_submit").select(
        to_week_start("ms").alias("week"),
        "user_id",
        to_timestamp("ms").alias("submitted_at"),
        "views",
        when(col("views") > 0, to_timestamp("last_view_ms")).alias("last_view_at"),
    )
