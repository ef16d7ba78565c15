"""Entry points that run maintenance jobs on a data directory: store the initial load, then merge the next delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from tunehouse.maintenance import (
    compaction,
    daily_summary,
    dimensions,
    incremental,
    level_history,
    removal,
    repairs,
)
from tunehouse.operators.joins import union_all
from tunehouse.operators.numbering import number_rows
from tunehouse.plans.build import build_warehouse, rebuild_star
from tunehouse.plans.layout import verify_table
from tunehouse.plans.reports import changes_since, summarize_tables
from tunehouse.plans.staging import extract_valid_rows, load_staging, overwrite_staging
from tunehouse.plans.star import songplay_rows
from tunehouse.schema import (
    SONGPLAY,
    SONGPLAY_REJECTS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
)
from tunehouse.session import run_concurrently
from tunehouse.sources.delivery import Delivery
from tunehouse.sources.inputs import ERASURE_REQUESTS, LOAD_ERROR_LOG, Inputs
from tunehouse.storage import Table, TableSpec, Warehouse

_APPENDS = 8


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return the current row for each user, with its change type."""
    warehouse = Warehouse.fresh(spark)
    dimensions.upsert_users(warehouse, Inputs(spark, data_dir).events)
    return dimensions.upsert_users(
        warehouse,
        *extract_valid_rows(warehouse, Delivery.from_tables(spark, data_dir).events),
    )


def song_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return the current row for each song id, with its change type."""
    warehouse = Warehouse.fresh(spark)
    dimensions.upsert_songs(warehouse, Inputs(spark, data_dir).songs)
    return dimensions.upsert_songs(
        warehouse,
        *extract_valid_rows(warehouse, Delivery.from_tables(spark, data_dir).songs),
    )


def artist_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one row per artist, consolidated from duplicate and conflicting records."""
    artists = dimensions.build_artist_master(Inputs(spark, data_dir).songs)
    return Warehouse.fresh(spark).publish(dimensions.ARTIST_MASTER, artists)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription levels with validity periods, corrected for the delivery's late events."""
    warehouse = Warehouse.fresh(spark)
    level_history.merge_level_history(warehouse, Inputs(spark, data_dir).events)
    (delivered,) = extract_valid_rows(
        warehouse, Delivery.from_tables(spark, data_dir).events
    )
    return level_history.merge_level_history(warehouse, delivered)


def events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the delivery's new events to staging and return per-file reconciliation counts."""
    warehouse = Warehouse.fresh(spark)
    warehouse.table(STAGING_EVENTS).replace(Inputs(spark, data_dir).events)
    (delivered,) = extract_valid_rows(
        warehouse, Delivery.from_tables(spark, data_dir).events
    )
    return incremental.merge_events(warehouse, delivered)


def songplay_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays the delivery adds to an existing fact table, including those for late-arriving songs."""
    warehouse = Warehouse.fresh(spark)
    overwrite_staging(warehouse, *Inputs(spark, data_dir).staged)
    incremental.catch_up_songplay(warehouse)
    return incremental.add_plays(warehouse, Delivery.from_tables(spark, data_dir))


def warehouse_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the delivery into all seven tables and report their previous and added row counts."""
    warehouse = Warehouse.fresh(spark)
    overwrite_staging(warehouse, *Inputs(spark, data_dir).staged)
    rebuild_star(warehouse)
    return incremental.merge_delivery(warehouse, Delivery.from_tables(spark, data_dir))


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily summary with the delivery and return it, flagging the days that were rewritten."""
    warehouse = Warehouse.fresh(spark)
    daily_summary.build_daily_summary(
        warehouse, warehouse.publish(STAGING_EVENTS, Inputs(spark, data_dir).events)
    )
    (delivered,) = extract_valid_rows(
        warehouse, Delivery.from_tables(spark, data_dir).events
    )
    days = daily_summary.refresh_daily_summary(warehouse, delivered)
    return warehouse.read(daily_summary.DAILY_SUMMARY).withColumn(
        "refreshed", col("event_date").isin(days)
    )


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging and fact tables in eight appends each, compact small files, and verify rows and files."""
    warehouse, (events, songs) = Warehouse.fresh(spark), Inputs(spark, data_dir).staged

    def write_and_compact(spec: TableSpec, df: DataFrame) -> tuple[Table, DataFrame]:
        before = warehouse.ensure(spec)
        id_column = spec.identity or "_number"
        numbered = number_rows(df, id_column)
        batches = [
            numbered.filter(col(id_column) % _APPENDS == i).drop("_number")
            for i in range(_APPENDS)
        ]
        for draft in run_concurrently(
            spark, [partial(before.write, batch) for batch in batches]
        ):
            before.append(draft)
        compaction.compact(warehouse, spec)
        after = warehouse.table(spec)
        counts = {
            "surplus_files": sum(
                len(files) - 1 for files in compaction.find_small_files(after)
            ),
            "files_before": len(before.files()),
            "files_after": len(after.files()),
        }
        count_exprs = [f"{count}L AS {name}" for name, count in counts.items()]
        return before, verify_table(after).selectExpr(
            "table_name", "unsorted_files", *count_exprs
        )

    datasets = (
        (STAGING_EVENTS, events),
        (STAGING_SONGS, songs),
        (SONGPLAY, songplay_rows(events, songs)),
    )
    tables, file_stats = zip(
        *run_concurrently(
            spark, [partial(write_and_compact, *dataset) for dataset in datasets]
        )
    )
    changes = changes_since(warehouse, tables).withColumn(
        "changed_rows", expr("lost + gained")
    )
    return changes.drop("lost", "gained").join(union_all(file_stats), "table_name")


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to a warehouse and report counts showing that no other row changed."""
    warehouse = Warehouse.fresh(spark)
    inputs = Inputs(spark, data_dir)
    overwrite_staging(warehouse, *inputs.staged)
    warehouse.publish(LOAD_ERROR_LOG, inputs.read(LOAD_ERROR_LOG))
    rebuild_star(warehouse)
    snapshots = list(
        map(warehouse.table, (*WAREHOUSE_TABLES, SONGPLAY_REJECTS, LOAD_ERROR_LOG))
    )
    removal.erase_users(warehouse, inputs.read(ERASURE_REQUESTS))
    return (
        changes_since(warehouse, snapshots)
        .drop("null_cells", "lost")
        .withColumnRenamed("gained", "altered_rows")
    )


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the delivery, roll back the retry and old files its prefixes matched, and report table statistics."""
    warehouse = Warehouse.fresh(spark)
    build_warehouse(warehouse, Delivery.from_tables(spark, data_dir))
    snapshots = list(map(warehouse.table, WAREHOUSE_TABLES))
    removal.roll_back_files(warehouse, ["log_data_retry/", "song_data_old/"])
    stats = (
        changes_since(warehouse, snapshots)
        .drop("null_cells")
        .join(summarize_tables(warehouse), "table_name")
    )
    return stats.selectExpr(
        "table_name",
        "rows_before",
        "rows_after",
        "null_cells",
        "distinct_keys",
        "gained AS altered_rows",
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, replay the rejected lines that can be repaired, and report the outcome of each load error."""
    warehouse = Warehouse.fresh(spark)
    delivery = Delivery.from_tables(spark, data_dir)
    for feed in (delivery.events, delivery.songs):
        load_staging(warehouse, feed, max_errors=None)
    outcomes = repairs.replay_quarantine(warehouse)
    row_counts = [
        when(col("target_table") == spec.name, warehouse.read(spec).count())
        for spec in STAGING_TABLES
    ]
    return outcomes.withColumn("table_rows", coalesce(*row_counts).cast("bigint"))
