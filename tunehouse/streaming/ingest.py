"""Streaming ingestion of raw lines into staging, and of events into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from tunehouse.events import is_listen
from tunehouse.maintenance.incremental import catch_up
from tunehouse.plans import star
from tunehouse.plans.staging import LoadMetadata, record_load_errors, screen_feed
from tunehouse.plays import TRACK_KEY, filter_matchable_songs
from tunehouse.schema import LIVE_SONGPLAY, LIVE_TIME, LOAD_ERRORS, STAGING_EVENTS
from tunehouse.sources.delivery import Feed
from tunehouse.sources.path_maps import EVENT_MAP, PathMap
from tunehouse.storage import Warehouse
from tunehouse.storage.scratch import materialize
from tunehouse.streaming.batches import Batch, build_foreach_batch_writer


def stage_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    path_map: PathMap = EVENT_MAP,
    name: str = "log_lines",
) -> DataStreamWriter:
    """Stream raw log lines into event staging using the batch load rules, recording errors in the load error table.

    Each stream that writes to the same warehouse needs a unique ``name``.
    """
    warehouse.ensure(LOAD_ERRORS)

    def process_batch(batch: Batch) -> None:
        table = warehouse.table(STAGING_EVENTS)
        if not batch.is_in(table):
            validated = screen_feed(
                warehouse, table, Feed(batch.rows, path_map, STAGING_EVENTS)
            )
            record_load_errors(
                warehouse,
                validated.faults(),
                LoadMetadata(f"{batch.stream}/{batch.number}"),
                batch.stream,
            )
            table.append(validated.draft, **batch.mark)

    return build_foreach_batch_writer(
        lines, warehouse, STAGING_EVENTS, process_batch, name
    )


def count_staged_per_file(warehouse: Warehouse) -> DataFrame:
    """Count the staged rows, staged listens and rejected lines for each source file."""
    staged_df = (
        warehouse.table(STAGING_EVENTS)
        .read(hidden=True)
        .select("object_key", is_listen().alias("is_listen"))
    )
    rejected_df = (
        warehouse.read(LOAD_ERRORS)
        .filter(col("target_table") == STAGING_EVENTS.name)
        .selectExpr("filename AS object_key", "line_number AS rejected_line")
        .distinct()
    )
    return (
        staged_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("object_key")
        .agg(
            count_if(col("rejected_line").isNull()).alias("staged_rows"),
            count_if("is_listen").alias("listens"),
            count("rejected_line").alias("rejected_lines"),
        )
    )


def record_plays(
    events: DataFrame, songs: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Join an event stream to a catalogue snapshot, and append the plays and their time dimension rows.

    The catalogue is reduced to its join keys and IDs once. Micro-batches reuse the batch join and its skew handling.
    """
    warehouse.ensure(LIVE_TIME)
    tracks_df = materialize(
        filter_matchable_songs(songs).select(*TRACK_KEY, "song_id", "artist_id")
    )

    def process_batch(batch: Batch) -> None:
        songplay_table = warehouse.table(LIVE_SONGPLAY)
        if not batch.is_in(songplay_table):
            songplay_table.append(
                star.songplay_rows(batch.rows, tracks_df), **batch.mark
            )
        catch_up(warehouse.table(LIVE_TIME), songplay_table, star.time_rows)

    return build_foreach_batch_writer(events, warehouse, LIVE_SONGPLAY, process_batch)
