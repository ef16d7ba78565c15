"""Trending songs: play counts in 24-hour event-time windows that slide every six hours."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from tunehouse.functions.epoch import DAY_MS, HOUR_MS, to_timestamp
from tunehouse.operators.numbering import top_per_group
from tunehouse.plays import count_catalog_duplicates, match_tracks, filter_valid_listens
from tunehouse.storage import TableSpec, Warehouse
from tunehouse.storage.scratch import materialize
from tunehouse.streaming.batches import Batch, upsert_batch, build_foreach_batch_writer

WINDOW_MS = DAY_MS
SLIDE_MS = 6 * HOUR_MS

# Partial counts keyed by the last window containing each play. All songs are kept, as late plays can raise any rank.
WINDOW_PLAYS = TableSpec(
    "window_plays", {"last_start": "bigint", "song_id": "string", "plays": "bigint"}
)


def track_window_plays(
    events: DataFrame, songs: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Add each micro-batch's plays to the stored counts, using a catalogue snapshot materialized once."""
    tracks_df = materialize(count_catalog_duplicates(songs))

    def process_batch(batch: Batch) -> None:
        plays_df = match_tracks(filter_valid_listens(batch.rows), tracks_df)
        counts_df = plays_df.selectExpr(
            f"ms - ms % {SLIDE_MS} AS last_start", "song_id", "copies AS plays"
        )
        upsert_batch(
            warehouse.table(WINDOW_PLAYS), replace(batch, rows=counts_df), _sum_plays
        )

    return build_foreach_batch_writer(events, warehouse, WINDOW_PLAYS, process_batch)


def get_trending_songs(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return the most played songs in each window, including incomplete windows."""
    window_starts = explode(
        sequence(col("last_start") - WINDOW_MS + SLIDE_MS, "last_start", lit(SLIDE_MS))
    )
    windowed_df = warehouse.read(WINDOW_PLAYS).withColumn("start", window_starts)
    counts_df = windowed_df.groupBy(
        to_timestamp("start").alias("window_start"), "song_id"
    ).agg(F.sum("plays").alias("plays"))
    top_songs_df = top_per_group(
        counts_df, ["window_start"], [desc("plays"), "song_id"], limit, "song_rank"
    )
    return top_songs_df.select("window_start", "song_rank", "song_id", "plays")


def _sum_plays(rows: DataFrame) -> DataFrame:
    return rows.groupBy("last_start", "song_id").agg(F.sum("plays").alias("plays"))
