"""Incremental, idempotent loading of a delivery into an existing warehouse.

Only rows not already in staging are appended to it. Each derived table records its source table
versions in the same commit as its rows, and resumes from those versions. A run can therefore be
interrupted at any point and then retried or followed by another delivery. Reads of the staged
events are limited to the days affected by the delivery.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tunehouse.events import is_listen
from tunehouse.operators.joins import skew_join, union_all
from tunehouse.plans import star
from tunehouse.plans.staging import (
    extract_valid_rows,
    event_date,
    record_loaded_files,
    read_staged_days,
    get_week_partitions,
)
from tunehouse.schema import (
    ARTIST,
    SONG,
    SONGPLAY,
    SONGPLAY_REJECTS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from tunehouse.session import run_concurrently
from tunehouse.sources.delivery import Delivery
from tunehouse.storage import Table, TableSpec, Warehouse
from tunehouse.storage.scratch import materialize

# Index of the days on which each track was played, keyed by a hash of title and artist name.
TRACK_DAYS = TableSpec("track_days", {"track": "bigint", "event_date": "date"})

# About 100 MB as a hash table.
_MAX_BROADCAST_HASHES = 2_000_000


def merge_delivery(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Merge a delivery into all seven tables and return each table's previous and added row counts."""
    snapshots = [warehouse.ensure(spec) for spec in WAREHOUSE_TABLES]
    add_plays(warehouse, delivery)
    catch_up_dimensions(warehouse)

    def count_rows(snapshot: Table) -> DataFrame:
        existing, added = warehouse.table(snapshot.spec).split_at(snapshot.version)
        rows = existing.selectExpr("false AS is_new").unionByName(
            added.selectExpr("true AS is_new")
        )
        return rows.selectExpr(
            f"'{snapshot.spec.name}' AS table_name",
            "count_if(NOT is_new) AS rows_before",
            "count_if(is_new) AS rows_added",
        )

    return union_all(map(count_rows, snapshots))


def add_plays(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Merge a delivery into staging, then append and return its plays as in :func:`catch_up_songplay`."""
    events, songs = extract_valid_rows(warehouse, delivery.events, delivery.songs)
    merges = [
        (merge_events, events, delivery.events),
        (merge_songs, songs, delivery.songs),
    ]
    jobs = [
        partial(merge, warehouse, df, **record_loaded_files(warehouse, feed))
        for merge, df, feed in merges
    ]
    run_concurrently(warehouse.spark, jobs)
    return catch_up_songplay(warehouse)


def merge_events(warehouse: Warehouse, delivered: DataFrame, **notes) -> DataFrame:
    """Deduplicate the delivered events on all columns and append those not already in staging.

    ``delivered`` comes from :func:`extract_valid_rows`. Returns per-file counts of events that were
    already staged, were inserted, or duplicate one from the same or an earlier file of the delivery.
    """
    table = warehouse.existing(STAGING_EVENTS)
    columns = list(STAGING_EVENTS.columns)

    # Read only the delivery's days. The number of distinct dates is bounded, so they are safe to collect.
    days = delivered.agg(collect_set(event_date())).first()[0]
    event = struct(*columns).alias("event")
    staged = _find_duplicate_candidates(
        read_staged_days(table, days), delivered
    ).select(event, lit(True).alias("is_staged"))
    new_events = (
        union_all([delivered.select(event, "object_key"), staged])
        .groupBy("event")
        .agg(
            F.min("object_key").alias("first_file"), count("is_staged").alias("staged")
        )
        .filter("staged = 0")
    )
    draft = table.write(new_events.selectExpr("event.*", "first_file AS object_key"))
    table.append(draft, **notes)

    event_counts = delivered.groupBy(event, "object_key").agg(
        count("*").alias("copies")
    )
    inserted = table.preview(draft).select(event, col("object_key").alias("first_file"))
    return (
        skew_join(event_counts, inserted, "event", "left")
        .groupBy("object_key")
        .agg(
            F.sum("copies").alias("accepted"),
            expr("sum(IF(first_file IS NULL, copies, 0)) AS already_staged"),
            expr("count_if(first_file = object_key) AS inserted"),
        )
        .withColumn("repeated", expr("accepted - already_staged - inserted"))
    )


def merge_songs(warehouse: Warehouse, delivered: DataFrame, **notes) -> None:
    """Append the distinct delivered catalogue records whose song id is not already in staging."""
    table = warehouse.existing(STAGING_SONGS)
    records = delivered.groupBy(*STAGING_SONGS.columns).agg(
        F.min("object_key").alias("object_key")
    )
    table.append(
        skew_join(
            records, table.read().select("song_id").distinct(), "song_id", "left_anti"
        ),
        **notes,
    )


def catch_up_songplay(warehouse: Warehouse) -> DataFrame:
    """Append and return the plays derived from newly staged rows, continuing the existing id sequence.

    ``origin`` is 'new_event' for a play from a new event, and 'late_song' for a play from a
    previously processed event that matches a late-arriving song.
    """
    events = warehouse.existing(STAGING_EVENTS)
    songs = warehouse.existing(STAGING_SONGS)
    songplay = warehouse.ensure(SONGPLAY)
    quarantine = warehouse.ensure(SONGPLAY_REJECTS)
    track_days = _refresh_track_days(warehouse, events)

    def get_pending_pairs(target: Table) -> DataFrame:
        processed_version = _get_processed_version(target, events)
        _, new_events = events.split_at(processed_version, hidden=True)
        _, new_songs = songs.split_at(
            _get_processed_version(target, songs), hidden=True
        )
        old_events = _find_prior_listen_candidates(
            events,
            processed_version,
            track_days if processed_version else track_days.limit(0),
            new_songs,
        )
        new_event_pairs = star.match_events_to_songs(
            new_events, songs.read(hidden=True)
        ).withColumn("origin", lit("new_event"))
        late_song_pairs = star.match_events_to_songs(old_events, new_songs).withColumn(
            "origin", lit("late_song")
        )
        return new_event_pairs.unionByName(late_song_pairs)

    facts, rejects = star.write_plays(
        songplay, quarantine, get_pending_pairs(songplay), star.next_id(songplay)
    )
    previous_versions = songplay.notes.get("derived_from")
    current_versions = {table.spec.name: table.version for table in (events, songs)}
    if not previous_versions:
        quarantine.replace(rejects, derived_from=current_versions)
    elif quarantine.notes.get("derived_from") == previous_versions:
        quarantine.append(rejects, derived_from=current_versions)
    else:
        # An earlier run stopped between the two commits, so the quarantine has some of these rejects already.
        quarantine.append(
            star.get_rejected_pairs(get_pending_pairs(quarantine)),
            derived_from=current_versions,
        )
    songplay.append(facts, derived_from=current_versions)
    return songplay.preview(facts).drop(*SONGPLAY.hidden)


def catch_up_dimensions(warehouse: Warehouse) -> None:
    """Incrementally load the four dimensions from new rows in staging and the fact table."""
    derivations = (
        (USERS, STAGING_EVENTS, star.users_rows),
        (SONG, STAGING_SONGS, star.song_rows),
        (ARTIST, STAGING_SONGS, star.artist_rows),
        (TIME, SONGPLAY, star.time_rows),
    )
    jobs = [
        partial(catch_up, warehouse.ensure(target), warehouse.existing(source), derive)
        for target, source, derive in derivations
    ]
    run_concurrently(warehouse.spark, jobs)


def catch_up(
    target: Table, source: Table, derive: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``derive`` to the ``source`` rows added since the last processed version and append to ``target``."""
    version = _get_processed_version(target, source)
    if version < source.version:
        _, added = source.split_at(version, hidden=True)
        target.append(derive(added), derived_from={source.spec.name: source.version})


def _find_duplicate_candidates(staged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the small set of staged events whose hash matches a delivered event. Only hashes are shuffled."""
    row_hash = xxhash64(*STAGING_EVENTS.columns)
    staged_hashes, delivered_hashes = (
        df.select(row_hash.alias("mark")).distinct() for df in (staged, delivered)
    )
    return _filter_by_hashes(
        staged,
        row_hash,
        materialize(staged_hashes.join(delivered_hashes, "mark", "left_semi")),
    )


def _filter_by_hashes(
    events: DataFrame, hash_expr: Column, stored_hashes: DataFrame
) -> DataFrame:
    """Semi-join events to the hashes on ``hash_expr``. Small hash sets are broadcast to avoid shuffling events."""
    hashes = stored_hashes.toDF("_hash")
    if hashes.count() <= _MAX_BROADCAST_HASHES:
        hashes = broadcast(hashes)
    return events.join(hashes, hash_expr == col("_hash"), "left_semi")


def _refresh_track_days(warehouse: Warehouse, events: Table) -> DataFrame:
    """Update and return the index of all staged listens, rebuilding it if staging was reset."""
    index = warehouse.table(TRACK_DAYS)
    if index.notes.get("derived_from", {}).get(events.spec.name, 0) < events.begun_in:
        index.drop()
        index.create()
    index_columns = xxhash64("song", "artist").alias("track"), "event_date"
    catch_up(
        index,
        events,
        lambda added: added.filter(is_listen()).select(*index_columns).distinct(),
    )
    return index.read()


def _find_prior_listen_candidates(
    events: Table, version: int, track_days: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return events up to ``version`` that may be listens of ``songs``, reading only days that match the index."""
    tracks = songs.select(xxhash64("title", "artist_name").alias("track"))
    entries = track_days.join(tracks, "track", "semi")
    days_by_track = materialize(
        entries.groupBy("track").agg(collect_set("event_date").alias("days"))
    )
    days = (
        days_by_track.select(explode("days").alias("day"))
        .agg(collect_set("day"))
        .first()[0]
    )
    candidates = events.split_at(version, get_week_partitions(days), hidden=True)[
        0
    ].filter(col("event_date").isin(days))
    return (
        _filter_by_hashes(
            candidates, xxhash64("song", "artist"), days_by_track.select("track")
        )
        if days
        else candidates
    )


def _get_processed_version(target: Table, source: Table) -> int:
    version = target.notes.get("derived_from", {}).get(source.spec.name, 0)
    if not version and target.paths:
        raise RuntimeError(
            f"{target.spec.name} was not derived from the stored {source.spec.name}; rebuild it first"
        )
    return version
