"""Tests that compaction, erasure, rollback and repair change only targeted data, recover, and allow later loads.

All input lines, including the malformed ones, are synthetic.
"""

import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.support import rows
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.failures import Crash, crash_at_commit
from tests.support.rows import event, song
from tunehouse.functions.epoch import WEEK_MS
from tunehouse.maintenance import compaction, incremental, queries, removal, repairs
from tunehouse.plans import build, diff, star, views
from tunehouse.plans.staging import load_staging
from tunehouse.quality.conversions import TYPED_EVENTS, cast_events
from tunehouse.schema import (
    ALL_TABLES,
    LIVE_SONGPLAY,
    LIVE_TIME,
    LOAD_ERRORS,
    SONGPLAY,
    SONGPLAY_REJECTS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
)
from tunehouse.sources.delivery import Delivery
from tunehouse.sources.inputs import INPUT_TABLES, LOG_LINES, SONG_LINES
from tunehouse.storage import TableSpec
from tunehouse.streaming import attribution, ingest, sessions, users
from tunehouse.streaming.batches import run_available_now

NUMBERS_SPEC = TableSpec(
    "numbers", {"value": "bigint"}, sort_key="value", sort_per_file=True
)


def assert_star_matches_staging(warehouse):
    stored = star.Star.stored(warehouse)
    derived = star.Star.derived(*map(warehouse.read, STAGING_TABLES))
    for name in vars(stored):
        assert_same_rows(
            getattr(stored, name).drop("songplay_id"), getattr(derived, name)
        )


def versions(warehouse):
    return [warehouse.table(spec).version for spec in ALL_TABLES]


def test_compaction_respects_target_size_and_skips_large_files(spark, warehouse):
    table = warehouse.ensure(NUMBERS_SPEC)
    target_bytes = 50_000
    for seed, row_count in enumerate([5000, *[1000] * 10]):
        table.append(
            spark.range(0, row_count, 1, 1).select(
                xxhash64("id", lit(seed)).alias("value")
            )
        )
    with crash_at_commit(NUMBERS_SPEC.name), pytest.raises(Crash):
        compaction.compact(warehouse, NUMBERS_SPEC, target_bytes)
    assert warehouse.table(NUMBERS_SPEC).files() == table.files()

    unreferenced = compaction.compact(warehouse, NUMBERS_SPEC, target_bytes)
    compacted, (large_file, *_) = warehouse.table(NUMBERS_SPEC), table.files()
    assert (
        len(compacted.files()) == 3
        and large_file in compacted.files()
        and len(unreferenced) == 10 + 1
    )
    for actual_df, expected_df in zip(compacted.split_at(5), table.split_at(5)):
        assert_same_rows(actual_df, expected_df)
    compaction.compact(warehouse, NUMBERS_SPEC, target_bytes)
    assert warehouse.table(NUMBERS_SPEC).version == compacted.version


def test_stale_star_schema_catches_up_after_compaction(spark, warehouse):
    incremental.merge_delivery(
        warehouse,
        rows.make_delivery(spark, [event(), event(WEEK_MS, song="Jig")], [song()]),
    )
    next_delivery = rows.make_delivery(
        spark, [event(1000)], [song(song_id="S2", title="Jig")]
    )
    for feed in (next_delivery.events, next_delivery.songs):
        load_staging(warehouse, feed)
        compaction.compact(warehouse, feed.target)
    assert [len(warehouse.table(spec).files()) for spec in STAGING_TABLES] == [2, 1]
    assert_same_rows(
        incremental.catch_up_songplay(warehouse).select("origin"),
        [("new_event",), ("late_song",)],
    )


def test_erasure_resumes_after_crash_and_songplay_ids_are_not_reused(spark, warehouse):
    event_rows = [
        event(),
        event(userid="8"),
        event(level="paid"),
        event(sessionid=None),
        event(userid="77"),
    ]
    malformed = [
        '{"userId" : 7, cut',
        '{"userId":"7" cut',
        '{"userId":77, cut',
        '{"userId":"7 " cut',
    ]
    build.build_warehouse(
        warehouse, rows.make_delivery(spark, event_rows + malformed, [song()])
    )
    other_user_plays = warehouse.read(SONGPLAY).filter("user_id <> '7'").collect()
    requests = rows.values(spark, "userid string", [("7",), ("7",), ("",), (None,)])
    with crash_at_commit(SONGPLAY.name, once_committed=True), pytest.raises(Crash):
        removal.erase_users(warehouse, requests)
    to_purge = tuple(
        urlparse(path).path for path in removal.erase_users(warehouse, requests)
    )

    assert_same_rows(warehouse.read(SONGPLAY), other_user_plays)
    assert_same_rows(warehouse.read(LOAD_ERRORS).select("raw_line"), zip(malformed[2:]))
    remaining = [
        file
        for file in Path(warehouse.location).rglob("part-*.parquet")
        if not str(file).startswith(to_purge)
    ]
    assert not any(
        "7" in row.values()
        for file in remaining
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    versions_before_rerun = versions(warehouse)
    removal.erase_users(warehouse, requests)
    assert versions(warehouse) == versions_before_rerun

    incremental.merge_delivery(
        warehouse, rows.make_delivery(spark, [event(userid="9")], [])
    )
    assert warehouse.read(SONGPLAY).filter("user_id = '9'").first().songplay_id == 4
    assert_star_matches_staging(warehouse)


def test_erasure_covers_all_tables_with_user_data_and_streams_resume(
    spark, warehouse, tmp_path
):
    (source_dir := tmp_path / "arrivals").mkdir()
    stream = spark.readStream.schema(STAGING_EVENTS.ddl).parquet(str(source_dir))

    def ingest_batch(file_name, batch_rows):
        rows.write_parquet(source_dir / file_name, STAGING_EVENTS, batch_rows)
        run_available_now(
            ingest.record_plays(stream, rows.songs(spark, song()), warehouse)
        )
        for job in (
            users.track_users,
            sessions.track_sessions,
            attribution.track_attributions,
        ):
            run_available_now(job(stream, warehouse))

    event_rows = [
        event(),
        event(5000, userid="8"),
        event(),
        event(userid="8"),
        event(page="Submit Upgrade"),
    ]
    ingest_batch("first.parquet", event_rows)
    warehouse.publish(TYPED_EVENTS, cast_events(rows.events(spark, *event_rows)))
    requests = rows.values(spark, "userid string", [("7",), ("08",), ("*",)])
    to_purge = tuple(
        urlparse(path).path for path in removal.erase_users(warehouse, requests)
    )
    ingest_batch("second.parquet", [event(9000, userid="8")])

    files = [
        file
        for file in Path(warehouse.location).rglob("part-*.parquet")
        if not str(file).startswith(to_purge)
    ]
    assert {
        row.get("user_id")
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    } == {"8", 8, None}
    assert_same_rows(
        users.live_users(warehouse).select("user_id", "events"), [("8", 3)]
    )
    assert warehouse.read(LIVE_SONGPLAY).count() == 3
    assert_same_rows(
        warehouse.read(LIVE_TIME), star.time_rows(warehouse.read(LIVE_SONGPLAY))
    )


def test_rollback_removes_file_rows_and_keeps_duplicates_from_other_files(
    spark, warehouse
):
    raw_lines = [rows.event_line(row) for row in (event(), event(sessionid=None))] + [
        "corrupted"
    ]
    log_lines = rows.lines_of("log_data/a", raw_lines) + rows.lines_of(
        "log_data_retry/a", raw_lines
    )
    song_lines = [
        line
        for key in ("song_data/a", "song_data_old/a")
        for line in rows.lines_of(key, [json.dumps(song())])
    ]
    build.build_warehouse(
        warehouse,
        Delivery.from_lines(
            rows.make_dataframe(spark, LOG_LINES, log_lines),
            rows.make_dataframe(spark, SONG_LINES, song_lines),
        ),
    )
    plays = warehouse.read(SONGPLAY).collect()
    prefixes = ["log_data_retry/", "song_data_old/"]
    with crash_at_commit("time"), pytest.raises(Crash):
        removal.roll_back_files(warehouse, prefixes)
    removal.roll_back_files(warehouse, prefixes)

    (play,) = warehouse.read(SONGPLAY).collect()
    assert len(plays) == 4 and play in plays
    assert [
        warehouse.read(spec).count()
        for spec in (*STAGING_TABLES, SONGPLAY_REJECTS, LOAD_ERRORS)
    ] == [2, 1, 1, 1]
    assert_star_matches_staging(warehouse)
    versions_before_rerun = versions(warehouse)
    removal.roll_back_files(warehouse, [*prefixes, "never_loaded/"])
    assert versions(warehouse) == versions_before_rerun


def test_rollback_matches_build_without_rolled_back_files(spark, data_dirs, tmp_path):
    for spec in INPUT_TABLES:
        source = pq.read_table(f"{data_dirs['medium']}/{spec.name}.parquet")
        keys = (
            source["object_key"].to_pylist()
            if spec in (LOG_LINES, SONG_LINES)
            else [""] * len(source)
        )
        filtered = source.filter(
            [not key.startswith(("log_data_retry/", "song_data_old/")) for key in keys]
        )
        pq.write_table(filtered, tmp_path / f"{spec.name}.parquet")
    counts_before = {
        name: count
        for name, count, *_ in run_reference_sql("warehouse_build", data_dirs["medium"])
    }
    expected = [
        (name, counts_before[name], *metrics, 0)
        for name, *metrics in run_reference_sql("warehouse_build", str(tmp_path))
    ]
    assert all(count > remaining for _, count, remaining, *_ in expected)
    assert_same_rows(queries.load_rollback(spark, data_dirs["medium"]), expected)


def test_repaired_lines_load_once_despite_repeated_rejections_and_replays(
    spark, warehouse
):
    records = [
        song(title="a" + "é" * 200, year="soon"),
        song(song_id=None, year="soon"),
        "corrupted",
    ]
    delivery = rows.make_delivery(spark, [event(song="x" * 300)] * 2, records)
    for feed in (delivery.events, delivery.songs, delivery.songs):
        load_staging(warehouse, feed, max_errors=None)
    with crash_at_commit(STAGING_SONGS.name), pytest.raises(Crash):
        repairs.replay_quarantine(warehouse)
    repairs.replay_quarantine(warehouse)
    outcomes = repairs.replay_quarantine(warehouse).filter(
        "target_table = 'staging_songs'"
    )

    truncated = "a" + "é" * 127
    assert_same_rows(warehouse.read(STAGING_SONGS), [song(title=truncated).values()])
    assert_same_rows(
        warehouse.read(STAGING_EVENTS), [event(song="x" * 256).values()] * 2
    )
    assert_same_rows(
        outcomes.select("line_no", "outcome", "loaded_value"),
        [
            (1, "loaded", truncated),
            (1, "loaded", None),
            (2, "rejected", None),
            (2, "rejected", None),
            (3, "rejected", None),
        ],
    )
    build.build_warehouse(
        warehouse, rows.make_delivery(spark, [], [song(), song(year="later")])
    )
    assert_same_rows(
        repairs.replay_quarantine(warehouse).select("line_no", "outcome"),
        [(2, "loaded")],
    )


def test_sql_reads_latest_commit_and_ignores_uncommitted_writes(spark, warehouse):
    def query_counts():
        return views.run_sql(
            warehouse,
            "SELECT count(TS), (SELECT count(*) FROM load_errors) FROM Staging_Events",
        ).first()

    build.reset_warehouse(warehouse)
    feed = rows.make_delivery(spark, [event(), "corrupted"], []).events
    load_staging(warehouse, feed, max_errors=1)
    warehouse.table(STAGING_EVENTS).write(rows.events(spark, event()))
    assert query_counts() == (1, 1)
    load_staging(warehouse, feed, max_errors=1)
    assert query_counts() == (2, 2)
    assert views.run_sql(warehouse, "SELECT * FROM staging_events").columns == list(
        STAGING_EVENTS.columns
    )
    assert diff.compare_warehouses(warehouse, warehouse).isEmpty()
