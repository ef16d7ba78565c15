"""Test that streaming jobs handle late events and keep exactly-once semantics after a mid-batch crash."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.failures import crash_at_commit
from tests.support.rows import event, song
from tunehouse.functions.epoch import HOUR_MS, MINUTE_MS
from tunehouse.schema import LIVE_SONGPLAY, LIVE_TIME, LOAD_ERRORS, STAGING_EVENTS
from tunehouse.sources.inputs import LOG_LINES, Inputs
from tunehouse.storage import TableSpec
from tunehouse.streaming import activity, attribution, ingest, sessions, trending, users
from tunehouse.streaming.batches import Batch, upsert_batch, run_available_now
from tunehouse.streaming.replay import replay


def at(offset_ms):
    return rows.MONDAY + datetime.timedelta(milliseconds=offset_ms)


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Return a helper that runs a job on two batches, crashes after ``table`` commits the second, then restarts."""

    def run(job, table, first_batch, second_batch, source_spec=STAGING_EVENTS):
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        stream = spark.readStream.schema(source_spec.ddl).parquet(str(input_dir))
        rows.write_parquet(input_dir / "first.parquet", source_spec, first_batch)
        run_available_now(job(stream))
        rows.write_parquet(input_dir / "second.parquet", source_spec, second_batch)
        with crash_at_commit(table.name, once_committed=True), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            run_available_now(job(stream))
        run_available_now(job(stream))

    return run


def test_lines_are_staged_or_quarantined_exactly_once(warehouse, run_with_crash):
    lines = [
        rows.event_line(event()),
        rows.event_line(event(page="Home")),
        "corrupted on purpose",
        "",
    ]
    first_batch = rows.lines_of("log_data/a", lines)
    second_batch = rows.lines_of("log_data/b", lines * 2)
    run_with_crash(
        lambda stream: ingest.stage_lines(stream, warehouse),
        STAGING_EVENTS,
        first_batch,
        second_batch,
        LOG_LINES,
    )
    assert_same_rows(
        ingest.count_staged_per_file(warehouse),
        [("log_data/a", 2, 1, 1), ("log_data/b", 4, 2, 2)],
    )


def test_streams_sharing_a_sink_recover_from_crash_and_reprocess_after_table_drop(
    spark, warehouse, tmp_path
):
    def run_staging_stream(name):
        stream = spark.readStream.schema(LOG_LINES.ddl).parquet(str(tmp_path / name))
        run_available_now(ingest.stage_lines(stream, warehouse, name=name))

    for name in "ab":
        (tmp_path / name).mkdir()
        lines = rows.lines_of(
            f"log_data/{name}", [rows.event_line(event()), "corrupted on purpose"]
        )
        rows.write_parquet(tmp_path / name / "lines.parquet", LOG_LINES, lines)
    for name, table in (("a", STAGING_EVENTS), ("b", LOAD_ERRORS)):
        with crash_at_commit(table.name, once_committed=True), pytest.raises(
            StreamingQueryException
        ):
            run_staging_stream(name)
    for name in "ba":
        run_staging_stream(name)
    assert [warehouse.read(spec).count() for spec in (STAGING_EVENTS, LOAD_ERRORS)] == [
        2,
        2,
    ]
    warehouse.table(STAGING_EVENTS).drop()
    run_staging_stream("a")
    assert warehouse.read(STAGING_EVENTS).count() == 1


def test_upsert_batch_appends_deltas_and_compacts_at_eight_writes(spark, warehouse):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = warehouse.ensure(TableSpec("totals", {"key": "bigint", "total": "bigint"}))
    retained_path_counts = []
    for batch_id in range(10):
        previous_paths = set(table.paths)
        upsert_batch(
            table,
            Batch(
                spark.sql(f"SELECT {batch_id % 2} AS key, 1 AS total"),
                "stream",
                batch_id,
            ),
            sum_by_key,
        )
        retained_path_counts.append(len(previous_paths & set(table.paths)))
    assert (
        retained_path_counts == [0, 1, 2, 3, 4, 5, 6, 0, 1, 2]
        and table.read().count() == 4
    )
    assert_same_rows(sum_by_key(table.read()), [(0, 5), (1, 5)])


def test_each_songplay_has_one_time_dimension_row(spark, warehouse, run_with_crash):
    def job(stream):
        return ingest.record_plays(stream, rows.songs(spark, song()), warehouse)

    run_with_crash(job, LIVE_SONGPLAY, [event()], [event(), event(-1000)])
    for spec in (LIVE_SONGPLAY, LIVE_TIME):
        assert_same_rows(
            warehouse.read(spec).select("start_time"),
            [(at(0),), (at(0),), (at(-1000),)],
        )


def test_late_event_is_counted_without_overwriting_latest_user_state(
    warehouse, run_with_crash
):
    first_batch = [event(5, level="paid")]
    second_batch = [event(1), event(userid="8")]
    run_with_crash(
        lambda stream: users.track_users(stream, warehouse),
        users.LIVE_USERS,
        first_batch,
        second_batch,
    )
    assert_same_rows(
        users.live_users(warehouse).select(
            "user_id", "level", "first_seen", "last_seen", "events"
        ),
        [("7", "paid", at(1), at(5), 2), ("8", "free", at(0), at(0), 1)],
    )


@pytest.mark.parametrize(
    "table",
    [activity.HOURLY_ACTIVITY, activity.ACTIVITY_DEDUP_STATE],
    ids=lambda spec: spec.name,
)
def test_hourly_activity_deduplicates_events_and_users_across_batches(
    warehouse, run_with_crash, table
):
    second_batch = [
        event(),
        event(1, status="503"),
        event(2, userid="", page="Home"),
        event(level=None),
    ]
    run_with_crash(
        lambda stream: activity.track_hourly_activity(stream, warehouse),
        table,
        [event()],
        second_batch,
    )
    assert_same_rows(
        activity.hourly_activity(warehouse),
        [(at(0), "free", 3, 2, 1, 1), (at(0), None, 1, 1, 0, 1)],
    )


def test_late_listen_merges_sessions_across_week_boundary(warehouse, run_with_crash):
    start_ms = -20 * MINUTE_MS
    end_ms = 40 * MINUTE_MS
    next_start_ms = 70 * MINUTE_MS + 1
    first_batch = [event(start_ms), event(end_ms), event(next_start_ms)]
    second_batch = [event(10 * MINUTE_MS, level="paid")]

    def job(stream):
        return sessions.track_sessions(stream, warehouse)

    run_with_crash(job, sessions.LISTENING_SESSIONS, first_batch, second_batch)
    expected = [
        ("7", at(start_ms), at(end_ms), 3, 1),
        ("7", at(next_start_ms), at(next_start_ms), 1, 0),
    ]
    assert_same_rows(sessions.listening_sessions(warehouse), expected)


def test_late_plays_update_top_song_in_all_four_sliding_windows(
    spark, warehouse, run_with_crash
):
    def job(stream):
        songs_df = rows.songs(spark, song(), song(song_id="S2", title="Jig"))
        return trending.track_window_plays(stream, songs_df, warehouse)

    run_with_crash(
        job,
        trending.WINDOW_PLAYS,
        [event(9), event(9, song="Jig")],
        [event(song="Jig")],
    )
    expected = [(at(-hours * HOUR_MS), 1, "S2", 2) for hours in (0, 6, 12, 18)]
    assert_same_rows(trending.get_trending_songs(warehouse, limit=1), expected)


def test_upgrade_attribution_includes_late_views_from_previous_week(
    warehouse, run_with_crash
):
    submits = [event(page="Submit Upgrade"), event(2 * HOUR_MS, page="Submit Upgrade")]
    views = [
        event(offset_ms, page="Upgrade")
        for offset_ms in (-HOUR_MS - 1, -HOUR_MS, -5, -5)
    ]

    def job(stream):
        return attribution.track_attributions(stream, warehouse)

    run_with_crash(job, attribution.UPGRADE_STEPS, submits, views)
    expected = [("7", at(0), 2, at(-5)), ("7", at(2 * HOUR_MS), 0, None)]
    assert_same_rows(attribution.upgrade_attributions(warehouse), expected)


@pytest.mark.parametrize(
    "files, max_bytes, expected",
    [(1, 10**9, [8] * 3), (6, 10**9, [8] * 3), (6, 1, [4] * 6)],
)
def test_replay_emits_all_rows_across_multiple_micro_batches(
    spark, tmp_path, files, max_bytes, expected
):
    input_dir = tmp_path / "staging_events.parquet"
    input_dir.mkdir()
    for file_index in range(files):
        rows.write_parquet(
            input_dir / f"{file_index}.parquet",
            STAGING_EVENTS,
            [event()] * (24 // files),
        )
    batch_sizes = []
    writer = replay(
        Inputs(spark, str(tmp_path)), STAGING_EVENTS, max_bytes=max_bytes
    ).writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert batch_sizes == expected
