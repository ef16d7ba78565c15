"""Tests for building, resetting, resuming and rebuilding the warehouse."""

from pathlib import Path

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.rows import event, song
from tunehouse.plans import build, queries, reports
from tunehouse.plans.staging import LoadFailed
from tunehouse.schema import LOAD_ERRORS, SONGPLAY, STAGING_TABLES, WAREHOUSE_TABLES
from tunehouse.storage import TableMissing

# Row counts of the seven tables after loading the delivery fixture once.
EXPECTED_ROW_COUNTS = [3, 2, 2, 3, 2, 2, 2]


@pytest.fixture
def delivery(spark):
    log_rows = [event(), event(), event(page="Home"), "corrupted on purpose"]
    return rows.make_delivery(
        spark, log_rows, [song(), song(song_id="S2", title="Waltz")]
    )


def get_row_counts(warehouse):
    return [
        table.row_count
        for table in reports.summarize_load_progress(warehouse)
        .orderBy("step")
        .collect()
    ]


def versions(warehouse, specs=WAREHOUSE_TABLES):
    return [warehouse.table(spec).version for spec in specs]


def fail_audit_for(table_name):
    return build.LoadChecks(audit=lambda name, new_rows: name != table_name)


def test_reset_creates_seven_empty_tables(spark, data_dirs):
    assert_same_rows(
        queries.warehouse_reset(spark, data_dirs["small"]),
        [
            ("staging_events", 18, 1, "ts", 0),
            ("staging_songs", 10, 2, "artist_id", 0),
            ("songplay", 9, 5, "songplay_id", 0),
            ("users", 5, 1, "user_id", 0),
            ("song", 5, 2, "song_id", 0),
            ("artist", 5, 1, "artist_id", 0),
            ("time", 7, 7, "start_time", 0),
        ],
    )


def test_reset_is_idempotent_and_preserves_unrelated_files(warehouse):
    rows.write_files(Path(warehouse.location), {"users/readme.txt": "keep"})
    build.reset_warehouse(warehouse)
    build.reset_warehouse(warehouse)
    assert_same_rows(
        reports.summarize_tables(warehouse),
        [(spec.name, 0, 0, 0) for spec in WAREHOUSE_TABLES],
    )
    assert Path(warehouse.location, "users/readme.txt").read_text() == "keep"


def test_build_and_rebuild_overwrite_existing_data(warehouse, delivery):
    build.build_warehouse(warehouse, delivery)
    build.build_warehouse(warehouse, delivery)
    staging_versions = versions(warehouse, STAGING_TABLES)
    build.rebuild_star(warehouse)
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
    assert versions(warehouse, STAGING_TABLES) == staging_versions


def test_empty_delivery_builds_empty_tables(spark, warehouse):
    build.build_warehouse(
        warehouse, rows.make_delivery(spark, [], []), build.LoadChecks(strict=True)
    )
    assert get_row_counts(warehouse) == [0] * 7


def test_strict_build_fails_on_malformed_line_and_records_error(warehouse, delivery):
    with pytest.raises(LoadFailed):
        build.build_warehouse(warehouse, delivery, build.LoadChecks(strict=True))
    assert get_row_counts(warehouse) == [0] * 7
    assert [error.err_code for error in warehouse.read(LOAD_ERRORS).collect()] == [
        "malformed"
    ]


def test_append_requires_existing_tables(warehouse, delivery):
    with pytest.raises(TableMissing):
        build.append_delivery(warehouse, delivery)


def test_interrupted_append_resumes_and_keeps_songplay_ids_unique(warehouse, delivery):
    build.build_warehouse(warehouse, delivery)
    existing_plays = warehouse.read(SONGPLAY).collect()
    with pytest.raises(build.AuditFailed):
        build.append_delivery(warehouse, delivery, fail_audit_for("song"))
    build.resume_load(warehouse, delivery)

    plays = warehouse.read(SONGPLAY).collect()
    assert get_row_counts(warehouse) == [6, 4, 2 + 8, 3 + 6, 2 + 4, 2 + 4, 2 + 10]
    assert sorted(play.songplay_id for play in plays) == list(range(10))
    assert set(existing_plays) < set(plays)


@pytest.mark.parametrize("committed", [1, 6])
def test_interrupted_build_resumes_without_rewrites_or_duplicates(
    warehouse, delivery, committed
):
    interrupted = WAREHOUSE_TABLES[committed]
    with pytest.raises(build.AuditFailed):
        build.build_warehouse(warehouse, delivery, fail_audit_for(interrupted.name))
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS[:committed] + [0] * (
        7 - committed
    )
    versions_at_failure = versions(warehouse)
    uncommitted_paths = warehouse.table(interrupted).unused_paths()

    build.resume_load(warehouse, delivery)
    final_versions = versions(warehouse)
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
    assert final_versions[:committed] == versions_at_failure[:committed]
    assert warehouse.read(LOAD_ERRORS).count() == 1
    assert uncommitted_paths and set(uncommitted_paths) <= set(
        warehouse.log(build.JOURNAL).latest["discarded"]
    )

    build.resume_load(warehouse, delivery)
    assert versions(warehouse) == final_versions


def test_resumed_build_matches_uninterrupted_build(spark, data_dirs):
    expected = {
        name: count
        for name, count, *_ in run_reference_sql("warehouse_build", data_dirs["odd"])
    }
    assert_same_rows(
        queries.warehouse_build_resume(spark, data_dirs["odd"]),
        [
            (spec.name, step, 1 + (step > 3), expected[spec.name])
            for step, spec in enumerate(WAREHOUSE_TABLES, 1)
        ],
    )
