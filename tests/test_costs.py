"""Maintenance jobs minimize shuffles and keep tasks small as tables grow. All test data is synthetic."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.sessions import settings
from tests.support.shuffles import measure_shuffle_partitions, measure_shuffle_bytes
from tests.support.stages import rows_read, collect_stage_metrics
from tunehouse.maintenance import compaction, incremental, removal
from tunehouse.plans import build, diff, layout, reports, staging, star
from tunehouse.schema import SONG, SONGPLAY, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from tunehouse.session import overriding
from tunehouse.storage import TableSpec, Warehouse

NOTES_SPEC = TableSpec(
    "notes", {"key": "bigint", "text": "string"}, sort_key="key", sort_per_file=True
)


def notes(spark, count, text_expr="sha2(string(id), 256)"):
    return spark.range(0, count, 1, 8).selectExpr(
        "xxhash64(id) AS key", f"{text_expr} AS text"
    )


def read_keys_per_file(warehouse, spec):
    paths = [
        f"{warehouse.location}/{spec.name}/{file}"
        for file in warehouse.table(spec).files()
    ]
    return [pq.ParquetFile(path).read()[spec.sort_key].to_pylist() for path in paths]


def mark_for_deletion(condition):
    return lambda df: df.withColumn("_goes", expr(condition))


def test_compaction_sorts_without_shuffling_rows(spark, warehouse):
    original_df = warehouse.publish(NOTES_SPEC, notes(spark, 4000))
    assert (
        measure_shuffle_bytes(spark, lambda: compaction.compact(warehouse, NOTES_SPEC))
        == 0
    )
    assert layout.verify_table(warehouse.table(NOTES_SPEC)).select(
        "unsorted_files", "file_count"
    ).first() == (0, 1)
    assert_same_rows(warehouse.read(NOTES_SPEC), original_df)


@pytest.mark.parametrize(
    ("kind", "key", "of_frequent_keys"),
    [
        (
            "bigint",
            "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id % 100 - 50 END",
            [1000, 1010],
        ),
        (
            "string",
            "IF(id = 5, NULL, element_at(array('', 'é', 'ｚ', '🎵', 'Z'), int(id % 5) + 1) || (id % 97))",
            [],
        ),
        # The second of these three hours falls in a DST gap in the session time zone.
        (
            "timestamp_ntz",
            "TIMESTAMP_NTZ '2025-03-09 01:00:00' + INTERVAL 1 MINUTE * (id % 180)",
            [],
        ),
    ],
)
def test_compaction_sorts_large_batch_by_key_range(
    spark, warehouse, kind, key, of_frequent_keys
):
    spec = replace(
        NOTES_SPEC,
        columns={"key": kind, "text": "string", "shelf": "string"},
        partition_by="shelf",
    )
    before = warehouse.ensure(spec)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for _ in range(2):
        before.append(
            spark.range(0, 1500, 1, 2).selectExpr(
                f"{key} AS key", "string(id) AS text", "'a' AS shelf"
            )
        )
    initial_temp_tables = set(checkpoint_dir.glob("*/work-*"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        stages = collect_stage_metrics(
            spark, lambda: compaction.compact(warehouse, spec, rows_per_sort=600)
        )
    *range_stages, merge_stage = sorted(stages, key=lambda stage: stage.rows_written)
    assert (merge_stage.rows_written, merge_stage.memory_bytes) == (3000, 0)
    assert [
        stage.rows_written for stage in range_stages if stage.rows_written > 800
    ] == of_frequent_keys
    assert set(checkpoint_dir.glob("*/work-*")) == initial_temp_tables

    after = warehouse.table(spec)
    assert layout.verify_table(after).select(
        "unsorted_files", "file_count"
    ).first() == (0, 1)
    assert set(map(after.partition_of, after.paths)) == set(
        map(before.partition_of, before.paths)
    )
    for actual_df, expected_df in zip(after.split_at(2), before.split_at(2)):
        assert_same_rows(actual_df, expected_df)


def test_large_compacted_file_is_splittable_and_written_without_sort(spark, warehouse):
    warehouse.publish(NOTES_SPEC, notes(spark, 600_000, "md5(string(id))"))
    stages = collect_stage_metrics(
        spark, lambda: compaction.compact(warehouse, NOTES_SPEC)
    )
    assert [
        stage.memory_bytes for stage in stages if stage.rows_written == 600_000
    ] == [0]
    (file,) = warehouse.table(NOTES_SPEC).files()
    compacted_file = pq.ParquetFile(f"{warehouse.location}/{NOTES_SPEC.name}/{file}")
    keys = compacted_file.read(["key"])["key"].to_pylist()
    assert compacted_file.num_row_groups > 1 and keys == sorted(keys)


def test_verify_layout_detects_out_of_order_batches_and_nulls(spark, tmp_path):
    keys_per_file = [
        [None, None, None, 1, 1, 2],
        [7],
        [3, 4, 1, 2],
        [1, None],
        [1, 2, None, 3],
    ]
    for file_index, keys in enumerate(keys_per_file):
        rows.write_parquet(
            tmp_path / f"{file_index}.parquet",
            NOTES_SPEC,
            [{"key": key} for key in keys],
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        report = layout.verify_layout(
            spark.read.parquet(str(tmp_path)), NOTES_SPEC
        ).first()
    assert report == ("notes", 17, 5, 1, 7, 4, 3, 5)


def test_changes_since_distinguishes_rewrite_from_update_with_same_row_count(
    spark, warehouse
):
    spec = TableSpec("notes", NOTES_SPEC.columns, identity="key")
    original_df = warehouse.publish(
        spec,
        rows.values(spark, "key bigint, text string", [(0, "a"), (1, "a"), (2, None)]),
    )
    before = warehouse.table(spec)
    for rewritten_df, num_changed in (
        (original_df, 0),
        (original_df.withColumn("key", 2 - col("key")), 2),
    ):
        warehouse.publish(spec, rewritten_df)
        assert_same_rows(
            reports.changes_since(warehouse, [before]),
            [("notes", 3, 3, 2, 1, num_changed, num_changed)],
        )


def test_merge_shuffles_new_events_once_and_skips_unrelated_staged_events(
    spark, warehouse
):
    events = [
        rows.event(step, useragent=Random(step).randbytes(1000).hex())
        for step in range(1200)
    ]
    # These two events differ but have the same hash.
    staged_event = rows.event(firstname="Kim")
    colliding_event = rows.event(gender="Kim")
    warehouse.publish(STAGING_EVENTS, rows.events(spark, *events[:1000], staged_event))
    incoming_df = rows.events(spark, *events[995:], colliding_event).withColumn(
        "object_key", lit("log_data/late.json")
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: incremental.merge_events(warehouse, incoming_df)
        )
        < 2 * 205 * 2000
    )
    assert_same_rows(
        warehouse.read(STAGING_EVENTS),
        rows.events(spark, *events, staged_event, colliding_event),
    )


def test_write_distributed_creates_more_files_for_wide_rows(spark, tmp_path):
    spec = replace(NOTES_SPEC, distribution_key="key")
    for width, num_files in ((10, 1), (1000, 6)):
        source_df = notes(spark, 500, f"repeat('x', {width})")
        stored_df = layout.write_distributed(
            source_df, spec, str(tmp_path / str(width)), bytes_per_file=100_000
        )
        report = layout.verify_layout(stored_df, spec).first()
        assert (
            report.row_count,
            report.split_keys,
            report.unsorted_files,
            report.file_count,
        ) == (500, 0, 0, num_files)


def test_sorted_write_uses_small_input_partitions(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "source")
    notes(spark, 8000, "repeat(sha2(string(id), 256), 128)").write.parquet(
        source_path, compression="none"
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        with overriding(spark, "spark.sql.files.minPartitionNum", "1"):
            stored_df = warehouse.publish(NOTES_SPEC, spark.read.parquet(source_path))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert stored_df.count() == 8000 and len(stored_df.inputFiles()) > 1


def test_late_arriving_song_shuffles_only_matching_historical_events(spark, warehouse):
    events = [
        rows.event(step, useragent=Random(step).randbytes(1000).hex())
        for step in range(500)
    ]
    staging.overwrite_staging(
        warehouse,
        rows.events(spark, *events, rows.event(song="Jig")),
        rows.songs(spark),
    )
    incremental.catch_up_songplay(warehouse)
    warehouse.table(STAGING_SONGS).append(rows.songs(spark, rows.song(title="Jig")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: incremental.catch_up_songplay(warehouse)
            )
            < 50 * 2000
        )
    assert_same_rows(
        warehouse.read(SONGPLAY).select("songplay_id", "song_id"), [(0, "S1")]
    )


def test_sort_and_diff_partitions_scale_with_duplicate_count(spark, warehouse):
    spec = replace(NOTES_SPEC, sort_per_file=False)
    results = []
    before = warehouse.ensure(spec)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        warehouse.publish(
            spec,
            spark.range(0, 1_200_000, 1, 8).selectExpr("id % 3 AS key", "'' AS text"),
        )
        partitions = measure_shuffle_partitions(
            spark,
            lambda: results.append(reports.changes_since(warehouse, [before]).first()),
        )
    assert results == [("notes", 0, 1_200_000, 3, 0, 0, 1_200_000)] and partitions > 1
    assert (
        warehouse.table(spec)
        .read_placed()
        .groupBy("_file")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 1_000_000
    )


def test_large_warehouse_diff_uses_more_partitions_than_session_default(
    spark, tmp_path
):
    old, new = (Warehouse(spark, str(tmp_path / name)) for name in ("old", "new"))
    columns = (
        "string(id) AS song_id",
        "'March' AS title",
        "'A1' AS artist_id",
        "0 AS year",
        "1D AS duration",
    )
    for warehouse, count in ((old, 550_000), (new, 550_001)):
        build.reset_warehouse(warehouse)
        warehouse.publish(SONG, spark.range(count).selectExpr(*columns))
    results = []
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        partitions = measure_shuffle_partitions(
            spark, lambda: results.extend(diff.compare_warehouses(old, new).collect())
        )
    assert results == [("song", "550000", 0, 1, 0, 1)] and partitions > 1


def test_remove_rows_scans_twice_and_preserves_order_nulls_and_duplicates(
    spark, warehouse
):
    spec = replace(NOTES_SPEC, sort_per_file=False)
    columns = (
        "IF(id % 2 = 0, 500, nullif(id % 997, 3)) AS key",
        "nullif(string(id % 5), '0') AS text",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        original_df = warehouse.publish(
            spec, spark.range(0, 60_000, 1, 8).selectExpr(*columns)
        )
    assert (
        rows_read(
            spark,
            lambda: removal.remove_rows(
                warehouse.table(spec), mark_for_deletion("text = '1'")
            ),
        )
        == 2 * 60_000
    )
    assert_same_rows(
        warehouse.read(spec), original_df.filter("text IS DISTINCT FROM '1'")
    )
    keys = [
        -1 if key is None else key
        for file_keys in read_keys_per_file(warehouse, spec)
        for key in file_keys
    ]
    assert keys == sorted(keys)
    for _ in range(2):
        removal.remove_rows(warehouse.table(spec), mark_for_deletion("true"))
    assert warehouse.read(spec).isEmpty()


def test_remove_plays_scans_songplay_and_time_twice(spark, warehouse):
    events = [
        rows.event(step // 3 * 1000, userid=str(step % 100)) for step in range(1000)
    ]
    staging.overwrite_staging(
        warehouse, rows.events(spark, *events, *events), rows.songs(spark, rows.song())
    )
    build.rebuild_star(warehouse)
    expected_df = warehouse.read(SONGPLAY).filter("user_id <> '7'")
    assert (
        rows_read(
            spark,
            lambda: removal.remove_plays(warehouse, mark_for_deletion("user_id = '7'")),
        )
        < 4.5 * 2000
    )
    assert_same_rows(warehouse.read(SONGPLAY), expected_df)
    assert_same_rows(warehouse.read(TIME), star.time_rows(expected_df))


def test_changes_since_counts_each_snapshot_once(spark, warehouse):
    original_df = warehouse.publish(
        NOTES_SPEC, notes(spark, 1000, "nullif(string(id % 2), '0')")
    )
    results = []
    before = [
        warehouse.table(NOTES_SPEC),
        warehouse.ensure(replace(NOTES_SPEC, name="blank")),
    ]
    warehouse.table(NOTES_SPEC).append(original_df)
    assert (
        rows_read(
            spark, lambda: results.append(reports.changes_since(warehouse, before))
        )
        == 2 * 3000
    )
    assert_same_rows(
        *results,
        [("notes", 1000, 2000, 1000, 1000, 0, 1000), ("blank", 0, 0, 0, 0, 0, 0)],
    )


def test_users_build_scans_once_keeps_nulls_and_duplicates_and_splits_skewed_key(
    spark, warehouse
):
    columns = {name: lit(value).cast("string") for name, value in rows.event().items()}
    columns["userid"] = expr("IF(id % 4 > 0, '', nullif(string(id % 500), '8'))")
    columns["level"] = expr("IF(id % 7 = 0, NULL, 'free')")
    columns["object_key"] = expr("IF(id % 3 = 0, NULL, 'log_data/day.json')")
    events_df = spark.range(0, 50_000, 1, 4).withColumns(columns).drop("id")
    staging.overwrite_staging(
        warehouse, events_df, rows.songs(spark, rows.song(title="Jig"))
    )
    # The join with the song catalogue accounts for the other scan.
    assert rows_read(spark, lambda: build.rebuild_star(warehouse)) < 2.1 * 50_000
    assert_same_rows(
        warehouse.table(USERS).read(hidden=True), star.users_rows(events_df)
    )
    keys_per_file = read_keys_per_file(warehouse, USERS)
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys) and max(map(len, keys_per_file)) < keys.count("")


def test_events_without_users_produce_empty_users_table(spark, warehouse):
    users_table = warehouse.table(USERS)
    for events_df in (
        STAGING_EVENTS.empty(spark),
        rows.events(spark, rows.event(userid=None)),
    ):
        assert users_table.preview(star.write_users(users_table, events_df)).isEmpty()
