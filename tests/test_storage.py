"""Test that table writes are atomic and follow the declared layout."""

import datetime
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import EDGE_CASE_TEXTS
from tests.support.sessions import settings
from tunehouse.plans import export, layout
from tunehouse.storage import CommitConflict, TableExists, TableMissing, TableSpec
from tunehouse.storage.scratch import Workspace, materialize

NOTES_SPEC = TableSpec("notes", {"key": "int", "text": "string"}, required=("key",))


def notes(spark, *records):
    return rows.values(spark, "key int, text string", records)


def read_keys_per_file(df):
    paths = sorted(urlparse(file).path for file in df.inputFiles())
    return [pq.ParquetFile(path).read()["key"].to_pylist() for path in paths]


def test_create_and_drop(warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.drop()
    table.create()
    assert table.read().dtypes == list(NOTES_SPEC.columns.items())
    with pytest.raises(TableExists):
        warehouse.table(NOTES_SPEC).create()
    table.drop()
    with pytest.raises(TableMissing):
        warehouse.read(NOTES_SPEC)


def test_rows_are_invisible_until_committed(spark, warehouse):
    table = warehouse.ensure(NOTES_SPEC)
    pending_write = table.write(notes(spark, (1, "a")))
    assert warehouse.read(NOTES_SPEC).count() == 0
    assert len(table.unused_paths()) == 1
    table.append(pending_write)
    assert warehouse.read(NOTES_SPEC).count() == 1
    assert table.unused_paths() == []


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.publish(NOTES_SPEC, notes(spark, (1, "a")))
    with pytest.raises(Exception, match="required column notes.key is null"):
        warehouse.publish(NOTES_SPEC, notes(spark, (2, "b"), (None, "c")))
    assert_same_rows(warehouse.read(NOTES_SPEC), [(1, "a")])


def test_previous_snapshot_is_readable_and_restorable_after_overwrite(spark, warehouse):
    snapshot_df = warehouse.publish(NOTES_SPEC, notes(spark, (1, "a")))
    assert_same_rows(warehouse.publish(NOTES_SPEC, notes(spark, (2, "b"))), [(2, "b")])
    assert_same_rows(snapshot_df, [(1, "a")])
    warehouse.table(NOTES_SPEC).restore(1)
    assert_same_rows(warehouse.read(NOTES_SPEC), [(1, "a")])


def test_stale_writer_raises_commit_conflict(spark, warehouse):
    writer = warehouse.ensure(NOTES_SPEC)
    stale_writer = warehouse.table(NOTES_SPEC)
    writer.append(notes(spark, (1, "a")))
    with pytest.raises(CommitConflict):
        stale_writer.append(notes(spark, (2, "b")))


def test_reopened_log_returns_latest_commit(warehouse):
    for number in range(1, 20):
        warehouse.log("journal").commit({"number": number})
        assert warehouse.log("journal").latest == {"number": number}


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    table = warehouse.table(replace(NOTES_SPEC, partition_by="key"))
    table.replace(notes(spark, (1, "a"), (2, "b"), (3, "c")))
    original_files = table.read([1]).inputFiles()
    table.replace_partitions(notes(spark, (2, "B"), (4, "D")), also_clear=[3])
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (4, "D")])
    assert table.read([1]).inputFiles() == original_files


def test_sorted_table_splits_hot_key_across_files(spark, warehouse):
    skewed_df = spark.range(0, 4000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 500, id % 997) AS key", "'' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keys_per_file = read_keys_per_file(
            warehouse.publish(replace(NOTES_SPEC, sort_key="key"), skewed_df)
        )
    all_keys = [key for keys in keys_per_file for key in keys]
    assert all_keys == sorted(all_keys) and len(all_keys) == 4000
    assert max(map(len, keys_per_file)) < 1200


def test_write_distributed_scales_file_count_and_colocates_keys(spark, tmp_path):
    spec = replace(NOTES_SPEC, sort_key="key", distribution_key="key")
    source_df = spark.range(600).selectExpr("int(id % 50) AS key", "'' AS text")
    written_df = layout.write_distributed(
        source_df, spec, str(tmp_path / "strict"), rows_per_file=200
    )
    assert_same_rows(
        layout.verify_layout(written_df, spec), [("notes", 600, 50, 0, 49, 0, 0, 3)]
    )


def test_verify_layout_detects_split_keys_and_unsorted_files(spark, tmp_path):
    for name, keys in {"a": [1, 1, 2], "b": [2, 3, 2], "c": [6, 5, 4]}.items():
        rows.write_parquet(
            tmp_path / f"{name}.parquet", NOTES_SPEC, [{"key": key} for key in keys]
        )
    report = layout.verify_layout(
        spark.read.parquet(str(tmp_path)), replace(NOTES_SPEC, sort_key="key")
    ).first()
    assert (report.split_keys, report.unsorted_files, report.file_count) == (1, 2, 3)


def test_csv_export_overwrites_previous_export_and_round_trips_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "\n",
        "null",
        "#note",
        "\t",
        "\x00",
        "\ufeffa",
        "x" * 9000,
    ]
    export.export_csv(notes(spark, (0, "earlier")), str(tmp_path))
    export_dir = export.export_csv(notes(spark, *enumerate(texts)), str(tmp_path))
    assert_same_rows(
        export.read_export(spark, str(tmp_path), NOTES_SPEC), enumerate(texts)
    )
    assert all(
        file.read_text().startswith("key,text\n")
        for file in Path(urlparse(export_dir).path).glob("*.csv")
    )


def test_csv_export_round_trips_timestamps_and_doubles_exactly(spark, tmp_path):
    spec = TableSpec("readings", {"taken": "timestamp_ntz", "value": "double"})
    # The first timestamp falls in a daylight saving time gap in the session time zone.
    readings = [
        (datetime.datetime(2025, 3, 9, 2, 30), 0.1 + 0.2),
        (datetime.datetime(1970, 1, 1, 0, 0, 0, 1), None),
    ]
    export.export_csv(
        rows.values(spark, "taken timestamp_ntz, value double", readings), str(tmp_path)
    )
    assert sorted(export.read_export(spark, str(tmp_path), spec).collect()) == sorted(
        readings
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_workspace_deletes_only_its_own_temporary_tables(spark):
    external_df = materialize(spark.range(3))
    with Workspace(spark) as workspace:
        temp_df = workspace.store(external_df.distinct())
        workspace.release(external_df)
        retained_df = workspace.keep(temp_df)
    assert external_df.count() == retained_df.count() == 3
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
