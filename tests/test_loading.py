"""Tests for loading raw files and JSON lines into staging tables."""

import gzip
import json
from dataclasses import replace

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows
from tunehouse.plans.staging import LoadFailed, load_staging
from tunehouse.schema import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS
from tunehouse.sources import files, inspection, json_lines
from tunehouse.sources.delivery import Delivery
from tunehouse.sources.inputs import SONG_LINES
from tunehouse.sources.path_maps import SONG_MAP, PathMap


def test_numbers_and_nested_values_load_verbatim(spark):
    raw_values = [
        "1540919166796.0",
        "1540919166796.5",
        "0.0001",
        "0.1000000000000000000001",
        '{"b":1,"a":[2]}',
        "true",
    ]
    lines = [
        f'{{"registration": {text}, "ts": {position}}}'
        for position, text in enumerate(raw_values)
    ]
    loaded_df = rows.make_delivery(spark, lines, []).events.rows()
    assert [row.registration for row in loaded_df.orderBy("ts").collect()] == raw_values


@pytest.mark.parametrize("nested", [False, True])
def test_numeric_edge_cases_load_verbatim_regardless_of_key_order(spark, nested):
    raw_values = [
        "-0",
        "-0.0",
        "1e400",
        "-1E400",
        "12345678.5",
        "0.1000000000000000000001",
        "0." + "1" * 300,
    ]
    raw_values += ["[0.12345678901234567890123]", '{"b":[-0,"1.50 \\" 2"],"a":1e2}']
    other_fields = '"other":0.1,"inner":{"value":0.1,"z":0}'
    templates = ['{"value":#,@}', '{@,"value":#}', '{ "value" : # }', '{"value":#}']
    cases = [
        (text, template.replace("#", text).replace("@", other_fields))
        for text in raw_values
        for template in templates
    ]
    lines = [f'{{"record":{line}}}' if nested else line for _, line in cases]
    lines = rows.make_dataframe(spark, SONG_LINES, rows.lines_of("feed", lines))
    path_map = PathMap(
        "one", "", "", ["$['record']['value']" if nested else "$['value']"]
    )
    loaded_rows = (
        json_lines.extract_mapped_values(lines, path_map).orderBy("line_no").collect()
    )
    assert [row.texts[0] for row in loaded_rows] == [text for text, _ in cases]
    if not nested:
        combined_rows = inspection.combine_records(lines).orderBy("line_no").collect()
        assert [row.fields["value"] for row in combined_rows] == [
            text for text, _ in cases
        ]


def test_numbers_are_validated_and_reported_as_raw_text(spark):
    fraction = "0." + "1" * 300
    delivery = rows.make_delivery(
        spark,
        [f'{{"ts":1,"length":{fraction}}}'],
        ['{"artist_id":1,"song_id":2,"duration":1e400}'],
    )
    errors_df = delivery.events.faults().unionByName(delivery.songs.faults())
    assert_same_rows(
        errors_df.select("err_code", "raw_field_value"),
        [("too_long", fraction), ("bad_number", "1e400")],
    )


def test_reports_one_error_per_invalid_column(spark):
    record = rows.song(song_id=None, title="é" * 200, year="abc")
    feed = rows.make_delivery(
        spark, [], [rows.song(), record, "  ", '{"cut": "off']
    ).songs
    errors = feed.faults().collect()
    assert_same_rows(
        [
            (
                error.line_number,
                error.colname,
                error.type,
                error.raw_field_value,
                error.err_code,
            )
            for error in errors
        ],
        [
            (2, "song_id", "string", None, "missing_required"),
            (2, "title", "string", "é" * 200, "too_long"),
            (2, "year", "int", "abc", "bad_number"),
            (4, "", None, None, "malformed"),
        ],
    )
    assert [error.position for error in errors if error.colname == "year"] == [
        json.dumps(record).index("abc") + 1
    ]


def test_misspelled_jsonpath_loads_nulls_without_error(spark):
    feed = rows.make_delivery(
        spark, [], [rows.song(artist_latitude=1.0, artist_longitude=2.0)]
    ).songs
    paths = [path.replace("longitude", "lngitude") for path in SONG_MAP.jsonpaths]
    (row,) = replace(feed, path_map=replace(SONG_MAP, jsonpaths=paths)).rows().collect()
    assert (row.artist_latitude, row.artist_longitude) == (1.0, None)


def test_path_map_with_too_few_paths_is_reported(spark, caplog):
    lines = rows.make_delivery(spark, [], [rows.song()]).songs.lines
    incomplete_map = replace(
        SONG_MAP, map_name="short", jsonpaths=SONG_MAP.jsonpaths[1:]
    )
    loaded_df = json_lines.load_by_path_maps(
        lines, [incomplete_map, SONG_MAP], STAGING_SONGS
    )
    assert [row.map_name for row in loaded_df.collect()] == ["songs"]
    assert "map short has 9 paths" in caplog.text
    with pytest.raises(ValueError, match="9 paths"):
        json_lines.get_valid_rows(lines, incomplete_map, STAGING_SONGS)


def test_load_exceeding_max_errors_commits_only_load_errors(spark, warehouse):
    feed = rows.make_delivery(
        spark, [rows.event(), rows.event(ts=None, song="x" * 300)], []
    ).events
    assert load_staging(warehouse, feed, max_errors=1).count() == 1
    with pytest.raises(LoadFailed, match="1 lines rejected, 0 allowed"):
        load_staging(warehouse, feed)
    assert warehouse.read(STAGING_EVENTS).count() == 1
    loads = (
        warehouse.read(LOAD_ERRORS).groupBy("load_id", "starttime").count().collect()
    )
    assert [load["count"] for load in loads if load.starttime] == [2, 2]


def test_prefix_matches_literally_and_recursively(spark, tmp_path):
    matching_keys = [
        "song_data/A/B/a b+%20.json",
        "song_data/year=1/[x].json",
        "song_data_old/c.json",
        "song_data.json",
    ]
    matching_keys += [
        "song_data/_retry/b.json",
        "song_data/_c.json",
        "song_data/.d.json",
        "song_data/10:00.json",
        "song_data:e",
    ]
    excluded_keys = [
        "song_data_old/.c.json.crc",
        "Song_data/d.json",
        "song-data/e.json",
        "drafts/song_data/f.json",
    ]
    root = rows.write_files(
        tmp_path / "a {bucket}",
        {
            **dict.fromkeys(matching_keys + excluded_keys, "\ufeffé\n\n"),
            "song_data/none": "",
        },
    )
    assert_same_rows(
        files.summarize_files(spark, root, "song_data"),
        [(key, 2, 5, "\ufeffé") for key in matching_keys],
    )
    objects_df = files.list_objects(spark, root, "song_data")
    assert_same_rows(
        objects_df.select("object_key", "size_bytes"),
        [("song_data/none", 0), *[(key, 7) for key in matching_keys]],
    )


def test_wide_directory_tree_is_listed_by_subtree(spark, tmp_path):
    keys = [
        f"feed/{i}/deep/{i}.json"
        for i in range(10 * spark.sparkContext.defaultParallelism)
    ]
    root = rows.write_files(tmp_path, dict.fromkeys(keys, "{}"))
    assert_same_rows(
        files.list_objects(spark, root, "feed/").select("object_key"), zip(keys)
    )


def test_unreadable_file_is_recorded_as_load_error(spark, warehouse, tmp_path):
    root = rows.write_files(
        tmp_path / "bucket",
        {"log_data/a.json.gz": "corrupted on purpose", "log_data/_SUCCESS": ""},
    )
    with pytest.raises(LoadFailed, match="1 lines rejected"):
        load_staging(warehouse, Delivery.from_files(spark, root).events)
    assert_same_rows(
        warehouse.read(LOAD_ERRORS).select("filename", "err_code"),
        [("log_data/a.json.gz", "unreadable")],
    )


@pytest.mark.parametrize("split_bytes", [1, 500])
def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, split_bytes):
    lines = [f"line {line_no}" * (line_no % 7) for line_no in range(1, 101)]
    root = rows.write_files(
        tmp_path, {"log/plain.json": "\n".join(lines).replace("0\n", "0\r\n")}
    )
    (tmp_path / "log/packed.json.gz").write_bytes(
        gzip.compress("\n".join([*lines, ""]).encode())
    )
    actual_df = files.read_lines(spark, root, "log", split_bytes)
    expected = rows.lines_of("log/plain.json", lines) + rows.lines_of(
        "log/packed.json.gz", lines
    )
    assert_same_rows(actual_df, [line.values() for line in expected])


def test_unmatched_prefix_returns_no_rows_but_missing_root_raises(spark, tmp_path):
    assert files.read_lines(spark, str(tmp_path), "log_data").count() == 0
    with pytest.raises(FileNotFoundError):
        files.read_lines(spark, str(tmp_path / "missing"), "log_data")


def test_read_json_records_merges_schemas_across_files(spark, tmp_path):
    root = rows.write_files(
        tmp_path,
        {"feed/a.json": '{"id": 1}', "feed/deep/b.json": '{"id": 2, "title": "x"}'},
    )
    records_df = files.read_json_records(spark, root, "feed")
    assert records_df.dtypes == [("id", "bigint"), ("title", "string")]
    assert_same_rows(records_df, [(1, None), (2, "x")])


def test_schema_inference_handles_nested_fields_and_type_conflicts(spark):
    lines = [
        *rows.lines_of(
            "feed/a.json",
            ['{"id": 1, "act": {"geo": [1e0]}}', "corrupted on purpose", "[1]", ""],
        ),
        *rows.lines_of(
            "feed/deep/b.json", ['{"id": "2", "act": {"name": "x"}}', '{"act": null}']
        ),
        *rows.lines_of("loose", ["{}"]),
    ]
    assert_same_rows(
        inspection.infer_schemas(rows.make_dataframe(spark, SONG_LINES, lines)),
        [
            (
                "feed",
                3,
                "OBJECT<act: OBJECT<geo: ARRAY<DOUBLE>, name: STRING>, id: VARIANT>",
            ),
            ("loose", 1, "OBJECT<>"),
        ],
    )
