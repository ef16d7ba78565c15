"""End-to-end CLI tests, from JSON ingestion to reports."""

import json
from pathlib import Path

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.failures import Crash, crash_at_commit
from tunehouse.cli import main
from tunehouse.schema import LOAD_ERRORS, SONGPLAY, STAGING_EVENTS, TIME
from tunehouse.sources.path_maps import SONG_MAP


@pytest.fixture
def source(spark, tmp_path):
    files = {
        "log_data/2025/01/day.json": f"{rows.event_line(rows.event())}\n\ncorrupted on purpose\n",
        "label/A/B/one.json": json.dumps({"record": rows.song()}),
        "paths.json": json.dumps(
            {
                "jsonpaths": [
                    path.replace("$", "$['record']") for path in SONG_MAP.jsonpaths
                ]
            }
        ),
    }
    return rows.write_files(tmp_path / "bucket", files)


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_cli


def test_build_report_and_export_end_to_end(run, warehouse, source, tmp_path):
    run(
        "build",
        warehouse.location,
        source,
        "--song-prefix",
        "label",
        "--song-paths",
        f"{source}/paths.json",
    )
    assert "|S1     |The Ants   |March    |1 " in run("report", warehouse.location)
    assert "line_number     | 3 " in run("errors", warehouse.location)
    assert "The Ants" in run("preview", warehouse.location, "artist")
    assert str(tmp_path / "out") in run("export", warehouse.location, tmp_path / "out")

    assert run("unused", warehouse.location).endswith("/rejected=true\n")
    run("reset", warehouse.location)
    assert warehouse.read(SONGPLAY).count() == 0
    assert len(run("unused", warehouse.location).splitlines()) == 7


def test_failed_load_exits_with_error_and_can_be_resumed(
    run, warehouse, source, capsys
):
    assert main(["build", warehouse.location, source, "--max-errors", "0"]) == 1
    assert "1 lines rejected" in capsys.readouterr().err
    run("resume", warehouse.location, source, "--max-errors", "1")
    assert warehouse.read(STAGING_EVENTS).count() == 1


def test_follow_ingests_each_file_exactly_once(run, warehouse, source, tmp_path):
    catalogue = rows.write_files(
        tmp_path / "catalogue", {"song_data/one.json": json.dumps(rows.song())}
    )
    run("merge", warehouse.location, catalogue)
    run("follow", warehouse.location, source)
    rows.write_files(
        Path(source),
        {
            "log_data_retry/late.json": f"corrupted too\n{rows.event_line(rows.event(5))}"
        },
    )
    run("follow", warehouse.location, source)

    assert [
        warehouse.read(spec).count() for spec in (STAGING_EVENTS, SONGPLAY, TIME)
    ] == [2, 2, 2]
    errors_df = warehouse.read(LOAD_ERRORS).select("filename", "line_number")
    assert_same_rows(
        errors_df, [("log_data/2025/01/day.json", 3), ("log_data_retry/late.json", 1)]
    )


def test_follow_skips_files_loaded_by_build_and_reprocesses_after_reset(
    run, warehouse, source
):
    rows.write_files(Path(source), {"song_data/one.json": json.dumps(rows.song())})
    run("build", warehouse.location, source)
    rows.write_files(
        Path(source), {"log_data/_late.json": rows.event_line(rows.event(5))}
    )
    with crash_at_commit(STAGING_EVENTS.name), pytest.raises(Crash):
        run("follow", warehouse.location, source)
    run("follow", warehouse.location, source)
    assert [
        warehouse.read(spec).count() for spec in (STAGING_EVENTS, SONGPLAY, TIME)
    ] == [2, 2, 2]
    assert len(run("compact", warehouse.location, "songplay").splitlines()) == 2
    assert "|2    |" in run(
        "sql", warehouse.location, "SELECT count(*) AS plays FROM songplay"
    )

    run("reset", warehouse.location)
    run("follow", warehouse.location, source)
    assert warehouse.read(STAGING_EVENTS).count() == 2


def test_sources_can_be_inspected(run, source):
    rows.write_files(Path(source), {"label/_empty.json": ""})
    assert "label/_empty.json" in run("inspect", "sizes", source, "label")
    assert "label/A/B/one.json" in run("inspect", "sizes", source, "label")
    assert "corrupted on purpose" in run(
        "inspect", "lines", source, "log_data/2025/01/day.json"
    )
    assert "duration: double" in run("inspect", "records", source, "label")


def test_query_writes_full_result_to_parquet(spark, run, data_dirs, tmp_path):
    run("query", "recent_load_errors", data_dirs["small"], "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path / "recent_load_errors")).count() == 4
