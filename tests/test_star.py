"""Test the star schema's fact table, dimension tables and reports."""

import datetime
from dataclasses import replace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.rows import event, song
from tests.support.sessions import settings
from tunehouse.plans import queries, reports, star
from tunehouse.quality.integrity import audit_joins
from tunehouse.schema import SONGPLAY, SONGPLAY_REJECTS, TIME
from tunehouse.sources.inputs import Inputs


def test_listen_produces_one_songplay_per_matching_catalogue_row(spark, warehouse):
    included = [event(), event(userid=""), event(userid="8", length=" 2.005e2")]
    excluded = [
        event(userid=None),
        event(page="nextsong"),
        event(length="x"),
        event(song="march"),
        event(artist=None),
    ]
    songs_df = rows.songs(spark, song(), song(song_id="S2"), song(artist_name=None))
    plays = star.build_songplay(
        warehouse, rows.events(spark, *included, *excluded), songs_df
    ).collect()
    assert_same_rows(
        [(play.user_id, play.song_id) for play in plays],
        [(user_id, song_id) for user_id in ("7", "", "8") for song_id in ("S1", "S2")],
    )
    assert sorted(play.songplay_id for play in plays) == list(range(6))


def test_fact_files_have_contiguous_ids_and_time_files_are_sorted(
    spark, warehouse, data_dirs
):
    many_files_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    time_table = warehouse.table(TIME)
    with settings(spark, many_files_conf):
        plays_df = star.build_songplay(
            warehouse, *Inputs(spark, data_dirs["medium"]).staged
        )
        time_table.replace(star.write_time(time_table, plays_df))

    def read_in_file_order(df, column):
        assert len(df.inputFiles()) > 4
        arrow_tables = [
            pq.ParquetFile(urlparse(file).path).read()
            for file in sorted(df.inputFiles())
        ]
        return [
            value
            for arrow_table in arrow_tables
            for value in arrow_table[column].to_pylist()
        ]

    assert read_in_file_order(plays_df, "songplay_id") == list(range(plays_df.count()))
    assert read_in_file_order(time_table.read(), "start_time") == sorted(
        read_in_file_order(plays_df, "start_time")
    )


def test_strict_mode_reports_null_required_columns_and_writes_no_facts(
    spark, warehouse
):
    events_df = rows.events(
        spark, event(), event(ts="soon"), event(ts="", sessionid=None)
    )
    with pytest.raises(
        star.PlaysRejected, match="1 lack start_time; 1 lack start_time,session_id"
    ):
        star.build_songplay(
            warehouse, events_df, rows.songs(spark, song()), strict=True
        )
    assert not warehouse.table(SONGPLAY).exists
    assert_same_rows(warehouse.read(SONGPLAY_REJECTS).select("ts"), [("soon",), ("",)])


def test_time_dimension_uses_iso_weeks_and_sunday_based_weekdays(spark):
    sunday = datetime.datetime(2024, 1, 7, 23)
    year_end = datetime.datetime(2024, 12, 30)
    time_df = star.time_rows(
        rows.values(spark, "start_time timestamp_ntz", [(sunday,), (year_end,)])
    )
    assert_same_rows(
        time_df, [(sunday, 23, 7, 1, 1, 2024, 0), (year_end, 0, 30, 1, 12, 2024, 1)]
    )


def test_joins_fan_out_on_duplicate_dimension_rows_and_keep_plays_with_missing_songs(
    spark,
):
    songs_df = rows.songs(
        spark,
        song(),
        song(song_id="S2", title="Waltz"),
        song(song_id="S3", title="Polka"),
    )
    tables = star.Star.derived(
        rows.events(spark, event(), event(song="Waltz")), songs_df
    )
    tables = replace(tables, song=tables.song.filter("song_id <> 'S2'"))
    assert reports.times_played(tables).collect() == [
        ("S2", "The Ants", None, 3),
        ("S1", "The Ants", "March", 3),
    ]
    assert reports.times_played(tables, limit=1).collect() == [
        ("S2", "The Ants", None, 3)
    ]
    assert_same_rows(
        audit_joins(tables),
        [
            ("artist", 2, 0, 3.0, 3),
            ("song", 2, 1, 0.5, 1),
            ("time", 2, 0, 2.0, 2),
            ("users", 2, 0, 2.0, 2),
        ],
    )


def test_reports_handle_empty_star_schema(spark):
    tables = star.Star.derived(rows.events(spark), rows.songs(spark))
    assert reports.times_played(tables).collect() == []
    assert reports.table_counts(tables).collect() == [(0, 0, 0, 0, 0)]


@pytest.mark.parametrize("query", [queries.songplay_fact, queries.songplay_export])
def test_songplay_ids_are_contiguous_from_zero(spark, data_dirs, query):
    ids = [play.songplay_id for play in query(spark, data_dirs["small"]).collect()]
    assert ids and sorted(ids) == list(range(len(ids)))


def test_previews_return_complete_rows(spark, data_dirs):
    data_dir = data_dirs["small"]
    songs = queries.table_preview(spark, data_dir).collect()
    users = queries.users_preview(spark, data_dir).collect()
    assert len(songs) == 5 and set(songs) <= set(
        Inputs(spark, data_dir).songs.collect()
    )
    assert len(users) == 4 and set(users) <= set(
        run_reference_sql("users_dim", data_dir)
    )
