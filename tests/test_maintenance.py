"""Incremental merges are idempotent, recover from interruptions, and match a full rebuild."""

import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.failures import Crash, crash_at_commit
from tests.support.rows import event, song
from tunehouse.functions.epoch import DAY_MS, HOUR_MS, WEEK_MS
from tunehouse.maintenance import daily_summary, dimensions, incremental, level_history
from tunehouse.plans import star
from tunehouse.schema import (
    LOAD_ERRORS,
    SONGPLAY,
    SONGPLAY_REJECTS,
    STAGING_EVENTS,
    STAGING_TABLES,
)


def test_interrupted_merge_retried_with_larger_delivery_loads_rows_exactly_once(
    spark, warehouse
):
    events = [event(), event(1000, song="Waltz"), event(sessionid=None)]
    incremental.merge_delivery(
        warehouse,
        rows.make_delivery(spark, [*events, "corrupted on purpose"], [song()]),
    )
    initial_plays = warehouse.read(SONGPLAY).collect()
    assert warehouse.read(LOAD_ERRORS).count() == 1

    events += [event(2000), event(2000), event(ts="")]
    with crash_at_commit(SONGPLAY.name), pytest.raises(Crash):
        incremental.merge_delivery(warehouse, rows.make_delivery(spark, events, []))
    larger_delivery = rows.make_delivery(
        spark,
        [*events, event(3000)],
        [song(year=1), *[song(song_id="S2", title="Waltz")] * 2],
    )
    incremental.merge_delivery(warehouse, larger_delivery)
    assert all(
        table.rows_added == 0
        for table in incremental.merge_delivery(warehouse, larger_delivery).collect()
    )

    stored = star.Star.stored(warehouse)
    derived = star.Star.derived(*map(warehouse.read, STAGING_TABLES))
    for name in vars(stored):
        assert_same_rows(
            getattr(stored, name).drop("songplay_id"), getattr(derived, name)
        )
    plays = stored.songplay.collect()
    assert sorted(play.songplay_id for play in plays) == [0, 1, 2, 3]
    assert set(initial_plays) < set(plays)
    assert warehouse.read(SONGPLAY_REJECTS).count() == 2


def test_incremental_load_rejects_fact_table_with_unknown_lineage(spark, warehouse):
    star.build_songplay(
        warehouse, rows.events(spark, event()), rows.songs(spark, song())
    )
    for spec in STAGING_TABLES:
        warehouse.ensure(spec)
    with pytest.raises(RuntimeError, match="rebuild it first"):
        incremental.catch_up_songplay(warehouse)


def test_upsert_users_ignores_older_events(spark, warehouse):
    def upsert(*events):
        return dimensions.upsert_users(warehouse, rows.events(spark, *events)).select(
            "user_id", "level", "change"
        )

    assert_same_rows(upsert(event(5, level="paid")), [("7", "paid", "inserted")])
    assert_same_rows(
        upsert(event(4), event(5, level="paid")), [("7", "paid", "unchanged")]
    )
    assert_same_rows(upsert(event(6, level=None)), [("7", None, "updated")])


def test_upsert_songs_is_atomic_and_idempotent(spark, warehouse):
    incoming_df = rows.songs(
        spark, song(year=2001), song(song_id="S2", duration=float("nan"))
    )
    dimensions.upsert_songs(warehouse, incoming_df)
    with pytest.raises(Exception, match="unreadable"):
        dimensions.upsert_songs(
            warehouse,
            incoming_df.withColumn("title", raise_error("unreadable").cast("string")),
        )
    assert [
        row.change for row in dimensions.upsert_songs(warehouse, incoming_df).collect()
    ] == ["unchanged"] * 2


def test_late_arriving_event_splits_existing_validity_period(spark, warehouse):
    def at_hour(hour):
        return rows.MONDAY + datetime.timedelta(hours=hour)

    level_history.merge_level_history(
        warehouse, rows.events(spark, event(), event(2 * HOUR_MS), event(userid="8"))
    )
    for _ in range(2):
        assert_same_rows(
            level_history.merge_level_history(
                warehouse, rows.events(spark, event(HOUR_MS, level="paid"))
            ),
            [
                ("7", 1, "free", at_hour(0), at_hour(1), False),
                ("7", 2, "paid", at_hour(1), at_hour(2), False),
                ("7", 3, "free", at_hour(2), None, True),
                ("8", 1, "free", at_hour(0), None, True),
            ],
        )


def test_daily_summary_refresh_rewrites_only_affected_partitions(spark, warehouse):
    staged_df = rows.events(spark, event(), event(DAY_MS))
    monday = rows.MONDAY.date()
    daily_summary.build_daily_summary(
        warehouse, warehouse.publish(STAGING_EVENTS, staged_df)
    )
    monday_files = (
        warehouse.table(daily_summary.DAILY_SUMMARY).read([monday]).inputFiles()
    )

    refreshed_days = daily_summary.refresh_daily_summary(
        warehouse, rows.events(spark, event(DAY_MS), event(DAY_MS + 1))
    )
    summary = warehouse.table(daily_summary.DAILY_SUMMARY)
    assert refreshed_days == [monday + datetime.timedelta(days=1)]
    assert_same_rows(
        summary.read(), [(monday, 1, 1, 0, 1), (refreshed_days[0], 2, 2, 0, 1)]
    )
    assert summary.read([monday]).inputFiles() == monday_files


def test_merges_prune_unaffected_weekly_partitions(spark, warehouse):
    initial_events = [
        event(),
        event(WEEK_MS, song="Jig"),
        event(3 * WEEK_MS),
        event(3 * WEEK_MS + 1),
    ]
    incremental.merge_delivery(
        warehouse, rows.make_delivery(spark, initial_events, [song()])
    )
    daily_summary.build_daily_summary(warehouse, warehouse.read(STAGING_EVENTS))
    level_history.merge_level_history(warehouse, warehouse.read(STAGING_EVENTS))
    unaffected_weeks = [
        rows.MONDAY.date() + datetime.timedelta(weeks=weeks) for weeks in (0, 3)
    ]
    for spec in (STAGING_EVENTS, level_history.LEVEL_OBSERVATIONS):
        files_to_corrupt = warehouse.table(spec).read(unaffected_weeks).inputFiles()
        assert [
            Path(urlparse(file).path).write_text("corrupted on purpose")
            for file in files_to_corrupt
        ]

    late_event = event(2 * WEEK_MS, level="paid")
    plays_df = incremental.add_plays(
        warehouse,
        rows.make_delivery(spark, [late_event], [song(song_id="S2", title="Jig")]),
    )
    assert_same_rows(
        plays_df.select("song_id", "origin"), [("S1", "new_event"), ("S2", "late_song")]
    )
    assert (
        len(
            daily_summary.refresh_daily_summary(
                warehouse, rows.events(spark, late_event)
            )
        )
        == 1
    )
    periods_df = level_history.merge_level_history(
        warehouse, rows.events(spark, late_event)
    ).select("level", "valid_from")
    levels = {0: "free", 2: "paid", 3: "free"}
    assert_same_rows(
        periods_df,
        [
            (level, rows.MONDAY + datetime.timedelta(weeks=week))
            for week, level in levels.items()
        ],
    )
