"""Tests of reports on small synthetic inputs against hand-computed results."""

import datetime

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.rows import event, song
from tunehouse.analytics import listeners, sequences, sessions, traffic
from tunehouse.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, WEEK_MS
from tunehouse.quality import matching


def at(offset_ms):
    return rows.MONDAY + datetime.timedelta(milliseconds=offset_ms)


def test_skip_rate_counts_listens_under_half_played_and_excludes_last_listen(spark):
    event_rows = [
        event(second * SECOND_MS, length="100") for second in (0, 0, 25, 75, 500)
    ]
    assert_same_rows(
        sequences.compute_skip_rates(rows.events(spark, *event_rows)),
        [("The Ants", "March", 4, 3, 1, 1 / 3, 1.75 / 3)],
    )


def test_transitions_ignore_unmatched_songs_and_stay_within_session(spark):
    event_rows = [
        event(i, song=title)
        for i, title in enumerate(["March", "?", "Jig", "March", "March"])
    ]
    events = rows.events(spark, *event_rows, event(9, song="Jig", sessionid="2"))
    actual = sequences.rank_song_transitions(
        events, rows.songs(spark, song(), song(song_id="S2", title="Jig"))
    )
    assert_same_rows(
        actual,
        [("S1", "S1", 1, 0.5, 1), ("S1", "S2", 1, 0.5, 2), ("S2", "S1", 1, 1.0, 1)],
    )


def test_cohort_is_assigned_by_week_of_first_event(spark):
    event_rows = [
        event(),
        event(WEEK_MS - 1, userid="8"),
        event(2 * WEEK_MS),
        event(-1, userid="9"),
        event(userid=""),
    ]
    monday = at(0).date()
    prev_monday = at(-WEEK_MS).date()
    actual = listeners.compute_cohort_retention(rows.events(spark, *event_rows))
    assert_same_rows(
        actual,
        [(monday, 0, 2, 2, 1.0), (monday, 2, 1, 2, 0.5), (prev_monday, 0, 1, 1, 1.0)],
    )


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    converted = [
        event(),
        event(1, page="Upgrade"),
        event(3 * HOUR_MS, page="Submit Upgrade"),
        event(DAY_MS, level="paid"),
    ]
    unconverted = [
        event(userid="8"),
        event(userid="8", page="Upgrade"),
        event(5, userid="8", page="Submit Upgrade"),
    ]
    assert_same_rows(
        listeners.compute_upgrade_funnel(rows.events(spark, *converted, *unconverted)),
        [(at(0).date(), 2, 1, 1, 1, 3.0)],
    )


def test_session_sequence_gaps_count_as_lost_events(spark):
    last = event(9, iteminsession="4")
    events = rows.events(
        spark,
        event(page="Home", iteminsession="1"),
        event(5, iteminsession="?"),
        last,
        last,
    )
    assert_same_rows(
        sessions.summarize_sessions(events),
        [("7", "1", at(0), at(9), 3, 2, "Home", "NextSong", 3)],
    )


def test_peak_concurrency_splits_listens_at_midnight(spark):
    events = rows.events(
        spark,
        event(-10 * SECOND_MS, length="30.9"),
        event(5999, length="60"),
        event(20_000, length="1"),
    )
    expected = [
        (at(-1).date(), 1, at(-10 * SECOND_MS), 10),
        (at(0).date(), 2, at(5 * SECOND_MS), 81),
    ]
    assert_same_rows(traffic.compute_peak_concurrency(events), expected)


def test_outage_spans_consecutive_failing_intervals_and_ends_at_empty_interval(spark):
    failed = [
        event(-1, status="503"),
        event(status="500", userid=None),
        event(2 * MINUTE_MS, status="503"),
    ]
    background = [
        event(),
        event(3 * MINUTE_MS),
        event(3 * MINUTE_MS + 1),
        event(3 * MINUTE_MS, status="599"),
    ]
    actual = traffic.detect_outages(
        rows.events(spark, *failed, *failed, *background),
        interval_ms=MINUTE_MS,
        failure_share=0.5,
    )
    first_outage = (at(-MINUTE_MS), at(MINUTE_MS), 3, 2, 2 / 3, 1)
    second_outage = (at(2 * MINUTE_MS), at(3 * MINUTE_MS), 1, 1, 1.0, 1)
    assert_same_rows(
        actual,
        [
            (*first_outage, "7", 2, 1),
            (*first_outage, "", 1, 1),
            (*second_outage, "7", 1, 1),
        ],
    )


def test_missing_track_detection_ignores_duration_mismatches(spark):
    event_rows = [
        event(length="1"),
        event(song="Jig"),
        event(DAY_MS, song="Jig", userid=""),
        event(artist="Bees", ts=""),
    ]
    actual = matching.find_missing_tracks(
        rows.events(spark, *event_rows), rows.songs(spark, song())
    )
    date_range = at(0).date(), at(DAY_MS).date()
    assert_same_rows(
        actual,
        [
            ("The Ants", "Jig", 2, 1, *date_range, True),
            ("Bees", "March", 1, 1, None, None, False),
        ],
    )
