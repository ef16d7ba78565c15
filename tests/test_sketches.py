"""Test that sketch estimates stay within their error bounds relative to exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import rows
from tests.support.compare import run_reference_sql
from tunehouse.sketches import audiences, listening, queries


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def generate_events(spark, num_rows, **overrides):
    """Generate ``num_rows`` default listen events, overriding columns with SQL expressions over the row's ``id``."""
    defaults = {name: lit(value) for name, value in rows.event().items()}
    columns = {**defaults, **{name: F.expr(expr) for name, expr in overrides.items()}}
    return spark.range(num_rows).select(
        *[column.cast("string").alias(name) for name, column in columns.items()]
    )


def test_artist_listeners(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_reference_sql("exact_artist_listeners", data_dir)
    }
    actual = queries.approx_artist_listeners(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for row in actual:
        plays, listeners = exact[row[:2]]
        assert (row.plays, row.listeners_estimate) == (
            plays,
            pytest.approx(listeners, rel=0.05),
        )


def test_audience_overlap(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_reference_sql("exact_audience_overlap", data_dir)
    }
    actual = queries.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for row in actual:
        intersection, union = exact[row[:2]]
        assert (row.shared_estimate, row.union_estimate) == pytest.approx(
            (intersection, union), abs=0.05 * union
        )


def test_heavy_hitter_tracks(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in run_reference_sql("exact_track_listens", data_dir)
    }
    total = sum(exact.values())
    actual = queries.approx_heavy_tracks(spark, data_dir).collect()
    assert {track for track, listens in exact.items() if listens >= 0.001 * total} <= {
        row[:2] for row in actual
    }
    for row in actual:
        assert row.total_listens == total and exact[row[:2]] >= 0.0008 * total
        assert row.listens_estimate == pytest.approx(exact[row[:2]], abs=0.0002 * total)


def test_session_quantiles(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in run_reference_sql("exact_session_lengths", data_dir)
    }
    actual = queries.approx_session_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for row in actual:
        lengths = exact[row[:2]]
        assert row.sessions == len(lengths)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * row.sessions), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * row.sessions) + 1, row.sessions
            )
            assert lengths[min_rank - 1] <= estimate <= lengths[max_rank - 1]


def test_audience_estimates_stay_within_tolerance_beyond_exact_sketch_capacity(spark):
    events_df = generate_events(
        spark, 160_000, userid="id % 120000", song="IF(id < 80000, 'March', 'Waltz')"
    )
    songs_df = rows.songs(spark, rows.song(), rows.song(artist_id="A2", title="Waltz"))
    (overlap,) = audiences.estimate_audience_overlaps(events_df, songs_df).collect()
    assert (overlap.shared_estimate, overlap.union_estimate) == pytest.approx(
        (40_000, 120_000), rel=0.05
    )
    periods = audiences.estimate_listeners_by_period(
        audiences.daily_audiences(events_df, songs_df)
    ).collect()
    assert [period.listeners_estimate for period in periods] == pytest.approx(
        [80_000] * 4, rel=0.05
    )


def test_finds_heavy_hitter_at_threshold_when_tracks_outnumber_counters(spark):
    events_df = generate_events(spark, 200_000, song="IF(id % 1000 = 0, -1, id)")
    (track,) = listening.find_heavy_hitter_tracks(events_df).collect()
    assert track.song == "-1" and 200 <= track.listens_estimate <= 240
