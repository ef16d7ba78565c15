"""Entry points that run the streaming jobs on a data folder, replaying a table in batches into a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tunehouse.plays import LISTEN_COLUMNS
from tunehouse.schema import LIVE_SONGPLAY, STAGING_EVENTS
from tunehouse.sources.inputs import LOG_LINES, Inputs
from tunehouse.storage import Warehouse
from tunehouse.streaming import activity, attribution, ingest, sessions, trending, users
from tunehouse.streaming.batches import run_available_now
from tunehouse.streaming.replay import replay


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw event log into staging, and count each file's staged rows and quarantined lines."""
    warehouse = Warehouse.fresh(spark)
    run_available_now(
        ingest.stage_lines(replay(Inputs(spark, data_dir), LOG_LINES), warehouse)
    )
    return ingest.count_staged_per_file(warehouse)


def stream_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplay fact table by joining the event stream to the stored catalogue."""
    warehouse = Warehouse.fresh(spark)
    events = _event_stream(
        spark, data_dir, *LISTEN_COLUMNS, "level", "location", "useragent"
    )
    run_available_now(
        ingest.record_plays(events, Inputs(spark, data_dir).songs, warehouse)
    )
    return warehouse.read(LIVE_SONGPLAY)


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the event stream and return the latest record for each."""
    warehouse = Warehouse.fresh(spark)
    events = _event_stream(
        spark, data_dir, "userid", "ts", "firstname", "lastname", "gender", "level"
    )
    run_available_now(users.track_users(events, warehouse))
    return users.live_users(warehouse)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, listens, errors and users by hour and level from the deduplicated event stream."""
    warehouse = Warehouse.fresh(spark)
    run_available_now(
        activity.track_hourly_activity(_event_stream(spark, data_dir), warehouse)
    )
    return activity.hourly_activity(warehouse)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize listens on inactivity gaps of over 30 minutes, merging sessions that late events bridge."""
    warehouse = Warehouse.fresh(spark)
    events = _event_stream(spark, data_dir, "userid", "ts", "page", "level")
    run_available_now(sessions.track_sessions(events, warehouse))
    return sessions.listening_sessions(warehouse)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per 24-hour event-time window, sliding every six hours."""
    warehouse = Warehouse.fresh(spark)
    events = _event_stream(spark, data_dir, *LISTEN_COLUMNS)
    run_available_now(
        trending.track_window_plays(events, Inputs(spark, data_dir).songs, warehouse)
    )
    return trending.get_trending_songs(warehouse)


def stream_upgrade_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each submitted upgrade to the preceding upgrade page views, regardless of arrival order."""
    warehouse = Warehouse.fresh(spark)
    events = _event_stream(spark, data_dir, "userid", "ts", "page")
    run_available_now(attribution.track_attributions(events, warehouse))
    return attribution.upgrade_attributions(warehouse)


def _event_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay(Inputs(spark, data_dir), STAGING_EVENTS, columns)
