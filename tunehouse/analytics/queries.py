"""Query entry points that run the analytics reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunehouse.analytics import artists, listeners, sequences, sessions, songs, traffic
from tunehouse.sources.inputs import Inputs


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays for every song in the deduplicated catalogue, including unplayed songs."""
    return songs.count_song_plays(*Inputs(spark, data_dir).staged)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 songs per week, with the previous week's rank and weeks on the chart."""
    return songs.build_weekly_chart(*Inputs(spark, data_dir).staged)


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all songs by plays, with cumulative shares that show how concentrated listening is."""
    return songs.compute_long_tail(*Inputs(spark, data_dir).staged)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each track is skipped before its halfway point."""
    return sequences.compute_skip_rates(Inputs(spark, data_dir).events)


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song-to-song transition counts and probabilities within sessions, for autoplay."""
    return sequences.rank_song_transitions(*Inputs(spark, data_dir).staged)


def artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, paid plays, seconds played, listeners and new listeners by artist and month."""
    return artists.compute_monthly_audience(*Inputs(spark, data_dir).staged)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per location, with the lift over their overall play share."""
    return artists.rank_artists_by_location(*Inputs(spark, data_dir).staged)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar artists for each artist, by audience overlap."""
    return artists.find_similar_artists(*Inputs(spark, data_dir).staged)


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest artists within 50 km of each geolocated artist, to show local music scenes."""
    return artists.find_nearby_artists(Inputs(spark, data_dir).songs)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts per day, with new users and stickiness."""
    return listeners.count_rolling_active_users(Inputs(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return listeners.compute_cohort_retention(Inputs(spark, data_dir).events)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play totals, distinct song and artist counts, top artist and longest daily streak."""
    return listeners.build_listening_profiles(*Inputs(spark, data_dir).staged)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel: free listen, upgrade page view, upgrade submission and paid listen."""
    return listeners.compute_upgrade_funnel(Inputs(spark, data_dir).events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app session: start and end times, listens, entry and exit pages, and lost events."""
    return sessions.summarize_sessions(Inputs(spark, data_dir).events)


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible account sharing: users with overlapping sessions, especially from different locations."""
    return sessions.find_overlapping_sessions(Inputs(spark, data_dir).events)


def plays_by_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays and listeners by weekday, hour and level, with all subtotals."""
    return traffic.aggregate_plays_by_time(*Inputs(spark, data_dir).staged)


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and error rate by client app and platform, parsed from the user agent."""
    return traffic.aggregate_platform_usage(Inputs(spark, data_dir).events)


def peak_concurrent_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent listens per day, for capacity planning."""
    return traffic.compute_peak_concurrency(Inputs(spark, data_dir).events)


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods with a 5xx error rate of at least 25% and list the affected users."""
    return traffic.detect_outages(Inputs(spark, data_dir).events)
