"""Data quality checks that run against a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tunehouse.operators.joins import union_all
from tunehouse.plans import star
from tunehouse.quality import conversions, error_log, integrity, matching, profiling
from tunehouse.schema import ARTIST, DIMENSIONS, SONG, STAGING_TABLES, USERS
from tunehouse.sources.inputs import LOAD_ERROR_LOG, Inputs
from tunehouse.storage import Warehouse
from tunehouse.storage.scratch import materialize


def recent_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details of the four most recent load errors."""
    return error_log.get_recent_errors(Inputs(spark, data_dir).read(LOAD_ERROR_LOG))


def recent_load_errors_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the column, type, value and reason for the four most recent load errors."""
    return error_log.get_recent_errors(
        Inputs(spark, data_dir).read(LOAD_ERROR_LOG), brief=True
    )


def recurring_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load errors by column and error code to show which recur across load attempts."""
    return error_log.summarize_recurring_errors(
        Inputs(spark, data_dir).read(LOAD_ERROR_LOG)
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column for nulls, empty strings, distinct values, byte lengths and ranges."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        profiling.profile_columns(inputs.read(spec), spec.name)
        for spec in STAGING_TABLES
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys, which cause fact rows to fan out in joins."""
    events, songs = Inputs(spark, data_dir).staged
    dimensions = (
        (USERS, star.users_rows(events)),
        (SONG, star.song_rows(songs)),
        (ARTIST, star.artist_rows(songs)),
    )
    return union_all(
        profiling.find_duplicate_keys(df, spec.name, spec.sort_key)
        for spec, df in dimensions
    )


def star_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many plays a join to each dimension would drop, and the fan-out of the remaining plays."""
    tables = star.Star.derived(*Inputs(spark, data_dir).staged)
    plays = materialize(tables.songplay.select(*[spec.sort_key for spec in DIMENSIONS]))
    return integrity.audit_joins(
        replace(tables, songplay=plays, time=star.time_rows(plays))
    )


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast events to their target types, publish them, and return the typed columns and cast failures."""
    typed_df = conversions.cast_events(Inputs(spark, data_dir).events)
    return (
        Warehouse.fresh(spark)
        .publish(conversions.TYPED_EVENTS, typed_df)
        .select(*conversions.TYPED_COLUMNS)
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the conversion from epoch milliseconds to timestamps for a reference value and every staged value."""
    return conversions.audit_epoch_conversions(Inputs(spark, data_dir).events)


def play_match_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by day, how many listens reached the fact table and why the others did not."""
    return matching.diagnose_matches(*Inputs(spark, data_dir).staged)


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played tracks that are missing from the catalogue so they can be backfilled."""
    return matching.find_missing_tracks(*Inputs(spark, data_dir).staged)


def ambiguous_catalog_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue records with the same title, artist name and duration, and report the resulting play fan-out."""
    return matching.find_ambiguous_tracks(*Inputs(spark, data_dir).staged)


def relaxed_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match plays that fail the exact match due to case, whitespace, a typo or a small duration difference."""
    return matching.find_fuzzy_matches(*Inputs(spark, data_dir).staged)
