"""Queries for profiling and auditing the raw source files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunehouse.schema import STAGING_EVENTS, STAGING_SONGS
from tunehouse.sources import inspection
from tunehouse.sources.inputs import PATH_MAPS, SOURCE_OBJECTS, Inputs
from tunehouse.sources.json_lines import get_valid_rows, load_by_path_maps
from tunehouse.sources.path_maps import EVENT_MAP, SONG_MAP, read_path_maps
from tunehouse.storage import Warehouse


def source_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects under the event and song prefixes, with their sizes in megabytes."""
    objects = Inputs(spark, data_dir).read(SOURCE_OBJECTS)
    return inspection.list_sources(objects, [EVENT_MAP.key_prefix, SONG_MAP.key_prefix])


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed file was read in full and whether each file read was listed."""
    inputs = Inputs(spark, data_dir)
    return inspection.reconcile_delivery(inputs.read(SOURCE_OBJECTS), inputs.all_lines)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event arrival delay in days to show how long late data keeps changing daily metrics."""
    inputs = Inputs(spark, data_dir)
    events = get_valid_rows(inputs.log_lines, EVENT_MAP, STAGING_EVENTS)
    return inspection.measure_lateness(inputs.read(SOURCE_OBJECTS), events)


def raw_line_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three raw lines of each source file."""
    return inspection.preview_lines(Inputs(spark, data_dir).all_lines)


def inferred_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the full schema of each raw source, including nested fields, to help with writing path maps."""
    return inspection.infer_schemas(Inputs(spark, data_dir).all_lines)


def users_per_log_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user ID values in each raw log file to detect empty or missing IDs before loading."""
    return inspection.count_values_per_file(
        Inputs(spark, data_dir).log_lines, "$['userId']", "user_id"
    )


def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and value types of the JSON keys in each raw source."""
    return inspection.profile_json_keys(Inputs(spark, data_dir).all_lines)


def song_files_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small song files into one table of numbered records and report each record's field coverage."""
    records = inspection.combine_records(Inputs(spark, data_dir).song_lines)
    published = Warehouse.fresh(spark).publish(inspection.COMBINED_RECORDS, records)
    return inspection.measure_field_coverage(published, ["song_id", "title"])


def stage_songs_by_path_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load songs with each configured path map, so that new file layouts need no code changes."""
    inputs = Inputs(spark, data_dir)
    return load_by_path_maps(
        inputs.song_lines, read_path_maps(inputs.read(PATH_MAPS)), STAGING_SONGS
    )


def path_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each configured path matches a value, to detect misspelled paths."""
    inputs = Inputs(spark, data_dir)
    return inspection.audit_path_maps(
        inputs.read(PATH_MAPS), inputs.log_lines, inputs.song_lines
    )


def unmapped_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source JSON keys that each path map ignores, to detect new or misspelled fields."""
    inputs = Inputs(spark, data_dir)
    return inspection.find_unmapped_keys(
        inputs.read(PATH_MAPS), inputs.log_lines, inputs.song_lines
    )
