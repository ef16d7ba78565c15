"""Schemas and readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunehouse.schema import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES
from tunehouse.storage import TableSpec

LINE_COLUMNS = {"object_key": "string", "line_no": "bigint", "raw_line": "string"}

LOG_LINES = TableSpec("log_lines", LINE_COLUMNS)
SONG_LINES = TableSpec("song_lines", LINE_COLUMNS)

SOURCE_OBJECTS = TableSpec(
    "source_objects",
    {
        "object_key": "string",
        "bucket": "string",
        "size_bytes": "bigint",
        "last_modified": "timestamp_ntz",
    },
)

LOAD_ERROR_LOG = TableSpec(
    "load_error_log",
    {
        "load_id": "bigint",
        "starttime": "timestamp_ntz",
        "filename": "string",
        "line_number": "bigint",
        "colname": "string",
        "type": "string",
        "position": "int",
        "raw_line": "string",
        "raw_field_value": "string",
        "err_code": "int",
        "err_reason": "string",
    },
)

PATH_MAPS = TableSpec(
    "path_maps",
    {
        "map_name": "string",
        "target_table": "string",
        "key_prefix": "string",
        "jsonpaths": "array<string>",
    },
)

ERASURE_REQUESTS = TableSpec(
    "erasure_requests",
    {"request_id": "bigint", "userid": "string", "requested_at": "timestamp_ntz"},
)

INPUT_TABLES = (
    *STAGING_TABLES,
    LOG_LINES,
    SONG_LINES,
    SOURCE_OBJECTS,
    LOAD_ERROR_LOG,
    PATH_MAPS,
    ERASURE_REQUESTS,
)


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in a data directory, using their declared schemas."""

    spark: SparkSession
    data_dir: str

    def path(self, spec: TableSpec) -> str:
        """Return the table's path, which may be a single Parquet file or a directory of Parquet files."""
        return f"{self.data_dir}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    @property
    def events(self) -> DataFrame:
        """App events staged by previous loads."""
        return self.read(STAGING_EVENTS)

    @property
    def songs(self) -> DataFrame:
        """Catalogue records staged by previous loads."""
        return self.read(STAGING_SONGS)

    @property
    def staged(self) -> tuple[DataFrame, DataFrame]:
        """Both staging tables as an ``(events, songs)`` tuple."""
        return self.events, self.songs

    @property
    def log_lines(self) -> DataFrame:
        """Raw lines from the event files in the next delivery."""
        return self.read(LOG_LINES)

    @property
    def song_lines(self) -> DataFrame:
        """Raw lines from the catalogue files in the next delivery."""
        return self.read(SONG_LINES)

    @property
    def all_lines(self) -> DataFrame:
        """Raw lines from all files in the next delivery."""
        return self.log_lines.unionByName(self.song_lines)
