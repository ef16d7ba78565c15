"""Deliveries: batches of raw event and song lines, with the path maps used to load them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunehouse.schema import STAGING_EVENTS, STAGING_SONGS
from tunehouse.sources.files import list_objects, read_objects
from tunehouse.sources.inputs import Inputs
from tunehouse.sources.json_lines import get_valid_rows, line_faults, validate_lines
from tunehouse.sources.path_maps import EVENT_MAP, SONG_MAP, PathMap
from tunehouse.storage import TableSpec


@dataclass(frozen=True)
class Feed:
    """Raw input lines for one staging table, plus the file listing if they were read from files."""

    lines: DataFrame
    path_map: PathMap
    target: TableSpec
    files: DataFrame | None = None

    @classmethod
    def from_files(
        cls, files: DataFrame, root: str, path_map: PathMap, target: TableSpec
    ) -> "Feed":
        """Create a feed from a listing of files under ``root``."""
        return cls(read_objects(files, root), path_map, target, files)

    def screened(self) -> DataFrame:
        """Parse and validate every line as a staging row, flagging invalid rows as ``rejected``."""
        return validate_lines(self.lines, self.path_map, self.target)

    def faults(self) -> DataFrame:
        """Return the validation errors for rejected lines."""
        return line_faults(self.screened().filter("rejected"), self.target)

    def rows(self) -> DataFrame:
        """Return the valid rows with the staging table's columns."""
        return get_valid_rows(self.lines, self.path_map, self.target).drop(
            "object_key", "line_no"
        )


@dataclass(frozen=True)
class Delivery:
    """An input batch consisting of an event feed and a song catalogue feed."""

    events: Feed
    songs: Feed

    @classmethod
    def from_lines(
        cls,
        log_lines: DataFrame,
        song_lines: DataFrame,
        event_map: PathMap = EVENT_MAP,
        song_map: PathMap = SONG_MAP,
    ) -> "Delivery":
        """Create a delivery from two DataFrames with ``object_key``, ``line_no`` and ``raw_line`` columns."""
        return cls(
            Feed(log_lines, event_map, STAGING_EVENTS),
            Feed(song_lines, song_map, STAGING_SONGS),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        """Create a delivery from the raw line tables in a data directory."""
        inputs = Inputs(spark, data_dir)
        return cls.from_lines(inputs.log_lines, inputs.song_lines)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        root: str,
        event_map: PathMap = EVENT_MAP,
        song_map: PathMap = SONG_MAP,
    ) -> "Delivery":
        """Create a delivery from the files under ``root`` that match the path maps' key prefixes."""
        events, songs = (
            Feed.from_files(
                list_objects(spark, root, path_map.key_prefix), root, path_map, target
            )
            for path_map, target in (
                (event_map, STAGING_EVENTS),
                (song_map, STAGING_SONGS),
            )
        )
        return cls(events, songs)
