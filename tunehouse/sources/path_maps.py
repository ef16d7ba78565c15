"""Positional JSON path maps that define which files a load reads and the JSON path for each column."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunehouse.schema import STAGING_EVENTS, STAGING_SONGS
from tunehouse.storage import TableSpec
from tunehouse.storage.folders import Folder


@dataclass(frozen=True)
class PathMap:
    """Configuration for one load. Paths map to target columns by position, not by name."""

    map_name: str
    target_table: str
    key_prefix: str
    jsonpaths: Sequence[str | None]

    def fits(self, spec: TableSpec) -> bool:
        """Return whether there is exactly one path for each column of the table."""
        return len(self.jsonpaths) == len(spec.columns)


# Maps column names to event JSON keys where the two differ.
_EVENT_KEYS = {
    "firstname": "firstName",
    "iteminsession": "itemInSession",
    "lastname": "lastName",
    "sessionid": "sessionId",
    "useragent": "userAgent",
    "userid": "userId",
}

EVENT_MAP = PathMap(
    "events",
    STAGING_EVENTS.name,
    "log_data",
    tuple(
        f"$['{_EVENT_KEYS.get(column, column)}']" for column in STAGING_EVENTS.columns
    ),
)

SONG_MAP = PathMap(
    "songs",
    STAGING_SONGS.name,
    "song_data",
    tuple(f"$['{column}']" for column in STAGING_SONGS.columns),
)


def read_path_maps(config_df: DataFrame) -> list[PathMap]:
    """Collect path maps from a config table, which has one row per file type and does not grow with the data."""
    return sorted(
        (PathMap(**row.asDict()) for row in config_df.collect()),
        key=lambda path_map: path_map.map_name,
    )


def read_jsonpaths_file(spark: SparkSession, path: str) -> list[str]:
    """Read JSON paths from a file of the form ``{"jsonpaths": ["$['key']", ...]}``."""
    folder, separator, filename = path.rpartition("/")
    return json.loads(Folder(spark, folder + separator or ".").read_text(filename))[
        "jsonpaths"
    ]
