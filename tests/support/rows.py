"""Builders for test events, songs and raw lines. All names and values are synthetic."""

import datetime
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tunehouse.functions.json_text import first_key
from tunehouse.schema import STAGING_EVENTS, STAGING_SONGS
from tunehouse.sources.delivery import Delivery
from tunehouse.sources.inputs import LOG_LINES, SONG_LINES
from tunehouse.sources.path_maps import EVENT_MAP
from tunehouse.storage import TableSpec

MONDAY = datetime.datetime(2025, 1, 6)
MONDAY_MS = 1_736_121_600_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def event(offset_ms: int = 0, **overrides) -> dict:
    """Build a play event for the default :func:`song`, ``offset_ms`` after ``MONDAY``."""
    defaults = {
        "artist": "The Ants",
        "song": "March",
        "length": "200.5",
        "page": "NextSong",
        "level": "free",
        "sessionid": "1",
        "status": "200",
        "ts": str(MONDAY_MS + offset_ms),
        "userid": "7",
    }
    return {**dict.fromkeys(STAGING_EVENTS.columns), **defaults, **overrides}


def song(**overrides) -> dict:
    """Build a song catalogue record."""
    defaults = {
        "artist_id": "A1",
        "artist_name": "The Ants",
        "song_id": "S1",
        "title": "March",
        "duration": 200.5,
    }
    return {**dict.fromkeys(STAGING_SONGS.columns), **defaults, **overrides}


def event_line(row: Mapping) -> str:
    """Serialize an event as a JSON line in the app's log format."""
    return json.dumps(dict(zip(map(first_key, EVENT_MAP.jsonpaths), row.values())))


def lines_of(object_key: str, raw_lines: Iterable[str]) -> list[dict]:
    """Build one row per raw line of a file, numbered from 1."""
    return [
        {"object_key": object_key, "line_no": i, "raw_line": line}
        for i, line in enumerate(raw_lines, 1)
    ]


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows using the table's schema."""
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.ddl)


def values(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``'name string, size int'``."""
    spec = TableSpec("values", dict(column.split() for column in schema.split(", ")))
    return make_dataframe(spark, spec, [dict(zip(spec.columns, row)) for row in rows])


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of staged events."""
    return make_dataframe(spark, STAGING_EVENTS, rows)


def songs(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of staged catalogue records."""
    return make_dataframe(spark, STAGING_SONGS, rows)


def make_delivery(
    spark: SparkSession,
    log_rows: Iterable[Mapping | str],
    song_rows: Iterable[Mapping | str],
) -> Delivery:
    """Build a delivery with one event file and one song file. Strings are treated as raw lines."""
    log = lines_of(
        "log_data/day.json",
        [row if isinstance(row, str) else event_line(row) for row in log_rows],
    )
    feed = lines_of(
        "song_data/feed.json",
        [row if isinstance(row, str) else json.dumps(row) for row in song_rows],
    )
    return Delivery.from_lines(
        make_dataframe(spark, LOG_LINES, log), make_dataframe(spark, SONG_LINES, feed)
    )


def write_parquet(path: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file."""
    pq.write_table(_to_arrow_table(spec, rows), path)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write text files, keyed by relative path, under ``root`` and return the root path."""
    for key, text in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(text, encoding="utf-8")
    return str(root)


def _to_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)
