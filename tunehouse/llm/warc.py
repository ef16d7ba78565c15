"""Read web archives in the WARC format (ISO 28500) into one row per record."""

import gzip
import io
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, lit, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunehouse.sources.files import BYTES_PER_SPLIT, list_objects
from tunehouse.sources.objects import Bucket
from tunehouse.storage.folders import Folder

HEADERS_TYPE = "array<struct<name: string, value: string>>"

# WARC header fields exposed as columns.
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "type",
    "warc-target-uri": "url",
    "warc-date": "date",
    "warc-profile": "profile",
    "warc-payload-digest": "payload_digest",
    "warc-truncated": "truncated",
}
_RECORD_SCHEMA = f"""{", ".join(f"{name} string" for name in _HEADER_TO_COLUMN.values())},
    status int, headers {HEADERS_TYPE}, payload binary, error string"""
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_READ = 64 << 10
_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\s*")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b.*")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


def read_warc(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Read the files under ``root`` whose relative paths start with ``prefix``, as in :func:`parse_archives`.

    Files are streamed, so they can be any size: each task holds only one batch of records in memory.
    """
    files = list_objects(spark, root, prefix)
    num_files, total_bytes = files.agg(
        count("*"), zeroifnull(F.sum("size_bytes"))
    ).first()
    num_tasks = min(
        num_files,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / BYTES_PER_SPLIT),
        ),
    )
    return _parse_streams(
        files.select("object_key").repartition(max(num_tasks, 1)),
        Bucket(Folder(spark, root).location).streams,
    )


def parse_archives(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse a binary column of plain or gzipped WARC archives into one row per record.

    The columns are ``record_id``, ``type``, ``url``, ``date``, ``profile``, ``payload_digest`` and
    ``truncated`` from the record's header; ``status``, ``headers`` and ``payload`` from its HTTP
    message (the payload is the whole block if there is no HTTP message); and ``error``.

    Missing or unparseable fields are null. A corrupt section yields one row with only ``error`` set,
    and parsing resumes at the next record; only a decompression error aborts an archive. Null and empty
    archives yield no records, duplicate archives yield duplicate records, and other columns are ignored.
    """

    def open_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[BinaryIO]:
        return (
            io.BytesIO(content.as_py())
            for batch in batches
            for content in batch["content"].drop_null()
        )

    return _parse_streams(
        archives.select(archives[content_col].alias("content")), open_streams
    )


def _parse_streams(
    archives: DataFrame,
    open_streams: Callable[[Iterable[pa.RecordBatch]], Iterable[BinaryIO]],
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for stream in open_streams(batches):
            for record in _read_archive_records(stream):
                records.append(record)
                batch_bytes += len(record.get("payload", b"")) + 1000
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    parsed = archives.mapInArrow(parse_partition, _RECORD_SCHEMA)
    return parsed.withColumns(
        {"date": col("date").try_cast("timestamp"), "url": btrim("url", lit("<>"))}
    )


def _read_archive_records(raw_stream: BinaryIO) -> Iterator[dict]:
    """Yield records, reporting corruption as error rows. File system errors propagate so Spark retries the task."""
    stream = io.BufferedReader(raw_stream, _BYTES_PER_READ)
    try:
        yield from _iter_records(
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2)[:2] == _GZIP_MAGIC
            else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    in_corrupt_section = False
    while line := stream.readline(_BYTES_PER_READ):
        if _VERSION_LINE.fullmatch(line):
            record = _read_record(stream)
        elif line.strip() and not in_corrupt_section:
            record = {"error": "a record does not begin with WARC/"}
        else:
            continue
        in_corrupt_section = "error" in record
        yield record


def _read_record(stream: BinaryIO) -> dict:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = {
        name.lower(): value
        for name, value in _fields(b"".join(lines).decode(errors="replace"))
    }
    if (block := _read_block(stream, fields.get("content-length", ""))) is None:
        return {"error": "a record is not as long as its Content-Length says"}
    record = {column: fields.get(name) for name, column in _HEADER_TO_COLUMN.items()}
    if not (status := _STATUS_LINE.match(block)):
        return record | {"headers": [], "payload": block}
    separator = _BLANK_LINE.search(block, status.end(1))
    headers = _fields(block[status.end() : separator.start()].decode("latin-1"))
    return record | {
        "status": int(status[1]),
        "headers": headers,
        "payload": block[separator.end() :],
    }


def _read_block(stream: BinaryIO, content_length: str) -> bytes | None:
    """Read a record's content block, or return None if ``content_length`` is invalid or does not match it."""
    if not re.fullmatch("0*[0-9]{1,9}", content_length):
        return None
    block = stream.read(length := int(content_length[-9:]))
    return (
        block
        if len(block) == length and stream.peek(1)[:1] in (b"\r", b"\n", b"")
        else None
    )


def _fields(header_text: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":") for line in _HEADER_FOLD.sub(" ", header_text).split("\n")
    )
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in lines if colon
    ]
