"""Executor-side I/O for a landing bucket: list directories and read lines from file splits.

Spark's built-in file sources skip empty files and names that begin with ``_`` or ``.``, drop byte
order marks and fail on some names with a colon. A load must not miss a file, so these operations use
Arrow's file systems, which support local disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

ENTRY_SCHEMA = (
    "object_key string, size_bytes bigint, modified_ms bigint, is_folder boolean"
)
SPLIT_SCHEMA = "object_key string, start bigint, end bigint, breaks bigint"
LINE_SCHEMA = "object_key string, line_no bigint, raw_line binary"
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)$"

_BYTES_PER_READ = 4 << 20
# Errors that a retry would not fix. Any other error fails the task so that Spark retries it.
_NON_RETRYABLE_ERRORS = (FileNotFoundError, PermissionError)
_ENTRY_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.bool_())


class Bucket:
    """Read access to the files under a root URI. An object key is a path relative to that root."""

    def __init__(self, root: str):
        scheme, host, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", root, re.DOTALL
        ).groups("")
        self._store = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}/"
        self._path = path.strip("/")

    def entries(
        self,
        prefixes: Sequence[str],
        recursive: bool,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """List each input directory, keeping files that match a prefix and subdirectories that may contain matches.

        With ``recursive``, list matching files at any depth and omit directories.
        """
        filesystem, root = self._open()
        for folder in (
            folder for batch in batches for folder in batch["object_key"].to_pylist()
        ):
            info_by_key = {
                info.path.removeprefix(root)
                + "/" * (info.type == fs.FileType.Directory): info
                for info in filesystem.get_file_info(
                    fs.FileSelector(root + folder, recursive=recursive)
                )
            }
            rows = [
                (key, info.size, (info.mtime_ns or 0) // 1_000_000, key.endswith("/"))
                for key, info in info_by_key.items()
                if _matches_prefixes(key, prefixes, recursive)
                and not (
                    filesystem.type_name == "local" and _is_checksum(key, info_by_key)
                )
            ]
            if rows:
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows), _ENTRY_TYPES)),
                    _parse_column_names(ENTRY_SCHEMA),
                )

    def count_breaks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append a ``breaks`` column with the number of newlines in each split."""
        filesystem, root = self._open()
        for batch in batches:
            newline_counts = []
            for split in batch.to_pylist():
                try:
                    with filesystem.open_input_file(root + split["object_key"]) as file:
                        stream = file.get_stream(
                            split["start"], split["end"] - split["start"]
                        )
                        newline_counts.append(
                            sum(chunk.count(b"\n") for chunk in _read_chunks(stream))
                        )
                except _NON_RETRYABLE_ERRORS:
                    newline_counts.append(None)
            yield batch.append_column("breaks", pa.array(newline_counts, pa.int64()))

    def lines(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read numbered lines from each split, where ``breaks`` is the number of newlines before the split.

        A null line marks a failed read.
        """
        filesystem, root = self._open()
        buffer, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for line_no, block in _read_numbered_blocks(
                filesystem, root + split["object_key"], split
            ):
                buffer.append((split["object_key"], line_no, block))
                if (
                    buffered_bytes := buffered_bytes + len(block or b"") + 1
                ) >= _BYTES_PER_READ:
                    yield _to_line_batch(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _to_line_batch(buffer)

    def streams(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.NativeFile]:
        """Yield a byte stream for each file, without decompression. Advancing the iterator closes the previous one."""
        filesystem, root = self._open()
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            with filesystem.open_input_stream(root + key, compression=None) as stream:
                yield stream

    def _open(self) -> tuple[fs.FileSystem, str]:
        filesystem, base_path = fs.FileSystem.from_uri(self._store)
        return filesystem, f"{base_path.rstrip('/')}/{self._path}".rstrip("/") + "/"


def _matches_prefixes(key: str, prefixes: Sequence[str], files_only: bool) -> bool:
    if key.endswith("/"):
        return not files_only and any(
            key.startswith(prefix) or prefix.startswith(key) for prefix in prefixes
        )
    return key.startswith(tuple(prefixes))


def _is_checksum(key: str, info_by_key: dict) -> bool:
    """Return whether the key is a checksum sidecar that Hadoop wrote on local disk for another listed file."""
    match = re.fullmatch(r"(.*/)?\.([^/]+)\.crc", key)
    return bool(match) and "".join(match.groups("")) in info_by_key


def _read_numbered_blocks(
    filesystem: fs.FileSystem, path: str, split: dict
) -> Iterator[tuple[int, bytes | None]]:
    line_no = split["breaks"] + 1 + (split["start"] > 0)
    # Corrupt compressed data raises a plain OSError.
    non_retryable_errors = (
        OSError if re.search(COMPRESSED_FILE_PATTERN, path) else _NON_RETRYABLE_ERRORS
    )
    try:
        for block in _read_line_blocks(filesystem, path, split["start"], split["end"]):
            yield line_no, block.replace(b"\r\n", b"\n").removesuffix(b"\n")
            line_no += block.count(b"\n")
    except non_retryable_errors:
        yield line_no, None


def _read_line_blocks(
    filesystem: fs.FileSystem, path: str, start: int, end: int | None
) -> Iterator[bytes]:
    """Yield blocks of complete lines from a split.

    A line belongs to the split containing the preceding newline; a file's first line belongs to its first split.
    """
    with (
        filesystem.open_input_file(path)
        if start
        else filesystem.open_input_stream(path)
    ) as stream:
        if start:
            stream.seek(start)
        line_fragments, offset, skip_first_line = [], start, start > 0
        for chunk in _read_chunks(stream):
            stop_index = chunk.find(b"\n", max(end - offset, 0)) + 1 if end else 0
            offset, chunk = offset + len(chunk), chunk[: stop_index or None]
            if skip_first_line:
                skip_first_line, chunk = b"\n" not in chunk, chunk.partition(b"\n")[2]
            if last_line_end := chunk.rfind(b"\n") + 1:
                yield b"".join([*line_fragments, chunk[:last_line_end]])
                line_fragments = []
            line_fragments.append(chunk[last_line_end:])
            if stop_index:
                return
        if any(line_fragments):
            yield b"".join(line_fragments)


def _read_chunks(stream: pa.NativeFile) -> Iterator[bytes]:
    return iter(lambda: stream.read(_BYTES_PER_READ), b"")


def _to_line_batch(blocks: list[tuple[str, int, bytes | None]]) -> pa.RecordBatch:
    keys, first_line_numbers, contents = zip(*blocks)
    lines = pc.split_pattern(pa.array(contents, pa.binary()), b"\n").fill_null([None])
    block_indices = pc.list_parent_indices(lines).to_numpy()
    line_numbers = (np.array(first_line_numbers) - lines.offsets.to_numpy()[:-1])[
        block_indices
    ] + np.arange(len(block_indices))
    return pa.record_batch(
        [pa.array(keys).take(block_indices), line_numbers, lines.flatten()],
        _parse_column_names(LINE_SCHEMA),
    )


def _parse_column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]
