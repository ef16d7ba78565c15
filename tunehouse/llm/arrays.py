"""Shared NumPy and Arrow helpers used by operators inside Spark tasks."""

import gc
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batch = TypeVar("Batch")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, a bijective mixing function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and its byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets. Nulls are treated as empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` to bound memory usage. Strings are never split."""
    end_offsets = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64
    )
    slice_starts = np.flatnonzero(mark_run_starts(end_offsets // target_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)]))


def release_memory_after(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's output batches, then release unused memory to the operating system.

    Spark reuses its Python workers, which would otherwise retain the peak memory of earlier stages.
    """
    yield from batches
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds about ``target_bytes``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], target_bytes)
    )
