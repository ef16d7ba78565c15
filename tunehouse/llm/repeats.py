"""Byte-exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A *window* is a substring of the minimum length. Its *anchor* is its minimizer, the smallest hash of
its n-grams, so equal windows have equal anchors. Consecutive windows with the same anchor form a
*chunk*. Partitioning chunks by anchor replaces one corpus-wide suffix index with any number of
independent, fixed-size indexes:

1. Drop chunks whose anchor occurs nowhere else, and deduplicate the rest with occurrence counts.
2. Partition the chunks into buckets by anchor, split each bucket into shards, and compute the
   Burrows-Wheeler transform (BWT) of each shard.
3. Merge each bucket's BWTs by interleave refinement, which yields the longest common prefixes.
   An interval of suffixes that share a full window and total at least two occurrences is a repeat.

Texts are shuffled only by document, and all data keyed by content is pre-aggregated before the
shuffle, so heavily duplicated documents or passages do not cause task skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tunehouse.functions.columns import let
from tunehouse.llm import bwt
from tunehouse.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    to_utf8_bytes,
)
from tunehouse.llm.documents import DOC_KEY, join_results, select_keyed_texts
from tunehouse.operators.joins import skew_join
from tunehouse.storage.scratch import Workspace

_CHUNK_KEY = ["anchor", "digest"]
_CHUNK_SCHEMA = "doc long, n_bytes int, start int, length int, anchor long, digest long, recurs boolean"
_TRANSFORM_SCHEMA = "bucket long, symbols binary, anchor array<long>, digest array<long>, copies array<long>"
_REPEAT_SCHEMA = "anchor long, digest long, low int, high int"
_WINDOW_COUNT_SCHEMA = f"bucket long, tallies array<struct<{_REPEAT_SCHEMA}, content long, repeated boolean>>"

# Vectorized operations are fastest when the data fits in the CPU cache.
_BYTES_PER_BATCH = 128 << 10
_BYTES_PER_SHARD = 64 << 10
_SHARDS_PER_BUCKET = 4
_WINDOWS_PER_BUCKET = 16_000
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Match hex-encoded partial UTF-8 characters: orphaned continuation bytes, and a truncated multi-byte sequence.
_LEADING_PARTIAL_CHAR_PATTERN = "^(?:[89AB].)*"
_TRAILING_PARTIAL_CHAR_PATTERN = "(?:[C-F].|[EF].[89AB].|F.[89AB].[89AB].)$"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_variants: int = 250,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same text and may overlap. All are removed, including the first,
    and matches never cross document boundaries. Every row is returned with the following columns,
    which overwrite input columns of the same names:

    - ``removed_spans``: the maximal removed spans as sorted ``start`` and ``end`` byte offsets;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, without partial characters at span boundaries.

    A null text is treated as empty, but its ``kept_text`` stays null. Duplicate rows count as repeats of
    each other. Ids are only used for partitioning, so they may be null or non-unique. Texts may have any length.

    An anchor with more than ``max_variants`` distinct chunks, such as at the boundary of a widely
    shared passage, would skew its bucket. Its windows are instead counted individually across all
    tasks, with the same result. Chunks with the same anchor are distinguished by 64-bit hashes.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    spans_df = _find_repeated_spans(
        select_keyed_texts(docs, id_col, text_col).drop("id"), min_length, max_variants
    )
    joined_df = join_results(docs, spans_df, id_col, text_col)
    text = col(text_col)
    removed_spans = col("removed_spans")
    kept_segments = _extract_outside_spans(text.cast("binary"), removed_spans)
    return joined_df.withColumns(
        {
            "removed_spans": coalesce(removed_spans, array()),
            "kept_bytes": coalesce(array_join(kept_segments, ""), text, lit("")).cast(
                "binary"
            ),
            "kept_text": coalesce(
                array_join(transform(kept_segments, _trim_partial_characters), ""), text
            ),
        }
    )


def _find_repeated_spans(
    texts_df: DataFrame, window: int, max_variants: int
) -> DataFrame:
    """Return ``removed_spans`` for each document that contains a repeated substring."""
    with Workspace(texts_df.sparkSession) as workspace:
        all_chunks_df = workspace.store(
            texts_df.mapInArrow(partial(_split_into_chunks, window), _CHUNK_SCHEMA)
        )
        shared_anchors_df = (
            all_chunks_df.groupBy("anchor")
            .agg(expr("count(*) > 1 OR bool_or(recurs) AS shared"))
            .where("shared")
        )
        occurrences_df = workspace.store(
            skew_join(
                all_chunks_df.drop("recurs"),
                shared_anchors_df.hint("shuffle_hash"),
                "anchor",
                "semi",
            )
        )
        workspace.release(all_chunks_df)

        chunks_df, metrics = workspace.store_measured(
            _deduplicate_chunks(occurrences_df, max_variants),
            merges=expr(
                f"sum(IF(crowded, 0, length)) div {_BYTES_PER_SHARD * _SHARDS_PER_BUCKET} + 1"
            ),
            counts=expr(
                f"sum(IF(crowded, length - {window - 1}, 0)) div {_WINDOWS_PER_BUCKET} + 1"
            ),
        )
        candidates_df = workspace.store(_with_chunk_bytes(chunks_df, texts_df))
        merged_df = _find_repeats_by_merging(
            candidates_df.where("NOT crowded"), metrics["merges"] or 1, window
        )
        repeats_df = merged_df.unionByName(
            _find_repeats_by_counting(
                candidates_df.where("crowded"), metrics["counts"] or 1, window
            )
        )
        covered_spans = collect_set(
            expr("named_struct('start', start + low, 'end', start + high)")
        )
        doc_spans_df = (
            skew_join(occurrences_df, repeats_df, _CHUNK_KEY)
            .groupBy(*DOC_KEY)
            .agg(covered_spans.alias("covered"))
        )
        return workspace.keep(
            doc_spans_df.select(
                *DOC_KEY,
                _merge_overlapping_spans(col("covered")).alias("removed_spans"),
            )
        )


def _deduplicate_chunks(occurrences_df: DataFrame, max_variants: int) -> DataFrame:
    """Return each distinct chunk with its count (``copies``), one location, and an anchor skew flag (``crowded``)."""
    chunks_df = occurrences_df.groupBy(*_CHUNK_KEY).agg(
        count("*").alias("copies"),
        F.min(struct(*DOC_KEY, "start", "length")).alias("place"),
    )
    anchors_df = chunks_df.groupBy("anchor").agg(
        (count("*") > max_variants).alias("crowded")
    )
    return skew_join(chunks_df, anchors_df, "anchor").select(
        *_CHUNK_KEY, "copies", "place.*", "crowded"
    )


def _with_chunk_bytes(pieces: DataFrame, texts_df: DataFrame) -> DataFrame:
    chunk_struct = struct(*_CHUNK_KEY, "copies", "crowded", "start", "length")
    doc_chunks_df = pieces.groupBy(*DOC_KEY).agg(
        collect_list(chunk_struct).alias("pieces")
    )

    def extract_chunks(data: Column) -> Column:
        return transform(
            "pieces",
            lambda chunk: chunk.withField(
                "bytes", substring(data, chunk.start + 1, chunk.length)
            ),
        )

    joined_df = texts_df.join(doc_chunks_df.hint("shuffle_hash"), DOC_KEY)
    return joined_df.select(
        inline(let(col("text").cast("binary"), extract_chunks))
    ).drop("start", "length")


def _find_repeats_by_merging(pieces: DataFrame, buckets: int, window: int) -> DataFrame:
    """Find the byte range (``low`` to ``high``) that repeated windows cover in each chunk by merging BWTs.

    All windows in a chunk overlap, so the range is contiguous.
    """
    bucketed_df = pieces.selectExpr(
        *_CHUNK_KEY,
        "copies",
        "bytes",
        f"pmod(xxhash64(anchor), {buckets}) AS bucket",
        f"pmod(digest, {_SHARDS_PER_BUCKET}) AS shard",
    )
    transforms_df = bucketed_df.groupBy("bucket", "shard").applyInArrow(
        _transform_shard, _TRANSFORM_SCHEMA
    )

    def merge_shards(shards: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(shards, window)

    return transforms_df.groupBy("bucket").applyInArrow(merge_shards, _REPEAT_SCHEMA)


def _find_repeats_by_counting(
    pieces: DataFrame, buckets: int, window: int
) -> DataFrame:
    """Find repeats for skewed anchors by counting windows. A chunk's range may be split across several rows."""
    window_counts_df = pieces.mapInArrow(
        partial(_count_windows_per_batch, buckets, window), _WINDOW_COUNT_SCHEMA
    )
    return window_counts_df.groupBy("bucket").applyInArrow(
        _find_repeats_in_counts, _REPEAT_SCHEMA
    )


def _split_into_chunks(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets and hashes of each text's chunks. ``recurs`` flags chunks that may contain a window twice."""
    ngram_size = max(8, 1 << (window // 3).bit_length() - 1)
    ngrams_per_window = window - ngram_size + 1
    for batch in split_batches(batches, _BYTES_PER_BATCH):
        data, offsets = to_utf8_bytes(batch["text"])
        if len(data) < window:
            continue
        hashes = _hash_ngrams(data, ngram_size)
        anchors = _sliding_minimum(hashes, ngrams_per_window)
        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        splits = np.sort(
            np.concatenate(
                (np.flatnonzero(mark_run_starts(anchors)), offsets, start_limits)
            ).clip(max=len(anchors))
        )
        splits = np.sort(
            np.append(
                splits,
                np.fromiter(
                    _find_periodic_split_points(
                        splits, hashes, anchors, ngrams_per_window
                    ),
                    int,
                ),
            )
        )
        splits = splits[mark_run_starts(splits)]
        row_idx = np.searchsorted(offsets, splits[:-1], side="right") - 1
        valid_idx = np.flatnonzero(splits[:-1] < start_limits[row_idx])
        row_idx, starts, ends = (
            row_idx[valid_idx],
            splits[valid_idx],
            splits[valid_idx + 1] + window - 1,
        )

        raw_bytes = data.tobytes()
        chunks = [
            raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOC_KEY},
                "start": (starts - offsets[row_idx]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(
                    np.int64
                ),
                # Every window in a chunk contains this n-gram, so a duplicate window implies a second occurrence.
                "recurs": np.array(
                    [
                        chunk.find(
                            chunk[ngrams_per_window - 1 : window], ngrams_per_window
                        )
                        > 0
                        for chunk in chunks
                    ],
                    bool,
                ),
            }
        )


def _find_periodic_split_points(
    splits: np.ndarray, hashes: np.ndarray, anchors: np.ndarray, ngrams_per_window: int
) -> Iterator[int]:
    """Yield split points for periodic text, whose anchor never changes.

    Splitting where the anchor recurs produces identical chunks.
    """
    for run_idx in np.flatnonzero(np.diff(splits) > ngrams_per_window):
        pos, end = splits[run_idx : run_idx + 2].tolist()
        while end - pos > ngrams_per_window:
            pos += ngrams_per_window - int(
                np.argmax(hashes[pos + ngrams_per_window : pos : -1] == anchors[pos])
            )
            yield pos


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram at every position. ``ngram_size`` must be 8 times a power of two."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    width = 8
    while True:
        mixed = hashes * _ODD_MULTIPLIER
        if width == ngram_size:
            return mixed
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(2 * width + 1)
        hashes = mixed[:-width] + hashes[width:]
        width = 2 * width


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _transform_shard(pieces: pa.Table) -> pa.Table:
    symbols, order = bwt.compute_bwt(*to_utf8_bytes(pieces["bytes"].combine_chunks()))
    metadata = {
        name: [pieces[name].to_numpy()[order]] for name in (*_CHUNK_KEY, "copies")
    }
    return pa.table(
        {"bucket": pieces["bucket"][:1], "symbols": [symbols.tobytes()], **metadata}
    )


def _find_repeats_in_bucket(shards: pa.Table, window: int) -> pa.Table:
    anchor, digest, copies = (
        shards[name].combine_chunks().flatten().to_numpy()
        for name in (*_CHUNK_KEY, "copies")
    )
    transforms = [
        np.frombuffer(symbols, bwt.SYMBOL) for symbols in shards["symbols"].to_pylist()
    ]
    merged = bwt.merge(transforms, np.unique(anchor, return_inverse=True)[1], window)

    full_window_idx = np.flatnonzero(merged.length >= window)
    chunk_idx = merged.string[full_window_idx]
    interval_ids = np.cumsum(merged.common_prefix[full_window_idx] < window)
    is_repeated = np.bincount(interval_ids, weights=copies[chunk_idx])[interval_ids] > 1
    chunk_lengths = np.bincount(merged.string) - 1
    chunk_idx, starts = (
        chunk_idx[is_repeated],
        (chunk_lengths[chunk_idx] - merged.length[full_window_idx])[is_repeated],
    )
    return _merge_spans_per_chunk(
        anchor[chunk_idx], digest[chunk_idx], starts, starts + window
    )


def _count_windows_per_batch(
    buckets: int, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the windows of each batch and bucket them by content hash.

    A window repeated within the batch is resolved locally and shuffled once, however many chunks
    contain it. Only windows that are unique within the batch carry their own byte range.
    """
    for batch in batches:
        anchor, digest, copies = (
            batch[name].to_numpy() for name in (*_CHUNK_KEY, "copies")
        )
        data, offsets = to_utf8_bytes(batch["bytes"])
        raw_bytes, windows_per_chunk = data.tobytes(), np.diff(offsets) - window + 1
        chunk_idx, starts = np.repeat(
            np.arange(len(batch)), windows_per_chunk
        ), concat_ranges(0, windows_per_chunk)
        hashes = (
            xxh3_64_intdigest(raw_bytes[start : start + window])
            for start in (offsets[chunk_idx] + starts).tolist()
        )
        unique_hashes, first_idx, inverse_idx = np.unique(
            np.fromiter(hashes, np.uint64), return_index=True, return_inverse=True
        )
        is_repeated = np.bincount(inverse_idx, copies[chunk_idx]) > 1

        repeat_mask = is_repeated[inverse_idx]
        local_repeats = _merge_spans_per_chunk(
            anchor[chunk_idx[repeat_mask]],
            digest[chunk_idx[repeat_mask]],
            starts[repeat_mask],
            starts[repeat_mask] + window,
        )
        chunk_idx, starts = chunk_idx[first_idx], starts[first_idx].astype(np.int32)
        window_counts = pa.concat_tables(
            pa.table(columns, [*local_repeats.column_names, "content", "repeated"])
            for columns in (
                [
                    *local_repeats.columns,
                    local_repeats["digest"],
                    np.ones(len(local_repeats), bool),
                ],
                [
                    anchor[chunk_idx],
                    digest[chunk_idx],
                    starts,
                    (starts + window) * ~is_repeated,
                    unique_hashes.view(np.int64),
                    is_repeated,
                ],
            )
        )
        bucket_ids = window_counts["content"].to_numpy() % buckets
        nonempty_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
        entries = (
            window_counts.take(np.argsort(bucket_ids))
            .to_struct_array()
            .combine_chunks()
        )
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "tallies": pa.ListArray.from_arrays(
                    lengths_to_offsets(bucket_sizes), entries
                ),
            }
        )


def _find_repeats_in_counts(parts: pa.Table) -> pa.Table:
    counts = pa.Table.from_struct_array(
        parts["tallies"].combine_chunks().flatten()
    ).to_pandas()
    repeats = counts[
        (counts.repeated | counts.duplicated(["anchor", "content"], keep=False))
        & (counts.high > 0)
    ]
    return _merge_spans_per_chunk(
        *(repeats[name].to_numpy() for name in (*_CHUNK_KEY, "low", "high"))
    )


def _merge_spans_per_chunk(
    anchor: np.ndarray, digest: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.Table:
    """Aggregate spans into one row per chunk, with the minimum ``low`` and maximum ``high``."""
    column_names = [*_CHUNK_KEY, "low", "high"]
    spans = pa.table(
        [anchor, digest, low.astype(np.int32), high.astype(np.int32)], column_names
    )
    merged_spans = spans.group_by(_CHUNK_KEY, use_threads=False).aggregate(
        [("low", "min"), ("high", "max")]
    )
    return merged_spans.rename_columns(column_names)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """
    ends = concat(array(lit(-1)), sort_array(spans["end"]))
    starts = sort_array(spans["start"])
    boundaries = zip_with(
        ends, starts, lambda end, start: struct(end.alias("end"), start.alias("start"))
    )

    def gaps_to_spans(gaps: Column) -> Column:
        leading_gaps = F.slice(gaps, 1, size(gaps) - 1)
        return transform(
            leading_gaps,
            lambda gap, i: struct(
                gap.start.alias("start"), gaps[i + 1].end.alias("end")
            ),
        )

    return let(
        F.filter(
            boundaries, lambda pair: pair.start.isNull() | (pair.start > pair.end)
        ),
        gaps_to_spans,
    )


def _trim_partial_characters(stretch: Column) -> Column:
    """Strip partial UTF-8 characters from both ends of a text segment."""
    data = stretch.cast("binary")
    leading_len, trailing_len = (
        shiftright(
            length(regexp_extract(F.hex(substring(data, pos, 3)), pattern, 0)), 1
        )
        for pos, pattern in (
            (1, _LEADING_PARTIAL_CHAR_PATTERN),
            (-3, _TRAILING_PARTIAL_CHAR_PATTERN),
        )
    )
    return make_valid_utf8(
        substring(
            data, leading_len + 1, length(data) - leading_len - trailing_len
        ).cast("string")
    )


def _extract_outside_spans(data: Column, spans: Column) -> Column:
    """Return the segments of ``data`` outside ``spans`` as possibly invalid UTF-8 strings; null if ``spans`` is null."""

    def extract_segments(bound_data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(bound_data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(bound_data, start + 1, end - start).cast(
                "string"
            ),
        )

    return when(spans.isNotNull(), let(data, extract_segments))
