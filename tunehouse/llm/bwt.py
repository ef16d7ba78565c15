"""Multi-string Burrows-Wheeler transforms (BWTs) and BWT merging by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014).
As in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), it derives the longest
common prefix (LCP) of adjacent suffixes from the pass in which they diverge, and skips resolved blocks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tunehouse.llm.arrays import mark_run_starts, lengths_to_offsets, concat_ranges

# Bytes are encoded as byte + 1, reserving 0 for the string terminator, which never counts as a match.
END = 0
SYMBOL = np.uint16


class MergedSuffixes(NamedTuple):
    """The suffixes of several BWTs in merged sort order, with one array entry per suffix."""

    string: np.ndarray
    """Index of the string containing the suffix, numbered across all BWTs."""
    length: np.ndarray
    """Length of the suffix."""
    common_prefix: np.ndarray
    """LCP length in bytes with the previous suffix, capped at the merge depth."""


def compute_bwt(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of the strings at ``offsets`` in ``data``, and the string indices in BWT order."""
    symbols = np.insert(data.astype(SYMBOL) + 1, offsets[1:], END)
    rank = _compute_suffix_ranks(symbols)
    bwt = np.empty_like(symbols)
    bwt[rank] = np.roll(symbols, 1)
    return bwt, np.argsort(rank[symbols == END])


def merge(
    transforms: Sequence[np.ndarray], group_ids: np.ndarray, depth: int
) -> MergedSuffixes:
    """Merge BWTs so that the suffixes in each group are sorted by their first ``depth`` bytes.

    ``group_ids`` assigns each string to a group. Groups start in separate blocks, which avoids
    passes that would only separate unrelated strings. The merge reads only the BWTs: it needs
    neither the original text nor a suffix array, and never compares suffixes directly.
    """
    starts = lengths_to_offsets([len(symbols) for symbols in transforms])
    bwt = np.concatenate(transforms)
    inverse_lf = np.concatenate(
        [
            start + np.argsort(symbols, kind="stable")
            for start, symbols in zip(starts, transforms)
        ]
    )
    first_symbols = bwt.take(inverse_lf)
    lf_mapping = _invert_permutation(inverse_lf)
    string_ids, suffix_lengths = _locate_suffixes(
        np.flatnonzero(first_symbols == END), bwt, lf_mapping
    )

    # The initial interleave is sorted by group and first symbol. Renumber rows to keep each group contiguous in memory.
    row_groups = group_ids.astype(np.min_scalar_type(group_ids.max())).take(string_ids)
    rows = np.lexsort((first_symbols, row_groups))
    first_symbols = first_symbols.take(rows)
    is_block_start = (
        mark_run_starts(row_groups.take(rows))
        | mark_run_starts(first_symbols)
        | (first_symbols == END)
    )
    interleave, lcp = _refine_blocks(
        is_block_start,
        bwt.take(rows),
        _invert_permutation(rows).take(lf_mapping.take(rows)),
        depth,
    )
    rows = rows.take(interleave)
    return MergedSuffixes(string_ids.take(rows), suffix_lengths.take(rows), lcp)


def _refine_blocks(
    is_block_start: np.ndarray, bwt: np.ndarray, lf_mapping: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in merged order and the LCP array.

    A block contains rows whose prefixes are equal so far and is identified by its start position.
    Each pass stably buckets rows by their preceding symbol, which sorts the left-extended
    suffixes by one more byte. Only a block split in the previous pass can cause another
    split, so all other rows are skipped.
    """
    positions = np.arange(len(is_block_start))
    lcp = np.where(is_block_start, 0, depth)
    block_ids = np.maximum.accumulate(positions * is_block_start)
    interleave, rows = positions.copy(), positions
    for prefix_length in range(1, depth):
        symbols = bwt.take(rows)
        bucket_order = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == END) :
        ]
        if not len(bucket_order):
            break
        rows = rows.take(bucket_order)
        new_starts = np.flatnonzero(
            mark_run_starts(block_ids.take(rows))
            | mark_run_starts(symbols.take(bucket_order))
        )
        rows = lf_mapping.take(rows)

        # Work with one entry per new block, then expand the split blocks back to one entry per row.
        old_block_ids = block_ids.take(rows.take(new_starts))
        is_first_subblock = mark_run_starts(old_block_ids)
        new_block_ids = (
            old_block_ids
            + new_starts
            - np.maximum.accumulate(new_starts * is_first_subblock)
        )
        lcp[new_block_ids.compress(~is_first_subblock)] = prefix_length
        split_indices = np.flatnonzero(
            ~(is_first_subblock & np.append(is_first_subblock[1:], True))
        )
        sizes = np.diff(new_starts, append=len(rows)).take(split_indices)
        offsets_in_block = concat_ranges(0, sizes)

        rows = rows.take(
            np.repeat(new_starts.take(split_indices), sizes) + offsets_in_block
        )
        row_block_ids = np.repeat(new_block_ids.take(split_indices), sizes)
        block_ids[rows], interleave[row_block_ids + offsets_in_block] = (
            row_block_ids,
            rows,
        )
    return interleave, lcp


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _locate_suffixes(
    terminator_rows: np.ndarray, bwt: np.ndarray, lf_mapping: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length by traversing all strings backwards via the LF mapping."""
    string_ids = np.empty_like(lf_mapping)
    suffix_lengths = np.empty_like(lf_mapping)
    rows = terminator_rows
    active_ids = np.arange(len(terminator_rows))
    steps = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows] = active_ids, steps
        has_more = bwt[rows] != END
        rows = lf_mapping[rows[has_more]]
        active_ids = active_ids[has_more]
        steps = steps + 1
    return string_ids, suffix_lengths


def _compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of one shard by prefix doubling, re-sorting only tied suffixes."""
    size, prefix_length = len(symbols), 7
    padded = np.concatenate((symbols + 1, np.zeros(prefix_length, SYMBOL))).astype(
        np.int64
    )
    keys = sum(
        padded[i : i + size] << 9 * (prefix_length - 1 - i)
        for i in range(prefix_length)
    )
    rank = np.full(size + 1, -1)
    tied = np.arange(size)
    positions = np.arange(size)
    order = np.argsort(keys)
    while len(tied):
        tied = tied[order]
        is_run_start = mark_run_starts(keys[order])
        rank[tied] = np.maximum.accumulate(positions * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied.compress(is_tied)
        positions = positions.compress(is_tied)
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + prefix_length, size)]
        order, prefix_length = np.argsort(keys, kind="stable"), 2 * prefix_length
    return rank[:size]
