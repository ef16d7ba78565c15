"""Latent semantic analysis (LSA) of corpus passages using randomized SVD.

The corpus is a DataFrame whose ``terms`` column holds the hashed words of each document. Its
TF-IDF matrix has one row per passage and is never materialized: each task multiplies its own rows
by a thin matrix, and only fixed-size partial sums are aggregated.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunehouse.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    release_memory_after,
    to_utf8_bytes,
)

TERM_DTYPE = np.uint32
# Passages are sliding windows of two word blocks with a stride of one block, so they overlap by half.
BLOCK_SIZE = 16
# Frequencies are counted in a fixed-size table indexed by a term's low bits. Bucket 0 is reserved for padding.
NUM_HASH_BUCKETS = 1 << 20

_BYTES_PER_BATCH = 2 << 20
_BLOCKS_PER_STEP = 64
_OVERSAMPLING = 8
_FAN_IN = 8


class Passages:
    """The passages in a batch of documents. Each document is padded to an even number of blocks.

    Terms are deduplicated within each block so that a heavily repeated word cannot dominate a passage.
    """

    def __init__(self, terms: pa.Array):
        data, offsets = to_utf8_bytes(terms)
        self.terms = data.view(TERM_DTYPE)
        self.offsets = offsets // TERM_DTYPE().itemsize
        block_counts = 2 * -(-np.diff(self.offsets) // (2 * BLOCK_SIZE))
        self.row = np.repeat(np.arange(len(terms)), block_counts)
        self.block_offsets = lengths_to_offsets(block_counts)
        buckets = np.zeros(self.block_offsets[-1] * BLOCK_SIZE, np.int32)
        buckets[
            concat_ranges(self.block_offsets[:-1] * BLOCK_SIZE, np.diff(self.offsets))
        ] = slots_of(self.terms)
        self.blocks = _mask_duplicate_buckets(buckets.reshape(-1, BLOCK_SIZE))

    def disjoint(self) -> np.ndarray:
        """Return the hash buckets of every second passage, covering the documents without overlap."""
        return self.blocks.reshape(-1, 2 * BLOCK_SIZE)

    def first_blocks(self) -> np.ndarray:
        """Return the index of each passage's first block."""
        return np.flatnonzero(self.row[:-1] == self.row[1:])


@dataclass(frozen=True)
class LatentSpace:
    """A projection of TF-IDF vectors into a low-dimensional space."""

    idf: np.ndarray
    column: np.ndarray
    """Maps each hash bucket to its row in ``basis``. Buckets that no query uses map to row 0, which is all zeros."""
    basis: np.ndarray
    """The basis vectors, with each row pre-multiplied by its term's IDF."""

    def lengths(self, buckets: np.ndarray) -> np.ndarray:
        """Compute the L2 norm of each passage's full TF-IDF vector from its hash buckets."""
        sorted_buckets = np.sort(buckets, axis=1)
        squared_idf = np.square(self.idf.take(sorted_buckets))
        # A term present in both blocks has a frequency of 2, so it contributes four times its squared IDF.
        duplicate_squares = squared_idf[:, 1:] * (
            sorted_buckets[:, 1:] == sorted_buckets[:, :-1]
        )
        return np.sqrt(
            squared_idf.sum(axis=1) + 2 * duplicate_squares.sum(axis=1)
        ).clip(1e-6)

    def project(self, buckets: np.ndarray) -> np.ndarray:
        """Project each row of hash buckets to an unnormalized latent vector."""
        columns = self.column.take(buckets)
        latent = np.empty((len(buckets), self.basis.shape[1]), np.float32)
        for start in range(0, len(buckets), _BLOCKS_PER_STEP):
            chunk = slice(start, start + _BLOCKS_PER_STEP)
            self.basis.take(columns[chunk].T, axis=0).sum(axis=0, out=latent[chunk])
        return latent

    def gram_product(self, passages: Passages) -> np.ndarray:
        """Sum the outer products of term counts and latent vectors, each divided by its passage's squared L2 norm."""
        buckets = passages.disjoint()
        latent = self.project(buckets) / np.square(self.lengths(buckets))[:, None]
        columns = self.column.take(buckets).ravel()
        passage_indices = np.argsort(columns, kind="stable") // buckets.shape[1]
        product = np.zeros_like(self.basis)
        for column, (start, end) in enumerate(
            pairwise(np.bincount(columns).cumsum().tolist()), 1
        ):
            latent.take(passage_indices[start:end], axis=0).sum(
                axis=0, out=product[column]
            )
        return product


def slots_of(terms: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each term."""
    return np.maximum(terms & NUM_HASH_BUCKETS - 1, 1)


def iter_passage_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Passages]]:
    """Yield a partition's rows in size-limited batches, each paired with its passages."""
    for batch in release_memory_after(batches):
        for row_slice in iter_batch_slices(batch["terms"], _BYTES_PER_BATCH):
            yield batch[row_slice], Passages(batch["terms"][row_slice])


def compute_idf(corpus: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed passage-level IDF of each hash bucket and the number of passages in the corpus."""

    def count_passage_frequencies(passages: Passages) -> np.ndarray:
        distinct_buckets = _mask_duplicate_buckets(passages.disjoint())
        counts = np.bincount(distinct_buckets.ravel(), minlength=NUM_HASH_BUCKETS)
        counts[0] = len(distinct_buckets)
        return counts

    counts = _tree_sum(corpus, count_passage_frequencies, np.zeros(NUM_HASH_BUCKETS))
    idf = 1 + np.log((1 + counts[0]) / (1 + counts))
    idf[0] = 0
    return idf.astype(np.float32), int(counts[0])


def fit_latent_space(
    corpus: DataFrame,
    idf: np.ndarray,
    num_passages: int,
    queries: Sequence[np.ndarray],
    rank: int,
    passes: int,
) -> tuple[LatentSpace, np.ndarray]:
    """Compute the top right singular vectors of all passages and queries, and the queries' latent vectors.

    Only query terms contribute to the cosine similarity with a query, so the matrix is restricted to
    those columns. The queries get the same total weight as the corpus; otherwise the space would
    represent them poorly. Each pass over the corpus is one step of subspace iteration from a Gaussian
    initialization, and the last pass yields the factors directly (Tropp et al., "Fixed-rank
    approximation of a positive-semidefinite matrix from streaming data", 2017).
    """
    buckets = np.unique(np.concatenate([[0], *map(slots_of, queries)]))
    bucket_to_column = np.zeros(NUM_HASH_BUCKETS, np.min_scalar_type(len(buckets)))
    bucket_to_column[buckets] = np.arange(len(buckets))
    weights = idf[buckets, None]
    query_tfidf = np.zeros((len(queries), len(buckets)), np.float32)
    for row, terms in zip(query_tfidf, queries):
        np.add.at(row, bucket_to_column[slots_of(terms)], idf[slots_of(terms)])
        row /= np.linalg.norm(row)

    sketch = np.random.default_rng(0).standard_normal(
        (len(buckets), rank + _OVERSAMPLING)
    )
    for _ in range(passes):
        test_matrix = np.linalg.qr(sketch)[0]
        space = LatentSpace(
            idf, bucket_to_column, (weights * test_matrix).astype(np.float32)
        )
        corpus_term = (
            weights
            * _tree_sum(corpus, space.gram_product, np.zeros_like(test_matrix))
            / max(num_passages, 1)
        )
        sketch = corpus_term + query_tfidf.T @ (
            query_tfidf @ test_matrix.astype(np.float32)
        ) / len(queries)

    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ sketch)
    significant = eigvals > eigvals[-1] * 1e-5
    basis = np.linalg.svd(
        sketch @ (eigvecs[:, significant] / np.sqrt(eigvals[significant])),
        full_matrices=False,
    )[0]
    basis = basis[:, :rank].astype(np.float32)
    return LatentSpace(idf, bucket_to_column, weights * basis), query_tfidf @ basis


def _mask_duplicate_buckets(buckets: np.ndarray) -> np.ndarray:
    """Sort each row and replace its duplicate buckets with padding."""
    sorted_buckets = np.sort(buckets, axis=1)
    sorted_buckets[:, 1:] *= sorted_buckets[:, 1:] != sorted_buckets[:, :-1]
    return sorted_buckets


def _tree_sum(
    corpus: DataFrame,
    map_func: Callable[[Passages], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Sum ``map_func`` over all passages, using tree aggregation so each task reads only a few partial sums."""
    shape = zero_value.shape

    def sum_to_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for array in arrays:
            total += array.reshape(shape)
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            map_func(passages) for _, passages in iter_passage_batches(batches)
        )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            np.frombuffer(total.as_buffer())
            for batch in batches
            for total in batch["total"]
        )

    sums_df, num_tasks = (
        corpus.select("terms").mapInArrow(sum_partition, "total binary"),
        corpus.rdd.getNumPartitions(),
    )
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        sums_df = sums_df.repartition(num_tasks).mapInArrow(
            merge_partial_sums, "total binary"
        )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in sums_df.collect()),
        zero_value,
    )
