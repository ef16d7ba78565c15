"""Detect documents that contain verbatim or paraphrased benchmark items.

Candidates are found by comparing every passage with the benchmark items by cosine similarity in a
latent semantic space. A candidate is confirmed as contamination if the surrounding text contains
most of the item's words in order, or a smaller fraction of them together with the item's answer.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tunehouse.llm.arrays import to_binary_array
from tunehouse.llm.documents import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    map_texts,
    make_temp_column_name,
)
from tunehouse.llm.latent import (
    BLOCK_SIZE,
    TERM_DTYPE,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    iter_passage_batches,
)
from tunehouse.llm.words import split_words
from tunehouse.operators.joins import skew_join, union_all
from tunehouse.storage.scratch import Workspace

_BYTES_PER_BATCH = 1 << 20
_TERM_BYTES = TERM_DTYPE().itemsize
_MAX_QUERY_WORDS = 4 * BLOCK_SIZE
_TRAILING_WORDS = 4
_PASSAGES_PER_STEP = 2048
_MATCHES_SCHEMA = "doc long, n_bytes int, query int, cosine double, overlap double, answer_found boolean"


@dataclass(frozen=True)
class MatchCriteria:
    """Match thresholds and candidate search settings."""

    min_cosine: float = 0.3
    """Minimum cosine similarity to an item for a passage to be a candidate."""
    copy_overlap: float = 0.75
    """Fraction of an item's words, in order, required to match without the answer; also the answer match threshold."""
    paraphrase_overlap: float = 0.5
    """Fraction required to match when the answer is also found."""
    min_words: int = 8
    """Minimum number of words in common. Shorter items never match."""
    rank: int = 128
    passes: int = 1
    queries_per_block: int = 512
    """Larger benchmarks are searched in blocks of about this many items, each with its own latent space."""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
    output_col: str = "matches",
) -> DataFrame:
    """Add or replace ``output_col`` with the list of benchmark items found in each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If an item has no answer, its last four
    words are used instead. Items over 64 words are split into chunks and match if any chunk does.
    Each match contains:

    - ``item_id``: the sort key of the list;
    - ``overlap``: the word-level longest common subsequence as a fraction of the item, at the best location;
    - ``answer_found``: whether the answer was also found there;
    - ``cosine``: the cosine similarity of the candidate passage.

    Matching ignores case and punctuation. Null and empty texts never match on either side, so an
    empty benchmark yields empty lists. IDs may be null or duplicated: duplicate documents get the
    same list, and items sharing an ID are reported once. There is no limit on text length.
    """
    with Workspace(docs.sparkSession) as workspace:
        texts = select_keyed_texts(docs, id_col, text_col)
        terms = map_texts(
            make_valid_utf8("text"), _hash_terms, "binary", _BYTES_PER_BATCH
        )
        corpus = workspace.store(texts.select(*DOC_KEY, terms.alias("terms")))
        queries, metrics = workspace.store_measured(
            _build_queries(benchmark, answer_col, criteria), total=count("*")
        )
        idf_stats = compute_idf(corpus)
        num_blocks = max(1, math.ceil(metrics["total"] / criteria.queries_per_block))
        all_matches = union_all(
            _search_corpus(
                corpus,
                idf_stats,
                queries.filter(pmod(xxhash64("terms"), num_blocks) == block),
                criteria,
            )
            for block in range(num_blocks)
        )
        best_matches = all_matches.groupBy(*DOC_KEY, "item_id").agg(
            F.max(struct("overlap", "answer_found", "cosine")).alias("best")
        )
        match_list = sort_array(collect_list(struct("item_id", "best.*"))).alias(
            output_col
        )
        matches = workspace.keep(best_matches.groupBy(*DOC_KEY).agg(match_list))
    return join_results(docs, matches, id_col, text_col).withColumn(
        output_col, coalesce(output_col, array())
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    **columns,
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no matches, unchanged."""
    matches_col = make_temp_column_name()
    annotated_docs = find_contamination(
        docs, benchmark, criteria, output_col=matches_col, **columns
    )
    return annotated_docs.filter(size(matches_col) == 0).drop(matches_col)


class LcsPattern:
    """A term sequence preprocessed for the bit-parallel longest common subsequence (LCS) of Crochemore et al. (2001)."""

    def __init__(self, terms: Sequence[int]):
        self.length, self._places = len(terms), {}
        for position, term in enumerate(terms):
            self._places[term] = self._places.get(term, 0) | 1 << position

    def common_with(self, terms: Iterable[int]) -> int:
        """Return the LCS length of this pattern and ``terms``."""
        unmatched = full_mask = (1 << self.length) - 1
        for term_mask in filter(None, map(self._places.get, terms)):
            matched = unmatched & term_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return self.length - unmatched.bit_count()


def _hash_terms(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    return to_binary_array(
        words.hashes().astype(TERM_DTYPE), words.offsets * _TERM_BYTES
    ).cast(pa.binary())


def _build_queries(
    benchmark: DataFrame, answer_col: str | None, criteria: MatchCriteria
) -> DataFrame:
    """Split benchmark items into evenly sized chunks of bounded length, each paired with its expected answer."""
    answer = benchmark[answer_col].cast("string") if answer_col else lit("")
    items = benchmark.select(
        "item_id",
        make_valid_utf8("text").alias("text"),
        make_valid_utf8(answer).alias("answer"),
    )

    def chunk_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, answers in (batch.columns for batch in batches):
            hashed_items = pa.record_batch(
                {
                    "item_id": ids,
                    "terms": _hash_terms(texts),
                    "answer": _hash_terms(answers),
                }
            )
            chunks = [
                item
                | {
                    "terms": chunk.tobytes(),
                    "answer": item["answer"] or chunk[-_TRAILING_WORDS:].tobytes(),
                }
                for item in hashed_items.to_pylist()
                if len(terms := np.frombuffer(item["terms"], TERM_DTYPE))
                >= max(criteria.min_words, 1)
                for chunk in np.array_split(
                    terms, math.ceil(len(terms) / _MAX_QUERY_WORDS)
                )
            ]
            yield pa.RecordBatch.from_pylist(chunks, hashed_items.schema)

    return items.mapInArrow(
        chunk_items,
        f"item_id {dict(items.dtypes)['item_id']}, terms binary, answer binary",
    )


def _search_corpus(
    corpus: DataFrame,
    idf_stats: tuple[np.ndarray, int],
    queries: DataFrame,
    criteria: MatchCriteria,
) -> DataFrame:
    """Search the whole corpus for one block of queries and return the confirmed matches."""
    distinct_queries = sorted(queries.select("terms", "answer").distinct().collect())
    matches = corpus.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    if distinct_queries:
        questions, answers = (
            [np.frombuffer(data, TERM_DTYPE) for data in column]
            for column in zip(*distinct_queries)
        )
        space, query_vectors = fit_latent_space(
            corpus, *idf_stats, questions, criteria.rank, criteria.passes
        )
        # Projection preserves only part of a query's norm, so rescale to give an exact copy a cosine of 1.
        targets = query_vectors.T / np.square(query_vectors).sum(axis=1).clip(1e-6)
        patterns = [
            (LcsPattern(question.tolist()), LcsPattern(answer.tolist()))
            for question, answer in zip(questions, answers)
        ]
        matches = corpus.mapInArrow(
            partial(_match_batches, space, targets, patterns, criteria), _MATCHES_SCHEMA
        )
    indexed_queries = [(index, *query) for index, query in enumerate(distinct_queries)]
    query_lookup = corpus.sparkSession.createDataFrame(
        indexed_queries, "query int, terms binary, answer binary"
    )
    query_items = (
        queries.join(broadcast(query_lookup), ["terms", "answer"])
        .select("query", "item_id")
        .distinct()
    )
    return skew_join(matches, query_items, "query")


def _match_batches(
    space: LatentSpace,
    targets: np.ndarray,
    patterns: Sequence[tuple[LcsPattern, LcsPattern]],
    criteria: MatchCriteria,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, passages in iter_passage_batches(batches):
        matches = []
        for block, query, cosine in _find_candidates(
            space, targets, passages, criteria.min_cosine
        ):
            row, (question, answer) = passages.row[block], patterns[query]
            terms = passages.terms[passages.offsets[row] : passages.offsets[row + 1]]
            center = (block + 1 - passages.block_offsets[row]) * BLOCK_SIZE
            radius = BLOCK_SIZE + 2 * question.length // 3
            start = max(center - radius, 0)
            end = center + radius
            lcs_length = question.common_with(terms[start:end].tolist())
            if lcs_length < max(
                criteria.paraphrase_overlap * question.length, criteria.min_words
            ):
                continue
            answer_window = terms[start : end + BLOCK_SIZE + answer.length].tolist()
            answer_found = (
                answer.common_with(answer_window)
                >= criteria.copy_overlap * answer.length
            )
            if answer_found or lcs_length >= criteria.copy_overlap * question.length:
                matches.append(
                    (row, query, cosine, lcs_length / question.length, answer_found)
                )
        if matches:
            rows, queries, *match_metrics = map(pa.array, zip(*matches))
            columns = [
                *batch.select(DOC_KEY).take(rows).columns,
                queries.cast(pa.int32()),
                *match_metrics,
            ]
            yield pa.record_batch(
                columns, [*DOC_KEY, "query", "cosine", "overlap", "answer_found"]
            )


def _find_candidates(
    space: LatentSpace, targets: np.ndarray, passages: Passages, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (first block index, query index, cosine) for each passage-query pair scoring at least ``min_cosine``."""
    first_blocks = passages.first_blocks()
    for offset in range(0, len(first_blocks), _PASSAGES_PER_STEP):
        starts = first_blocks[offset : offset + _PASSAGES_PER_STEP]
        block_vectors = space.project(passages.blocks[starts[0] : starts[-1] + 2])
        local_starts = starts - starts[0]
        norms = space.lengths(
            np.hstack((passages.blocks[starts], passages.blocks[starts + 1]))
        )
        cosines = (
            (block_vectors[local_starts] + block_vectors[local_starts + 1])
            / norms[:, None]
            @ targets
        )
        candidates = np.flatnonzero(cosines >= min_cosine)
        passage_indices, query_indices = np.divmod(candidates, cosines.shape[1])
        yield from zip(
            starts[passage_indices].tolist(),
            query_indices.tolist(),
            cosines.take(candidates).tolist(),
        )
