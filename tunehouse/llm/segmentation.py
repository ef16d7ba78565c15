"""Sample distinct SentencePiece segmentations and decode piece ids back to text.

Adding Gumbel noise to every segmentation's log-probability and taking the top ``k`` is equivalent to
sampling without replacement. The noise is sampled top-down: a partial path carries the maximum perturbed
score of all its completions, which is an exact heuristic for A* (Maddison et al., "A* sampling", 2014; Kool
et al., "Stochastic beams and where to find them", 2019). One child inherits that score, so the
search extends the best open path directly to the end of the text, and adds the alternative branches
to the agenda with scores truncated below it. The search is vectorized across all texts in a batch.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, xxhash64

from tunehouse.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_batches,
    release_memory_after,
)
from tunehouse.llm.documents import limit_arrow_batch_size
from tunehouse.llm.lattice import Lattice, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trips boolean"
_BYTES_PER_BATCH = 1 << 20
# Upper bound on a Gumbel variate generated from a 52-bit uniform value.
_MAX_NOISE = 37.0
_ROOT, _DIVE, _BRANCH = range(3)
# An open path has `steps` edges and ends at position `place`. It follows draw `parent` up to `step`, then takes `edge`.
_OPEN_PATH_DTYPE = np.dtype(
    [(name, float) for name in ("perturbed", "log_prob")]
    + [(name, int) for name in ("row", "steps", "place", "parent", "step", "edge")]
)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model from any Hadoop file system. Defaults to the model in ``$TOKENIZER_DIR``."""
    model_uri = (
        path or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(model_uri)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        hadoop_path
    )
    try:
        return Vocabulary(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to ``samples`` distinct segmentations of each full text, one per row, without a shuffle.

    - the id column, and ``sample``: the zero-based draw index;
    - ``ids``: the piece ids;
    - ``log_prob``: the log-probability of drawing this segmentation first. A lower ``alpha`` flattens the distribution;
    - ``log_inclusion``: its log inclusion probability, conditional on the noise of all other segmentations.
      ``exp(log_prob - log_inclusion)`` is the importance weight that makes estimates from the samples unbiased;
    - ``round_trips``: whether the ids decode to the original text, which holds unless the model normalizes it.

    The noise depends only on ``seed`` and the id, so results are stable across partitionings and task
    retries, and duplicate rows get the same samples. A null id is treated as a regular key. A text with
    fewer segmentations yields all of them, each with inclusion probability 1; a null or empty text yields the
    empty segmentation. In words over 4,096 bytes, no piece crosses a multiple of that length. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    keyed_df = docs.select(
        docs[id_col].alias("id"),
        xxhash64(lit(seed), docs[id_col]).alias("key"),
        coalesce(docs[text_col], lit("")).cast("binary").alias("text"),
    )
    schema = f"id {keyed_df.schema['id'].dataType.simpleString()}, {_SAMPLE_SCHEMA}"
    samples_df = keyed_df.mapInArrow(
        lambda batches: release_memory_after(
            _sample_batches(vocabulary, samples, alpha, batches)
        ),
        schema,
    )
    return samples_df.withColumnRenamed("id", id_col)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. Returns null for a null array.

    Null and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(sequences: pa.Array) -> pa.Array:
        flat_ids = pc.fill_null(sequences.flatten(), -1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(vocabulary.log_probs))
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(pc.fill_null(sequences.value_lengths(), 0).to_numpy())
        ]
        texts = [
            data.decode(errors="replace")
            for data in vocabulary.decode(flat_ids[is_valid], offsets)
        ]
        return pa.array(
            texts, pa.string(), mask=sequences.is_null().to_numpy(zero_copy_only=False)
        )

    return arrow_udf(decode_batch, "string")(ids)


class _Draw(NamedTuple):
    """One sampled lattice path for each text that still had an unsampled segmentation."""

    rows: np.ndarray
    offsets: np.ndarray
    """Start offset of each row's steps in the arrays below, followed by their total length."""
    places: np.ndarray
    edges: np.ndarray


def _sample_batches(
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BYTES_PER_BATCH):
        texts = batch["text"].to_pylist()
        lattice = Lattice(vocabulary, list(map(vocabulary.normalize, texts)), alpha)
        draws, thresholds = _search_paths(
            lattice, batch["key"].to_numpy().view(np.uint64), samples
        )
        for draw_idx, (rows, offsets, _, edges) in enumerate(draws):
            ids = lattice.piece.take(edges)
            edge_log_probs = lattice.log_chance.take(edges)
            log_prob = np.array(
                [
                    edge_log_probs[start:end].sum()
                    for start, end in pairwise(offsets.tolist())
                ]
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "sample": np.full(len(rows), draw_idx, np.int32),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                    "log_prob": log_prob,
                    "log_inclusion": _gumbel_log_survival(log_prob - thresholds[rows]),
                    "round_trips": [
                        text == texts[row]
                        for row, text in zip(rows, vocabulary.decode(ids, offsets))
                    ],
                }
            )


def _search_paths(
    lattice: Lattice, keys: np.ndarray, samples: int
) -> tuple[list[_Draw], np.ndarray]:
    """Run A* sampling and return the draws in order, with each text's highest unsampled perturbed score."""
    agenda = np.zeros(len(keys), _OPEN_PATH_DTYPE)
    agenda["row"], agenda["perturbed"] = np.arange(len(keys)), _gumbel(
        _derive_rng_counters(keys, 0, _ROOT)
    )
    agenda["place"] = lattice.text_offsets[:-1]
    draws: list[_Draw] = []
    while len(agenda) and (draw_idx := len(draws)) < samples:
        is_best = mark_run_starts(agenda["row"])
        best_paths = agenda[is_best]
        row_keys = keys[agenda["row"][is_best]]
        draws.append(
            _complete_paths(
                lattice,
                best_paths,
                draws,
                _derive_rng_counters(row_keys, draw_idx, _DIVE),
            )
        )
        rng_streams = _derive_rng_counters(row_keys, draw_idx, _BRANCH)
        agenda = _expand_agenda(
            lattice,
            best_paths,
            draws,
            rng_streams,
            agenda[~is_best],
            samples - draw_idx,
        )
    return draws, _get_kth_best_values(agenda, 1, len(keys))


def _complete_paths(
    lattice: Lattice,
    open_paths: np.ndarray,
    draws: list[_Draw],
    rng_streams: np.ndarray,
) -> _Draw:
    """Complete open paths by sampling, in proportion to edge probability, which child inherits the score at each step.

    Lattice units are independent, so they all advance together, one edge per iteration.
    """
    selected_edges = np.full(lattice.text_offsets[-1], -1, np.int32)
    for draw_idx, parent in enumerate(draws):
        children = open_paths[open_paths["parent"] == draw_idx]
        prefix_steps = concat_ranges(
            children["step"] + 1 - children["steps"], children["steps"]
        )
        selected_edges[parent.places[prefix_steps]] = parent.edges[prefix_steps]
        selected_edges[parent.places[children["step"]]] = children["edge"]

    text_ends = lattice.text_offsets[open_paths["row"] + 1]
    first_unit = (
        np.searchsorted(lattice.unit_offsets, open_paths["place"], side="right") - 1
    )
    unit_counts = np.searchsorted(lattice.unit_offsets, text_ends) - first_unit
    positions = np.maximum(
        lattice.unit_offsets.take(concat_ranges(first_unit, unit_counts)),
        np.repeat(open_paths["place"], unit_counts),
    )
    counters = np.repeat(rng_streams - text_ends.view(np.uint64), unit_counts)
    while len(positions):
        selected_edges[positions] = edges = lattice.draw_edges(
            positions, _uniform(counters + positions.view(np.uint64))
        )
        active_idx = np.flatnonzero(~lattice.ends_unit.take(edges))
        positions = (positions + lattice.length.take(edges)).take(active_idx)
        counters = counters.take(active_idx)
    positions = np.flatnonzero(selected_edges >= 0)
    return _Draw(
        open_paths["row"].copy(),
        np.append(0, np.searchsorted(positions, text_ends)),
        positions,
        selected_edges.take(positions),
    )


def _expand_agenda(
    lattice: Lattice,
    open_paths: np.ndarray,
    draws: list[_Draw],
    rng_streams: np.ndarray,
    agenda: np.ndarray,
    k: int,
) -> np.ndarray:
    """Add the branches off the latest draw to the agenda, keeping the top ``k`` per text in sorted order.

    Branch probability decreases along a path, so noise generation stops once no branch can reach the top ``k``.
    """
    draw = draws[-1]
    num_texts = len(lattice.text_offsets) - 1
    next_step = draw.offsets[:-1] + open_paths["steps"]
    log_prob = open_paths["log_prob"].copy()
    counters = rng_streams - (lattice.text_offsets[draw.rows].view(np.uint64) << 16)
    for block_size in (16 << exponent for exponent in count()):
        thresholds = _get_kth_best_values(agenda, k, num_texts)[draw.rows]
        active_idx = np.flatnonzero(
            (next_step < draw.offsets[1:]) & (log_prob + _MAX_NOISE > thresholds)
        )
        if not len(active_idx):
            return agenda
        step_grid = next_step[active_idx, None] + np.arange(block_size)
        in_bounds = step_grid < draw.offsets[active_idx + 1, None]
        edge_log_probs = lattice.log_chance.take(
            draw.edges.take(step_grid, mode="clip")
        )
        prefix_log_probs = np.column_stack(
            (log_prob[active_idx], edge_log_probs)
        ).cumsum(axis=1)
        next_step[active_idx], log_prob[active_idx] = (
            next_step[active_idx] + block_size,
            prefix_log_probs[:, -1],
        )

        edges, edge_counts = lattice.edges_from(draw.places.take(step_grid[in_bounds]))
        grid_idx = np.flatnonzero(in_bounds).repeat(edge_counts)
        path_idx = active_idx.take(grid_idx // block_size)
        step_idx = step_grid.take(grid_idx)
        positions = draw.places.take(step_idx)
        lengths = lattice.length.take(edges)
        branch_log_probs = prefix_log_probs[:, :-1].take(
            grid_idx
        ) + lattice.log_chance.take(edges)
        scores = branch_log_probs + _gumbel(
            counters.take(path_idx) + ((positions << 16) + lengths).view(np.uint64)
        )
        candidates = np.flatnonzero(
            (edges != draw.edges.take(step_idx)) & (scores > thresholds.take(path_idx))
        )

        path_idx = path_idx[candidates]
        branches = np.zeros(len(candidates), _OPEN_PATH_DTYPE)
        branches["row"], branches["parent"] = draw.rows[path_idx], len(draws) - 1
        branches["perturbed"] = -np.logaddexp(
            -open_paths["perturbed"][path_idx], -scores[candidates]
        )
        branches["log_prob"], branches["place"] = (
            branch_log_probs[candidates],
            positions[candidates] + lengths[candidates],
        )
        branches["step"], branches["edge"] = step_idx[candidates], edges[candidates]
        branches["steps"] = step_idx[candidates] - draw.offsets[path_idx] + 1
        agenda = np.concatenate((agenda, branches))
        order = np.lexsort((-agenda["perturbed"], agenda["row"]))
        agenda = agenda[order[concat_ranges(0, np.bincount(agenda["row"])) < k]]


def _get_kth_best_values(agenda: np.ndarray, k: int, num_texts: int) -> np.ndarray:
    """Return the perturbed score of each text's ``k``-th best open path, or ``-inf`` if it has fewer than ``k``."""
    kth_paths = agenda[concat_ranges(1, np.bincount(agenda["row"])) == k]
    scores = np.full(num_texts, -np.inf)
    scores[kth_paths["row"]] = kth_paths["perturbed"]
    return scores


def _derive_rng_counters(keys: np.ndarray, draw_idx: int, phase: int) -> np.ndarray:
    """Derive, for each row key, the starting counter of an RNG stream unique to this draw and search phase."""
    return mix64(mix64(keys) + (3 * draw_idx + phase))


def _uniform(counters: np.ndarray) -> np.ndarray:
    return (
        (mix64(counters * 0x9E3779B97F4A7C15) >> 12).view(np.int64) + 0.5
    ) * 2.0**-52


def _gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(counters)))


def _gumbel_log_survival(margin: np.ndarray) -> np.ndarray:
    """Return ``log P(G > threshold)`` for a Gumbel variable ``G`` with location ``threshold + margin``."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )
