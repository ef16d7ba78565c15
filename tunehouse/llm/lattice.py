"""SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tunehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)

# Byte sequences with no natural boundary, such as "aaaa...", are split at roughly this interval.
MAX_UNIT_BYTES = 4096

_SPACE_MARK = "▁".encode()
_ZIPF_OFFSET = 10
_UNITS_PER_STEP = 4096
# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_CHARACTER_LENGTH = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


class Vocabulary:
    """The vocabulary of a model with byte fallback, stored as a trie with a log-probability per piece.

    Unigram models provide log-probabilities. BPE models only rank their pieces, so probabilities follow Zipf's law.
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.vocab_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "the model has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            piece_id: processor.id_to_piece(piece_id)
            .encode()
            .replace(_SPACE_MARK, b" ")
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_bytes = pieces | {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self._prefix = (
            b" " if processor.normalize(b"a").startswith(_SPACE_MARK) else b""
        )
        self.log_probs = _compute_log_probs(
            np.array([processor.get_score(piece_id) for piece_id in ids]), list(pieces)
        )
        self.trie, self.piece_at = _build_trie(pieces)
        self.separates = np.ones(1 << 16, bool)
        self.separates[
            [a | b << 8 for piece in pieces.values() for a, b in zip(piece, piece[1:])]
        ] = False

    def normalize(self, text: bytes) -> bytes:
        """Normalize text. A literal U+2581 stays distinct from a space if the model makes no other changes."""
        normalized = self._processor.normalize(text)
        if _SPACE_MARK in text and normalized == (self._prefix + text).replace(
            b" ", _SPACE_MARK
        ):
            return self._prefix + text
        return normalized.replace(_SPACE_MARK, b" ")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode the ID sequences delimited by ``offsets``. Control and unknown IDs decode to empty bytes."""
        data, ends = to_utf8_bytes(self._spellings.take(ids))
        ends = ends[offsets].tolist()
        return [
            data[start:end].tobytes().removeprefix(self._prefix)
            for start, end in zip(ends, ends[1:])
        ]


class Lattice:
    """All segmentations of a batch of texts, with each piece's probability conditioned on the preceding pieces.

    Texts are split into independent *units* (roughly words) between bytes that are never adjacent in
    any piece. Edges are stored once per distinct unit, and a *position* is a byte offset into the
    concatenated texts. A segmentation's weight is the product of its piece probabilities raised to ``alpha``.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[bytes], alpha: float):
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.separates.take(
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
        )
        is_boundary[self.text_offsets] = True
        self.unit_offsets = _add_forced_splits(np.flatnonzero(is_boundary), data)
        units = to_binary_array(data, self.unit_offsets).dictionary_encode()
        unit_bytes, offsets = to_utf8_bytes(units.dictionary)
        remaining = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(unit_bytes))
        ).astype(np.int32)
        first_edge, degree, self.piece, self.length = _build_edges(
            vocabulary, unit_bytes, remaining
        )
        source = np.repeat(np.arange(len(unit_bytes), dtype=np.int32), degree)
        self.ends_unit = self.length == remaining.take(source)
        target = np.where(self.ends_unit, len(unit_bytes), source + self.length)

        # Backward algorithm: compute the log of the total weight of all paths from each node to the end of its unit.
        edge_scores = (alpha * vocabulary.log_probs).take(self.piece)
        log_beta = np.zeros(len(unit_bytes) + 1)
        for first_unit in range(0, len(offsets) - 1, _UNITS_PER_STEP):
            bounds = offsets[first_unit : first_unit + _UNITS_PER_STEP + 1]
            nodes, starts = bounds[1:] - 1, bounds[:-1]
            while len(nodes):
                edges = concat_ranges(
                    first_edge.take(nodes), counts := degree.take(nodes)
                )
                edge_scores[edges] = path_scores = edge_scores.take(
                    edges
                ) + log_beta.take(target.take(edges))
                log_beta[nodes] = np.logaddexp.reduceat(
                    path_scores, np.cumsum(counts) - counts
                )
                nodes, starts = nodes.compress(nodes > starts) - 1, starts.compress(
                    nodes > starts
                )
        self.log_chance = edge_scores - log_beta.take(source)
        self._cumulative = _compute_cumulative_probs(
            np.exp(self.log_chance.astype(np.float32)), first_edge, degree
        )

        node_indices = concat_ranges(
            offsets.take(units.indices.to_numpy()), np.diff(self.unit_offsets)
        )
        self._first_edge = first_edge.take(node_indices)
        self._degree = degree.astype(np.int16).take(node_indices)

    def edges_from(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edges of ``positions``, concatenated in order, and the edge count per position."""
        counts = self._degree.take(positions)
        return concat_ranges(self._first_edge.take(positions), counts), counts

    def draw_edges(
        self, positions: np.ndarray, uniform_samples: np.ndarray
    ) -> np.ndarray:
        """Sample one outgoing edge per position by inverse CDF, given uniform samples between 0 and 1."""
        edges = self._first_edge.take(positions)
        pending = np.flatnonzero(uniform_samples > self._cumulative.take(edges))
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            pending = pending.compress(
                uniform_samples.take(pending) > self._cumulative.take(next_edges)
            )
        return edges


def _add_forced_splits(boundaries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Split oversized units. Each unit is processed sequentially, so one very long word would stall its batch."""
    oversized = np.flatnonzero(np.diff(boundaries) > MAX_UNIT_BYTES)
    if not len(oversized):
        return boundaries
    counts = (boundaries[oversized + 1] - boundaries[oversized] - 1) // MAX_UNIT_BYTES
    forced_splits = np.repeat(
        boundaries[oversized], counts
    ) + MAX_UNIT_BYTES * concat_ranges(1, counts)
    for _ in range(3):
        forced_splits -= _CHARACTER_LENGTH[data[forced_splits]] == 0
    return np.union1d(boundaries, forced_splits)


def _compute_cumulative_probs(
    probs: np.ndarray, edges: np.ndarray, degree: np.ndarray
) -> np.ndarray:
    """Compute each node's CDF in place, given its first edge. The last edge is set to 1 to absorb rounding error."""
    last_edges = edges + degree - 1
    probs[last_edges] = 1
    while len(edges):
        edges, last_edges = edges.compress(
            edges + 1 < last_edges
        ) + 1, last_edges.compress(edges + 1 < last_edges)
        probs[edges] += probs.take(edges - 1)
    return probs


def _compute_log_probs(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    normal_scores = scores[normal_ids]
    if np.array_equal(normal_scores, np.floor(normal_scores)):
        weights = 1 / (
            _ZIPF_OFFSET + np.argsort(np.argsort(-normal_scores, kind="stable"))
        )
        normal_scores = np.log(weights / weights.sum())
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[normal_ids] = normal_scores
    return log_probs


def _build_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build the trie's transition table and state-to-piece lookup.

    Transitions consume one nibble to keep the table small. State 0 is the dead state and state 1 is the root.
    """
    children, state_to_piece = {}, {}
    for piece_id, piece_bytes in pieces.items():
        state = 1
        for nibble in piece_bytes.hex():
            state = children.setdefault(16 * state + int(nibble, 16), len(children) + 2)
        state_to_piece[state] = piece_id
    trie = np.zeros(16 * (len(children) + 2), np.int32)
    piece_at = np.full(len(children) + 2, -1, np.int32)
    trie[list(children)], piece_at[list(state_to_piece)] = list(
        children.values()
    ), list(state_to_piece.values())
    return trie, piece_at


def _build_edges(
    vocabulary: Vocabulary, unit_bytes: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's first edge and out-degree, and each edge's piece ID and length (longest first per node)."""
    matches = []
    has_char_piece = np.zeros(len(unit_bytes), bool)
    nodes = np.arange(len(unit_bytes))
    states = np.ones(len(unit_bytes), np.int32)
    length = 0
    while len(nodes):
        byte = unit_bytes.take(nodes + length)
        length = length + 1
        states = vocabulary.trie.take(
            16 * vocabulary.trie.take(16 * states + (byte >> 4)) + (byte & 15)
        )
        piece_ids = vocabulary.piece_at.take(states)
        sources = nodes.compress(piece_ids >= 0)
        matches.append((sources, piece_ids.compress(piece_ids >= 0), length))
        has_char_piece[
            sources.compress(_CHARACTER_LENGTH.take(unit_bytes.take(sources)) == length)
        ] = True
        can_extend = (states > 0) & (remaining.take(nodes) > length)
        nodes = nodes.compress(can_extend)
        states = states.compress(can_extend)
    fallback_nodes = np.flatnonzero(~has_char_piece)
    matches.insert(
        0,
        (fallback_nodes, vocabulary.byte_ids.take(unit_bytes.take(fallback_nodes)), 1),
    )

    degree = np.bincount(
        np.concatenate([sources for sources, _, _ in matches]),
        minlength=len(unit_bytes),
    )
    first_edge = np.cumsum(degree, dtype=np.int32)
    edge_piece_ids = np.empty(degree.sum(), np.int32)
    edge_lengths = np.empty(degree.sum(), np.int16)
    for sources, piece_ids, length in matches:
        first_edge[sources] = edges = first_edge.take(sources) - 1
        edge_piece_ids[edges], edge_lengths[edges] = piece_ids, length
    return first_edge, degree, edge_piece_ids, edge_lengths
