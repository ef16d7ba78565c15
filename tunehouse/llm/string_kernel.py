"""Gap-weighted subsequence kernel between words and a fixed set of landmarks.

Word similarity is based on shared three-character subsequences, which need not be contiguous. Each
skipped character decays the weight of an occurrence (Lodhi et al., "Text classification using
string kernels", 2002). Word boundaries count as characters. Occurrences that skip more than
``MAX_SKIPPED`` characters are ignored, which keeps the cost linear in word length.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from tunehouse.llm.arrays import mark_run_starts, concat_ranges

DECAY = 0.85
MAX_SKIPPED = 3
# Exponent applied to the normalized kernel so that weak similarities do not accumulate over a sentence.
DEGREE = 3
# Longer words (e.g. in scripts without spaces) are summed over sliding windows with 50% overlap.
WINDOW = 24
# Cap on the total weight of a word's windows, so that very long words do not dominate by length alone.
MAX_WEIGHT = 4
_WORDS_PER_STEP = 1024


class LandmarkKernel:
    """Evaluates the kernel between words and landmarks using an inverted index of landmark subsequences."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = [landmark[:WINDOW] for landmark in landmarks]
        features = [
            (ids[rows], codes, weights)
            for ids, rows, codes, weights in _iter_subsequence_features(self.landmarks)
        ]
        landmark_ids, codes, weights = map(np.concatenate, zip(*features))
        order = np.argsort(codes)
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        self._codes, self._first, self._count = np.unique(
            codes[order], return_index=True, return_counts=True
        )

    def times(self, words: Sequence[str], right: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by the vector or matrix ``right``."""
        window_counts = np.array([len(_window_starts(word)) for word in words], int)
        word_ids = np.repeat(np.arange(len(words)), window_counts)
        windows = [
            word[start : start + WINDOW]
            for word in words
            for start in _window_starts(word)
        ]
        product = np.zeros((len(words), *right.shape[1:]), right.dtype)
        width = len(self.landmarks)
        for window_ids, rows, codes, weights in _iter_subsequence_features(windows):
            entries = np.searchsorted(self._codes, codes).clip(max=len(self._codes) - 1)
            matches = np.flatnonzero(self._codes[entries] == codes)
            counts = self._count[entries[matches]]
            postings = concat_ranges(self._first[entries[matches]], counts)
            cells = np.repeat(rows[matches] * width, counts) + self._landmark[postings]
            cosines = np.bincount(
                cells,
                np.repeat(weights[matches], counts) * self._weight[postings],
                len(window_ids) * width,
            )
            kernel = math.prod(
                [cosines.reshape(-1, width).astype(right.dtype, copy=False)] * DEGREE
            )
            np.add.at(product, word_ids[window_ids], kernel @ right)
        product.T[...] *= np.minimum(MAX_WEIGHT / window_counts, 1)
        return product

    def whitening(self) -> np.ndarray:
        """Return the projection from kernel values to Nystroem features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.times(self.landmarks, np.eye(len(self.landmarks)))
        )
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _window_starts(word: str) -> range:
    return range(0, max(len(word) - WINDOW // 2, 1), WINDOW // 2)


def _iter_subsequence_features(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices and sparse L2-normalized features (rows, codes, weights) per batch of equal-length words."""
    lengths = np.fromiter(map(len, words), int, len(words)) + 2
    # Every assigned character fits in 20 bits, so three code points and the skip count pack into one integer.
    code_points = (
        np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        & 0xFFFFF
    )
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        a, b, c = np.array(
            [
                pos
                for pos in combinations(range(length), 3)
                if pos[2] - pos[0] - 2 <= MAX_SKIPPED
            ]
        ).T
        same_length_ids = np.flatnonzero(lengths == length)
        for offset in range(0, len(same_length_ids), _WORDS_PER_STEP):
            word_ids = same_length_ids[offset : offset + _WORDS_PER_STEP]
            chars = code_points[starts[word_ids, None] + np.arange(length)]
            packed = np.sort(
                chars.take(a, 1) << 42
                | chars.take(b, 1) << 22
                | chars.take(c, 1) << 2
                | c - a - 2
            ).ravel()
            is_run_start = mark_run_starts(packed >> 2)
            is_run_start[:: len(a)] = True
            run_starts = np.flatnonzero(is_run_start)
            rows = run_starts // len(a)
            weights = np.add.reduceat((DECAY ** np.arange(4))[packed & 3], run_starts)
            yield word_ids, rows, packed[run_starts] >> 2, weights / np.sqrt(
                np.bincount(rows, weights**2)
            )[rows]
