"""Tokenize a batch of texts into lowercase words without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    to_utf8_bytes,
)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class Words(NamedTuple):
    """The alphanumeric tokens in a batch of texts."""

    data: np.ndarray
    """The concatenated bytes of the lowercased texts, each padded with whitespace."""
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    """The starting word offset of each text, followed by the total word count."""

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = self.data.compress(_word_byte_mask(self.data))
        return to_binary_array(word_bytes, lengths_to_offsets(self.lengths)).view(
            pa.large_string()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)

        def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return chunks[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)

        hashes = read_chunks(self.starts, self.lengths)
        long_word_ids = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        extra_chunks = read_chunks(
            self.starts[word_ids] + byte_offsets, self.lengths[word_ids] - byte_offsets
        )
        np.add.at(
            hashes, word_ids, mix64(extra_chunks) * (byte_offsets + 1).view(np.uint64)
        )
        return mix64(hashes)


def split_words(texts: pa.Array) -> Words:
    """Tokenize valid UTF-8 texts into words. Null texts yield no words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    left_pad, right_pad, separator = (
        pa.scalar(" " * width, normalized.type) for width in (1, 8, 0)
    )
    data, text_offsets = to_utf8_bytes(
        pc.binary_join_element_wise(left_pad, normalized, right_pad, separator)
    )
    boundaries = np.flatnonzero(np.diff(_word_byte_mask(data))) + 1
    starts = boundaries[::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
