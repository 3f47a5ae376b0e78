"""Vectorized whitespace tokenization and word hashing for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from rainshed.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    segment_ids,
    mix64,
    to_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Longer words are rare, so hashing them individually is cheaper than running more vectorized passes.
_LONG_WORD_BYTES = 32


class Words:
    """Whitespace-delimited words of non-null binary texts, with optional ASCII lowercasing.

    ``data`` holds the concatenated, newline-terminated texts at the offsets in ``text_bounds``. Word i is
    ``data[starts[i]:starts[i] + lengths[i]]``, and text j contains words ``bounds[j]:bounds[j + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.binary())
        terminated = pc.binary_join_element_wise(texts, b"", b"\n").view(pa.string())
        self.data, self.text_bounds = from_binary(
            pc.ascii_lower(terminated) if lower else terminated
        )
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.lengths = word_boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return segment_ids(self.bounds)

    def code_points(self) -> np.ndarray:
        """Return the length of each word in Unicode code points."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        word_indices = np.searchsorted(self.starts, continuation_offsets, "right") - 1
        return self.lengths - np.bincount(word_indices, minlength=len(self))

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary(self.data[self._in_word], lengths_to_offsets(self.lengths))

    def bag(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse bag of words: the vocabulary and parallel arrays of text index, word index and frequency."""
        encoded = self.to_arrow().dictionary_encode()
        packed_pairs, frequencies = np.unique(
            self.text_numbers() << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        return (
            encoded.dictionary,
            packed_pairs >> 32,
            packed_pairs & 0xFFFFFFFF,
            frequencies,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        for offset in range(0, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(self.lengths > offset) if offset else slice(None)
            byte_masks = _LOW_BYTE_MASKS[np.minimum(self.lengths[active] - offset, 8)]
            hashes[active] = mix64(
                hashes[active]
                ^ uint64_windows[self.starts[active] + offset] & byte_masks
            )
        for word_index in np.flatnonzero(self.lengths > _LONG_WORD_BYTES):
            hashes[word_index] = xxh64_intdigest(
                self.data[self.starts[word_index] :][: self.lengths[word_index]]
            )
        return hashes
