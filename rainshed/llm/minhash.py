"""b-bit MinHash sketches of word shingles (Li and König, "b-Bit Minwise Hashing", 2010)."""

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa

from rainshed.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from rainshed.llm.words import Words

# A pair at the threshold is skipped only if its similarity is underestimated by this many standard deviations.
_MARGIN_STDDEVS = 6
_SHINGLES_PER_BATCH = 1 << 14


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = Words(texts, lower=True)
    word_counts = words.counts()
    # Zero-pad each text so that a short text's window does not extend into the next text.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    hashes = padded[: len(padded) - width + 1]
    for step in range(1, width):
        hashes = mix64(hashes) + padded[step : step + len(hashes)]
    num_windows = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    sorted_shingles = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), num_windows.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash sketching for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.
    The ``minima`` are split into LSH bands of ``band_rows`` values, and their lowest ``bits`` form the signature.
    """

    percent: int = 80
    shingle_words: int = 5
    minima: int = 256
    bits: int = 2
    band_rows: int = 6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.bits <= 8
            and 0 < self.band_rows <= self.minima
        ):
            raise ValueError(
                "Give a percentage up to 100, up to 8 bits, and no more rows in a band than minima."
            )
        if self.minima % 64 or self.shingle_words < 1:
            raise ValueError(
                "The minima must be a multiple of 64, and a shingle needs a word."
            )

    @property
    def bands(self) -> int:
        return self.minima // self.band_rows

    @property
    def miss_probability(self) -> float:
        """The probability that two texts exactly at the threshold share no band. It drops quickly above it."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for an exact comparison."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        return self.percent / 100 - _MARGIN_STDDEVS * sqrt(
            match_prob * (1 - match_prob) / self.minima
        ) / (1 - collision_prob)

    def minima_of(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum hash of each set (rows) under each 32-bit multiply-shift hash function (columns)."""
        multipliers = (
            mix64(np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
        )
        shingles = np.concatenate(sets)
        rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        minima = np.full((len(sets), self.minima), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            row_starts = run_starts(rows[batch])
            batch_minima = np.array(
                [
                    np.minimum.reduceat(shingles[batch] * multiplier, row_starts)
                    for multiplier in multipliers
                ]
            )
            minima[rows[batch][row_starts]] = np.minimum(
                minima[rows[batch][row_starts]], batch_minima.T
            )
        return minima >> 32

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return the LSH bucket key of each band: a hash of its band number and untruncated minima."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.band_rows):
            keys = mix64(
                keys + minima[:, row : self.bands * self.band_rows : self.band_rows]
            )
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of minima into 64-bit words, one bit plane after another."""
        planes = [
            np.packbits(minima >> plane & 1 == 1, axis=1) for plane in range(self.bits)
        ]
        return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.uint64)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of a signature to each candidate, correcting for low-bit collisions."""
        differences = (candidates ^ signature).reshape(
            len(candidates), self.bits, self.minima // 64
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(differences, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / self.minima / (1 - 2.0**-self.bits)
