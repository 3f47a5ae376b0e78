"""A keyed permutation of ``range(size)`` that any task can evaluate for any index, without a lookup table or a sort.

Uses a Feistel network with cycle-walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
It is suitable for shuffling but is not intended for cryptographic use.
"""

from collections.abc import Callable
from hashlib import blake2b

import numpy as np

from rainshed.llm.arrays import mix64

_ROUNDS = 8


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)`` determined by ``key``."""

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._step_keys = np.frombuffer(
            blake2b(key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
        )

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        """Apply the permutation to each number."""
        return self._walk(
            numbers, lambda values: self._network(values, self._step_keys)
        )

    def inverse(self, numbers: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each number."""
        return self._walk(
            numbers, lambda values: self._network(values, self._step_keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right + round_key) & mask
        return right << self._half_bits | left

    def _walk(
        self, numbers: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk until every value is below ``size``, since the network's domain is up to four times as large."""
        values = np.array(numbers, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers below {self.size} are permuted.")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = network(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)
