"""A keyed pseudo-random permutation of `range(size)`, computed without a lookup table."""

import hashlib
from collections.abc import Sequence

import numpy as np

from airtrace.llm.arrays import mix64

_NUM_ROUNDS = 8


class Permutation:
    """A balanced Feistel network with cycle-walking.

    The network's domain size is the smallest power of four that is at least `size`. Out-of-range
    outputs are fed back in until they are in range, which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
        )

    def forward(self, values: Sequence[int]) -> np.ndarray:
        return self._walk(values, self._keys)

    def backward(self, values: Sequence[int]) -> np.ndarray:
        return self._walk(values, self._keys[::-1])

    def _walk(self, values: Sequence[int], round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if np.any(values >= self._size):
            raise ValueError(f"Values must lie in range({self._size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.view(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The final swap of halves means reversed keys invert them."""
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ mix64(right ^ key) & mask
        return right << self._half_bits | left
