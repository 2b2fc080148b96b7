"""Vectorized, fixed-memory memoization for expensive per-word functions."""

from collections.abc import Callable

import numpy as np

from tallyloom.llm.arrays import mix64
from tallyloom.llm.texts import Texts
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_KEY_BYTES = 24
# Row n is a mask that keeps the first n bytes of a key.
_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)).view("<u8")


class WordCache:
    """A direct-mapped cache for a function from words to bytes. Keys hold the full word, so collisions never cause false hits.

    A word is cached only if it fits in a key along with its length. The cache is cleared when the result buffer is full.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Texts], slot_bits: int = 21
    ) -> None:
        self._compute = compute
        self._slots = np.zeros((2**slot_bits, 4), np.uint64)
        self._results = np.zeros(16 * 2**slot_bits, np.uint8)
        self._bounds = np.zeros(2**slot_bits + 1, np.int64)
        self._n_results = 0

    def __call__(self, words: Texts) -> Texts:
        """Return the result for each word, computing it on a cache miss. Words must be non-empty."""
        lengths = np.minimum(words.lengths(), _KEY_BYTES)
        windows = np.ndarray(
            len(words.data) + 1,
            f"V{_KEY_BYTES}",
            words.data + bytes(_KEY_BYTES),
            strides=(1,),
        )
        keys = windows[words.bounds[:-1]].view("<u8").reshape(-1, 3)
        keys &= _MASKS.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        slots = (
            mix64(keys[:, 0] ^ mix64(keys[:, 1] - keys[:, 2])).view(np.int64)
            & len(self._slots) - 1
        )
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0])
            | (entries[:, 1] != keys[:, 1])
            | (entries[:, 2] != keys[:, 2])
        )

        unique_words, inverse = words.take(misses).distinct()
        computed = self._compute(unique_words)
        n_cached = self._n_results
        offset = self._bounds[self._n_results]
        if n_cached + len(unique_words) >= len(self._bounds) or offset + len(
            computed.data
        ) > len(self._results):
            self._slots[:], self._n_results = 0, 0
            return self(words) if n_cached else computed.take(inverse)
        self._results[offset : offset + len(computed.data)] = np.frombuffer(
            computed.data, np.uint8
        )
        self._bounds[n_cached : n_cached + len(computed.bounds)] = (
            offset + computed.bounds
        )
        self._n_results += len(unique_words)

        result_indices = entries[:, 3].copy()
        result_indices[misses] = n_cached + inverse
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [keys[cacheable], result_indices[cacheable]]
        )
        return Texts(self._results.data, self._bounds[: self._n_results + 1]).take(
            result_indices
        )
