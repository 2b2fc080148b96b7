"""NumPy helpers for ragged arrays, stored as concatenated runs where run i spans `offsets[i]:offsets[i + 1]`."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Split whole runs into similarly sized index ranges, each with at most `chunk_size` values plus one run."""
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // chunk_size) + 1)[1:-1]
    return pairwise(
        np.unique(
            [0, *np.searchsorted(offsets, split_points), len(offsets) - 1]
        ).tolist()
    )


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort unsigned hashes. A faster plain sort, with indices packed into the low bits, does most of the work."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and each input hash's index into them."""
    order = argsort_hashes(hashes)
    is_first = np.ones(len(hashes), np.bool_)
    sorted_hashes = hashes[order]
    inverse = np.empty(len(hashes), np.int64)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def followed_by(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one word hash, using a cyclic polynomial rolling hash."""
    return ((sequences << np.uint64(1)) | (sequences >> np.uint64(63))) ^ words
