"""Pigeonhole filtering for the Jaccard join, applied to the shingle sets of one block.

Two sets that meet the similarity threshold differ in at most H shingles. The shingle hash space is partitioned
into segments, whose number depends on the sets' size band. Each set allocates H + 1 probes to its segments. One
probe finds sets that are identical in that segment, and a second also finds those that differ by one shingle.
A set missed by every probe differs in more than H shingles. Any allocation is therefore exact, so probes are
assigned where they yield the fewest candidates. See Deng, Li, Wen and Feng, "An Efficient Partition Based
Method for Exact Set Similarity Joins".
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    followed_by,
    offsets_to_run_ids,
    ranges,
    sum_runs,
    mix64,
)
from tallyloom.llm.blocks import Block
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_BAND_RATIO = 1.5
# Use more segments than probes, so a set can skip segments that it shares with many other sets.
_HEADROOM_FACTOR = 1.3
_ONE = np.uint64(1)


def build_shingle_sets(block: Block, width: int) -> Block:
    """Return each document's distinct `shingles` as sorted even hashes, with their offsets in `bounds`.

    A non-empty document with fewer than `width` words yields a single shingle.
    """
    words = block["vocabulary"][block["places"]]
    offsets = block["bounds"]
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = words.copy()
    for step in range(1, min(width, len(words))):
        short_doc_starts = offsets[:-1][(n_words > 0) & (n_words <= step)]
        short_doc_shingles = shingles[short_doc_starts]
        shingles[:-step] = followed_by(shingles[:-step], words[step:])
        shingles[short_doc_starts] = short_doc_shingles
    shingles = mix64(shingles[ranges(offsets[:-1], n_shingles)]) & ~_ONE
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, np.bool_)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return {
        "shingles": shingles[is_first[:-1]],
        "bounds": lengths_to_offsets(sum_runs(is_first[:-1], offsets)),
    }


def compute_fingerprints(sets: Block) -> np.ndarray:
    """Return one signed 64-bit hash per set."""
    return sum_runs(mix64(sets["shingles"]), sets["bounds"], np.uint64).view(np.int64)


def compute_parity_bitmaps(sets: Block, n_words: int) -> np.ndarray:
    """Return a bitmap of `n_words` 64-bit words per set, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    word_ids = (
        offsets_to_run_ids(sets["bounds"]) * n_words
        + (sets["shingles"] >> np.uint64(7)).view(np.int64) % n_words
    )
    bitmaps = np.zeros((len(sets["bounds"]) - 1) * n_words, np.uint64)
    np.bitwise_xor.at(
        bitmaps, word_ids, _ONE << (sets["shingles"] >> _ONE & np.uint64(63))
    )
    return bitmaps.view(np.int64).reshape(-1, n_words)


def set_sizes(sets: Block) -> np.ndarray:
    """Return the size of the containing set for each shingle."""
    sizes = np.diff(sets["bounds"])
    return np.repeat(sizes, sizes)


def prune_by_max_partner_size(
    threshold_pct: int, sets: Block, doc_freqs: np.ndarray, min_set_sizes: np.ndarray
) -> Block:
    """Return the sets that may still have a join partner, each with its maximum partner size in `reach`.

    Only shingles that occur in several sets can be in a pair's intersection, and larger partners require more
    overlap. For a heavily edited copy, the maximum partner size falls below the size of every set that contains
    its shingles, so it is pruned without any comparisons.
    """
    offsets = sets["bounds"]
    sizes = np.diff(sets["bounds"])
    max_partner_sizes = (
        sum_runs(doc_freqs > 1, offsets) * (100 + threshold_pct) // threshold_pct
        - sizes
    )
    max_overlap = sum_runs(
        (doc_freqs > 1) & (min_set_sizes <= np.repeat(max_partner_sizes, sizes)),
        offsets,
    )
    is_candidate = 100 * max_overlap >= threshold_pct * sizes
    shingles = sets["shingles"][np.repeat(is_candidate, sizes)]
    return {
        "shingles": shingles,
        "bounds": lengths_to_offsets(sizes[is_candidate]),
        "reach": max_partner_sizes[is_candidate],
    }


class Postings(NamedTuple):
    """Inverted index postings, stored as parallel arrays.

    lists: the posting list key.
    sets: the index of the set.
    seeks: True for a probe, False for an indexed posting.
    own_share: the fraction of the set's segment signatures in this band that are unique to it.
    """

    lists: np.ndarray
    sets: np.ndarray
    seeks: np.ndarray
    own_share: np.ndarray


class Segmentation:
    """Sets partitioned into segments. A pair is matched in the size band of its larger set, so each set has an entry
    in its own band, where it probes, and another in the next band if a larger partner could fall there.
    """

    def __init__(self, sets: Block, threshold_pct: int) -> None:
        sizes = np.diff(sets["bounds"])
        band_edges = _band_lower_bounds(threshold_pct)
        max_partner_sizes = sizes * 100 // threshold_pct
        own_bands, max_bands = (
            np.searchsorted(band_edges, size, "right") - 1
            for size in (sizes, max_partner_sizes)
        )
        nonempty_ids = np.flatnonzero(sizes)
        cross_band_ids = np.flatnonzero(max_bands > own_bands)
        self._n_sets = len(sizes)
        self._set = np.concatenate([nonempty_ids, cross_band_ids])
        band = np.concatenate([own_bands[nonempty_ids], max_bands[cross_band_ids]])
        size = sizes[self._set]
        band_max_size = band_edges[band + 1] - 1
        self._max_distance = _max_distance(
            size + np.minimum(max_partner_sizes[self._set], band_max_size),
            threshold_pct,
        )
        self._units = np.where(
            np.arange(len(size)) < len(nonempty_ids),
            _max_distance(2 * size, threshold_pct) + 1,
            0,
        )

        n_segments = (
            _max_distance(2 * band_max_size, threshold_pct) * _HEADROOM_FACTOR
        ).astype(np.int64) + 2
        self._entries = lengths_to_offsets(n_segments)
        self._shingles = sets["shingles"][ranges(sets["bounds"][self._set], size)]
        self._segment = (self._shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            n_segments, size
        ) >> 31
        self._segment += np.repeat(self._entries[:-1], size)
        segment_offsets = lengths_to_offsets(
            np.bincount(self._segment, minlength=self._entries[-1])
        )
        # Signatures are additive, so a shingle can be removed by subtracting its hash.
        segment_salts = (
            mix64(ranges((band << 40) + 1, n_segments).view(np.uint64)) & ~_ONE
        )
        self.signatures = segment_salts + sum_runs(
            self._shingles, segment_offsets, np.uint64
        )

    def may_have_partner(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask that is False for sets with too many unique signatures, given corpus-wide signature counts."""
        is_candidate = sum_runs(counts == 1, self._entries) <= self._max_distance
        return np.bincount(self._set[is_candidate], minlength=self._n_sets) > 0

    def index_keys(self) -> np.ndarray:
        """Return the signatures followed by their one-deletion neighbours, which have the lowest bit set."""
        return np.concatenate(
            [self.signatures, (self.signatures[self._segment] - self._shingles) | _ONE]
        )

    def postings(
        self, keys: np.ndarray, counts: np.ndarray, neighbour_counts: np.ndarray
    ) -> Postings:
        """Build the probe and index postings from corpus-wide counts of the `index_keys`."""
        n_signatures = len(self.signatures)
        segment_ids = np.concatenate([np.arange(n_signatures), self._segment])
        n_exact = np.where(keys & _ONE, 0, counts - 1)
        n_probes = self._deal(
            n_exact[:n_signatures], np.bincount(segment_ids, neighbour_counts)
        )[segment_ids]
        masks = [
            (n_probes > 0) & (n_exact > 0),
            (n_probes > 1) & (neighbour_counts > 0),
            n_exact + neighbour_counts > 0,
        ]
        posting_keys = np.concatenate(
            [keys[masks[0]], keys[masks[1]] ^ _ONE, keys[masks[2]]]
        )
        entry_ids = offsets_to_run_ids(self._entries)[
            np.concatenate([segment_ids[mask] for mask in masks])
        ]
        unique_fraction = sum_runs(
            n_exact[:n_signatures] == 0, self._entries
        ) / np.diff(self._entries)
        is_probe = np.repeat([True, True, False], [mask.sum() for mask in masks])
        return Postings(
            posting_keys.view(np.int64),
            self._set[entry_ids],
            is_probe,
            unique_fraction[entry_ids],
        )

    def _deal(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Allocate each entry's cheapest probes, 0 to 2 per segment. A segment's second probe requires its first."""
        costs = np.column_stack(
            [first_cost, np.maximum(first_cost, second_cost)]
        ).ravel()
        cost_order = np.lexsort([costs, offsets_to_run_ids(2 * self._entries)])
        allocated = cost_order[ranges(2 * self._entries[:-1], self._units)]
        return np.bincount(allocated // 2, minlength=len(first_cost))


def _max_distance(size_sums: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the maximum symmetric difference size for two similar sets, given the sum of their sizes."""
    return size_sums * (100 - threshold_pct) // (100 + threshold_pct)


def _band_lower_bounds(threshold_pct: int) -> np.ndarray:
    """Return the minimum set size of each band. Similar sets fall in the same or adjacent bands."""
    band_edges = [1]
    while band_edges[-1] < 2**40:
        band_edges.append(
            max(
                int(band_edges[-1] * _BAND_RATIO), band_edges[-1] * 100 // threshold_pct
            )
            + 1
        )
    return np.array(band_edges)
