"""Generate candidate pairs for an edit-distance similarity join between two array-backed collections of lines.

The longer line is split into n more pieces than its edit limit. At least n pieces then remain intact and are followed
by the end of the line or by a piece with at most one edit. That edit either leaves the first half of its piece in
place or shifts the second half by at most one character. A seed is a piece plus either half of the next. Unrelated
lines share far fewer seeds than pieces, and a single sort finds the seeds near their expected position in the
shorter line. Pairs with seed matches for n pieces are then filtered by a lower bound on their edit distance.
Neither step drops a pair that is within the limit.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    iter_chunk_ranges,
    ranges,
    sum_runs,
)
from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Unrelated lines often share one seed, so pieces are made short enough for this many to keep an intact seed.
_MIN_INTACT_SEEDS = 2
_MAX_PIECE_CHARS = 8
_LINE_PADDING = "\0" * (_MAX_PIECE_CHARS // 2)
_PIECES_PER_SORT = 3 * 2**22
_PLACE_BITS = 12
# Small enough for the arrays to fit in the CPU cache.
_SEEDS_AT_ONCE = 2**15
_HITS_PER_BATCH = 2**17
_PAIRS_PER_BATCH = 2**14
_WORDS_PER_BATCH = 2**13
_COMMON_PIECE_THRESHOLD = 128
_LETTER_CLASSES = 32
_COSTING_PASSES = 3


class Shelf:
    """An array of valid UTF-8 lines. `letters` is a lazily built contiguous buffer with one byte per character."""

    def __init__(
        self, lines: list[str] | pa.Array, sizes: np.ndarray | None = None
    ) -> None:
        self.lines = pa.array(lines, pa.large_string())
        self.sizes = pc.utf8_length(self.lines).to_numpy() if sizes is None else sizes
        self.bounds = lengths_to_offsets(self.sizes + len(_LINE_PADDING))

    def take(self, indices: np.ndarray) -> "Shelf":
        return Shelf(self.lines.take(indices), self.sizes[indices])

    @cached_property
    def letters(self) -> np.ndarray:
        """The last UTF-8 byte of every character, with zero padding after each line."""
        padded = pc.binary_join_element_wise(
            self.lines, *pa.array(["", _LINE_PADDING], pa.large_string())
        )
        text = np.frombuffer(
            padded.buffers()[2].to_pybytes() + bytes(2 * _MAX_PIECE_CHARS + 1), np.uint8
        )
        return text[:-1][text[1:] & 0xC0 != 0x80]

    @cached_property
    def classes(self) -> np.ndarray:
        return self.letters & _LETTER_CLASSES - 1

    @property
    def eights(self) -> np.ndarray:
        """The character 8-gram starting at each position, packed into a uint64."""
        return np.ndarray(len(self.letters) - 7, "<u8", self.letters, strides=(1,))


class SeedJoin:
    """Sort-merge join of the query pieces' seeds with the seeds at every position of the indexed (`listed`) lines.

    Both sides are encoded as entries that sort by seed, position, side and piece or line ID. Positions are measured
    in half characters from the middle of a line, and a piece takes the earliest position of its search window. After
    one sort its hits therefore follow it, so no seed lookup is needed. Only the indexed entries that closely follow
    another entry are retained in `keys`.
    """

    def __init__(
        self,
        longer: Shelf,
        query_ids: np.ndarray,
        limits: np.ndarray,
        listed: Shelf,
        width: int,
    ) -> None:
        self.width = width
        self.n_lines = len(listed.sizes)
        self.least = int(listed.sizes.min())
        self.most = int(listed.sizes.max())
        self.piece_bounds = lengths_to_offsets(longer.sizes[query_ids] // width)
        n_pieces = int(self.piece_bounds[-1])
        n_positions = int(listed.bounds[-1])
        self._is_listed = 2 ** max(n_pieces, self.n_lines).bit_length()
        self._place_unit = 2 * self._is_listed
        # Quantize positions in long lines to leave enough bits for the seeds.
        self._rounding = max((2 * self.most).bit_length() - _PLACE_BITS, 0)
        self._seed_mask = np.uint64(
            2**64 - (self._place_unit << (2 * self.most >> self._rounding).bit_length())
        )

        # First-half and second-half seeds never match each other, so sort them separately to save memory.
        halves = [
            np.empty(n_pieces + n_shifts * n_positions, np.uint64)
            for n_shifts in (1, 3)
        ]
        reach = self._enter_pieces(halves, longer, query_ids, limits)
        self.keys = np.empty(4 * n_positions + 1, np.uint64)
        self._first_key = 4 * n_positions
        self.keys[-1] = 2**64 - 1
        self._met = [
            self._meet(self._enter_places(halves.pop(0), listed, half), reach)
            for half in (0, 1)
        ]

    def find(
        self, first: int, last: int, window_ids: np.ndarray, latest: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the piece (sorted), key offset and hit count for each query seed that matches within its window."""
        ends = self.piece_bounds[[first, last]] << 32
        matches = (
            np.sort(
                np.concatenate(
                    [part[slice(*np.searchsorted(part, ends))] for part in self._met]
                )
            )
            - ends[0]
        )
        piece, starts = matches >> 32, matches & 2**32 - 1
        nearest = self.keys.take(starts)
        upper = nearest & self._seed_mask | (
            self._placed(latest) | self._place_unit - 1
        ).take(window_ids.take(piece))
        found = np.flatnonzero(nearest < upper)
        starts = starts.take(found)
        return (
            piece.take(found),
            starts,
            self._advanced(starts + 1, upper.take(found)) - starts,
        )

    def holders(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & self._is_listed - 1

    def _enter_pieces(
        self,
        halves: list[np.ndarray],
        longer: Shelf,
        query_ids: np.ndarray,
        limits: np.ndarray,
    ) -> int:
        """Write the piece entries at the start of each half and return a bound on the gap from an entry to its hits."""
        reach = 0
        for first, last in iter_chunk_ranges(self.piece_bounds, _SEEDS_AT_ONCE):
            batch = longer.take(query_ids[first:last])
            bounds = self.piece_bounds[first : last + 1]
            piece_ids = np.arange(bounds[0], bounds[-1])
            # Pieces are aligned to the end of the line, so leftover characters precede the first piece.
            base_offsets = batch.bounds[:-1] + batch.sizes - bounds[1:] * self.width
            pieces = batch.eights[
                np.repeat(base_offsets, np.diff(bounds)) + piece_ids * self.width
            ]
            next_pieces = np.roll(pieces, -1)
            next_pieces[bounds[1:] - bounds[0] - 1] = 0
            window_ids, *positions = _windows(batch.sizes, limits[first:last], self)
            earliest, latest = map(self._placed, positions)
            reach = max(reach, int((latest - earliest).view(np.int64).max()))
            low = earliest.take(window_ids) | piece_ids.view(np.uint64)
            for half, entries in enumerate(halves):
                (entries[bounds[0] : bounds[-1]],) = self._entries(
                    half, low, pieces, next_pieces
                )
        return reach + self._place_unit

    def _enter_places(
        self, entries: np.ndarray, listed: Shelf, half: int
    ) -> np.ndarray:
        """Return the piece entries followed by the entries for every position in the indexed lines."""
        bounds = listed.bounds
        width = self.width
        n_entries = self.piece_bounds[-1]
        ends = bounds[:-1] + listed.sizes
        by_line = np.stack(
            [
                self._is_listed + np.arange(self.n_lines),
                bounds[:-1] + ends,
                ends - width,
            ]
        )
        for start, stop in pairwise(
            [*range(0, bounds[-1], _SEEDS_AT_ONCE), bounds[-1]]
        ):
            first = np.searchsorted(bounds, start, "right") - 1
            last = np.searchsorted(bounds, stop)
            positions, lengths = np.arange(start, stop), np.diff(
                np.clip(bounds[first : last + 1], start, stop)
            )
            line, middle, last_start = np.repeat(
                by_line[:, first:last], lengths, axis=1
            )
            low, fits = (
                self._placed(2 * positions - middle) | line.view(np.uint64),
                positions <= last_start,
            )
            ngrams = listed.eights[start : stop + width + 1].copy()
            offsets = (0, width, width - 1, width + 1) if half else (0, width)
            variants = self._entries(
                half,
                low,
                *(ngrams[offset : offset + len(positions)] for offset in offsets)
            )
            # In a run of one repeated character every shift gives the same seed, so deduplicate the entries.
            for variant, mask in zip(
                variants,
                [fits, *(fits & (prev != curr) for prev, curr in pairwise(variants))],
            ):
                new_entries = variant[mask]
                entries[n_entries : n_entries + len(new_entries)] = new_entries
                n_entries += len(new_entries)
        return entries[:n_entries]

    def _entries(
        self, half: int, low: np.ndarray, pieces: np.ndarray, *next_pieces: np.ndarray
    ) -> list[np.ndarray]:
        """Hash `pieces` with the given half of each of `next_pieces` and pack the seeds above the `low` bits.

        Characters are passed in `eights` format. The top bit is set for first halves, so the combined keys are sorted.
        """
        piece_mask = 256**self.width - 1
        first_half_mask = 256 ** (self.width - self.width // 2) - 1
        hashes = (pieces & piece_mask) * np.uint64(0x9E3779B97F4A7C15)
        seeds = []
        for next_piece in next_pieces:
            seed = next_piece & (
                piece_mask - first_half_mask if half else first_half_mask
            )
            seed *= np.uint64(0xBF58476D1CE4E5B9)
            seed += hashes
            seed &= self._seed_mask & 2**63 - 1
            seed |= low if half else low | 2**63
            seeds.append(seed)
        return seeds

    def _meet(self, entries: np.ndarray, reach: int) -> np.ndarray:
        """Prepend the entries' keys to `keys`. Return `piece << 32 | next key index` for keys within `reach`."""
        entries.sort()
        # Iterate backwards so the key after a piece is always known and results can overwrite processed entries.
        matches = entries.view(np.int64)
        first_match = len(entries)
        for start in reversed(range(0, len(entries), _SEEDS_AT_ONCE)):
            batch = entries[start : start + _SEEDS_AT_ONCE + 1]
            close = np.flatnonzero(batch[1:] - batch[:-1] < reach)
            before = batch.take(close)
            after = batch[1:].take(close)
            is_key = after & self._is_listed != 0
            keys = after.compress(is_key)
            self._first_key -= len(keys)
            self.keys[self._first_key :][: len(keys)] = keys
            probe_idx = np.flatnonzero(before & self._is_listed == 0)
            probes = before.take(probe_idx)
            starts = self._first_key + lengths_to_offsets(is_key).take(probe_idx)
            new_matches = (self.holders(probes) << 32 | starts).compress(
                self.keys.take(starts) - probes < reach
            )
            first_match -= len(new_matches)
            matches[first_match:][: len(new_matches)] = new_matches
        return np.sort(matches[first_match:])

    def _advanced(
        self, starts: np.ndarray, targets: np.ndarray, stride: int = 1
    ) -> np.ndarray:
        """Advance `starts` past all full strides of keys below `targets` by galloping search. Few move far."""
        active = np.flatnonzero(
            self.keys.take(starts + (stride - 1), mode="clip") < targets
        )
        if len(active):
            targets = targets.take(active)
            advanced = self._advanced(starts.take(active) + stride, targets, 4 * stride)
            for step in (2 * stride, stride):
                advanced += (
                    self.keys.take(advanced + (step - 1), mode="clip") < targets
                ) * step
            starts[active] = advanced
        return starts

    def _placed(self, places: np.ndarray) -> np.ndarray:
        return (np.clip(places + self.most, 0, 2 * self.most) >> self._rounding).view(
            np.uint64
        ) * self._place_unit


def possible_pairs(
    longer: Shelf, limits: np.ndarray, shorter: Shelf
) -> Iterator[np.ndarray]:
    """Yield batches of line indices (a, b) covering all pairs where b is no longer than a and within `limits[a]` edits.

    Each limit must be less than its line's length. Lines with a limit below 1 are skipped. Limits proportional to the
    length are best left unrounded: piece width then never decreases as lines grow, so fewer sorts are needed.
    """
    widths = np.clip(
        longer.sizes // (limits + _MIN_INTACT_SEEDS), 1, _MAX_PIECE_CHARS
    ).astype(np.int64)
    limits = limits.astype(np.int64)
    is_query = (limits > 0) & (longer.sizes - limits <= shorter.sizes.max(initial=0))
    buffer, n_buffered = [], 0
    for width in np.unique(widths[is_query]).tolist():
        for a, b in _find_seed_candidates(
            longer, np.flatnonzero(is_query & (widths == width)), limits, shorter, width
        ):
            length_diff = longer.sizes[a] - shorter.sizes[b]
            buffer.append(
                np.stack([a, b])[:, (length_diff >= 0) & (length_diff <= limits[a])]
            )
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= _PAIRS_PER_BATCH:
                yield np.concatenate(buffer, axis=1)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer, axis=1)


def edit_distance_lower_bounds(
    longer: Shelf, a: np.ndarray, shorter: Shelf, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the edit distance of each pair that is within its limit.

    The bound sums the best match cost in b of each 64-character chunk of a. For unrelated lines, some of the chunks
    already exceed the limit, so chunks are scored in several passes and pairs over their limit are pruned after each.
    """
    line_ids, a = np.unique(a, return_inverse=True)
    longer = longer.take(line_ids)
    edits = np.zeros(len(a), np.int64)
    for start_offset in range(0, 64 * _COSTING_PASSES, 64):
        active = np.flatnonzero((edits <= limits) & (longer.sizes[a] > start_offset))
        edits[active] += _compute_chunk_costs(
            longer, a[active], shorter, b[active], limits[active], start_offset
        )
    return edits


def _compute_chunk_costs(
    longer: Shelf,
    a: np.ndarray,
    shorter: Shelf,
    b: np.ndarray,
    limits: np.ndarray,
    start_offset: int,
) -> np.ndarray:
    stride = 64 * _COSTING_PASSES
    bounds = lengths_to_offsets(-((start_offset - longer.sizes[a]) // stride))
    edits = np.zeros(len(a), np.int64)
    earliest = shorter.bounds[b] + (shorter.sizes[b] - longer.sizes[a] - limits) // 2
    for first, last in iter_chunk_ranges(bounds, _WORDS_PER_BATCH):
        batch_bounds = bounds[first : last + 1] - bounds[first]
        pair = first + offsets_to_run_ids(batch_bounds)
        offsets = start_offset + stride * (
            np.arange(bounds[first], bounds[last]) - bounds[pair]
        )
        starts = longer.bounds[a[pair]] + offsets
        widths = np.minimum(longer.sizes[a[pair]] - offsets, 64)
        n_steps = int((widths + limits[pair]).max()) + 1
        costs = _best_fits(
            longer, starts, widths, shorter, earliest[pair] + offsets, n_steps
        )
        edits[first:last] = sum_runs(costs, batch_bounds)
    return edits


def _windows(
    sizes: np.ndarray, limits: np.ndarray, join: SeedJoin
) -> tuple[np.ndarray, ...]:
    """Return the search window ID of each piece, and the earliest and latest position of each window.

    Along a line, the running count of pieces minus edits reaches at least n. The last increase to each of 1 to n is a
    piece with an intact seed, which has no more edits than pieces on either side of it.
    """
    _, unique_idx, inverse = np.unique(
        sizes << 32 | limits, return_index=True, return_inverse=True
    )
    n_pieces = sizes[unique_idx] // join.width
    size = np.repeat(sizes[unique_idx], n_pieces)
    limit = np.repeat(limits[unique_idx], n_pieces)
    n_before = ranges(np.zeros_like(n_pieces), n_pieces)
    n_after = np.repeat(n_pieces - 1, n_pieces) - n_before
    to_end = (n_after + 1) * join.width
    start = size - to_end
    # Measured from the middle, an insertion or deletion shifts all other characters by half a position.
    lower = (
        start - to_end - limit,
        2 * (start - n_before) - join.most,
        join.least - 2 * (to_end + n_after),
    )
    upper = (
        start - to_end + limit,
        2 * (start + n_before) - join.least,
        join.most - 2 * (to_end - n_after),
    )
    return (
        ranges(lengths_to_offsets(n_pieces)[inverse], n_pieces[inverse]),
        np.max(lower, axis=0),
        np.min(upper, axis=0),
    )


def _find_seed_candidates(
    longer: Shelf, query_ids: np.ndarray, limits: np.ndarray, shorter: Shelf, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch_range in iter_chunk_ranges(
        lengths_to_offsets(longer.sizes[query_ids] // width), _PIECES_PER_SORT
    ):
        batch_ids = query_ids[slice(*batch_range)]
        sizes = longer.sizes[batch_ids]
        batch_limits = limits[batch_ids]
        indexed_ids = np.flatnonzero(
            (shorter.sizes >= (sizes - batch_limits).min())
            & (shorter.sizes <= sizes.max())
        )
        if len(indexed_ids):
            join = SeedJoin(
                longer, batch_ids, batch_limits, shorter.take(indexed_ids), width
            )
            for first, last in iter_chunk_ranges(join.piece_bounds, _HITS_PER_BATCH):
                for a, b in _probe_seeds(
                    join, first, sizes[first:last], batch_limits[first:last]
                ):
                    yield batch_ids[first + a], indexed_ids[b]
            # Two joins must not be in memory at once.
            del join


def _probe_seeds(
    join: SeedJoin, query_offset: int, sizes: np.ndarray, limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs with enough seed matches for the query batch at `query_offset`, with batch-relative query indices."""
    width = join.width
    n_pieces = sizes // width
    bounds = lengths_to_offsets(n_pieces)
    query_ids = offsets_to_run_ids(bounds)
    window_ids, _, latest = _windows(sizes, limits, join)
    piece, starts, n_hits = join.find(
        query_offset, query_offset + len(sizes), window_ids, latest
    )

    # For lines with spare pieces, assume the most frequent ones match to avoid enumerating their hits.
    piece_hits = np.bincount(piece, n_hits)
    n_intact = n_pieces - limits
    common = np.flatnonzero(piece_hits > _COMMON_PIECE_THRESHOLD)
    n_spare = (n_intact - _MIN_INTACT_SEEDS) // 2 * (width > 3)
    common = common[np.lexsort([-piece_hits[common], query_ids[common]])]
    owner = query_ids[common]
    skipped = common[
        np.arange(len(common)) - np.searchsorted(owner, owner) < n_spare[owner]
    ]
    n_hits[np.isin(piece, skipped)] = 0
    n_required = n_intact - np.bincount(query_ids[skipped], minlength=len(sizes))

    seed_bounds = np.searchsorted(piece, bounds)
    line_hits = sum_runs(n_hits, seed_bounds)
    for i in np.flatnonzero(
        line_hits
        > np.clip(
            n_pieces * _COMMON_PIECE_THRESHOLD, _HITS_PER_BATCH // 32, _HITS_PER_BATCH
        )
    ):
        span = slice(seed_bounds[i], seed_bounds[i + 1])
        found = np.flatnonzero(
            _count_pieces_by_line(join, piece[span], starts[span], n_hits[span])
            >= int(n_required[i])
        )
        yield np.full(len(found), i), found
        line_hits[i] = n_hits[span] = 0
    for first, last in iter_chunk_ranges(
        lengths_to_offsets(line_hits), _HITS_PER_BATCH
    ):
        span = slice(seed_bounds[first], seed_bounds[last])
        line_ids = join.holders(join.keys.take(ranges(starts[span], n_hits[span])))
        hits = np.sort(np.repeat(piece[span] << 32, n_hits[span]) | line_ids)
        hits = hits[np.diff(hits, prepend=-1) != 0]
        pairs = np.sort(query_ids.take(hits >> 32) << 32 | hits & 2**32 - 1)
        shift = int(n_required[first:last].min()) - 1
        shifted = pairs[shift:]
        pairs, counts = np.unique(
            shifted[shifted == pairs[: len(shifted)]], return_counts=True
        )
        a, b = np.divmod(pairs, 2**32)
        is_candidate = counts + shift >= n_required[a]
        yield a[is_candidate], b[is_candidate]


def _count_pieces_by_line(
    join: SeedJoin, piece: np.ndarray, starts: np.ndarray, n_hits: np.ndarray
) -> np.ndarray:
    """Count the pieces with a seed match in each indexed line, materializing only one piece's hits at a time."""
    counts = np.zeros(join.n_lines, np.int32)
    keys = [join.keys[span] for span in map(slice, starts, starts + n_hits)]
    for first, last in pairwise(
        np.flatnonzero(np.diff(piece, prepend=-1, append=-1)).tolist()
    ):
        counts[join.holders(np.concatenate(keys[first:last]))] += 1
    return counts


def _best_fits(
    longer: Shelf,
    starts: np.ndarray,
    widths: np.ndarray,
    shorter: Shelf,
    begins: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Return each chunk's best match cost using a vectorized Myers bit-parallel search.

    Comparing characters by class and reading past the end of a line can only lower a cost.
    """
    starts, unique_idx, chunk_ids = np.unique(
        starts, return_index=True, return_inverse=True
    )
    lengths, one = widths[unique_idx], np.uint64(1)
    masks = np.zeros(len(starts) * _LETTER_CLASSES, np.uint64)
    slots = (
        offsets_to_run_ids(lengths_to_offsets(lengths)) * _LETTER_CLASSES
        + longer.classes[ranges(starts, lengths)]
    )
    np.add.at(
        masks, slots, one << ranges(np.zeros_like(starts), lengths).view(np.uint64)
    )
    rows = chunk_ids * _LETTER_CLASSES
    cost = widths.astype(np.uint64)
    last_bit = cost - one
    best = cost.copy()
    vert_neg = np.zeros_like(cost)
    vert_pos = ~vert_neg
    for step in range(n_steps):
        match_or_neg = (
            masks.take(rows + shorter.classes.take(begins + step, mode="clip"))
            | vert_neg
        )
        diag_zero = (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        cost += horiz_pos >> last_bit & one
        cost -= horiz_neg >> last_bit & one
        np.minimum(best, cost, out=best)
        horiz_pos <<= one
        vert_neg = horiz_pos & diag_zero
        vert_pos = horiz_neg << one | ~(horiz_pos | diag_zero)
    return best.view(np.int64)
