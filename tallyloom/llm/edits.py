"""Check whether two lines are within a given edit distance, in roughly linear time for near-duplicates."""

from bisect import bisect_left

from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_ANCHOR_CHARS = 8
_PIECE_CHARS = 4


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most `limit`."""
    left, right = _strip_common_affixes(left, right)
    if (
        max(len(left), len(right)) <= limit
        or _edit_distance_upper_bound(left, right) <= limit
    ):
        return True
    return (
        _count_unmatched_pieces(left, right, limit) <= limit
        and levenshtein(left, right) <= limit
    )


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance with Myers' algorithm, which stores a DP column's deltas in two bit vectors."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    all_bits = (1 << len(left)) - 1
    vert_pos, vert_neg = all_bits, 0
    for char in right:
        match_or_neg = char_masks.get(char, 0) | vert_neg
        diag_zero = (
            (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        ) & all_bits
        horiz_pos = (vert_neg | all_bits ^ (diag_zero | vert_pos)) << 1 | 1
        vert_neg = horiz_pos & diag_zero
        vert_pos = (
            (vert_pos & diag_zero) << 1 | all_bits ^ (horiz_pos | diag_zero)
        ) & all_bits
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda last: not right.startswith(left[: last + 1])
    )


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _count_unmatched_pieces(left: str, right: str, max_shift: int) -> int:
    """Count pieces of `left` with no match in `right` within `max_shift` positions, a lower bound on the distance."""
    return sum(
        right.find(
            left[start : start + _PIECE_CHARS],
            max(0, start - max_shift),
            start + _PIECE_CHARS + max_shift,
        )
        < 0
        for start in range(0, len(left), _PIECE_CHARS)
    )


def _edit_distance_upper_bound(left: str, right: str) -> int:
    """Compute an upper bound by aligning on an anchor from the middle of `left` and recursing on both sides."""
    for middle in (
        (len(left) // 2, len(left) // 3) if len(left) >= 2 * _ANCHOR_CHARS else ()
    ):
        pos = right.find(
            left[middle : middle + _ANCHOR_CHARS],
            max(0, middle - len(left) // 8 - _ANCHOR_CHARS),
        )
        if pos >= 0:
            sides = _strip_common_affixes(
                left[:middle], right[:pos]
            ), _strip_common_affixes(left[middle:], right[pos:])
            return sum(_edit_distance_upper_bound(*side) for side in sides)
    return max(len(left), len(right))
