"""Check whether the Levenshtein distance is within a small threshold."""

from collections.abc import Sequence

import numpy as np


def within_edits(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between `left` and `right` is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_prefix(left, right)
    left, right = _strip_common_prefix(left[::-1], right[::-1])
    return _within_band(left.tolist(), right.tolist(), max_edits)


def _strip_common_prefix(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(left), len(right))
    prefix_length = np.append(left[:min_length] != right[:min_length], True).argmax()
    return left[prefix_length:], right[prefix_length:]


def _within_band(pattern: Sequence[int], text: Sequence[int], max_edits: int) -> bool:
    """Check the edit distance with the banded form of Myers' bit-parallel algorithm (Hyyrö, 2003).

    Each column of the band is a bit vector with one bit per diagonal. `v_pos` and `v_neg` mark the
    positive and negative vertical deltas. The distance is tracked along the diagonal that ends in
    the final cell of the DP matrix; it never decreases there, which allows an early exit.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    high_bit = 1 << (band_width - 1)
    final_diagonal = 1 << (max_edits + len(pattern) - len(text))
    v_neg = (1 << max_edits) - 1
    v_pos = band_mask ^ v_neg
    distance = abs(len(pattern) - len(text))
    # Each symbol's match mask within the band, and the column at which it was last updated.
    match_masks: dict[int, tuple[int, int]] = {}

    def get_match_mask(symbol: int, column: int) -> int:
        mask, last_column = match_masks.get(symbol, (0, column))
        return mask >> (column - last_column)

    for column in range(-max_edits, len(text)):
        if column + max_edits < len(pattern):
            next_symbol = pattern[column + max_edits]
            match_masks[next_symbol] = (
                get_match_mask(next_symbol, column) | high_bit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(text[column], column)
        diag_zero = (
            (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        diag_zero >>= 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & band_mask
        v_neg = diag_zero & h_pos
    return True
