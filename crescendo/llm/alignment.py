"""Edit similarity of two symbol sequences using banded, bit-parallel alignment (Ukkonen, 1985; Myers, 1999)."""

from __future__ import annotations

import numpy as np

_COLUMNS_PER_STEP = 512


def max_edit_distance(length: int | np.ndarray, similarity: float) -> np.ndarray:
    """Return the largest edit distance that meets the ``similarity`` threshold, given the longer sequence's length."""
    return np.floor((1 - similarity) * length + 1e-9).astype(np.int64)


def are_similar(first: np.ndarray, second: np.ndarray, similarity: float) -> bool:
    """Return whether 1 - edit distance / longer length is at least ``similarity``."""
    max_edits = int(max_edit_distance(max(len(first), len(second)), similarity))
    for _ in range(2):
        min_length = min(len(first), len(second))
        prefix_length = np.argmin(
            np.append(first[:min_length] == second[:min_length], False)
        )
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    shorter, longer = sorted((first.tolist(), second.tolist()), key=len)
    shorter_symbols = set(shorter)
    min_edits = max(
        len(longer) - len(shorter),
        len(longer) - sum(map(shorter_symbols.__contains__, longer)),
    )
    if min_edits > max_edits:
        return False
    # Try a narrow band first: near duplicates align within it, and it is much cheaper for long texts.
    return any(
        banded_edit_distance(longer, shorter, band) <= max_edits
        for band in sorted({min(min_edits, max_edits), max_edits})
    )


def banded_edit_distance(longer: list, shorter: list, band: int) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound on it.

    Each column of the alignment matrix is encoded as two bit vectors marking the rows with a vertical delta of +1
    (``vp``) or -1 (``vn``). Columns are processed in blocks, storing only the rows reachable within ``band`` edits.
    """
    length_diff = len(longer) - len(shorter)
    slack = max(band - length_diff, 0) // 2
    top = bottom = vp = vn = cost_at_top = 0
    for start in range(0, len(shorter), _COLUMNS_PER_STEP):
        columns = shorter[start : start + _COLUMNS_PER_STEP]
        rows_dropped = max(start - slack, 0) - top
        rows_added = (
            min(start + len(columns) + length_diff + slack, len(longer)) - bottom
        )
        vp |= ((1 << rows_added) - 1) << (bottom - top)
        cost_at_top += (
            (vp % (1 << rows_dropped)).bit_count()
            - (vn % (1 << rows_dropped)).bit_count()
            + len(columns)
        )
        top = top + rows_dropped
        bottom = bottom + rows_added
        vp = vp >> rows_dropped
        vn = vn >> rows_dropped

        match_masks = dict.fromkeys(columns, 0)
        for row, symbol in enumerate(longer[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        band_mask = (1 << (bottom - top)) - 1
        for symbol in columns:
            matches = match_masks[symbol] | vn
            diagonal_zero = (((matches & vp) + vp) ^ vp) | matches
            horizontal_pos = (vn | band_mask ^ (diagonal_zero | vp)) << 1 | 1
            vn = horizontal_pos & diagonal_zero & band_mask
            vp = (
                (vp & diagonal_zero) << 1 | band_mask ^ (horizontal_pos | diagonal_zero)
            ) & band_mask
    return cost_at_top + vp.bit_count() - vn.bit_count() + len(longer) - bottom
