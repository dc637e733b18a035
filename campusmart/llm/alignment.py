"""Edit distance threshold checks using banded alignment with Myers' bit-parallel algorithm (1999)."""

from collections import defaultdict

import numpy as np

_MIN_BLOCK_SIZE = 128


def max_allowed_edits(length: np.ndarray | int, threshold: float) -> np.ndarray:
    """Return the maximum number of edits for which ``1 - edits / length`` meets the similarity threshold."""
    return np.int64(length * (1 - threshold) + 1e-9)


def is_similar(seq_a: np.ndarray, seq_b: np.ndarray, threshold: float) -> bool:
    """Check whether the edit similarity, ``1 - distance / length of the longer sequence``, meets the threshold."""
    return within_edit_distance(
        seq_a, seq_b, int(max_allowed_edits(max(len(seq_a), len(seq_b)), threshold))
    )


def within_edit_distance(seq_a: np.ndarray, seq_b: np.ndarray, limit: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``limit``.

    The band starts narrow and widens up to the limit, so similar sequences take roughly linear time.
    """
    short, long = sorted((seq_a, seq_b), key=len)
    len_diff = len(long) - len(short)
    if len_diff > limit:
        return False
    prefix_len = _common_prefix_length(short, long)
    suffix_len = _common_prefix_length(short[prefix_len:][::-1], long[::-1])
    short, long = (
        short[prefix_len : len(short) - suffix_len],
        long[prefix_len : len(long) - suffix_len],
    )
    if any(
        np.count_nonzero(short != long[shift : shift + len(short)]) + len_diff <= limit
        for shift in (0, len_diff)
    ):
        return True

    rows = long.tolist()
    columns = short.tolist()
    max_margin = (limit - len_diff) // 2
    margin = _MIN_BLOCK_SIZE // 4
    while not _within_banded_distance(rows, columns, min(margin, max_margin), limit):
        if margin >= max_margin:
            return False
        margin *= 8
    return True


def _common_prefix_length(short: np.ndarray, long: np.ndarray) -> int:
    return int(np.append(short != long[: len(short)], True).argmax())


def _within_banded_distance(
    rows: list[int], columns: list[int], margin: int, limit: int
) -> bool:
    """Check whether the banded edit distance is at most ``limit``, processing one block of columns at a time.

    The band covers the diagonals between the DP matrix's start and end corners, plus ``margin`` on each side.
    Each column is stored as its top cell's score and two bit vectors, ``vp`` and ``vn``, marking the rows with a
    positive or negative vertical delta. Along the diagonal ending in the last cell, scores never decrease and grow by
    at most one per step, which often allows an early exit.
    """
    len_diff = len(rows) - len(columns)
    block_size = max(_MIN_BLOCK_SIZE, len_diff + 2 * margin)
    top = bottom = top_score = vp = vn = 0
    for start in range(0, len(columns), block_size):
        stop = min(start + block_size, len(columns))
        shift = max(start - margin, 0) - top
        new_bottom = min(stop + len_diff + margin, len(rows))
        vp |= ((1 << new_bottom - bottom) - 1) << bottom - top
        top_score += _sum_vertical_deltas(vp, vn, shift)
        top = top + shift
        bottom = new_bottom
        vp = vp >> shift
        vn = vn >> shift

        match_masks = defaultdict(int)
        band_mask = (1 << bottom - top) - 1
        for position, token in enumerate(rows[top:bottom]):
            match_masks[token] |= 1 << position
        for token in columns[start:stop]:
            eq = match_masks[token]
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vp = ((d0 & vp) << 1 | band_mask ^ (hp | d0)) & band_mask
            vn = hp & d0 & band_mask

        top_score += stop - start
        diagonal_score = top_score + _sum_vertical_deltas(vp, vn, stop + len_diff - top)
        if diagonal_score > limit:
            return False
        if diagonal_score + len(columns) - stop <= limit:
            break
    return True


def _sum_vertical_deltas(vp: int, vn: int, num_rows: int) -> int:
    mask = (1 << num_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()
