"""Sparse suffix arrays and their longest-previous-factor (LPF) arrays for a single partition of a corpus."""

from __future__ import annotations

import numpy as np

from lakeintake.llm.arrays import sliding_uint64


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sort order, as indices into ``starts``, and the longest common prefix (LCP) length of each
    suffix with its predecessor in that order. Each pass refines only the runs that are still tied.
    """
    windows = sliding_uint64(data, ">")
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    tied = order.copy()
    is_run_start = order == 0
    offset = 0
    while offset < depth and len(tied):
        run_ids = np.cumsum(is_run_start, dtype=np.uint64)
        width = min((64 - int(run_ids[-1]).bit_length()) // 8, depth - offset)
        suffixes = order[tied]
        keys = (
            run_ids << 8 * width | windows[starts[suffixes] + offset] >> 64 - 8 * width
        )
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        key_order = np.argsort(keys, kind="stable" if offset else None)
        order[tied], keys = suffixes[key_order], keys[key_order]
        splits = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_run_start[1:]) + 1
        unequal_bytes = np.searchsorted(
            256 ** np.arange(8, dtype=np.uint64),
            keys[splits] ^ keys[splits - 1],
            "right",
        )
        lcp[tied[splits]] = offset + width - unequal_bytes
        is_run_start[splits] = True
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        is_run_start = is_run_start[still_tied]
        offset = offset + width
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix at an earlier position, or 0 if below ``min_length``.

    Both arrays are in suffix order. The best earlier match is the nearest suffix with a smaller
    position on either side, since the LCP never increases with distance in that order.
    """
    left_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(left_lcp, right_lcp)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find previous smaller positions by pointer jumping, tracking the minimum LCP across each jump."""
    previous = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
