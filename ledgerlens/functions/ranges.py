"""Counting within ranges of an array."""

from __future__ import annotations

import numpy as np


def count_below(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each range, how many of ``values[start:end]`` are smaller than its limit.

    Values are replaced by their ranks, which are dealt by one bit after the
    other, the highest first, zeros before ones.  A range stays a range in
    either half, so all ranges are answered together in as many steps as a rank
    has bits.
    """
    in_order = np.sort(values)
    ranks, limits = np.searchsorted(in_order, values), np.searchsorted(in_order, limits)
    found = np.zeros(len(limits), dtype=np.int64)
    for bit in reversed(range(len(values).bit_length())):
        ones = (ranks >> bit & 1).astype(bool)
        zeros_before = np.concatenate([[0], np.cumsum(~ones)])
        low_starts, low_ends = zeros_before[starts], zeros_before[ends]
        up = (limits >> bit & 1).astype(bool)
        found += np.where(up, low_ends - low_starts, 0)
        starts = np.where(up, zeros_before[-1] + starts - low_starts, low_starts)
        ends = np.where(up, zeros_before[-1] + ends - low_ends, low_ends)
        ranks = np.concatenate([ranks[~ones], ranks[ones]])
    return found
