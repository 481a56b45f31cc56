"""Suffix sorting with mergesort and logarithmic-time comparisons.

Polynomial prefix hashes give the hash of any substring in constant time (Karp and Rabin, 1987).
Binary search over them finds the longest common prefix (LCP) of two suffixes, and the next byte
determines their order. The result is verified against the raw bytes, so hash collisions affect
running time but never correctness.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from siftwood.llm.kernels.ragged import (
    flag_run_starts,
    slice_by_budget,
    expand_ranges,
    find_runs,
)

HASH_BASE = 0x9E3779B97F4A7C15

_PAIRS_PER_CHUNK = 1 << 15


class Suffixes:
    """Suffixes of ``data``, each defined by a start offset and a maximum length."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = HASH_BASE,
    ):
        self.starts, self.lengths = starts, lengths
        self.longest = int(lengths.max(initial=0))
        self.data = np.concatenate([data, np.zeros(self.longest + 1, np.uint8)])
        powers = np.cumprod(np.broadcast_to(np.uint64(base), len(data)))
        self.scales = powers[starts]
        powers *= data
        self.prefix_hashes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers, out=self.prefix_hashes[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP length of each pair of suffixes."""
        lcp = np.minimum(self.lengths[left], self.lengths[right])
        mismatched = np.flatnonzero(~self._agreement(left, right)(lcp))
        prefixes_match = self._agreement(left[mismatched], right[mismatched])
        limit = lcp[mismatched]
        match_lengths = np.zeros(len(mismatched), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            match_lengths += (
                prefixes_match(np.minimum(match_lengths + (1 << bit), limit)) << bit
            )
        lcp[mismatched] = match_lengths
        return lcp

    def sort(
        self, order: np.ndarray, group_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Stable-sort each consecutive group of suffixes in ``order``.

        Returns the sorted order and a mask of suffixes equal to their predecessor in the same group.
        """
        group_positions = expand_ranges(
            np.zeros(len(group_sizes), np.int64), group_sizes
        )
        order = self._mergesort(
            order, group_positions, np.repeat(group_sizes, group_sizes)
        )
        comparisons = self._verify(order, group_positions)
        group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
        unsorted_groups = np.unique(group_ids[comparisons > 0])
        for start, size in zip(
            np.searchsorted(group_ids, unsorted_groups), group_sizes[unsorted_groups]
        ):
            order[start : start + size] = sorted(
                order[start : start + size], key=self._bytes_and_number
            )
        return (
            order,
            (
                self._verify(order, group_positions)
                if len(unsorted_groups)
                else comparisons
            )
            == 0,
        )

    def _agreement(self, left: np.ndarray, right: np.ndarray):
        """Return a predicate that tests whether each pair's prefixes of a given length have equal hashes.

        Each hash is multiplied by the other side's scale so that different offsets are comparable.
        """
        hashes = self.prefix_hashes
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        left_scale = self.scales[left]
        right_scale = self.scales[right]
        delta = hashes[left_starts] * right_scale - hashes[right_starts] * left_scale
        return (
            lambda length: hashes[left_starts + length] * right_scale
            - hashes[right_starts + length] * left_scale
            == delta
        )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare suffix pairs: negative if left < right, zero if equal, positive if left > right."""
        left_bytes, right_bytes = (
            self.data[self.starts[side] + lcp].astype(np.int64)
            for side in (left, right)
        )
        is_prefix = lcp >= np.minimum(self.lengths[left], self.lengths[right])
        return np.where(
            is_prefix,
            self.lengths[left] - self.lengths[right],
            left_bytes - right_bytes,
        )

    def _mergesort(
        self, order: np.ndarray, group_positions: np.ndarray, group_sizes: np.ndarray
    ) -> np.ndarray:
        """Run a bottom-up mergesort, vectorised per level by ranking each right-run suffix in its left run."""
        order, active, width = order.copy(), np.arange(len(order)), 1
        while len(active := active[group_sizes[active] > width]):
            current, positions = order[active], group_positions[active]
            is_right = (positions & width) > 0
            right_indices = np.flatnonzero(is_right)
            right_offsets = positions[right_indices] % width
            left_starts = right_indices - right_offsets - width
            ranks = [
                self._rank(current, right_indices[chunk], left_starts[chunk], width)
                for chunk in slice_by_budget(
                    np.zeros(len(right_indices), np.int64), _PAIRS_PER_CHUNK
                )
            ]
            # Force non-decreasing ranks: a hash collision could otherwise map two suffixes to the same position.
            targets = (
                np.maximum.accumulate(left_starts + np.concatenate(ranks))
                + right_offsets
            )
            is_free = np.ones(len(current), bool)
            is_free[targets] = False
            order[active[targets]], order[active[is_free]] = (
                current[is_right],
                current[~is_right],
            )
            width *= 2
        return order

    def _rank(
        self,
        current: np.ndarray,
        right_indices: np.ndarray,
        left_starts: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """For each right-run suffix, count the suffixes in its left run that are less than or equal to it."""

        def less_equal(left, right):
            return self._compare(left, right, self.common_extension(left, right)) <= 0

        ranks = np.full(len(right_indices), width)
        pending = np.flatnonzero(
            ~less_equal(current[left_starts + width - 1], current[right_indices])
        )
        suffixes = current[right_indices[pending]]
        starts = left_starts[pending]
        counts = np.zeros(len(pending), np.int64)
        for bit in reversed(range(width.bit_length() - 1 if len(pending) else 0)):
            counts += (
                less_equal(current[starts + counts + (1 << bit) - 1], suffixes) << bit
            )
        ranks[pending] = counts
        return ranks

    def _verify(self, order: np.ndarray, group_positions: np.ndarray) -> np.ndarray:
        """Compare each suffix bytewise with its predecessor. A positive result means the pair is out of order."""
        comparisons = np.full(len(order), -1, np.int64)
        windows = sliding_window_view(self.data, self.longest + 1)
        successors = np.flatnonzero(group_positions)
        for start in range(0, len(successors), _PAIRS_PER_CHUNK):
            indices = successors[start : start + _PAIRS_PER_CHUNK]
            left, right = order[indices - 1], order[indices]
            mismatches = windows[self.starts[left]] != windows[self.starts[right]]
            mismatches[:, -1] = True
            comparison = self._compare(left, right, mismatches.argmax(axis=1))
            comparisons[indices] = np.where(comparison == 0, left > right, comparison)
        return comparisons

    def _bytes_and_number(self, suffix: int) -> tuple[bytes, int]:
        return (
            self.data[self.starts[suffix] :][: self.lengths[suffix]].tobytes(),
            suffix,
        )


def flag_duplicate_strings(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    base: int = HASH_BASE,
) -> np.ndarray:
    """Flag strings that duplicate an earlier one. Equal strings must have equal 64-bit ``buckets``."""
    index_bits = np.uint64(len(starts).bit_length())
    keys = np.sort(
        buckets >> index_bits << index_bits | np.arange(len(starts), dtype=np.uint64)
    )
    run_starts, sizes = find_runs(flag_run_starts(keys >> index_bits))
    run_starts = run_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    candidates = (
        keys[expand_ranges(run_starts, sizes)]
        & ((np.uint64(1) << index_bits) - np.uint64(1))
    ).astype(np.int64)
    is_duplicate = np.zeros(len(starts), bool)
    if len(candidates):
        order, is_equal = Suffixes(
            data, starts[candidates], lengths[candidates], base
        ).sort(np.arange(len(candidates)), sizes)
        is_duplicate[candidates[order[is_equal]]] = True
    return is_duplicate
