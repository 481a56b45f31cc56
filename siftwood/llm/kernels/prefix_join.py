"""Set-similarity join with grouped prefix filtering between two bounded batches of shingle sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from siftwood.llm.kernels.ragged import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    slice_by_budget,
    expand_ranges,
)

_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity for two sets to match, stored as the fraction ``part / whole``."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0.0001 <= similarity <= 1:
            raise ValueError("The threshold must lie between 0.0001 and 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def enough(self, overlap, left_size, right_size):
        """Return whether sets with this overlap and these sizes meet the threshold. Accepts arrays or columns."""
        return (
            overlap * (self.whole + self.part) >= (left_size + right_size) * self.part
        )

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the prefix length guaranteed to share a shingle with any matching set."""
        return np.minimum(sizes * (self.whole - self.part) // self.whole + 1, sizes)


class PrefixIndex:
    """Inverted index over the prefix shingles of each group.

    The input has columns ``member``, ``doc_id``, ``group``, ``size``, ``lone``, ``prefix`` and ``shingles``,
    and is deduplicated by ``member``. There is one posting per group and prefix shingle, which records
    the length of the set's suffix starting at that shingle.
    """

    def __init__(self, rows: pa.Table):
        self.numbers, first_idx = np.unique(
            rows["member"].to_numpy(), return_index=True
        )
        rows = rows.take(first_idx)
        self.ids = rows["doc_id"].to_numpy()
        self.sizes = rows["size"].to_numpy()
        self.shingles, self.bounds = _flatten_with_offsets(rows["shingles"])

        _, representatives, self.groups = np.unique(
            rows["group"].to_numpy(), return_index=True, return_inverse=True
        )
        prefixes, offsets = _flatten_with_offsets(rows["prefix"].take(representatives))
        order = np.argsort(prefixes)
        self.group_sizes = self.sizes[representatives]
        self.posted_shingles = prefixes[order]
        self.posted_groups = offsets_to_sequence_ids(offsets)[order]
        shared_counts = self.group_sizes - rows["lone"].to_numpy()[representatives]
        self.posted_rests = (shared_counts + offsets[:-1])[self.posted_groups] - order


def filter_group_pairs(
    left: PrefixIndex, right: PrefixIndex, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a boolean matrix of the group pairs that pass the prefix and positional filters.

    A pair passes if it shares a prefix shingle from which both suffixes are long enough to meet the threshold.
    """
    candidate_mask = np.zeros((len(left.group_sizes), len(right.group_sizes)), bool)
    starts, ends = (
        np.searchsorted(right.posted_shingles, left.posted_shingles, side)
        for side in ("left", "right")
    )
    for batch in slice_by_budget(ends - starts, _PAIR_BATCH_SIZE):
        counts = ends[batch] - starts[batch]
        left_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
        right_idx = expand_ranges(starts[batch], counts)
        left_groups = left.posted_groups[left_idx]
        right_groups = right.posted_groups[right_idx]
        max_overlap = np.minimum(
            left.posted_rests[left_idx], right.posted_rests[right_idx]
        )
        is_candidate = threshold.enough(
            max_overlap, left.group_sizes[left_groups], right.group_sizes[right_groups]
        )
        candidate_mask[left_groups[is_candidate], right_groups[is_candidate]] = True
    return candidate_mask


def verify_candidate_pairs(
    left: PrefixIndex, right: PrefixIndex, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand candidate group pairs into member pairs and compute their exact Jaccard similarity.

    Returns the left IDs, right IDs and similarities of the pairs that meet the threshold.
    """
    candidate_mask = filter_group_pairs(left, right, threshold)
    vocabulary, codes = np.unique(
        np.concatenate([left.shingles, right.shingles]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.shingles)])
    in_left_set = np.zeros(len(vocabulary), bool)
    lengths = np.diff(right.bounds)
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for member, (group, left_size) in enumerate(zip(left.groups, left.sizes)):
        candidates = np.flatnonzero(
            candidate_mask[group][right.groups]
            & (right.numbers != left.numbers[member])
        )
        if not len(candidates):
            continue
        member_codes = left_codes[left.bounds[member] : left.bounds[member + 1]]
        in_left_set[member_codes] = True
        hits = in_left_set[
            right_codes[expand_ranges(right.bounds[candidates], lengths[candidates])]
        ]
        in_left_set[member_codes] = False
        overlaps = np.add.reduceat(hits, lengths_to_offsets(lengths[candidates])[:-1])
        right_sizes = right.sizes[candidates]
        is_match = threshold.enough(overlaps, left_size, right_sizes)
        similarities = (overlaps / (left_size + right_sizes - overlaps))[is_match]
        matches.append(
            (
                np.full(len(similarities), left.ids[member]),
                right.ids[candidates[is_match]],
                similarities,
            )
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _flatten_with_offsets(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
