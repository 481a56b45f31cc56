"""Pack many sequences per search, while still giving each seed in turn its top-ranked unused documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Approximate per-round limits on the total ranked candidates and the total tokens in the seed documents.
CANDIDATES_PER_ROUND = 1 << 21
_SEED_TOKENS = 1 << 25

# Initial number of candidates per seed. The depth grows when too many seeds run out of candidates.
FIRST_DEPTH = 256

# Maps (seeds, unused document mask, depth) to one row per seed of its top `depth` unused documents, best first.
SearchFunction = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class TokenAllocator:
    """Allocates document tokens to fixed-capacity sequences. Documents are identified by their index in ``lengths``.

    Seeds are processed in order. If earlier seeds have exhausted a seed's candidates, it allocates nothing
    and is retried in a later round. The remainder of a split document is reserved as a future seed. Near the
    end, remainders outnumber seeds and the surplus is marked unused again, so only the last sequence is short.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.left = lengths.copy()
        self.unused = np.ones(len(lengths), bool)
        self.position, self.end = 0, int(lengths.sum())

    def rounds(self, search: SearchFunction) -> Iterator[np.ndarray]:
        """Yield each round's chunks as rows of (document, start, length, offset in the concatenated sequences)."""
        depth = FIRST_DEPTH
        while self.position < self.end:
            seeds, search_depth = self._next_seeds(depth)
            rankings = dict(
                zip(
                    seeds.tolist(),
                    search(
                        seeds, self.unused, min(search_depth, int(self.unused.sum()))
                    ),
                )
            )
            chunks = []
            for seed in rankings:
                while (
                    seed in rankings
                    and self.left[seed]
                    and (selected := self._choose(seed, rankings[seed]))
                ):
                    chunks += [
                        chunk
                        for document in selected
                        for chunk in self._place(document, document == seed)
                    ]
                    seed = selected[-1]
            pending_fraction = np.count_nonzero(self.left[seeds]) / len(seeds)
            if pending_fraction > 0.5:
                depth *= 2
            elif pending_fraction < 0.1:
                depth = max(depth // 2, FIRST_DEPTH)
            yield np.array(chunks, np.int64).reshape(-1, 4)

    def _next_seeds(self, depth: int) -> tuple[np.ndarray, int]:
        """Return the next seeds, remainders first, and the search depth. Use all pairs once few documents remain."""
        pending = np.flatnonzero(self.left)
        pending = pending[np.argsort(self.unused[pending], kind="stable")]
        head_lengths = self.lengths[pending[:CANDIDATES_PER_ROUND]]
        max_seeds = int(np.searchsorted(np.cumsum(head_lengths), _SEED_TOKENS))
        if max_seeds == len(pending) and max_seeds**2 <= CANDIDATES_PER_ROUND:
            self.unused[pending] = True
            return pending, len(pending)
        n_seeds = max(
            min(
                max_seeds,
                CANDIDATES_PER_ROUND // depth,
                (self.end - self.position) // (3 * self.capacity),
            ),
            1,
        )
        self.unused[pending[n_seeds:]] = True
        return pending[:n_seeds], depth

    def _choose(self, seed: int, ranking: np.ndarray) -> list[int]:
        """Return the seed and the neighbours that fill its last sequence, or ``[]`` if the ranking is too short."""
        seed_tokens = int(self.left[seed])
        tokens_needed = min(
            -seed_tokens % self.capacity, self.end - self.position - seed_tokens
        )
        if not tokens_needed:
            return [seed]
        candidates = ranking[self.unused[ranking] & (ranking != seed)]
        docs_needed = (
            np.searchsorted(np.cumsum(self.left[candidates]), tokens_needed) + 1
        )
        return (
            [seed, *candidates[:docs_needed].tolist()]
            if docs_needed <= len(candidates)
            else []
        )

    def _place(
        self, document: int, is_seed: bool
    ) -> Iterator[tuple[int, int, int, int]]:
        """Allocate a document's remaining tokens, yielding one chunk per sequence.

        A seed is allocated in full. A neighbour contributes what fits in the current sequence, plus any
        whole sequences it can fill on its own.
        """
        self.unused[document] = False
        length = min(
            int(self.left[document]), self.capacity - self.position % self.capacity
        )
        while length:
            yield document, self.lengths[document] - self.left[
                document
            ], length, self.position
            self.left[document] -= length
            self.position += length
            remaining = int(self.left[document])
            length = (
                min(remaining, self.capacity)
                if is_seed or remaining >= self.capacity
                else 0
            )
