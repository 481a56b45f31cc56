"""Sharded bigram counting and Gibbs sampling of Chinese restaurant process table counts.

Bigrams are partitioned over a square grid of shards, with the row determined by the context and the
column by the word. This spreads a frequent context over a whole row to reduce skew, while limiting each
word to one row and one column. Separate word shards hold the parent restaurant and per-context totals.

Each sweep resamples the pair shards, sums their table counts per word, resamples the parent, and sends
its updated weights back. A singleton pair always has exactly one table, so only repeated pairs are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from siftwood.llm.frames import count_partitions
from siftwood.llm.kernels.ragged import slice_by_budget, count_values
from siftwood.llm.kernels.seating import RestaurantPrior
from siftwood.llm.kernels.words import (
    slice_by_bytes,
    encode,
    hash_strings,
    assign_shards,
    split_words,
)
from siftwood.llm.parcels import WORDS, Channel

# End-of-text token, also used as the first word's context. Words are lower-cased, so none collides with it.
BOUNDARY = b"END"

# Pair shards aggregate occurrences in chunks of this size, because a frequent word's grid row is heavily skewed.
OCCURRENCES_AT_ONCE = 1_500_000

_SLICE_BYTES = 4 << 20


class SamplerTotals(NamedTuple):
    """Totals over all words. The last three fields describe the parent restaurant."""

    tokens: float
    words: float
    customers: float
    tables: float
    weight: float


_OCCURRENCES = Channel("occurrences", context=WORDS, word=WORDS, count=np.uint32)

# A pair shard stores its sorted word hashes and represents a pair as two indices into them. All pairs
# are stored as sorted, delta-encoded ids. Repeated pairs are also stored separately for the sweeps.
SHARD_WORDS = Channel("shard words", key=np.uint64)
PAIRS = Channel("pairs", step=np.int64, customers=np.int64)
LOADS = Channel("loads", tokens=np.int64)
REPEATED_WORDS = Channel("repeated words", key=np.uint64)
REPEATED_PAIRS = Channel(
    "repeated pairs", context=np.int32, word=np.int32, customers=np.int64
)

# ``after`` counts the tables where a word is the context, and ``serving`` those where it is the next word.
WORD_COUNTS = Channel(
    "word counts",
    key=np.uint64,
    count=np.int64,
    lone_after=np.int64,
    lone_serving=np.int64,
)
_TABLES = Channel("tables", key=np.uint64, after=np.int64, serving=np.int64)
DRAWS = Channel("draws", appetite=np.float32, weight=np.float32)
TOTALS = Channel("totals", amounts=(np.float64, len(SamplerTotals._fields)))

# The table counts sampled in one sweep. The sender field holds the sweep number.
PAIR_SEATING = Channel("pair seating", tables=np.int64)
WORD_SEATING = Channel(
    "word seating", after=np.int64, customers=np.int64, tables=np.int64
)


@dataclass(frozen=True)
class PairSampler:
    """Per-shard counting and sampling steps for a grid with ``side`` rows and columns."""

    contexts: RestaurantPrior
    parent: RestaurantPrior
    side: int
    seed: int

    @property
    def pair_shards(self) -> int:
        return self.side**2

    @property
    def word_shards(self) -> int:
        return count_partitions(self.pair_shards, 4, 8)

    def pair_homes(
        self, vocabulary: pa.BinaryArray, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        grid_indices = assign_shards(hash_strings(vocabulary), self.side)
        return (grid_indices * self.side)[contexts] + grid_indices[words]

    def word_homes(self, keys: np.ndarray) -> np.ndarray:
        return assign_shards(keys, self.word_shards)

    def deal_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, contexts, words, vocabulary in extract_token_pairs(batches):
            pairs, counts = count_values(contexts << 32 | words)
            contexts, words = pairs >> 32, pairs & 0xFFFFFFFF
            target_shards = self.pair_homes(vocabulary, contexts, words)
            yield _OCCURRENCES.send(
                target_shards,
                0,
                count=counts,
                **decode_pairs(contexts, words, vocabulary),
            )

    def count_pairs(self, shard: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        context_words, next_words, counts = _count_pairs(parcels)
        keys, contexts, words = coded(context_words, next_words)
        pairs, pair_indices = np.unique(
            contexts * len(keys) + words, return_inverse=True
        )
        customers = np.bincount(pair_indices, counts).astype(np.int64)
        contexts, words = np.divmod(pairs, len(keys))
        is_singleton = customers == 1
        yield SHARD_WORDS.send(shard, shard, key=keys)
        yield PAIRS.send(
            shard, shard, step=np.diff(pairs, prepend=0), customers=customers
        )
        yield LOADS.send(shard, shard, tokens=customers.sum(keepdims=True))
        yield WORD_COUNTS.send(
            self.word_homes(keys),
            shard,
            key=keys,
            count=np.bincount(words, customers, len(keys)),
            lone_after=np.bincount(contexts[is_singleton], minlength=len(keys)),
            lone_serving=np.bincount(words[is_singleton], minlength=len(keys)),
        )
        repeated_word_indices, codes = np.unique(
            np.concatenate([contexts[~is_singleton], words[~is_singleton]]),
            return_inverse=True,
        )
        contexts, words = np.split(codes, 2)
        yield REPEATED_WORDS.send(shard, shard, key=keys[repeated_word_indices])
        yield REPEATED_PAIRS.send(
            shard,
            shard,
            context=contexts,
            word=words,
            customers=customers[~is_singleton],
        )

    def count_words(self, shard: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        partial_counts = WORD_COUNTS.read(parcels)
        keys, key_indices = np.unique(partial_counts.key, return_inverse=True)
        totals = {
            name: np.bincount(key_indices, getattr(partial_counts, name))
            for name in ("count", "lone_after", "lone_serving")
        }
        yield WORD_COUNTS.send(shard, shard, key=keys, **totals)

    def reseat_pairs(
        self,
        sweep: int,
        previous_totals: SamplerTotals | None,
        shard: int,
        parcels: pa.Table,
    ) -> Iterator[pa.RecordBatch]:
        keys = REPEATED_WORDS.read(parcels).key
        pairs = REPEATED_PAIRS.read(parcels)
        if previous_totals is None:
            # Initialise the chain from the power law relating a restaurant's table count to its customer count.
            tables = np.rint(pairs.customers**self.contexts.discount).astype(np.int64)
        else:
            draws = DRAWS.answers(parcels, self.word_homes(keys))
            rates = (
                draws.appetite[pairs.context].astype(float)
                * draws.weight[pairs.word]
                / previous_totals.weight
            )
            tables = self.contexts.draw_tables(
                pairs.customers, rates, self._random(sweep, 1, shard)
            )
        yield PAIR_SEATING.send(shard, sweep, tables=tables)
        context_tables, word_tables = (
            np.bincount(codes, tables, len(keys))
            for codes in (pairs.context, pairs.word)
        )
        yield _TABLES.send(
            self.word_homes(keys),
            shard,
            key=keys,
            after=context_tables,
            serving=word_tables,
        )

    def reseat_parent(
        self, sweep: int, rate: float, shard: int, parcels: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        yield from PAIR_SEATING.select(parcels).to_batches()
        words = WORD_COUNTS.read(parcels)
        table_counts = _TABLES.read(parcels)
        rng = self._random(sweep, 0, shard)
        if not len(words.key):
            return
        word_indices = np.searchsorted(words.key, table_counts.key)
        n_words = len(words.key)
        context_tables = words.lone_after + np.bincount(
            word_indices, table_counts.after, n_words
        ).astype(np.int64)
        customers = words.lone_serving + np.bincount(
            word_indices, table_counts.serving, n_words
        ).astype(np.int64)
        tables = self.parent.draw_tables(customers, np.full(n_words, rate), rng)
        weights = self.parent.draw_weights(customers, tables, rate, rng)
        context_rates = self.contexts.draw_appetite(context_tables, rng)
        yield DRAWS.send(
            table_counts.sender,
            shard,
            appetite=context_rates[word_indices],
            weight=weights[word_indices],
        )
        yield WORD_SEATING.send(
            shard, sweep, after=context_tables, customers=customers, tables=tables
        )
        totals = SamplerTotals(
            words.count.sum(), n_words, customers.sum(), tables.sum(), weights.sum()
        )
        yield TOTALS.send(shard, shard, amounts=np.array([totals]))

    def _random(self, sweep: int, level: int, shard: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same samples."""
        return np.random.default_rng([self.seed, sweep, level, shard])


def extract_token_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield per-token document ids, context codes and word codes, plus the vocabulary, for each batch slice."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES)
    ):
        tokens = split_words(rows["text"], lower=True)
        codes, vocabulary = encode(tokens.strings())
        words = np.insert(codes, tokens.bounds[1:], len(vocabulary)).astype(np.int64)
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), np.diff(tokens.bounds) + 1)
        yield doc_ids, np.roll(words, 1), words, pa.concat_arrays(
            [vocabulary, pa.array([BOUNDARY])]
        )


def decode_pairs(
    contexts: np.ndarray, words: np.ndarray, vocabulary: pa.BinaryArray
) -> dict[str, pa.DictionaryArray]:
    """Map codes back to words for the shuffle, since text compresses to less than half the size of its hashes."""
    columns = {"context": contexts, "word": words}
    return {
        name: pa.DictionaryArray.from_arrays(codes, vocabulary)
        for name, codes in columns.items()
    }


def coded(
    contexts: pa.BinaryArray, words: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word hashes, and each pair's context and word indices into them."""
    codes, vocabulary = encode(pa.concat_arrays([contexts, words]))
    keys, ranks = np.unique(hash_strings(vocabulary), return_inverse=True)
    return keys, *np.split(ranks[codes], 2)


def _count_pairs(parcels: pa.Table) -> list[pa.Array]:
    """Return contexts, words and counts, merging in chunks so memory scales with the shard's distinct pairs."""
    merged = None
    for chunk in slice_by_budget(parcels["size"].to_numpy(), OCCURRENCES_AT_ONCE):
        occurrences = _OCCURRENCES.read(parcels[chunk])
        counts = pa.table(
            {
                "context": occurrences.context,
                "word": occurrences.word,
                "count": occurrences.count.astype(np.int64),
            }
        )
        if merged is not None:
            groups = pa.concat_tables([merged, counts]).group_by(
                ["context", "word"], use_threads=False
            )
            counts = groups.aggregate([("count", "sum")]).rename_columns(
                counts.column_names
            )
        merged = counts
    return [column.combine_chunks() for column in merged.columns]
