"""A hierarchical Pitman-Yor language model (Teh, 2006), trained with distributed Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant over the words that follow it.
Each table contributes one customer to a shared parent restaurant, whose base distribution is uniform
over the vocabulary plus one unknown word. Token probabilities are averaged over several sampled
seating arrangements.

The model is not pruned, and only a few values per shard are collected to the driver. See
``pair_sampler`` for the sharding scheme. For scoring, tokens are shuffled to their bigram's pair shard,
which requests word-level statistics from the word shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from siftwood.llm.frames import count_partitions, select_texts, total
from siftwood.llm.kernels.ragged import (
    flag_run_starts,
    lookup_sorted,
    slice_by_budget,
    find_runs,
)
from siftwood.llm.kernels.seating import RestaurantPrior
from siftwood.llm.kernels.words import mix64, assign_shards
from siftwood.llm.pair_sampler import (
    DRAWS,
    LOADS,
    PAIR_SEATING,
    PAIRS,
    REPEATED_PAIRS,
    REPEATED_WORDS,
    SHARD_WORDS,
    TOTALS,
    WORD_COUNTS,
    WORD_SEATING,
    PairSampler,
    SamplerTotals,
    coded,
    decode_pairs,
    extract_token_pairs,
)
from siftwood.llm.parcels import (
    PARCEL_SCHEMA,
    WORDS,
    Channel,
    filter_by_channels,
    map_shards,
    cogroup_shards,
    materialise_parcels,
)
from siftwood.operators.frames import spread
from siftwood.sources.workspace import ScratchScope, drop_scratch_tables

# Target text size per pair shard, and the maximum number of a shard's tokens scored by one task.
SHARD_BYTES = 5 << 20
TOKENS_PER_TASK = 1_400_000

# Log probabilities are summed in fixed point with these step sizes, so results do not depend on summation order.
# Sampled values are far less precise than count-based ones, so extra digits would only increase shuffle size.
_COUNTED_STEP, _SAMPLED_STEP = 2.0**-32, 2.0**-20
_QUESTIONS_AT_ONCE = 1 << 17

_TOKENS = Channel("tokens", context=WORDS, word=WORDS, doc_id=np.int64)
_QUESTIONS = Channel("questions", key=np.uint64)
_AMOUNTS = ("n_tokens", "n_unknown", "base_score", "score")
_SUMS = Channel("sums", doc_id=np.int64, **dict.fromkeys(_AMOUNTS, np.int64))
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model whose counts and sampled seatings are stored as tables in the shared directory.

    ``totals`` has one entry per retained sample. ``loads`` holds each pair shard's tokens per byte of text.
    """

    sampler: PairSampler
    pairs: DataFrame
    words: DataFrame
    totals: list[SamplerTotals]
    loads: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.totals[0].tokens)

    @property
    def n_words(self) -> int:
        return int(self.totals[0].words)

    def score(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score documents, returning one row per id.

        The columns are ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
        ``score`` is the text's log10 probability. ``base_score`` is the same under a unigram baseline with
        add-0.5 smoothing, and ``n_known`` counts the tokens seen in training.

        Null or empty texts contain only the end token. Long texts are not truncated. Rows with a null id
        are dropped, and rows that share an id are summed into one result. Other columns are ignored.
        Empty input produces an empty result.
        """
        texts = select_texts(documents, id_col, text_col)
        replicas = np.maximum(
            np.ceil(self.loads * _total_text_size(texts) / TOKENS_PER_TASK), 1
        ).astype(np.int64)
        predictor = _Predictor(self.sampler, self.totals, replicas)
        n_tasks = int(replicas.sum())

        tokens = spread(texts).mapInArrow(predictor.deal_tokens, PARCEL_SCHEMA)
        requests = map_shards(tokens, n_tasks, predictor.ask)
        responses = cogroup_shards(
            requests, self.words, self.sampler.word_shards, predictor.answer
        )
        pairs = (
            self.pairs
            if n_tasks == len(replicas)
            else self.pairs.mapInArrow(predictor.copy_shards, PARCEL_SCHEMA)
        )
        partial_sums = cogroup_shards(
            tokens, responses.union(pairs), n_tasks, predictor.predict
        )
        scores = map_shards(
            partial_sums, predictor.document_shards, _sum_scores, _SCORES
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def fit_language_model(
    documents: DataFrame,
    context_prior: RestaurantPrior = RestaurantPrior(discount=0.85, strength=10.0),
    parent_prior: RestaurantPrior = RestaurantPrior(discount=0.7, strength=10.0),
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PitmanYorModel:
    """Count all bigrams, run ``burn_in`` Gibbs sweeps, and retain the seatings from the next ``samples`` sweeps.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Words are
    identified by 64-bit hashes. The same rows and seed produce the same model regardless of partitioning.

    Null or empty texts contain only the end token. Long texts are not truncated. Rows with a null id are
    dropped, and duplicate rows are each counted. Other columns are ignored. A model fitted on empty input
    contains only the unknown word and assigns it probability 1.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("At least one seating must be sampled")
    texts = select_texts(documents, id_col, text_col)
    n_bytes = _total_text_size(texts)
    sampler = PairSampler(
        context_prior,
        parent_prior,
        math.ceil(math.sqrt(count_partitions(n_bytes, SHARD_BYTES, 9))),
        seed,
    )
    with ScratchScope(documents.sparkSession) as scope:
        occurrences = spread(texts).mapInArrow(sampler.deal_pairs, PARCEL_SCHEMA)
        counts = materialise_parcels(
            map_shards(occurrences, sampler.pair_shards, sampler.count_pairs)
        )
        pairs = scope.keep(
            materialise_parcels(filter_by_channels(counts, SHARD_WORDS, PAIRS))
        )
        repeated_pairs = materialise_parcels(
            filter_by_channels(counts, REPEATED_WORDS, REPEATED_PAIRS)
        )
        word_counts = map_shards(
            filter_by_channels(counts, WORD_COUNTS),
            sampler.word_shards,
            sampler.count_words,
        )
        words = scope.keep(materialise_parcels(word_counts))
        loads = LOADS.read(filter_by_channels(counts, LOADS).toArrow())
        drop_scratch_tables(counts)

        sample_totals = []
        for state, totals in islice(
            _run_sweeps(sampler, repeated_pairs, words), burn_in, burn_in + samples
        ):
            seating = scope.keep(
                materialise_parcels(
                    filter_by_channels(state, PAIR_SEATING, WORD_SEATING)
                )
            )
            pairs = pairs.union(filter_by_channels(seating, PAIR_SEATING))
            words = words.union(filter_by_channels(seating, WORD_SEATING))
            sample_totals.append(totals)
    tokens_per_byte = np.bincount(
        loads.sender, loads.tokens, sampler.pair_shards
    ) / max(n_bytes, 1)
    return PitmanYorModel(sampler, pairs, words, sample_totals, tokens_per_byte)


def _run_sweeps(
    sampler: PairSampler, repeated_pairs: DataFrame, words: DataFrame
) -> Iterator[tuple[DataFrame, SamplerTotals]]:
    """Yield the state and totals after each Gibbs sweep.

    The state is materialised, so losing an executor recomputes at most one sweep's tasks.
    """
    rng = np.random.default_rng(sampler.seed)
    state = None
    totals = None
    for sweep in count():
        inputs = (
            repeated_pairs
            if state is None
            else repeated_pairs.union(filter_by_channels(state, DRAWS))
        )
        pair_state = map_shards(
            inputs, sampler.pair_shards, partial(sampler.reseat_pairs, sweep, totals)
        )
        rate = (
            sampler.parent.draw_appetite(totals.tables, rng) / (totals.words + 1)
            if totals
            else 1.0
        )
        next_state = map_shards(
            pair_state.union(words),
            sampler.pair_shards,
            partial(sampler.reseat_parent, sweep, rate),
        )
        previous_state = state
        state = materialise_parcels(next_state)
        if previous_state is not None:
            drop_scratch_tables(previous_state)
        totals = SamplerTotals(
            *TOTALS.read(filter_by_channels(state, TOTALS).toArrow())
            .amounts.sum(axis=0)
            .tolist()
        )
        unknown_weight = float(sampler.parent.draw_weights(0, 0, rate, rng))
        totals = totals._replace(weight=totals.weight + unknown_weight)
        yield state, totals


@dataclass(frozen=True)
class _Predictor:
    """Executor-side scoring steps.

    Skewed pair shards are replicated according to ``copies``, with the document id as the salt.
    """

    sampler: PairSampler
    totals: list[SamplerTotals]
    copies: np.ndarray

    @property
    def answers(self) -> Channel:
        per_sample_dtype = (np.int64, (len(self.totals),))
        return Channel(
            "answers",
            count=np.int64,
            **dict.fromkeys(WORD_SEATING.columns, per_sample_dtype),
        )

    @property
    def document_shards(self) -> int:
        return count_partitions(self.copies.sum(), 2)

    def deal_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, contexts, words, vocabulary in extract_token_pairs(batches):
            shard_ids = self.sampler.pair_homes(vocabulary, contexts, words)
            shard_ids += len(self.copies) * (
                assign_shards(mix64(doc_ids.view(np.uint64)), 1 << 31)
                % self.copies[shard_ids]
            )
            yield _TOKENS.send(
                shard_ids,
                0,
                doc_id=doc_ids,
                **decode_pairs(contexts, words, vocabulary),
            )

    def copy_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard in enumerate(batch["shard"].to_pylist()):
                for replica in range(self.copies[shard]):
                    yield batch.slice(row, 1).set_column(
                        0, "shard", pa.array([shard + replica * len(self.copies)])
                    )

    def ask(self, shard: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        _, keys, _, _ = _read_tokens(parcels)
        yield _QUESTIONS.send(self.sampler.word_homes(keys), shard, key=keys)

    def answer(
        self, shard: int, request_parcels: pa.Table, parcels: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        words = WORD_COUNTS.read(parcels)
        seatings = WORD_SEATING.read(parcels)
        stats = {
            name: self._by_sample(getattr(seatings, name))
            for name in WORD_SEATING.columns
        }
        stats = {
            name: _append_zero_row(values)
            for name, values in {"count": words.count, **stats}.items()
        }
        for chunk in slice_by_budget(
            request_parcels["size"].to_numpy(), _QUESTIONS_AT_ONCE
        ):
            requests = _QUESTIONS.read(request_parcels[chunk])
            indices = lookup_sorted(words.key, requests.key)
            yield self.answers.send(
                requests.sender,
                shard,
                **{name: values[indices] for name, values in stats.items()},
            )

    def predict(
        self, shard: int, token_parcels: pa.Table, parcels: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        doc_ids, keys, contexts, words = _read_tokens(token_parcels)
        pairs, pair_indices = np.unique(
            contexts * len(keys) + words, return_inverse=True
        )
        stats = self.answers.answers(parcels, self.sampler.word_homes(keys))
        scores = np.log10(
            self._mean_probability(keys, *np.divmod(pairs, len(keys)), stats, parcels)
        )
        base_scores = np.log10(
            (stats.count + 0.5)
            / (self.totals[0].tokens + 0.5 * (self.totals[0].words + 1))
        )
        run_starts, lengths = find_runs(flag_run_starts(doc_ids))
        yield _SUMS.send(
            assign_shards(
                mix64(doc_ids[run_starts].view(np.uint64)), self.document_shards
            ),
            shard,
            doc_id=doc_ids[run_starts],
            n_tokens=lengths,
            n_unknown=np.add.reduceat((stats.count == 0)[words], run_starts),
            base_score=np.add.reduceat(
                np.rint(base_scores / _COUNTED_STEP).astype(np.int64)[words], run_starts
            ),
            score=np.add.reduceat(
                np.rint(scores / _SAMPLED_STEP).astype(np.int64)[pair_indices],
                run_starts,
            ),
        )

    def _mean_probability(
        self,
        keys: np.ndarray,
        contexts: np.ndarray,
        words: np.ndarray,
        stats: SimpleNamespace,
        parcels: pa.Table,
    ) -> np.ndarray:
        shard_words = SHARD_WORDS.read(parcels).key
        model_pairs = PAIRS.read(parcels)
        codes = lookup_sorted(shard_words, keys)
        both_known = (codes[contexts] >= 0) & (codes[words] >= 0)
        pair_codes = np.where(
            both_known, codes[contexts] * len(shard_words) + codes[words], -1
        )
        pair_indices = lookup_sorted(np.cumsum(model_pairs.step), pair_codes)
        customers = _append_zero_row(model_pairs.customers)[pair_indices]
        repeated_indices = (
            np.cumsum(model_pairs.customers > 1)[pair_indices[customers > 1]] - 1
        )
        sampled_tables = self._by_sample(PAIR_SEATING.read(parcels).tables)[
            repeated_indices
        ]

        probability_sum = 0.0
        tables = np.minimum(customers, 1)
        for sample, totals in enumerate(self.totals):
            parent_counts = (
                stats.customers[:, sample],
                stats.tables[:, sample],
                totals.customers,
                totals.tables,
            )
            parent_probabilities = self.sampler.parent.predict(
                *parent_counts, 1 / (totals.words + 1)
            )
            tables[customers > 1] = sampled_tables[:, sample]
            context_counts = (
                customers,
                tables,
                stats.count[contexts],
                stats.after[contexts, sample],
            )
            probability_sum += self.sampler.contexts.predict(
                *context_counts, parent_probabilities[words]
            )
        return probability_sum / len(self.totals)

    def _by_sample(self, values: np.ndarray) -> np.ndarray:
        """Reshape records concatenated in sweep order into one column per retained sweep."""
        return values.reshape(len(self.totals), -1).T


def _total_text_size(texts: DataFrame) -> int:
    return total(texts, length("text") + 1)


def _read_tokens(parcels: pa.Table) -> tuple[np.ndarray, ...]:
    tokens = _TOKENS.read(parcels)
    return tokens.doc_id, *coded(tokens.context, tokens.word)


def _append_zero_row(values: np.ndarray) -> np.ndarray:
    """Append a sentinel row so that index -1 returns zeros for keys not seen in training."""
    return np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])


def _sum_scores(_: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
    by_document = pa.table(vars(_SUMS.read(parcels))).group_by(
        "doc_id", use_threads=False
    )
    sums = by_document.aggregate([(name, "sum") for name in _AMOUNTS])
    n_tokens, n_unknown, base_score, score = (
        sums[f"{name}_sum"].to_numpy() for name in _AMOUNTS
    )
    yield pa.record_batch(
        {
            "doc_id": sums["doc_id"].to_numpy(),
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_unknown,
            "base_score": base_score * _COUNTED_STEP,
            "score": score * _SAMPLED_STEP,
        }
    )
