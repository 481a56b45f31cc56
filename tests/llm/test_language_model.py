"""Tests for the sampler's distributions and the distributed language model against reference formulas."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from siftwood.llm import language_model, pair_sampler
from siftwood.llm.kernels.seating import RestaurantPrior
from siftwood.llm.language_model import fit_language_model
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.brute_force import lower, words
from tests.llm.corpora import build_edge_case_corpus, normalize_rows

END_TOKEN = None
CONTEXTS = RestaurantPrior(0.6, 1.5)
PARENT = RestaurantPrior(0.4, 2.0)


def tokens(text):
    return [*words(lower(text)), END_TOKEN]


def compute_table_count_distribution(prior, n_customers, rate):
    """Return the exact distribution of a word's table count in the Chinese restaurant process."""
    log_weights = prior.log_stirling(n_customers)[n_customers, 1:] + np.arange(
        n_customers
    ) * math.log(prior.discount * rate)
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()


def run_reference_sampler(texts, sweeps):
    """Run a standard Gibbs sampler, resampling one token at a time, and return each bigram's mean probability."""
    rng = random.Random(0)
    bigrams = [
        bigram
        for text in texts
        for bigram in zip([END_TOKEN, *tokens(text)], tokens(text))
    ]
    vocabulary = {word for _, word in bigrams}
    table_sizes = {
        context: {word: [] for word in vocabulary} for context in [*vocabulary, ()]
    }

    def compute_table_weights(context, word):
        prior = PARENT if context == () else CONTEXTS
        base_prob = (
            1 / (len(vocabulary) + 1)
            if context == ()
            else compute_probability((), word)
        )
        new_table_weight = (
            prior.strength
            + prior.discount * sum(map(len, table_sizes[context].values()))
        ) * base_prob
        total = prior.strength + sum(map(sum, table_sizes[context].values()))
        return [
            (size - prior.discount) / total for size in table_sizes[context][word]
        ] + [new_table_weight / total]

    def compute_probability(context, word):
        return sum(compute_table_weights(context, word))

    def update_counts(context, word, delta):
        sizes = table_sizes[context][word]
        weights = compute_table_weights(context, word) if delta > 0 else sizes
        (table_index,) = rng.choices(range(len(weights)), weights)
        n_tables_before = len(sizes)
        sizes[:] = filter(
            None,
            [size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])],
        )
        if len(sizes) != n_tables_before and context != ():
            update_counts((), word, delta)

    for bigram in bigrams:
        update_counts(*bigram, 1)
    mean_probs = Counter()
    for _ in range(sweeps):
        for bigram in bigrams:
            update_counts(*bigram, -1)
            update_counts(*bigram, 1)
        mean_probs.update(
            {
                (context, word): compute_probability(context, word) / sweeps
                for context in vocabulary
                for word in vocabulary
            }
        )
    return mean_probs


def test_stirling_numbers_match_hand_computed_values():
    d = CONTEXTS.discount
    expected = [
        (1 - d) * (2 - d) * (3 - d),
        4 * (1 - d) * (2 - d) + 3 * (1 - d) ** 2,
        6 * (1 - d),
        1,
    ]
    np.testing.assert_allclose(np.exp(CONTEXTS.log_stirling(4)[4, 1:]), expected)


def test_sampled_table_counts_match_exact_distribution():
    samples = CONTEXTS.draw_tables(
        np.full(100_000, 9), np.full(100_000, 3.0), np.random.default_rng(0)
    )
    frequencies = np.bincount(samples, minlength=10)[1:] / len(samples)
    np.testing.assert_allclose(
        frequencies, compute_table_count_distribution(CONTEXTS, 9, 3), atol=0.005
    )


@pytest.mark.parametrize("rate", [1e-30, 0.5, 20.0, 300.0, 5000.0, 1e7])
def test_large_count_approximation_matches_exact_moments(rate):
    probs = compute_table_count_distribution(CONTEXTS, 600, rate)
    counts = np.arange(1, 601)
    expected_std = math.sqrt(probs @ (counts - probs @ counts) ** 2)
    samples = CONTEXTS.draw_tables(
        np.full(20_000, 600), np.full(20_000, rate), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(probs @ counts, rel=0.02)
    assert samples.std() == pytest.approx(expected_std, rel=0.08, abs=0.02)


def test_singleton_bigram_scores_match_closed_form(table):
    model = fit_language_model(
        table([(1, "a B"), (2, "b c")]), CONTEXTS, PARENT, burn_in=0, samples=1
    )
    ((_, _, n_customers, n_tables, _),) = model.totals
    assert (model.n_tokens, model.n_words, n_customers) == (
        6,
        4,
        6,
    ) and 4 <= n_tables <= 6
    oov_prob = (2 + 0.4 * n_tables) / 5 / 8
    singleton_prob = 0.6 / 8 + oov_prob
    scores = dict(
        model.score(table([(1, "new"), (2, "a c new")]))
        .select("doc_id", "score")
        .collect()
    )
    long_text_prob = (
        (0.4 + 2.7 * singleton_prob)
        / 3.5
        * (2.1 * singleton_prob / 2.5)
        * (2.1 * oov_prob / 2.5)
    )
    assert scores[2] - scores[1] == pytest.approx(
        math.log10(long_text_prob / (2.7 * oov_prob / 3.5))
    )


def test_mean_predictions_match_reference_sampler(table):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a b", "b", "c a", "d", "a"], [8, 4, 2, 1, 3], k=6))
        for _ in range(25)
    ]
    mean_probs = run_reference_sampler(texts, 300)
    eval_texts = [*texts[:5], "d d c b"]
    model = fit_language_model(
        table(enumerate(texts)), CONTEXTS, PARENT, burn_in=12, samples=8
    )
    for row in model.score(table(enumerate(eval_texts))).collect():
        doc_tokens = tokens(eval_texts[row.doc_id])
        assert row.score == pytest.approx(
            sum(
                math.log10(mean_probs[bigram])
                for bigram in zip([END_TOKEN, *doc_tokens], doc_tokens)
            ),
            rel=0.04,
        )


def test_counts_are_exact_and_scores_are_independent_of_partitioning_and_skew(
    table, monkeypatch
):
    rows = build_edge_case_corpus()
    train_rows = rows[::2]
    counts = Counter(
        token for _, text in normalize_rows(train_rows) for token in tokens(text)
    )
    expected = {}
    normalizer = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in normalize_rows(rows):
        base_log_probs = [
            math.log10((counts[token] + 0.5) / normalizer) for token in tokens(text)
        ]
        doc_stats = np.array(
            [
                len(base_log_probs),
                sum(counts[token] > 0 for token in tokens(text)),
                sum(base_log_probs),
            ]
        )
        expected[doc_id] = expected.get(doc_id, 0) + doc_stats

    scored_rows = collect_tuples(
        fit_language_model(table(train_rows), burn_in=1, samples=2).score(table(rows))
    )
    expected_rows = [
        (doc_id, int(n_tokens), int(n_known), float(base_score))
        for doc_id, (n_tokens, n_known, base_score) in expected.items()
    ]
    assert_same_rows([row[:4] for row in scored_rows], expected_rows, tolerance=1e-5)
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 2000)
    monkeypatch.setattr(pair_sampler, "OCCURRENCES_AT_ONCE", 20)
    rescored_df = fit_language_model(
        table(train_rows).repartition(5), burn_in=1, samples=2
    ).score(table(rows).coalesce(1))
    assert sorted(collect_tuples(rescored_df)) == sorted(scored_rows)


def test_handles_empty_training_and_scoring_input(table):
    model = fit_language_model(table([]), burn_in=1, samples=1)
    assert collect_tuples(model.score(table([(1, "any words")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(table([])).count() == 0
