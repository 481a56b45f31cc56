"""Line quality and nearest-example toxicity. The junk and the "insults" here are made up for the tests."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from siftwood.llm import toxicity
from siftwood.llm.examples import collect_examples, sample_labelled_texts
from siftwood.llm.frames import select_texts
from siftwood.llm.kernels.block_max import BlockMaxIndex, SparseVectors
from siftwood.llm.kernels.chain import forward_backward
from siftwood.llm.kernels.cosine_scan import CosineScan
from siftwood.llm.kernels.ragged import lengths_to_offsets
from siftwood.llm.quality import fit_quality_model
from siftwood.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import build_edge_case_corpus, generate_text

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
TOXIC_WORDS = ["grumbox", "snarfle", "blorp", "zonkhead"]


def good_line(seed):
    return f"The {generate_text(seed, 12 + seed % 30)}."


def junk_line(seed):
    return " ".join([f"BUY{seed % 7}!!$$$"] * (5 + seed % 30))


def scores(table, model, texts):
    rows = (
        table(enumerate(texts))
        .select("doc_id", model.score().alias("result"))
        .collect()
    )
    return [result for _, result in sorted(rows)]


@pytest.fixture
def quality_model(table):
    texts = [
        "\n".join(
            [junk_line, good_line][n % 2](n * 9 + line) for line in range(1 + n % 5)
        )
        for n in range(120)
    ]
    labels = [(n, n % 2, 0) for n in range(118)] + [
        (118, None, 0),
        (None, 1, 0),
        (3, 1, 0),
        (777, 1, 0),
    ]
    return fit_quality_model(
        table([*enumerate(texts), (1, texts[1]), (None, "x")]),
        table(labels, LABEL_SCHEMA),
    )


@pytest.fixture
def toxicity_model(table):
    rng = random.Random(0)
    texts = [
        generate_text(n, 80)
        + " "
        + " ".join(rng.choices(TOXIC_WORDS, k=2 * (n % 4 == 0)))
        for n in range(200)
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(198)] + [
        (198, 1, None),
        (None, 1, 1),
        (4, 1, 1),
        (777, 1, 1),
    ]
    return fit_toxicity_model(
        table([*enumerate(texts), (4, texts[4]), (None, "x")]),
        table(labels, LABEL_SCHEMA),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array([3, 0, 1, 6, 2, 0]))
    transitions = rng.normal(size=(2, 2))
    emissions = 2 * rng.normal(size=offsets[-1])
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain in filter(len, np.split(emissions, offsets[1:-1])):
        paths = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    posterior = forward_backward(emissions, transitions, offsets)
    np.testing.assert_allclose(posterior.marginals, marginals)
    np.testing.assert_allclose(posterior.transitions, transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_quality_model_labels_each_line_and_weights_by_length(table, quality_model):
    lines = [
        good_line(1001),
        good_line(1002),
        junk_line(1003),
        junk_line(1004),
        good_line(1005),
    ]
    text = "\n \n".join(lines)
    (result,) = scores(table, quality_model, [text])
    assert [
        text.encode()[line.start : line.end].decode() for line in result.lines
    ] == lines
    assert [line.good for line in result.lines] == [True, True, False, False, True]
    weights = [line.end - line.start for line in result.lines]
    assert result.score == pytest.approx(
        np.average([line.marginal for line in result.lines], weights=weights)
    )


def test_quality_model_handles_edge_cases(table, quality_model):
    long_text = "\n".join(map(good_line, range(5000)))
    results = scores(
        table, quality_model, [None, "", " \n\t", long_text, junk_line(5), junk_line(5)]
    )
    assert (
        results[:3] == [(0.0, [])] * 3
        and results[4] == results[5]
        and results[4].score < 0.1
    )
    assert results[3].score > 0.9 and len(results[3].lines) == 5000
    assert all(
        0 <= result.score <= 1
        for result in scores(
            table, quality_model, [text for _, text in build_edge_case_corpus()]
        )
    )


def test_toxic_texts_score_high_and_report_terms_and_neighbours(table, toxicity_model):
    texts = [
        generate_text(900, 50_000) + " Snarfle!" * 1200,
        "such grumboxes",
        generate_text(901, 100),
        None,
        "",
        "blorp",
        "blorp",
    ]
    toxic_suffix, inflected, clean, null, empty, original, duplicate = scores(
        table, toxicity_model, texts
    )
    assert toxic_suffix.score > 0.9 and inflected.score > 0.9 and clean.score < 0.05
    assert (
        set(toxic_suffix.terms) == {"snarfle", "snarf*"}
        and original == duplicate
        and null == empty
    )
    assert (clean.score, clean.vote, clean.terms) == (
        empty.score,
        empty.vote,
        empty.terms,
    )
    assert [neighbour.label for neighbour in clean.neighbours] == [
        0
    ] * 15 and empty.neighbours == []
    assert [
        (neighbour.doc_id % 4, neighbour.label) for neighbour in toxic_suffix.neighbours
    ] == [(0, 1)] * 15
    assert len(toxicity_model.ids) == 198


def test_full_vocabulary_neighbours_match_reference_tf_idf(table):
    counts = np.random.default_rng(6).poisson(0.4, (150, 60))
    texts = [
        " ".join(f"t{term}" for term in np.repeat(range(60), row)) for row in counts
    ]
    labels_df = table([(n, 1, n % 2) for n in range(100)], LABEL_SCHEMA)
    model = fit_toxicity_model(
        table(enumerate(texts)), labels_df, neighbours=3, min_odds_ratio=None
    )
    vectors = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log(151 / (1 + (counts > 0).sum(axis=0))))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for cosines, result in zip(
        vectors[100:] @ vectors[model.ids].T, scores(table, model, texts[100:])
    ):
        nearest = np.argsort(-cosines)[:3]
        assert [neighbour.doc_id for neighbour in result.neighbours] == model.ids[
            nearest
        ].tolist()
        assert [
            neighbour.similarity for neighbour in result.neighbours
        ] == pytest.approx(cosines[nearest])
        weights = cosines[nearest] / (1.05 - cosines[nearest])
        assert result.vote == pytest.approx(
            np.average(model.ids[nearest] % 2, weights=weights)
        )


def test_deduplication_keeps_examples_that_only_share_a_passage(table):
    texts = [f"{generate_text(500, 60)} {generate_text(n, 20)}" for n in range(30)]
    texts += [texts[7], texts[19].replace(" ", "  "), texts[23] + " more"]
    model = fit_toxicity_model(
        table(enumerate(texts)), table([(n, 1, 0) for n in range(33)], LABEL_SCHEMA)
    )
    assert sorted(model.ids) == list(range(30))


def test_duplicated_toxic_text_does_not_bias_term_selection(table):
    texts = [generate_text(n, 60) + " blorp" * (n % 4 == 0) for n in range(100)] + [
        generate_text(0, 60) + " blorp"
    ] * 50
    labels = [(n, 1, int("blorp" in text)) for n, text in enumerate(texts)]
    model = fit_toxicity_model(table(enumerate(texts)), table(labels, LABEL_SCHEMA))
    assert model.vocabulary.to_pylist() == [b"blorp"] and len(model.ids) == 100


@pytest.mark.parametrize("max_postings", [2_000_000, 4000])
def test_toxic_example_without_selected_terms_is_retrieved_by_other_terms(
    table, max_postings
):
    texts = [generate_text(n, 60) + " blorp" * (n % 4 == 0) for n in range(100)] + [
        generate_text(100, 60) + " zonkhead"
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(101)]
    model = fit_toxicity_model(
        table(enumerate(texts)), table(labels, LABEL_SCHEMA), max_postings=max_postings
    )
    exact, similar, clean = scores(
        table, model, [texts[100], generate_text(100, 55) + " zonkhead", texts[1]]
    )
    assert (
        exact.terms == []
        and exact.score > 0.9
        and similar.score > 0.5
        and clean.score < 0.05
    )
    assert (
        exact.neighbours[0] == (100, 1, pytest.approx(1))
        and similar.neighbours[0].doc_id == 100
    )


def test_term_strings_are_freed_before_indexing_examples(table, monkeypatch):
    texts = [
        " ".join(f"{word:0100}" for word in random.Random(n).sample(range(400), 200))
        for n in range(100)
    ]
    allocated_bytes = []

    def spy_cosine_scan(*args):
        allocated_bytes.append(pa.total_allocated_bytes())
        return CosineScan(*args)

    monkeypatch.setattr(toxicity, "CosineScan", spy_cosine_scan)
    baseline_bytes = pa.total_allocated_bytes()
    model = fit_toxicity_model(
        table(enumerate(texts)), table([(n, 1, 0) for n in range(100)], LABEL_SCHEMA)
    )
    assert (
        len(model.unmarked.ids) == 100
        and allocated_bytes[0] - baseline_bytes < sum(map(len, texts)) / 2
    )


def test_single_toxic_term_in_long_text_gives_toxic_vote_but_low_score(
    table, toxicity_model
):
    (result,) = scores(table, toxicity_model, [f"{generate_text(900, 50_000)} snarfle"])
    assert result.vote == 1 and result.score < 0.3


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality_model, 0.5), (fit_toxicity_model, 0.0)]
)
def test_models_handle_empty_training_and_scoring_input(table, fit, score):
    model = fit(table([]), table([], LABEL_SCHEMA))
    assert (
        scores(table, model, ["some words"])[0].score == score
        and scores(table, model, []) == []
    )


def test_sampling_respects_row_and_size_limits(table):
    texts_df = select_texts(
        table([(n, "x" * 10) for n in range(100)]), "doc_id", "text"
    )
    sample_df = sample_labelled_texts(
        texts_df,
        table([(n, 1, 0) for n in range(999)], LABEL_SCHEMA),
        "doc_id",
        "quality",
        30,
    )
    assert (
        sample_df.count() == 30
        and len(collect_examples(sample_df, length("text"), 125)) == 12
    )


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


@pytest.mark.parametrize(("density", "most_visited"), [(0.03, 0.3), (0.5, 1)])
def test_block_max_search_matches_brute_force_and_skips_blocks(density, most_visited):
    rng = np.random.default_rng(5)
    matrix = (
        rng.integers(1, 3, (1300, 60))
        * (rng.random((1300, 60)) < density)
        * rng.uniform(1, 5, 60)
    )
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    examples, queries = matrix[:1000], matrix[1000:]
    index = BlockMaxIndex(to_sparse_vectors(examples), 60, block_size=16)
    result = index.search(to_sparse_vectors(queries), 7)
    cosines = (queries @ examples.T).round(9)
    top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :7]
    similarities = np.take_along_axis(cosines, top_k, axis=1)
    np.testing.assert_array_equal(
        result.examples, np.where(similarities > 0, top_k, -1)
    )
    np.testing.assert_allclose(result.similarities, similarities, atol=1e-8)
    assert result.blocks_scored <= most_visited * len(queries) * index.n_blocks


def test_cosine_scan_matches_brute_force_for_common_and_rare_terms():
    rng = np.random.default_rng(7)
    matrix = rng.random((400, 200)) * (rng.random((400, 200)) < 1 / np.arange(2, 202))
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    result = CosineScan(to_sparse_vectors(matrix[:300]), 200).search(
        to_sparse_vectors(matrix[300:]), 7
    )
    cosines = matrix[300:] @ matrix[:300].T
    top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :7]
    similarities = np.take_along_axis(cosines, top_k, axis=1)
    np.testing.assert_array_equal(
        result.examples, np.where(similarities > 0, top_k, -1)
    )
    np.testing.assert_allclose(result.similarities, similarities, atol=1e-7)
