"""Benchmark passages are found and mapped back. The benchmark items here are made up for the tests."""

import pytest

from siftwood.llm.decontamination import mark_contamination
from tests.llm import brute_force
from tests.llm.corpora import build_edge_case_corpus, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (10, generate_text(2, 45)),
    (9, generate_text(2, 30).lower()),
    (9, generate_text(1, 12)),
    (2, "TWO, words!"),
    (None, "one"),
]
BENCHMARK_ITEMS += [
    (3, None),
    (4, "?!"),
    (5, "ab " * 11),
    (6, " ".join(generate_text(1, 40).split()[12:])),
]


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 300], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force(table, automaton_bytes):
    rows = build_edge_case_corpus()
    marked_rows = mark_contamination(
        table(rows),
        table(BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        automaton_bytes=automaton_bytes,
    ).collect()
    assert len(marked_rows) == len(rows) and {row.shard for row in marked_rows} == {
        "extra"
    }
    for row in marked_rows:
        assert row.contamination == brute_force.contamination(
            row.text, BENCHMARK_ITEMS, 10
        )


def test_spans_index_original_text_and_cover_questions_and_answers(table, frame):
    text = "Überall 😀 — What's the CAPITAL   of Fränce?? (It is: Paris.) Parisian"
    items_df = frame(
        [("q1", "what's the capital of fränce", "Paris")],
        "name string, question string, answer string",
    )
    marked_df = mark_contamination(
        table([(1, text)]),
        items_df,
        item_col="name",
        item_text_cols=["question", "answer"],
    )
    result = marked_df.first().contamination
    assert [text[span.start : span.end] for span in result.spans] == [
        "What's the CAPITAL   of Fränce",
        "Paris",
    ]
    assert (result.item_ids, result.n_hit) == (["q1"], 7)


def test_matches_do_not_cross_document_boundaries(frame):
    df = frame([(1, "two"), (2, "words")], "doc_id long, text string").coalesce(1)
    assert [
        row.contamination.n_hit
        for row in mark_contamination(
            df, frame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
    ] == [0, 0]


def test_handles_empty_corpus_or_benchmark(table):
    assert (
        mark_contamination(
            table([]), table(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert mark_contamination(
        table([(1, "one")]), table([], BENCHMARK_SCHEMA)
    ).first().contamination == (1, [], [], 0)
