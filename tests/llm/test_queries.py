"""Validate the production queries on the sample tables against SQL, brute-force references or held-out labels."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from siftwood.llm import queries, queries_sql
from tests.comparing import collect_tuples
from tests.llm import brute_force
from tests.llm.test_packing import get_sequence_lengths, get_tokenizer_path
from tests.llm.test_warc import generate_expected_records


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.repeated_word_windows,
        queries.near_duplicates,
        queries.benchmark_overlap,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, corpus_duck, query):
    result = query(spark, data_dir)
    expected = corpus_duck.execute(getattr(queries_sql, query.__name__.upper()))
    assert result.columns == [column[0] for column in expected.description]
    assert sorted(collect_tuples(result)) == sorted(expected.fetchall())


def test_repeated_byte_strings(spark, data_dir, sample_documents):
    expected = [
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in brute_force.without_repeated_bytes(
            sample_documents, 100
        )
    ]
    assert (
        sorted(collect_tuples(queries.repeated_byte_strings(spark, data_dir)))
        == expected
    )


def test_packed_pieces(spark, data_dir, sample_documents):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    ids = {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for key, text in sample_documents
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    lengths = get_sequence_lengths(pieces).values()
    assert max(lengths) == 2048 and sum(lengths) == sum(
        map(len, ids.values())
    ) > 0.99 * 2048 * len(lengths)


def test_archived_pages(spark, data_dir, corpus_duck):
    pages = corpus_duck.execute("SELECT page_id, url, html FROM pages").fetchall()
    expected = sorted(record[:5] for record in generate_expected_records(pages))
    assert sorted(collect_tuples(queries.archived_pages(spark, data_dir))) == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, sample_documents
):
    scored = queries.language_model_scores(spark, data_dir).toPandas()
    held_out = scored[scored.held_out]
    assert set(held_out.doc_id) == {
        doc_id for doc_id, _ in sample_documents if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    assert len(scored) == len(sample_documents)
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert 0.9 * held_out.base_score.sum() < held_out.score.sum() < 0


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, data_dir, corpus_duck, query, label, least_accuracy
):
    scored = query(spark, data_dir).toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(
        corpus_duck.execute(f"FROM labels WHERE {label} IS NOT NULL").df()
    )
    assert (held_out.predicted == held_out[label]).mean() >= least_accuracy


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.quality_scores, queries.toxicity_scores],
)
def test_scanning_and_scoring_read_text_once_without_shuffle(
    spark, data_dir, capsys, monkeypatch, query
):
    # The sample is a single small file, which would otherwise be repartitioned across cores first.
    monkeypatch.setattr(queries, "spread", lambda df: df)
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_packing_shuffles_text_once(spark, data_dir, capsys):
    pieces_df = queries.packed_pieces(spark, data_dir)
    pieces_df.collect()
    pieces_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan
