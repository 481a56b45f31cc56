"""Tests that sequence packing preserves all tokens, minimizes unused capacity and groups related documents."""

import math
import os
import tracemalloc
import weakref
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import udf
from tokenizers import Tokenizer

from siftwood.llm import packing, retrieval
from siftwood.llm.kernels import bm25, claims
from siftwood.llm.kernels.bm25 import Bm25, QueryBatch, UnusedDocumentIndex
from siftwood.llm.kernels.ragged import lengths_to_offsets
from siftwood.llm.packing import assemble_sequences, pack_documents
from siftwood.llm.tokens import Encoder
from tests.comparing import collect_tuples
from tests.llm.corpora import build_edge_case_corpus, generate_text, normalize_rows


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path())


def get_sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once(table, name):
    rows = [*build_edge_case_corpus(), (901, "it's <|endoftext|>x ΟΔΟΣ e ́é 12.5 İ")]
    chunks = pack_documents(
        table(rows), get_tokenizer_path(name), 1, 128, shard_bytes=50_000
    ).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected, actual = Counter(), Counter()
    for doc_id, text in normalize_rows(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for chunk in chunks:
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert len(ids) == chunk.length
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    assert actual == expected
    lengths = get_sequence_lengths(chunks)
    assert max(lengths.values()) == 128
    assert sum(length < 128 for length in lengths.values()) <= len(
        {sequence_id >> 32 for sequence_id in lengths}
    )


def test_only_tokenizers_that_drop_whitespace_encode_by_word():
    assert (
        Encoder(get_tokenizer_path()).by_word
        and not Encoder(get_tokenizer_path("byte_bpe_50k.json")).by_word
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    words=st.lists(
        st.text(
            st.sampled_from("aZé^'s1İΣ語\xa0\u0301") | st.characters(codec="utf-8"),
            min_size=1,
        )
    )
)
def test_batch_word_encoding_matches_per_word_encoding(encoder, words):
    words = pa.array(" ".join(["first", *words]).encode().split())
    assert all(map(np.array_equal, encoder.encode_words(words), encoder.encode(words)))


def test_neighbours_are_packed_together_with_ties_broken_by_smallest_id(table):
    topics = ["sun moon star", "cat dog bird", "red green blue"]
    chunks_df = pack_documents(
        table([(doc_id, topics[doc_id % 3]) for doc_id in range(12)]),
        get_tokenizer_path(),
        1,
        16,
    )
    sequences = assemble_sequences(chunks_df).collect()
    assert sorted(row.doc_ids for row in sequences) == [
        [0, 3, 6, 9],
        [1, 4, 7, 10],
        [2, 5, 8, 11],
    ]
    assert all(
        len(row.ids) == 4 * 16 and row.offsets == [0, 4, 8, 12] for row in sequences
    )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(table):
    df = table(build_edge_case_corpus())
    baseline_df, coalesced_df = (
        pack_documents(input_df, get_tokenizer_path(), 1, shard_bytes=30_000)
        for input_df in (df, df.coalesce(1))
    )
    assert sorted(collect_tuples(baseline_df)) == sorted(collect_tuples(coalesced_df))
    assert pack_documents(table([]), get_tokenizer_path(), 1).count() == 0


def test_index_ranks_unused_documents_by_bm25():
    rng = np.random.default_rng(2)
    documents = [rng.integers(0, 40, rng.integers(0, 30)) for _ in range(50)]
    lengths = np.array([len(terms) for terms in documents])
    doc_freqs = rng.integers(50, 900, 40)
    index = UnusedDocumentIndex(
        np.concatenate(documents),
        lengths_to_offsets(lengths),
        lengths,
        doc_freqs,
        Bm25(1000, 12.0),
    )

    def score(seed, candidate):
        term_freqs = Counter(documents[candidate])
        length_norm = 1.2 * (0.25 + 0.75 * lengths[candidate] / 12)
        idfs = {
            term: math.log(1 + (1000.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            for term in documents[seed]
        }
        return sum(
            idf * term_freqs[term] * 2.2 / (term_freqs[term] + length_norm)
            for term, idf in idfs.items()
        )

    seed, remaining = index.first(), set(range(1, 50))
    while remaining:
        best = next(index.neighbours(seed))
        assert score(seed, best) == pytest.approx(
            max(score(seed, candidate) for candidate in remaining)
        )
        remaining.remove(seed := best)


def test_small_clusters_are_packed_together_across_shards(table):
    topics = ["sun moon star", "cat dog bird", "red green blue"]
    df = table([(doc_id, topics[doc_id % 3]) for doc_id in range(12)])
    sequences = assemble_sequences(
        pack_documents(df, get_tokenizer_path(), 1, 16, shard_bytes=100)
    ).collect()
    assert sorted(row.doc_ids for row in sequences) == [
        [0, 3, 6, 9],
        [1, 4, 7, 10],
        [2, 5, 8, 11],
    ]


def test_each_neighbour_is_top_scoring_unused_document_across_shards(
    table, monkeypatch
):
    monkeypatch.setattr(claims, "CANDIDATES_PER_ROUND", 900)
    monkeypatch.setattr(claims, "FIRST_DEPTH", 4)
    texts = [generate_text(i % 70, 3 + i % 70 % 20, vocabulary=25) for i in range(90)]
    chunks = pack_documents(
        table(enumerate(texts)), get_tokenizer_path(), 1, 96, shard_bytes=1000
    ).collect()
    counts = [Counter(text.split()) for text in texts]
    mean_length = np.mean([len(text.encode()) for text in texts])
    doc_freqs = Counter(word for term_freqs in counts for word in term_freqs)

    def score(seed, candidate):
        term_freqs = counts[candidate]
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[candidate].encode()) / mean_length)
        idfs = {
            word: math.log(1 + (90.5 - doc_freqs[word]) / (doc_freqs[word] + 0.5))
            for word in counts[seed]
        }
        return sum(
            idf * term_freqs[word] * 2.2 / (term_freqs[word] + length_norm)
            for word, idf in idfs.items()
        )

    unused = set(range(90))
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        unused.discard(chunk.doc_id)
        if chunk.offset == 0:
            seed = chunk.doc_id
        else:
            assert all(
                score(seed, candidate) <= score(seed, chunk.doc_id) + 1e-4
                for candidate in unused
            )
    assert (
        not unused
        and sum(length < 96 for length in get_sequence_lengths(chunks).values()) <= 1
    )


def test_long_seed_overflows_into_next_sequence_followed_by_its_neighbours():
    def search(seeds, unused, depth):
        return np.tile([2, 1, 0], (len(seeds), 1))

    (chunks,) = claims.TokenAllocator(np.array([14, 10, 6]), 10).rounds(search)
    assert chunks.tolist() == [
        [0, 0, 10, 0],
        [0, 10, 4, 10],
        [2, 0, 6, 14],
        [1, 0, 10, 20],
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    lengths=st.lists(st.integers(1, 3) | st.integers(1, 90), min_size=1, max_size=80),
    capacity=st.integers(1, 40),
)
def test_all_tokens_are_allocated_when_seeds_share_candidates(lengths, capacity):
    def search(seeds, unused, depth):
        return np.tile(np.flatnonzero(unused)[:depth], (len(seeds), 1))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(claims, "CANDIDATES_PER_ROUND", 16)
        patch.setattr(claims, "FIRST_DEPTH", 1)
        chunks = np.concatenate(
            list(claims.TokenAllocator(np.array(lengths), capacity).rounds(search))
        )
    allocated = [0] * len(lengths)
    for document, start, length, position in chunks.tolist():
        assert (
            start == allocated[document]
            and position == sum(allocated)
            and 0 < length <= capacity - position % capacity
        )
        allocated[document] += length
    assert allocated == lengths


def test_seed_terms_are_not_unpacked_on_driver(table, monkeypatch):
    df = table(
        (doc_id, " ".join(f"w{word}" for word in range(doc_id, doc_id + 1500)))
        for doc_id in range(400)
    )
    search = retrieval.CorpusIndex.search
    peak_bytes = []

    def spy_search(*args):
        tracemalloc.start()
        try:
            return search(*args)
        finally:
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    monkeypatch.setattr(retrieval.CorpusIndex, "search", spy_search)
    pack_documents(df, get_tokenizer_path(), 1, shard_bytes=1 << 20)
    assert max(peak_bytes) < 6 << 20


def test_packing_is_independent_of_query_batching_even_if_a_batch_has_no_terms(
    table, monkeypatch
):
    df = table(
        enumerate(
            [None] * 12
            + [generate_text(i, 3 + i % 20, vocabulary=25) for i in range(40)]
        )
    )
    expected = sorted(
        collect_tuples(
            pack_documents(df, get_tokenizer_path(), 1, 96, shard_bytes=1000)
        )
    )
    monkeypatch.setattr(retrieval, "TOKENS_PER_GROUP", 10)
    assert (
        sorted(
            collect_tuples(
                pack_documents(df, get_tokenizer_path(), 1, 96, shard_bytes=1000)
            )
        )
        == expected
    )


@pytest.fixture
def rank_all_shards(table):
    """Return a callable that runs a search's ranking task in-process over multiple shards and query batches."""
    df = table(
        enumerate(
            [None] * 3
            + [generate_text(i % 30, 3 + i % 30, vocabulary=200) for i in range(40)]
        )
    )
    tasks, map_in_arrow = [], type(df).mapInArrow

    def spy_map_in_arrow(shards_df, task, schema):
        if getattr(task, "func", None) is retrieval._rank:
            numbers, request, ranking, *_ = task.args
            tasks.append(
                (
                    numbers,
                    SimpleNamespace(value=request.value),
                    ranking,
                    shards_df.toArrow(),
                )
            )
        return map_in_arrow(shards_df, task, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
        patch.setattr(retrieval, "TOKENS_PER_GROUP", 200)
        pack_documents(df, get_tokenizer_path(), 1, shard_bytes=1000)
    *args, shards = tasks[0]
    assert len(shards) > 3
    return lambda: list(
        retrieval._rank(*args, depth=4, lanes=1, batches=iter(shards.to_batches()))
    )


def test_multi_shard_search_matches_per_shard_search(rank_all_shards, monkeypatch):
    query_counts, improve = [], QueryBatch.improve

    def spy_improve(queries, top_k, *args):
        query_counts.append(len(top_k))
        improve(queries, top_k, *args)

    monkeypatch.setattr(QueryBatch, "improve", spy_improve)
    multi_shard_result = rank_all_shards()
    assert sum(query_counts) == 43
    monkeypatch.setattr(bm25, "POSTINGS_PER_SEGMENT", 1)
    assert rank_all_shards() == multi_shard_result and sum(query_counts) > 4 * 43


def test_ranking_task_holds_one_unpacked_query_batch_at_a_time(
    rank_all_shards, monkeypatch
):
    batch_refs = []
    live_counts = []
    unpack = QueryBatch.unpack

    def spy_unpack(packed):
        queries = unpack(packed)
        batch_refs.append(weakref.ref(queries.codes))
        live_counts.append(sum(ref() is not None for ref in batch_refs))
        return queries

    monkeypatch.setattr(QueryBatch, "unpack", spy_unpack)
    rank_all_shards()
    assert len(batch_refs) > 2 and max(live_counts) == 1


def test_long_queries_serialize_compactly_and_run_in_bounded_memory():
    seeds, terms = np.nonzero(
        np.random.default_rng(5).random((200, 100_000), np.float32) < 0.05
    )
    packed = QueryBatch.of(seeds, terms, 200).pack()
    ones = np.ones(100_000, np.int32)
    assert len(packed) < 1.5 * len(terms)
    shard = bm25.WeightedShard(
        np.arange(50), np.arange(100_000), ones, np.arange(100_000) % 50, ones
    )
    queries = QueryBatch.unpack(packed)
    segment = bm25.IndexSegment([shard])
    tracemalloc.start()
    try:
        queries.improve(np.full((200, 4), -1), segment)
        assert tracemalloc.get_traced_memory()[1] < 8 * len(terms)
    finally:
        tracemalloc.stop()


def test_posting_lists_of_every_length_are_fully_scored(monkeypatch):
    monkeypatch.setattr(bm25, "_LINES_AT_ONCE", 3)
    rng = np.random.default_rng(3)
    sizes = np.arange(300) % 30 + 1
    terms = np.arange(300) << 30
    documents = np.concatenate([rng.permutation(30)[:size] for size in sizes])
    weights = rng.integers(1, 1000, len(documents), np.int32)
    matrix = np.zeros((300, 30), np.int64)
    matrix[np.repeat(np.arange(300), sizes), documents] = weights
    query_mask = rng.random((80, 300)) < np.linspace(0, 0.15, 80)[:, None]
    seeds, term_indices = np.nonzero(query_mask)
    segment = bm25.IndexSegment(
        [bm25.WeightedShard(np.arange(30), terms, sizes, documents, weights)]
    )
    top_k = np.full((80, 30), -1)
    QueryBatch.unpack(QueryBatch.of(seeds, terms[term_indices], 80).pack()).improve(
        top_k, segment
    )
    assert np.array_equal(
        bm25.top_k_documents(top_k, 30),
        np.argsort(-(query_mask @ matrix), kind="stable"),
    )


def test_rankings_from_many_tasks_are_merged_incrementally():
    keys = np.random.default_rng(4).permutation(40 * 200 * 64).reshape(40, 200, 64)
    messages = pa.Table.from_batches(
        [retrieval._CANDIDATES.send(0, 0, key=task_keys.ravel()) for task_keys in keys]
    )
    tracemalloc.start()
    try:
        merged = pa.Table.from_batches(retrieval._merge_rankings(64, 0, messages))
        assert tracemalloc.get_traced_memory()[1] < keys.nbytes // 2
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        retrieval._RANKINGS.read(merged).document,
        bm25.top_k_documents(np.hstack(keys), 64).ravel(),
    )


def test_each_distinct_word_is_encoded_once_for_both_passes(spark, table, monkeypatch):
    encoded_count = spark.sparkContext.accumulator(0)

    class CountingPacker(packing._Packer):
        def look_up(self, shard, messages, word_channel=packing._WORDS):
            encoded_count.add(len(word_channel.read(messages).word.unique()))
            return super().look_up(shard, messages)

    monkeypatch.setattr(packing, "_Packer", CountingPacker)
    df = table((doc_id, f"sun moon w{doc_id}") for doc_id in range(12))
    pack_documents(df, get_tokenizer_path(), 1, 16, shard_bytes=100).collect()
    assert encoded_count.value == 14


def test_raises_if_input_changes_after_word_encoding(table, tmp_path):
    source = tmp_path / "text"
    source.write_text("sun moon sun")
    df = table((doc_id, "") for doc_id in range(6)).withColumn(
        "text", udf(lambda _: source.read_text())("doc_id")
    )
    chunks_df = pack_documents(df, get_tokenizer_path(), 1, 16, shard_bytes=100)
    source.write_text("cat dog bird")
    with pytest.raises(PythonException, match="changed while"):
        chunks_df.collect()
