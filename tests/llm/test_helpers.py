"""Tests for shared operator helpers: word splitting, span arithmetic, shuffle messages and salted lookups."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from siftwood.llm.frames import salted_lookup
from siftwood.llm.kernels.ragged import spans_to_mask, merge_spans
from siftwood.llm.kernels.words import ALPHANUMERIC, split_words
from siftwood.llm.parcels import WORDS, Channel
from tests.llm import brute_force

fast_settings = settings(max_examples=100, deadline=None, database=None)


def group_words_by_text(words):
    strings = [word.decode() for word in words.strings().to_pylist()]
    return [strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@fast_settings
@given(st.lists(st.text("aZ9_É語😀 \t\n\v\f\r\x00\x1c\x85\xa0-"), min_size=1))
def test_batch_word_splitting_matches_per_text_splitting(texts):
    batch = pa.array(["not part of the slice", *texts]).cast(pa.binary())[1:]
    assert group_words_by_text(split_words(batch)) == [
        brute_force.words(text) for text in texts
    ]
    alphanumeric = [
        brute_force.ALPHANUMERIC_WORD.findall(brute_force.lower(text)) for text in texts
    ]
    assert (
        group_words_by_text(split_words(batch, ALPHANUMERIC, lower=True))
        == alphanumeric
    )


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_spans_cover_the_same_positions(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    mask = [
        any(start <= position < start + length for start, length in spans)
        for position in range(50)
    ]
    _, starts, ends = merge_spans(starts, starts + lengths, np.array([0, 50]))
    assert (
        list(zip(starts, ends)) == brute_force.spans(mask)
        and spans_to_mask(starts, ends, 50).tolist() == mask
    )


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 3), st.text("aé", min_size=1, max_size=400))))
def test_responses_are_returned_in_request_order(requests):
    request_channel = Channel("asking", word=WORDS)
    response_channel = Channel("answering", length=np.int32)
    shards = np.array([shard * 70_000 for shard, _ in requests], np.int64)
    sent = pa.table(
        request_channel.send(
            shards,
            5,
            word=pa.array([word.encode() for _, word in requests], pa.binary()),
        )
    )
    response_batches = []
    for message in (sent.slice(row, 1) for row in reversed(range(len(sent)))):
        received = request_channel.read(message)
        lengths = np.array([len(word) for word in received.word.to_pylist()])
        response_batches.append(
            response_channel.send(
                received.sender, message["shard"][0].as_py(), length=lengths
            )
        )
    responses = response_channel.answers(
        pa.Table.from_batches(response_batches, sent.schema), shards
    )
    assert responses.length.tolist() == [len(word.encode()) for _, word in requests]


def test_salted_lookup_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    joined_df = salted_lookup(
        skewed_df,
        spark.range(10).selectExpr("id as key", "id + 1 as fact"),
        "key",
        "id",
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), count("fact")).collect()
    )
    assert (
        max(row[1] for row in partition_counts) < 1500
        and sum(row[2] for row in partition_counts) == 10_006
    )
