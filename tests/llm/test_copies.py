"""Tests for exact deduplication, near-duplicate detection and connected components."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
)

from siftwood.llm import components, exact_dedup, jaccard_join
from siftwood.llm.exact_dedup import find_exact_copies, tree_merge_fingerprints
from siftwood.llm.jaccard_join import near_duplicate_components, find_similar_pairs
from tests.comparing import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import build_edge_case_corpus, apply_random_edits, generate_text


@pytest.mark.parametrize(("partitions", "radix"), [(1, 4), (7, 2), (11, 3)])
def test_exact_duplicates_match_brute_force_for_any_merge_tree(
    table, partitions, radix
):
    rows = build_edge_case_corpus()
    result_df = find_exact_copies(table(rows).repartition(partitions), radix=radix)
    assert sorted(collect_tuples(result_df)) == sorted(
        brute_force.find_exact_duplicates(rows)
    )


def test_prefer_longest_counts_code_points_and_can_be_disabled(table):
    df = table([(3, "a b"), (2, "ab"), (5, "a\tb"), (4, "a b")])
    assert dict(find_exact_copies(df).select("doc_id", "keep_id").collect()) == {
        2: 3,
        3: 3,
        5: 3,
        4: 4,
    }
    assert {
        row.keep_id for row in find_exact_copies(df, prefer_longest=False).collect()
    } == {2, 4}


def test_equal_digests_merge_only_when_sha256_matches(spark):
    fingerprints_df = spark.range(0, 60, 1, 5).select(
        lit(7).cast("long").alias("digest"),
        lit(1).cast("long").alias("length"),
        unhex(sha2((col("id") % 3).cast("string"), 256)).alias("sha256"),
        lit(0).cast("long").alias("rank"),
        col("id").alias("doc_id"),
        monotonically_increasing_id().alias("row"),
    )
    assert sorted(
        collect_tuples(
            tree_merge_fingerprints(fingerprints_df, 2).select("keep_id", "group_size")
        )
    ) == [(0, 20), (1, 20), (2, 20)]


def test_fingerprint_collision_raises(table, monkeypatch):
    fingerprint = exact_dedup._fingerprint
    monkeypatch.setattr(
        exact_dedup, "_fingerprint", lambda text: fingerprint(substring(text, 1, 1))
    )
    with pytest.raises(RuntimeError, match="Different texts"):
        find_exact_copies(table([(1, "ab"), (2, "ac")]))


def test_exact_dedup_handles_skewed_group(spark):
    df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id as doc_id", "if(id % 3 = 1, 'hot', string(id)) as text"
    )
    result_df = (
        find_exact_copies(df)
        .groupBy("group_size")
        .agg(F.min("keep_id"), count_if("kept"))
    )
    assert sorted(collect_tuples(result_df)) == [(1, 0, 20_000), (10_000, 1, 1)]


def test_near_duplicates_match_brute_force(table, limits):
    rows = build_edge_case_corpus()
    assert sorted(collect_tuples(near_duplicate_components(table(rows)))) == sorted(
        brute_force.near_duplicate_components(rows)
    )


@pytest.mark.parametrize(("threshold", "shingle_words"), [(0.8, 1), (0.6, 2), (1.0, 1)])
def test_components_match_brute_force_near_similarity_threshold(
    table, monkeypatch, threshold, shingle_words
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 2000)
    rng = random.Random(shingle_words)
    rows = [
        (i, " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(14))))
        for i in range(300)
    ]
    rows += [
        (300 + i, apply_random_edits(generate_text(i % 3, 20), i, 5))
        for i in range(200)
    ]
    result_df = near_duplicate_components(table(rows), threshold, shingle_words)
    assert sorted(collect_tuples(result_df)) == sorted(
        brute_force.near_duplicate_components(rows, threshold, shingle_words)
    )


def test_large_clusters_above_and_below_similarity_threshold(table):
    def make_variant(original, doc_id, positions):
        return " ".join(
            f"x{doc_id}" if i in positions else word
            for i, word in enumerate(original.split())
        )

    # Replacing one word changes 5 of the short text's 80 shingles, so only variants edited at the same position match.
    long_text = generate_text(1, 400)
    short_text = generate_text(2, 84)
    rows = [
        (doc_id, make_variant(long_text, doc_id, [doc_id % 400]))
        for doc_id in range(3000)
    ]
    rows += [
        (doc_id, make_variant(short_text, doc_id, [5 + doc_id % 10 * 7]))
        for doc_id in range(3000, 6000)
    ]
    component_sizes = dict(
        near_duplicate_components(table(rows)).groupBy("component_id").count().collect()
    )
    assert component_sizes == {0: 3000, **dict.fromkeys(range(3000, 3010), 300)}


def test_each_similar_pair_of_distinct_sets_is_returned_once(table):
    rows = build_edge_case_corpus()
    shingle_sets = brute_force.shingle_sets(rows, 5)
    set_ids = {shingles: doc_id for doc_id, shingles in reversed(shingle_sets)}
    expected = brute_force.similar_pairs(
        sorted((doc_id, shingles) for shingles, doc_id in set_ids.items()), 0.7
    )
    result = find_similar_pairs(table(rows), 0.7)
    assert sorted(collect_tuples(result.pairs)) == expected
    duplicates = {
        (doc_id, set_ids[shingles])
        for doc_id, shingles in shingle_sets
        if shingles and set_ids[shingles] != doc_id
    }
    assert set(collect_tuples(result.sets.filter("doc_id != set_id"))) == duplicates


def test_threshold_is_inclusive_and_components_are_transitive(table):
    words = generate_text(8, 104).split()
    rows = [
        (doc_id, " ".join(words[: size + 4]))
        for doc_id, size in [(9, 100), (7, 80), (8, 64), (1, 51)]
    ]
    assert sorted(collect_tuples(near_duplicate_components(table(rows)))) == [
        (1, 51, 1),
        (7, 80, 7),
        (8, 64, 7),
        (9, 100, 7),
    ]


@pytest.mark.parametrize("operator", [find_exact_copies, near_duplicate_components])
def test_empty_input_has_no_duplicates(table, operator):
    assert operator(table([])).count() == 0


@pytest.mark.parametrize("links_per_task", [10_000, 30])
def test_connected_components_on_path_star_and_random_graphs(
    frame, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(-100, 200)] + [
        (2000, leaf) for leaf in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    result_df = components.connected_components(frame(edges, "left long, right long"))
    assert dict(result_df.collect()) == brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
