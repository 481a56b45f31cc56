"""Brute-force reference implementations of the corpus operators, processing one document or window at a time."""

import hashlib
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpora import normalize_rows

ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def spans(flags):
    """Return the half-open index range of each maximal run of true flags."""
    ranges, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        ranges += [(start, end)] * flag
        start = end
    return ranges


def _remove_repeats(sequences, window_size):
    seen = set()
    for doc_id, tokens in sequences:
        repeat_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if (window := tokens[start : start + window_size]) in seen:
                repeat_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        yield doc_id, len(tokens), sum(repeat_mask), spans(repeat_mask), [
            token for token, is_repeat in zip(tokens, repeat_mask) if not is_repeat
        ]


def without_repeated_windows(rows, window_size):
    tokenized = [(doc_id, tuple(words(text))) for doc_id, text in normalize_rows(rows)]
    return [
        (*stats, " ".join(remaining_tokens))
        for *stats, remaining_tokens in _remove_repeats(tokenized, window_size)
    ]


def without_repeated_bytes(rows, window_size):
    encoded = [(doc_id, text.encode()) for doc_id, text in normalize_rows(rows)]
    return [
        (*stats, bytes(remaining_bytes))
        for *stats, remaining_bytes in _remove_repeats(encoded, window_size)
    ]


def find_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        groups["".join(words(text))].append((-len(text), doc_id))
    return [
        (
            doc_id,
            min(members)[1],
            len(members),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).digest(),
        )
        for normalized_text, members in groups.items()
        for rank, (_, doc_id) in enumerate(sorted(members))
    ]


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingle_sets(rows, shingle_size):
    doc_shingles = []
    for doc_id, text in normalize_rows(rows):
        tokens = words(lower(text))
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        doc_shingles.append(
            (
                doc_id,
                frozenset(
                    tuple(tokens[start : start + shingle_size]) for start in starts
                ),
            )
        )
    return doc_shingles


def similar_pairs(doc_shingles, threshold):
    pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(doc_shingles, 2)
        if x
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= Fraction(str(threshold))
    ]


def near_duplicate_components(rows, threshold=0.8, shingle_size=5):
    doc_shingles = shingle_sets(rows, shingle_size)
    labels = connected_components(
        [doc_id for doc_id, _ in doc_shingles],
        [pair[:2] for pair in similar_pairs(doc_shingles, threshold)],
    )
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in doc_shingles
    ]


def contamination(text, benchmark_items, window_size):
    matches = list(ALPHANUMERIC_WORD.finditer(lower(text)))
    doc_tokens = [match.group() for match in matches]
    is_contaminated = [False] * len(matches)
    item_ids = set()
    for item_id, item_text in benchmark_items:
        item_tokens = ALPHANUMERIC_WORD.findall(lower(item_text))
        n = min(window_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        }
        for start in range(len(doc_tokens) - n + 1 if item_tokens else 0):
            if tuple(doc_tokens[start : start + n]) in ngrams:
                is_contaminated[start : start + n] = [True] * n
                item_ids.add(item_id)
    offsets = [
        (first, end, matches[first].start(), matches[end - 1].end())
        for first, end in spans(is_contaminated)
    ]
    return (
        len(doc_tokens),
        sorted(str(item_id) for item_id in item_ids - {None}),
        offsets,
        sum(is_contaminated),
    )
