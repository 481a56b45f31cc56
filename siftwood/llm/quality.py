"""Document quality from a linear-chain conditional random field over lines (Lafferty, McCallum and Pereira, 2001).

Each line is labelled good or bad. Its emission score is a weighted sum of its own features and those of
the previous and next lines, and transition weights couple adjacent labels. A document's quality is the
length-weighted mean of its lines' forward-backward marginals. Scoring is a map with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from siftwood.llm.examples import collect_examples, sample_labelled_texts
from siftwood.llm.frames import apply_text_udf, select_texts
from siftwood.llm.kernels.chain import non_initial_positions, forward_backward
from siftwood.llm.kernels.optimise import minimise_lbfgs
from siftwood.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flag_run_starts,
    offsets_to_sequence_ids,
    expand_ranges,
    find_runs,
    count_values,
)
from siftwood.llm.kernels.words import encode, flatten_bytes, mix64, split_words
from siftwood.sources.workspace import ScratchScope

# Byte classes whose relative frequency in a line is used as a feature.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "separators": "|/\\<>[]{}=_",
    "symbols": "#$%&*+@^`~",
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "few_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "stuttered_words",
    "starts_with_capital",
    "ends_sentence",
    "repeated_line",
    "log_line_copies",
    "only_line",
    "short_only_line",
)

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(BYTE_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_TRAINING_CHAIN_LENGTH = 256
_QUALITY_SCHEMA = "struct<score: double, lines: array<struct<start: long, end: long, good: boolean, marginal: double>>>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF. ``weights`` covers the current, previous and next line's features, then the bias term."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (0 to 1) and ``lines``, with each line's byte range, label and marginal.

        Text is split on line feeds, and blank lines are skipped. A null, empty or blank text has no lines
        and scores 0. Long texts are not truncated. The score depends only on the text, so duplicate
        rows get the same score, and an empty input gives an empty result.
        """
        return apply_text_udf(self.score_texts, _QUALITY_SCHEMA, text)

    def score_texts(self, texts: pa.BinaryArray) -> pa.StructArray:
        lines = extract_line_features(texts)
        emissions = (
            add_neighbour_features(
                (lines.features - self.centre) / self.spread, lines.bounds
            )
            @ self.weights
        )
        marginals = forward_backward(
            emissions, self.transitions, lines.bounds
        ).marginals
        text_indices = offsets_to_sequence_ids(lines.bounds)
        lengths = lines.ends - lines.starts
        good_bytes, total_bytes = (
            np.bincount(text_indices, weights, len(texts))
            for weights in (lengths * marginals, lengths)
        )
        labelled_lines = to_struct_array(
            start=lines.starts,
            end=lines.ends,
            good=marginals >= 0.5,
            marginal=marginals,
        )
        return to_struct_array(
            score=good_bytes / np.maximum(total_bytes, 1),
            lines=to_list_array(text_indices, len(texts), labelled_lines),
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    max_lines: int = 150_000,
    penalty: float = 1.0,
    iterations: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the CRF by conditional likelihood, with every line inheriting its document's label (1 is good).

    Training uses a random sample of at most ``max_examples`` complete labelled documents with at most
    ``max_lines`` lines in total. Features are extracted in Spark, so no text is collected. Labels are
    constant within each training sequence, so transition weights are regularised in proportion to the
    sample size; otherwise they would grow until no line could differ from its neighbours.

    Rows with a null id or label and texts without lines are skipped. Ids are deduplicated. Other columns
    are ignored. With no training examples, every line gets a marginal of 0.5.
    """
    with ScratchScope(documents.sparkSession):
        sample_df = sample_labelled_texts(
            select_texts(documents, id_col, text_col),
            labels,
            id_col,
            label_col,
            max_examples,
        )
        features_df = sample_df.withColumn(
            "features", apply_text_udf(_feature_lists, "array<float>", "text")
        ).drop("text")
        examples = collect_examples(
            features_df, size("features"), max_lines * len(FEATURES)
        )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(float)
    )
    offsets = lengths_to_offsets(examples["size"].to_numpy() // len(FEATURES))
    return train(
        features,
        examples["label"].to_numpy()[offsets_to_sequence_ids(offsets)],
        offsets,
        penalty,
        iterations,
    )


def train(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    iterations: int,
) -> QualityModel:
    """Fit the CRF to line sequences with one label per line. Long sequences are split into chunks, not truncated."""
    mean = features.sum(axis=0) / max(len(features), 1)
    scale = (
        np.sqrt(np.square(features - mean).sum(axis=0) / max(len(features), 1)) + 0.01
    )
    inputs = add_neighbour_features((features - mean) / scale, offsets)
    offsets = np.append(
        np.flatnonzero(
            expand_ranges(0, np.diff(offsets)) % _TRAINING_CHAIN_LENGTH == 0
        ),
        len(labels),
    )
    positions = non_initial_positions(offsets)
    observed = np.concatenate(
        [
            np.bincount(2 * labels[positions - 1] + labels[positions], minlength=4),
            labels @ inputs,
        ]
    )
    penalties = np.concatenate(
        [np.full(4, penalty + 0.01 * len(offsets)), np.full(inputs.shape[1], penalty)]
    )

    def compute_loss_and_gradient(weights):
        posterior = forward_backward(
            inputs @ weights[4:], weights[:4].reshape(2, 2), offsets
        )
        expected = np.concatenate(
            [posterior.transitions.ravel(), posterior.marginals @ inputs]
        )
        loss = (
            posterior.log_partition
            - observed @ weights
            + penalties @ np.square(weights) / 2
        )
        return loss, expected - observed + penalties * weights

    weights = minimise_lbfgs(compute_loss_and_gradient, len(observed), iterations)
    return QualityModel(mean, scale, weights[4:], weights[:4].reshape(2, 2))


@dataclass(frozen=True)
class Lines:
    """Non-blank lines and their features. ``starts`` and ``ends`` are byte offsets into each line's source text."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.BinaryArray) -> Lines:
    """Compute ``FEATURES`` for every non-blank line. The features are independent of language and vocabulary."""
    data, text_offsets = flatten_bytes(texts)
    words = split_words(texts, lower=True)
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[words.bounds] = is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    ] = True
    first_words, n_words = find_runs(is_line_start[:-1])
    starts = words.starts[first_words]
    ends = words.ends[first_words + n_words - 1]
    offsets = np.searchsorted(first_words, words.bounds)
    n_lines = len(first_words)
    word_to_line = np.repeat(np.arange(n_lines), n_words)
    line_to_text = offsets_to_sequence_ids(offsets)

    def average_by_line(values):
        return np.bincount(word_to_line, values, n_lines) / n_words

    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    classified_positions = np.flatnonzero(byte_classes > 0)
    bins = (
        (np.searchsorted(starts, classified_positions, side="right") - 1)
        * len(BYTE_CLASSES)
        + byte_classes[classified_positions]
        - 1
    )
    class_counts = (
        np.bincount(bins, minlength=n_lines * len(BYTE_CLASSES))
        .reshape(n_lines, len(BYTE_CLASSES))
        .T
    )

    codes = encode(words.strings())[0]
    word_lengths = words.ends - words.starts
    positional_codes = (
        np.arange(len(codes)) - first_words[word_to_line] + 1
    ) << 32 | codes
    line_hashes = np.add.reduceat(
        mix64(positional_codes.view(np.uint64)), first_words
    ) + line_to_text.view(np.uint64)
    _, hash_indices, hash_counts = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    is_only_line = np.diff(offsets)[line_to_text] == 1

    features = {
        **dict(zip(BYTE_CLASSES, np.sqrt(class_counts / (ends - starts)))),
        "log_words": np.log(n_words),
        "few_words": 1 / np.sqrt(n_words),
        "log_word_length": np.log(average_by_line(word_lengths)),
        "short_words": average_by_line(word_lengths <= 3),
        "distinct_words": np.bincount(
            count_values(word_to_line << 32 | codes)[0] >> 32, minlength=n_lines
        )
        / n_words,
        "stuttered_words": average_by_line(
            ~(flag_run_starts(codes) | is_line_start[:-1])
        ),
        "starts_with_capital": byte_classes[starts] == 1,
        "ends_sentence": np.isin(data[ends - 1], list(b'.?"')),
        "repeated_line": hash_counts[hash_indices] > 1,
        "log_line_copies": np.log(hash_counts[hash_indices]),
        "only_line": is_only_line,
        "short_only_line": is_only_line / np.sqrt(n_words),
    }
    matrix = np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
    return Lines(
        offsets,
        starts - text_offsets[line_to_text],
        ends - text_offsets[line_to_text],
        matrix,
    )


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features (zero-padded at sequence boundaries) and a bias term."""
    n_features = features.shape[1]
    positions = non_initial_positions(offsets)
    inputs = np.zeros((len(features), 3 * n_features + 1))
    inputs[:, :n_features] = features
    inputs[positions, n_features : 2 * n_features] = features[positions - 1]
    inputs[positions - 1, 2 * n_features : 3 * n_features] = features[positions]
    inputs[:, -1] = 1
    return inputs


def _feature_lists(texts: pa.BinaryArray) -> pa.ListArray:
    lines = extract_line_features(texts)
    return pa.ListArray.from_arrays(
        (lines.bounds * len(FEATURES)).astype(np.int32), lines.features.ravel()
    )
