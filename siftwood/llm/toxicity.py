"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Abuse is often only a few words in a long text, so a search over the full vocabulary finds texts on the
same topic, whether or not they are abusive. The features are therefore limited to terms that a
likelihood-ratio test associates with the label (Dunning, 1993; Yang and Pedersen, 1997). The search is
exact in that feature space, and votes are weighted by inverse distance. A logistic curve fitted to
leave-one-out votes converts the vote to a probability (Platt, 1999), accounting for the density of the
selected terms in the text. Scoring is map-only, with no shuffle.

A text with no selected terms falls back to a full-vocabulary search of the examples that also have none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    length,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from siftwood.llm.examples import collect_examples, sample_labelled_texts
from siftwood.llm.frames import (
    count_partitions,
    apply_text_udf,
    settle,
    select_texts,
    total,
)
from siftwood.llm.kernels.block_max import BlockMaxIndex, Neighbours, SparseVectors
from siftwood.llm.kernels.cosine_scan import CosineScan
from siftwood.llm.kernels.optimise import minimise_lbfgs, sigmoid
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
from siftwood.llm.kernels.words import (
    ALPHANUMERIC,
    Words,
    slice_by_bytes,
    lookup_codes,
    encode,
    shingle_sets,
    split_words,
)
from siftwood.llm.parcels import map_shards
from siftwood.operators.frames import create_local_df, broadcast_with_classes, spread
from siftwood.sources.workspace import ScratchScope

# Prefix lengths for stemming. A longer word also counts as its prefix plus "*", which groups inflected forms.
STEM_BYTES = (5, 7)

# Two examples are near-duplicates if the Jaccard similarity of their shingles is at least this threshold.
COPY_SIMILARITY = Fraction(4, 5)
_SHINGLE_WORDS = 5

# Distance is this value minus similarity. It is just above 1 so an identical example does not get all the weight.
_NEAREST = 1.05

_SIGNIFICANCE = 0.05
_SLICE_BYTES = 4 << 20
_COUNTS = "array<struct<term: long, count: long, share: double>>"
_SPELLED_COUNTS = "array<struct<term: binary, count: long>>"
_TOXICITY = (
    "struct<score: double, vote: double, terms: array<string>,"
    " neighbours: array<struct<doc_id: long, label: int, similarity: double>>>"
)


@dataclass(frozen=True)
class FallbackExamples:
    """Examples with no selected terms, indexed by all their terms.

    ``stands_for`` holds the sample weights: how many examples with the same label each one represents.
    """

    vocabulary: pa.BinaryArray
    idf: np.ndarray
    index: CosineScan
    ids: np.ndarray
    labels: np.ndarray
    stands_for: np.ndarray

    def poll(
        self, texts: pa.BinaryArray, neighbours: int
    ) -> tuple[Neighbours, np.ndarray]:
        """Return each text's nearest neighbours and the toxic share of their weighted votes."""
        matches = self.index.search(
            tf_idf(count_terms(texts, self.vocabulary), self.idf), neighbours
        )
        return matches, _toxic_vote_share(
            matches, self.labels, np.append(self.stands_for, 0)[matches.examples]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model holding the vocabulary, IDF weights, example index and calibration coefficients."""

    vocabulary: pa.BinaryArray
    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    unmarked: FallbackExamples
    calibration: np.ndarray | None = None

    def score(self, text: Column | str = "text") -> Column:
        """Return a struct column with ``score`` (0 to 1) and the underlying ``vote``, ``terms`` and ``neighbours``.

        A text with none of the selected ``terms`` is matched against the fallback examples on all its words.
        Its score is the greater of their vote and the calibrated baseline for examples with no selected
        terms. The fallback vote is not calibrated, because leave-one-out votes do not cover exact matches
        with a labelled text.

        Null or empty texts have no neighbours, and long texts are not truncated. Similarity ties are broken
        by sample order. The score depends only on the text, so duplicate rows get the same score. Empty
        input gives an empty result.
        """
        broadcast_model = broadcast_with_classes(SparkSession.active(), self)
        return apply_text_udf(
            lambda texts: broadcast_model.value.score_texts(texts), _TOXICITY, text
        )

    def score_texts(self, texts: pa.BinaryArray) -> pa.StructArray:
        counts = count_terms(texts, self.vocabulary)
        queries = tf_idf(counts, self.idf)
        matches = self.index.search(queries, self.neighbours)
        features = self.ballots(matches, counts)
        scores = sigmoid(features @ self.calibration)
        votes = features[:, 0].copy()
        neighbour_indices = matches.examples
        similarities = matches.similarities
        if len(fallback_rows := np.flatnonzero(np.diff(queries.bounds) == 0)):
            fallback_matches, votes[fallback_rows] = self.unmarked.poll(
                texts.take(fallback_rows), self.neighbours
            )
            neighbour_indices[fallback_rows] = np.where(
                fallback_matches.examples >= 0,
                fallback_matches.examples + len(self.ids),
                -1,
            )
            similarities[fallback_rows], scores[fallback_rows] = (
                fallback_matches.similarities,
                np.maximum(scores[fallback_rows], votes[fallback_rows]),
            )
        doc_indices, ranks = np.nonzero(neighbour_indices >= 0)
        neighbour_structs = to_struct_array(
            doc_id=np.append(self.ids, self.unmarked.ids)[
                neighbour_indices[doc_indices, ranks]
            ],
            label=np.append(self.labels, self.unmarked.labels)[
                neighbour_indices[doc_indices, ranks]
            ],
            similarity=similarities[doc_indices, ranks],
        )
        terms = [
            term.decode(errors="ignore")
            for term in self.vocabulary.take(queries.terms).to_pylist()
        ]
        return to_struct_array(
            score=scores,
            vote=votes,
            terms=to_list_array(
                offsets_to_sequence_ids(queries.bounds),
                len(texts),
                pa.array(terms, pa.string()),
            ),
            neighbours=to_list_array(doc_indices, len(texts), neighbour_structs),
        )

    def ballots(self, matches: Neighbours, counts: pa.ListArray) -> np.ndarray:
        """Build the calibration features: toxic vote share, log-scaled density of selected terms, and intercept.

        Cosine similarity ignores length, so without the density feature a single term in a long text would
        score the same as a text that is abusive throughout.
        """
        term_density = np.bincount(
            counts.value_parent_indices(), counts.flatten().field("share"), len(counts)
        )
        return np.column_stack(
            [
                _toxic_vote_share(matches, self.labels),
                np.log1p(1000 * term_density),
                np.ones(len(counts)),
            ]
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_postings: int = 2_000_000,
    max_terms: int = 50_000,
    min_odds_ratio: float | None = 8.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Index labelled examples (1 is toxic) and calibrate their votes.

    The examples are a random sample of at most ``max_examples`` whole documents with at most
    ``max_postings`` index entries, which limits the size of the broadcast model. Terms are words and
    stems. Up to ``max_terms`` are selected, each with an odds ratio of at least ``min_odds_ratio`` and a
    statistically significant association with the label. ``min_odds_ratio=None`` disables both filters.
    Document frequencies are computed over all documents. Examples with no selected terms also go into a
    fallback index over all their terms, likewise limited to ``max_postings``. If they exceed that limit,
    they are downsampled per label and their votes are reweighted to compensate.

    Rows with a null id or label are not used as examples, and null texts are treated as empty. Duplicate
    rows and texts count once, as do most near-duplicates (``COPY_SIMILARITY``). Other columns are ignored.
    If there are no toxic examples, every text scores 0.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    texts_df = select_texts(documents, id_col, text_col)
    with ScratchScope(documents.sparkSession):
        sample_df = _deduplicate_examples(
            sample_labelled_texts(texts_df, labels, id_col, label_col, max_examples)
        )
        vocabulary = _select_terms(sample_df, max_terms, min_odds_ratio)
        counts_df = sample_df.withColumn(
            "counts",
            apply_text_udf(
                lambda batch: count_terms(batch, vocabulary), _COUNTS, "text"
            ),
        )
        counts_df = settle(counts_df)
        examples = collect_examples(
            counts_df.drop("text"), F.size("counts"), max_postings
        )
        fallback_table = _select_fallback_examples(
            counts_df.filter(F.size("counts") == 0), max_postings
        )
    fallback_counts, fallback_vocabulary = _encode_terms(
        fallback_table["counts"].combine_chunks()
    )
    # The raw term strings are larger than the fitted model, and Arrow retains freed memory until explicitly released.
    fallback_table = fallback_table.drop_columns("counts")
    pa.default_memory_pool().release_unused()
    all_idf = _compute_idf(
        texts_df, pa.concat_arrays([vocabulary, fallback_vocabulary])
    )
    idf, fallback_idf = np.split(all_idf, [len(vocabulary)])
    fallback_examples = FallbackExamples(
        fallback_vocabulary,
        fallback_idf,
        CosineScan(tf_idf(fallback_counts, fallback_idf), len(fallback_idf)),
        *(
            fallback_table[name].to_numpy()
            for name in ("doc_id", "label", "stands_for")
        ),
    )
    del fallback_counts
    pa.default_memory_pool().release_unused()
    counts = examples["counts"].combine_chunks()
    vectors = tf_idf(counts, idf)
    example_ids = examples["doc_id"].to_numpy()
    example_labels = examples["label"].to_numpy()
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(vectors, len(idf)),
        example_ids,
        example_labels,
        neighbours,
        fallback_examples,
    )
    leave_one_out_matches = _exclude_self(model.index.search(vectors, neighbours + 1))
    return replace(
        model,
        calibration=_calibrate(
            model.ballots(leave_one_out_matches, counts), example_labels
        ),
    )


def count_terms(texts: pa.BinaryArray, vocabulary: pa.BinaryArray) -> pa.ListArray:
    """Return the count of each vocabulary term found in each text, and its share of that text's words."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    doc_indices, term_ids, counts, _ = _term_counts(words, vocabulary)
    shares = counts / np.diff(words.bounds)[doc_indices]
    return to_list_array(
        doc_indices,
        len(texts),
        to_struct_array(term=term_ids, count=counts, share=shares),
    )


def tf_idf(counts: pa.ListArray, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalised TF-IDF vectors with weights ``(1 + ln(count)) * idf``."""
    offsets = lengths_to_offsets(counts.value_lengths().to_numpy())
    entries = counts.flatten()
    term_ids = entries.field("term").to_numpy()
    doc_indices = offsets_to_sequence_ids(offsets)
    weights = (1 + np.log(entries.field("count").to_numpy())) * idf[term_ids]
    return SparseVectors(
        offsets,
        term_ids,
        weights / np.sqrt(np.bincount(doc_indices, np.square(weights)))[doc_indices],
    )


def _term_counts(words: Words, vocabulary: pa.BinaryArray | None = None) -> tuple:
    """Return the document index, term id and count of each distinct (document, term) pair, plus the vocabulary.

    If no vocabulary is given, it is built from all terms in the input.
    """
    codes, distinct_words = encode(words.strings())
    stem_suffix_args = pa.scalar(b""), pa.scalar(b"*")
    stems = [
        pc.binary_join_element_wise(
            pc.binary_slice(distinct_words, 0, size), *stem_suffix_args
        )
        for size in STEM_BYTES
    ]
    forms = pa.concat_arrays([distinct_words, *stems])
    form_ids, vocabulary = (
        encode(forms)
        if vocabulary is None
        else (lookup_codes(forms, vocabulary), vocabulary)
    )
    has_form = (
        pc.binary_length(distinct_words).to_numpy()
        > np.array([0, *STEM_BYTES])[:, None]
    )
    term_ids = np.where(has_form, form_ids.reshape(has_form.shape), -1).take(
        codes, axis=1
    )
    doc_keys = offsets_to_sequence_ids(words.bounds) << 32
    packed_pairs, counts = count_values(
        np.concatenate([doc_keys[ids >= 0] | ids[ids >= 0] for ids in term_ids])
    )
    return *np.divmod(packed_pairs, 1 << 32), counts, vocabulary


def _toxic_vote_share(
    matches: Neighbours, labels: np.ndarray, sample_weights: np.ndarray | float = 1.0
) -> np.ndarray:
    weights = sample_weights * matches.similarities / (_NEAREST - matches.similarities)
    total_weight = weights.sum(axis=1)
    toxic_weight = (weights * np.append(labels, 0)[matches.examples]).sum(axis=1)
    return toxic_weight / np.where(total_weight > 0, total_weight, 1)


def _select_fallback_examples(examples: DataFrame, max_postings: int) -> pa.Table:
    """Collect the examples that fit within ``max_postings``, with ``counts`` of all their terms.

    Toxic examples are rare, so they are selected first and may use up to half the budget.
    """

    def count_raw_terms(texts: pa.BinaryArray) -> pa.ListArray:
        doc_indices, term_ids, counts, vocabulary = _term_counts(
            split_words(texts, ALPHANUMERIC, lower=True)
        )
        return to_list_array(
            doc_indices,
            len(texts),
            to_struct_array(term=vocabulary.take(term_ids), count=counts),
        )

    n_terms = apply_text_udf(
        lambda texts: count_raw_terms(texts).value_lengths(), "int", "text"
    )
    sizes_df = settle(
        examples.select("doc_id", "label", "draw", n_terms.alias("n_terms"))
    )
    toxic_sample = collect_examples(
        sizes_df.filter("label = 1"), col("n_terms"), max_postings // 2
    )
    clean_sample = collect_examples(
        sizes_df.filter("label = 0"),
        col("n_terms"),
        max_postings - int(toxic_sample["size"].to_numpy().sum()),
    )
    label_counts = dict(
        sizes_df.groupBy("label").agg(count_distinct("doc_id")).collect()
    )
    weight_rows = [
        (doc_id, label_counts[label] / len(label_sample))
        for label, label_sample in enumerate([clean_sample, toxic_sample])
        for doc_id in label_sample["doc_id"].to_pylist()
    ]
    weights_df = broadcast(
        create_local_df(
            examples.sparkSession, weight_rows, "doc_id long, stands_for double"
        )
    )
    counts_df = examples.join(weights_df, "doc_id").withColumn(
        "counts", apply_text_udf(count_raw_terms, _SPELLED_COUNTS, "text")
    )
    return collect_examples(counts_df.drop("text"), F.size("counts"), max_postings)


def _encode_terms(counts: pa.ListArray) -> tuple[pa.ListArray, pa.BinaryArray]:
    """Dictionary-encode the terms in ``counts`` and return the encoded counts and their vocabulary."""
    entries = counts.flatten()
    codes, vocabulary = encode(entries.field("term").cast(pa.binary()))
    encoded_entries = to_struct_array(term=codes, count=entries.field("count"))
    return (
        to_list_array(
            counts.value_parent_indices().to_numpy(), len(counts), encoded_entries
        ),
        vocabulary,
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop verified duplicates and near-duplicates of a retained example with the same label.

    Otherwise every word of a heavily duplicated text would appear correlated with the label. Examples are
    compared only if they share a MinHash signature (the minimum shingle hash), which all exact duplicates
    and most near-duplicates do.
    """

    def compute_minhash(texts: pa.BinaryArray) -> pa.Array:
        hashes, offsets = shingle_sets(texts, _SHINGLE_WORDS)
        return pa.array(
            np.append(hashes.view(np.int64), 0)[offsets[:-1]],
            mask=np.diff(offsets) == 0,
        )

    def deduplicate_shard(_: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("signature", "label", "doc_id", "text")]
        )
        keep_mask = flag_run_starts(
            rows["signature"].fill_null(0).to_numpy()
        ) | flag_run_starts(rows["label"].to_numpy())
        for start, size in zip(*find_runs(keep_mask)):
            if size > 1:
                keep_mask[start : start + size] = _near_dedup_mask(
                    rows["text"].slice(start, size).combine_chunks()
                )
        yield pa.record_batch({"doc_id": rows["doc_id"].to_numpy()[keep_mask]})

    signatures_df = settle(
        spread(sample).withColumn(
            "signature", apply_text_udf(compute_minhash, "long", "text")
        )
    )
    n_shards = count_partitions(total(signatures_df, length("text")), _SLICE_BYTES)
    sharded_df = signatures_df.withColumn(
        "shard", pmod(xxhash64("signature", "label"), lit(n_shards))
    )
    return signatures_df.join(
        broadcast(
            settle(map_shards(sharded_df, n_shards, deduplicate_shard, "doc_id long"))
        ),
        "doc_id",
        "left_semi",
    )


def _near_dedup_mask(texts: pa.BinaryArray) -> np.ndarray:
    """Flag the texts to keep: those with Jaccard similarity below ``COPY_SIMILARITY`` to every earlier kept text."""
    shingle_chunks = [
        shingle_sets(texts[chunk], _SHINGLE_WORDS)
        for chunk in slice_by_bytes(texts, _SLICE_BYTES)
    ]
    set_sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_chunks])
    _, codes, doc_frequencies = np.unique(
        np.concatenate([hashes for hashes, _ in shingle_chunks]),
        return_inverse=True,
        return_counts=True,
    )
    offsets = lengths_to_offsets(set_sizes)
    posting_offsets = lengths_to_offsets(doc_frequencies)
    keep_mask = np.ones(len(texts), bool)
    postings = offsets_to_sequence_ids(offsets)[np.argsort(codes)]
    for i in range(len(texts) - 1):
        if keep_mask[i]:
            shingle_ids = codes[offsets[i] : offsets[i + 1]]
            intersection_sizes = np.bincount(
                postings[
                    expand_ranges(
                        posting_offsets[shingle_ids], doc_frequencies[shingle_ids]
                    )
                ],
                minlength=len(texts),
            )
            union_sizes = set_sizes + set_sizes[i] - intersection_sizes
            keep_mask[i + 1 :] &= (
                intersection_sizes * COPY_SIMILARITY.denominator
                < union_sizes * COPY_SIMILARITY.numerator
            )[i + 1 :]
    return keep_mask


def _select_terms(
    sample: DataFrame, max_terms: int, min_odds_ratio: float | None
) -> pa.BinaryArray:
    def count_docs_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES)
        ):
            doc_indices, term_ids, _, vocabulary = _term_counts(
                split_words(rows["text"], ALPHANUMERIC, lower=True)
            )
            doc_frequencies = np.bincount(
                2 * term_ids + rows["label"].to_numpy()[doc_indices],
                minlength=2 * len(vocabulary),
            )
            yield pa.record_batch(
                {
                    "term": vocabulary,
                    "clean": doc_frequencies[::2],
                    "toxic": doc_frequencies[1::2],
                }
            )

    n_clean, n_toxic = sample.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    partial_counts_df = sample.select("text", "label").mapInArrow(
        count_docs_by_label, "term binary, clean long, toxic long"
    )
    terms_df = partial_counts_df.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = col("clean"), col("toxic")
    null_log_likelihood = _log_likelihood(lit(n_clean), lit(n_toxic))
    log_likelihood_ratio = (
        _log_likelihood(clean, toxic)
        + _log_likelihood(n_clean - clean, n_toxic - toxic)
        - null_log_likelihood
    )
    if min_odds_ratio is not None:
        odds_ratio = (
            (toxic + 0.5)
            * (n_clean - clean + 0.5)
            / ((clean + 0.5) * (n_toxic - toxic + 0.5))
        )
        # Correct for multiple testing: more examples mean more terms to test, so the threshold grows with sample size.
        threshold = math.log((n_clean + n_toxic + 1) / _SIGNIFICANCE)
        terms_df = terms_df.filter(
            (odds_ratio >= min_odds_ratio) & (log_likelihood_ratio > threshold)
        )
    selected_df = (
        terms_df.filter(clean + toxic > 0)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term")
    )
    return selected_df.toArrow()["term"].combine_chunks().cast(pa.binary())


def _log_likelihood(clean: Column, toxic: Column) -> Column:
    """Return the Bernoulli log-likelihood of the clean and toxic counts at their observed rates."""
    return sum(
        when(count > 0, count * log(count / (clean + toxic))).otherwise(0.0)
        for count in (clean, toxic)
    )


def _compute_idf(texts_df: DataFrame, vocabulary: pa.BinaryArray) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES)
        ):
            _, term_ids, _, _ = _term_counts(
                split_words(texts, ALPHANUMERIC, lower=True), vocabulary
            )
            counts += np.bincount(term_ids, minlength=len(vocabulary))
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = (
        spread(texts_df)
        .select("text")
        .mapInArrow(count_docs_per_term, "term long, count long")
    )
    counts_table = (
        partial_counts_df.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    )
    doc_frequencies = np.bincount(
        counts_table["term"].to_numpy(),
        counts_table["count"].to_numpy(),
        len(vocabulary),
    )
    return 1 + np.log((1 + texts_df.count()) / (1 + doc_frequencies))


def _exclude_self(matches: Neighbours) -> Neighbours:
    """Drop each example's self-match, or its farthest neighbour if ties pushed the self-match out of the results."""
    keep_mask = matches.examples != np.arange(len(matches.examples))[:, None]
    keep_mask[keep_mask.all(axis=1), -1] = False
    shape = (len(keep_mask), keep_mask.shape[1] - 1)
    return replace(
        matches,
        examples=matches.examples[keep_mask].reshape(shape),
        similarities=matches.similarities[keep_mask].reshape(shape),
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    if not labels.any():
        return np.array([0, 0, -np.inf])
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )

    def compute_loss_and_gradient(weights):
        log_odds = features @ weights
        loss = (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + 0.025 * weights @ weights
        return loss, (sigmoid(log_odds) - targets) @ features + 0.05 * weights

    return minimise_lbfgs(compute_loss_and_gradient, features.shape[1], 100)
