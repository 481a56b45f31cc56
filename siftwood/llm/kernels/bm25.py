"""Sharded BM25 inverted index (Robertson and Zaragoza, 2009) for single and batched seed-document queries."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from siftwood.llm.kernels.ragged import (
    lengths_to_offsets,
    flag_run_starts,
    lookup_sorted,
    offsets_to_sequence_ids,
    slice_by_budget,
    expand_ranges,
    find_runs,
    sums,
    count_values,
)

# Weights are quantised to integer multiples of this step so that summation order cannot affect ties.
_STEP = 2.0**-24
_LAST = (1 << 32) - 1
_WORK_AT_ONCE = 1 << 19

# Target segment size. Postings are read in fixed-width lines of _LINE entries, _LINES_AT_ONCE lines per batch.
POSTINGS_PER_SEGMENT = 1 << 21
_LINE, _LINES_AT_ONCE = 8, 1 << 12

# Terms in more than this fraction of the seeds are faster to score by matrix multiplication than by their postings.
_COMMON_SHARE, _MOST_COMMON = 0.12, 320


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters and corpus-wide statistics."""

    n_documents: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def idf(self, holders: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_documents - holders + 0.5) / (holders + 0.5))

    def saturation(self, term_freqs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            term_freqs
            * (self.k1 + 1)
            / (
                term_freqs
                + self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
            )
        )


def count_term_frequencies(
    terms: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document, term and frequency of each distinct (document, term) pair, sorted by document."""
    pairs, counts = count_values(offsets_to_sequence_ids(bounds) << 32 | terms)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class UnusedDocumentIndex:
    """Inverted index over unused documents. A seed's query consists of all its distinct terms."""

    def __init__(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        lengths: np.ndarray,
        holders: np.ndarray,
        bm25: Bm25,
    ):
        documents, terms, counts = count_term_frequencies(terms, bounds)
        is_shared = np.bincount(terms, minlength=len(holders)) > 1
        shared = np.flatnonzero(is_shared[terms])
        documents = documents[shared]
        terms = (np.cumsum(is_shared) - 1)[terms[shared]]
        counts = counts[shared]
        self.query_terms = terms
        self.query_bounds = np.searchsorted(documents, np.arange(len(lengths) + 1))
        weights = bm25.idf(holders[is_shared])[terms] * bm25.saturation(
            counts, lengths[documents]
        )
        term_order = np.sort(terms << 32 | np.arange(len(terms))) & 0xFFFFFFFF
        self.documents = documents[term_order]
        self.weights = weights[term_order]
        self.term_bounds = lengths_to_offsets(np.bincount(terms))
        self.barred = np.zeros(len(lengths))
        self.remaining = self._indexed = len(lengths)

    def scores(self, seed: int) -> np.ndarray:
        """Return each document's BM25 score for the seed, or ``-inf`` if it is already used."""
        if self.remaining < 0.7 * self._indexed:
            self._forget_used()
        terms = self.query_terms[self.query_bounds[seed] : self.query_bounds[seed + 1]]
        starts = self.term_bounds[terms]
        postings = expand_ranges(starts, self.term_bounds[terms + 1] - starts)
        return (
            np.bincount(
                self.documents[postings], self.weights[postings], len(self.barred)
            )
            + self.barred
        )

    def neighbours(self, seed: int) -> Iterator[int]:
        """Yield unused documents by descending score, marking each as used. Ties go to the lower index."""
        scores = self.scores(seed)
        while self.remaining:
            best = int(scores.argmax())
            scores[best] = -np.inf
            yield self._take(best)

    def first(self) -> int:
        """Return the first unused document and mark it as used."""
        return self._take(int(self.barred.argmax()))

    def _take(self, document: int) -> int:
        self.barred[document] = -np.inf
        self.remaining -= 1
        return document

    def _forget_used(self) -> None:
        live = np.flatnonzero((self.barred == 0)[self.documents])
        self.documents, self.weights = self.documents[live], self.weights[live]
        self.term_bounds, self._indexed = (
            np.searchsorted(live, self.term_bounds),
            self.remaining,
        )


class PostingsShard(NamedTuple):
    """One shard of the inverted index.

    ``terms`` is sorted, ``holders`` gives each term's corpus-wide document frequency, and ``sizes`` gives
    the length of its posting list in ``documents`` and ``counts``.
    """

    terms: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray
    documents: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls,
        codes: np.ndarray,
        bounds: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
        holders: np.ndarray,
    ) -> PostingsShard:
        """Build a shard from ``codes``, which index the corpus-wide ``terms`` and ``holders``.

        Terms that occur in only one document are dropped because they cannot match another.
        """
        order = np.argsort(terms)
        pairs, counts = count_values(
            (np.argsort(order)[codes] << 32 | offsets_to_sequence_ids(bounds))[
                (holders > 1)[codes]
            ]
        )
        run_starts, sizes = find_runs(flag_run_starts(pairs >> 32))
        term_idx = order[pairs[run_starts] >> 32]
        return cls(
            terms[term_idx], holders[term_idx], sizes, pairs & _LAST, counts, lengths
        )

    @classmethod
    def unpack(cls, payload: bytes) -> PostingsShard:
        """Deserialize a shard. The large ``documents`` and ``counts`` arrays keep their downcast dtypes."""
        terms, doc_freqs, sizes, documents, counts, lengths = _deserialize_arrays(
            payload, len(cls._fields)
        )
        terms, doc_freqs, sizes, lengths = (
            values.astype(np.int64) for values in (terms, doc_freqs, sizes, lengths)
        )
        return cls(terms, doc_freqs, sizes, documents, counts, lengths)

    def pack(self) -> bytes:
        return _serialize_arrays(self)

    def weights(self, bm25: Bm25) -> np.ndarray:
        """Return each posting's score contribution as an integer number of ``_STEP`` units."""
        weights = np.empty(len(self.documents), np.int32)
        offsets = lengths_to_offsets(self.sizes)
        for batch in slice_by_budget(self.sizes, _LINE * _LINES_AT_ONCE):
            postings = slice(offsets[batch.start], offsets[batch.stop])
            idf = np.repeat(bm25.idf(self.holders[batch]), self.sizes[batch])
            saturation = bm25.saturation(
                self.counts[postings], self.lengths.take(self.documents[postings])
            )
            weights[postings] = np.rint(idf * saturation / _STEP)
        return weights

    def only(self, mask: np.ndarray) -> PostingsShard:
        """Filter the shard to the documents selected by ``mask``, renumbering them from zero."""
        posting_idx = np.flatnonzero(mask.take(self.documents))
        sizes = np.diff(np.searchsorted(posting_idx, lengths_to_offsets(self.sizes)))
        new_ids = (np.cumsum(mask) - 1).astype(self.documents.dtype)
        term_idx = np.flatnonzero(sizes > 0)
        documents = new_ids.take(self.documents.take(posting_idx))
        return PostingsShard(
            self.terms[term_idx],
            self.holders[term_idx],
            sizes[term_idx],
            documents,
            self.counts.take(posting_idx),
            self.lengths[mask],
        )


class WeightedShard(NamedTuple):
    """A shard's postings with their BM25 weights. ``documents`` indexes the corpus-wide IDs in ``numbers``."""

    numbers: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    documents: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, shard: PostingsShard, global_ids: np.ndarray, bm25: Bm25
    ) -> WeightedShard:
        return cls(
            global_ids,
            _downcast(shard.terms),
            shard.sizes.astype(np.int32),
            shard.documents,
            shard.weights(bm25),
        )


class IndexSegment:
    """Several shards merged into one index, so that each query term needs a single lookup.

    Each term's postings occupy ``n_lines`` fixed-width lines from its offset in ``starts``. Padding has weight 0.
    """

    def __init__(self, shards: list[WeightedShard]):
        self.numbers = np.concatenate([shard.numbers for shard in shards])
        self.terms, self.n_lines, codes_by_shard = _merge_terms(shards)
        self.starts = np.cumsum(self.n_lines, dtype=np.int32) - self.n_lines
        self.weights = np.zeros((self.n_lines.sum(), _LINE), np.int32)
        local_ids = np.arange(
            len(self.numbers), dtype=np.min_scalar_type(len(self.numbers))
        )
        # Spread padding across documents, since repeated additions to one score would have to run serially.
        self.documents, write_offsets = (
            np.tile(np.resize(local_ids, _LINE), (len(self.weights), 1)),
            self.starts * _LINE,
        )
        for shard, codes in zip(shards, codes_by_shard):
            idx = expand_ranges(write_offsets[codes], shard.sizes)
            self.documents.reshape(-1)[idx], self.weights.reshape(-1)[idx] = (
                local_ids.take(shard.documents),
                shard.weights,
            )
            write_offsets[codes] += shard.sizes
            local_ids = local_ids[len(shard.numbers) :]

    @classmethod
    def take(cls, shards: Iterator[WeightedShard]) -> IndexSegment | None:
        """Build a segment from the next shards, or return None if the iterator is exhausted.

        Cells of the dense ``matrix`` count as postings towards the size limit.
        """
        batch, size = [], 0
        while size < POSTINGS_PER_SEGMENT and (shard := next(shards, None)):
            batch.append(shard)
            size += max(len(shard.documents), _MOST_COMMON * len(shard.numbers))
        return cls(batch) if batch else None

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        """Return a (first line, line count) row per term. The count is 0 for terms missing from the segment."""
        codes = lookup_sorted(self.terms, terms)
        spans = np.zeros((len(terms), 2), np.int32)
        matched = np.flatnonzero(codes >= 0)
        spans[matched, 0], spans[matched, 1] = (
            self.starts[codes[matched]],
            self.n_lines[codes[matched]],
        )
        return spans

    def matrix(self, spans: np.ndarray) -> np.ndarray:
        """Build a dense weight matrix with a row per term in ``spans`` and a column per document."""
        matrix = np.empty((len(spans), len(self.numbers)))
        for row, (start, count) in zip(matrix, spans.tolist()):
            lines = slice(start, start + count)
            row[:] = np.bincount(
                self.documents[lines].ravel(), self.weights[lines].ravel(), len(row)
            )
        return matrix

    def add(self, scores: np.ndarray, line_idx: np.ndarray) -> None:
        """Add the weights from the given posting lines to ``scores`` in place."""
        for start in range(0, len(line_idx), _LINES_AT_ONCE):
            lines = line_idx[start : start + _LINES_AT_ONCE]
            documents = self.documents.take(lines, axis=0)
            weights = self.weights.take(lines, axis=0)
            np.add.at(
                scores, documents.ravel().astype(np.intp), weights.ravel().astype(float)
            )


def _merge_terms(
    shards: list[WeightedShard],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the merged, sorted vocabulary, each term's line count, and each shard's indices into the vocabulary."""
    terms = np.sort(np.concatenate([shard.terms for shard in shards]))
    terms = terms[flag_run_starts(terms)]
    codes_by_shard = [
        _downcast(np.searchsorted(terms, shard.terms)) for shard in shards
    ]
    sizes = np.zeros(len(terms), np.int32)
    for shard, codes in zip(shards, codes_by_shard):
        sizes[codes] += shard.sizes
    return terms.astype(np.int64), -(-sizes // _LINE), codes_by_shard


class QueryBatch(NamedTuple):
    """Distinct terms for a batch of seeds: common terms in a dense indicator matrix, the rest in sparse lists.

    A seed with few common terms has no flags set and stores all its terms in its sparse list.
    """

    vocabulary: np.ndarray
    common: np.ndarray
    flags: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, seeds: np.ndarray, terms: np.ndarray, count: int) -> QueryBatch:
        encoded = pa.array(terms).dictionary_encode()
        vocabulary, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        codes = ranks[encoded.indices.to_numpy()]
        query_freqs = np.bincount(codes)
        most_common = np.argsort(-query_freqs, kind="stable")[:_MOST_COMMON]
        common = most_common[query_freqs[most_common] > _COMMON_SHARE * count]
        columns = np.full(len(query_freqs), -1, np.int16)
        columns[common] = np.arange(len(common))
        is_common = (columns >= 0)[codes]
        is_common &= (
            np.bincount(seeds[is_common], minlength=count) > _COMMON_SHARE * len(common)
        )[seeds]
        flags = np.zeros((count, len(common)), bool)
        flags[seeds[is_common], columns[codes[is_common]]] = True
        sparse_keys = np.sort(
            seeds[~is_common].astype(np.int64) << 32 | codes[~is_common]
        )
        return cls(
            vocabulary,
            common,
            flags,
            sparse_keys & _LAST,
            np.searchsorted(sparse_keys, np.arange(count + 1) << 32),
        )

    @classmethod
    def unpack(cls, payload: bytes) -> QueryBatch:
        term_deltas, common, flags, code_deltas, offsets = _deserialize_arrays(
            payload, len(cls._fields)
        )
        vocabulary = np.cumsum(term_deltas, dtype=np.int64)
        codes = np.cumsum(code_deltas, dtype=np.uint32)
        return cls(vocabulary, common, flags, codes, offsets.astype(np.int64))

    def pack(self) -> bytes:
        """Serialize with delta encoding for better compression. Negative deltas at seed boundaries wrap as uint32."""
        term_deltas = np.diff(self.vocabulary, prepend=0)
        code_deltas = np.diff(self.codes, prepend=0).astype(np.uint32)
        return _serialize_arrays(
            (term_deltas, self.common, self.flags, code_deltas, self.bounds)
        )

    def improve(self, top_keys: np.ndarray, segment: IndexSegment) -> None:
        """Merge a segment's documents into each seed's row of ``top_keys`` in place.

        A key packs a score and a document ID into one sortable integer. Each row's smallest key comes first,
        and only documents that score at least as high are considered.
        """
        for row, scores in zip(top_keys, self._scores(segment)):
            score_bits = scores.astype(np.float32).view(np.int32)
            if len(candidates := np.flatnonzero(score_bits >= int(row[0]) >> 32)):
                keys = score_bits.take(candidates).astype(
                    np.int64
                ) << 32 | _LAST - segment.numbers.take(candidates)
                row[:] = np.partition(np.concatenate([keys, row]), len(keys))[
                    len(keys) :
                ]

    def _scores(self, segment: IndexSegment) -> Iterator[np.ndarray]:
        """Yield scores one seed at a time, so that the current row stays in the CPU cache."""
        spans = segment.look_up(self.vocabulary)
        dense_weights = segment.matrix(spans[self.common])
        dense_mask = self.flags.any(axis=1)
        flags = self.flags[dense_mask]
        batches = slice_by_budget(
            np.full(len(flags), sum(dense_weights.shape)), _WORK_AT_ONCE
        )
        dense_scores = (
            row
            for batch in batches
            for row in flags[batch].astype(float) @ dense_weights
        )
        for has_dense_terms, lines in zip(dense_mask, self._lines(spans)):
            scores = (
                next(dense_scores)
                if has_dense_terms
                else np.zeros(len(segment.numbers))
            )
            segment.add(scores, lines)
            yield scores

    def _lines(self, spans: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the posting line indices for each seed's sparse terms."""
        for batch in slice_by_budget(np.diff(self.bounds), _LINE * _LINES_AT_ONCE):
            start = self.bounds[batch.start]
            offsets = self.bounds[batch.start : batch.stop + 1]
            yield from _iter_posting_lines_by_seed(
                spans.take(self.codes[start : offsets[-1]], axis=0), offsets - start
            )


def _iter_posting_lines_by_seed(
    term_spans: np.ndarray, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    matched = np.flatnonzero(term_spans[:, 1] > 0)
    term_spans = term_spans.take(matched, axis=0)
    bounds = np.searchsorted(matched, bounds)
    n_lines = sums(term_spans[:, 1], bounds)
    for batch in slice_by_budget(n_lines, _WORK_AT_ONCE // _LINE):
        lines, offsets = (
            expand_ranges(*term_spans[bounds[batch.start] : bounds[batch.stop]].T),
            lengths_to_offsets(n_lines[batch]).tolist(),
        )
        yield from (lines[start:stop] for start, stop in zip(offsets, offsets[1:]))


def top_k_documents(keys: np.ndarray, depth: int) -> np.ndarray:
    """Decode the top ``depth`` document IDs, best first, from each row of keys filled by ``QueryBatch.improve``."""
    return _LAST - (np.sort(keys, axis=1)[:, : -depth - 1 : -1] & _LAST)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _serialize_arrays(arrays: tuple[np.ndarray, ...]) -> bytes:
    stream = io.BytesIO()
    for values in arrays:
        np.save(stream, _downcast(values))
    return zstandard.compress(stream.getvalue(), 1)


def _deserialize_arrays(payload: bytes, count: int) -> list[np.ndarray]:
    stream = io.BytesIO(zstandard.decompress(payload))
    return [np.load(stream) for _ in range(count)]
