"""Vectorised word splitting and word and n-gram hashing for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from siftwood.llm.kernels.ragged import (
    lengths_to_offsets,
    flag_run_starts,
    offsets_to_sequence_ids,
    slice_by_budget,
    expand_ranges,
    sums,
)

# Lookup tables marking which byte values can be part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words in a batch. ``starts`` and ``ends`` index into ``data``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.BinaryArray:
        offsets = np.full(2 * len(self.starts) + 1, len(self.data), np.int32)
        offsets[:-1:2], offsets[1::2] = self.starts, self.ends
        words_and_separators = to_binary(self.data, offsets)
        return words_and_separators.take(
            np.arange(0, len(words_and_separators), 2, dtype=np.int32)
        )

    def hashes(self) -> np.ndarray:
        codes, vocabulary = encode(self.strings())
        return hash_strings(vocabulary)[codes]

    def spaced(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of the words selected by ``mask``, each with a trailing space."""
        return flatten_bytes(append_space(self.strings().filter(mask)))


def split_words(
    texts: pa.BinaryArray, word_chars: bytes = NOT_SPACE, lower: bool = False
) -> Words:
    """Split each text into maximal runs of ``word_chars``. ``lower`` lowercases ASCII letters only."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(raw.translate(word_chars), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(
        np.frombuffer(raw.lower(), np.uint8) if lower else data,
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def flatten_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Copy byte ranges into a binary array. The ranges may overlap."""
    return to_binary(
        data[expand_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def append_space(strings: pa.BinaryArray) -> pa.BinaryArray:
    """Append one space to each string."""
    return pc.binary_join_element_wise(strings, pa.scalar(b""), pa.scalar(b" "))


def slice_by_bytes(texts: pa.BinaryArray, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` to keep memory usage low regardless of batch size."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), target_bytes)


def encode(strings: pa.BinaryArray) -> tuple[np.ndarray, pa.BinaryArray]:
    """Dictionary-encode strings, returning the codes and the distinct values in order of first appearance."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lookup_codes(strings: pa.BinaryArray, vocabulary: pa.BinaryArray) -> np.ndarray:
    """Return the index of each string in the vocabulary, or -1 if it is missing."""
    return pc.index_in(strings, value_set=vocabulary).fill_null(-1).to_numpy()


def hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def fast_hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    """Hash non-empty strings by their byte bigrams. Evenly distributed, but too collision-prone to use as ids."""
    data, offsets = flatten_bytes(strings)
    next_bytes = np.roll(data, -1)
    next_bytes[offsets[1:] - 1] = 0
    bigram_hashes = (
        mix64(np.arange(1 << 16, dtype=np.uint64))
        .astype(np.uint32)
        .take(data.astype(np.uint16) << 8 | next_bytes)
    )
    return mix64(
        np.add.reduceat(bigram_hashes, offsets[:-1], dtype=np.uint32).astype(np.uint64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each full sliding window of ``window_size`` elements."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + n_windows]
        combined *= GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(29)
    return combined


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each full sliding window of ``window_size`` elements."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start index of every window that fits within a single sequence."""
    return expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def shingle_sets(
    texts: pa.BinaryArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
    words = split_words(texts, lower=True)
    n_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(
        np.where(n_words > 0, np.maximum(n_words, shingle_size), 0)
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    hashes = rolling_hashes(padded, shingle_size)[
        window_starts(padded_offsets, shingle_size)
    ]
    offsets = lengths_to_offsets(
        np.maximum(np.diff(padded_offsets) - shingle_size + 1, 0)
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_distinct = flag_run_starts(hashes) | flag_run_starts(
        offsets_to_sequence_ids(offsets)
    )
    return hashes[is_distinct], lengths_to_offsets(sums(is_distinct, offsets))


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes by their upper 32 bits. Shard ids are non-decreasing in the hash value."""
    return (((hashes >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)).astype(
        np.int64
    )
