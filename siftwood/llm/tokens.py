"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siftwood.llm.kernels.ragged import lengths_to_offsets, expand_ranges
from siftwood.llm.kernels.words import slice_by_bytes, flatten_bytes

_PROBE_TEXT = " Two  words,\tthen\nmore: 12 é\r\n"
_BYTES_PER_CHUNK = 1 << 16
_JOINED_BYTES = 1 << 12
_SEPARATOR = b" ^ "


class Encoder:
    """A tokenizer that can be broadcast. Only the driver needs access to the tokenizer file.

    ``by_word`` indicates whether encoding a text is equivalent to concatenating the token ids of its
    words. This holds for vocabularies that use an end-of-word suffix and drop whitespace, and lets a job
    encode each distinct word in the corpus only once.
    """

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self.encode(pa.array(texts, pa.binary()))[0]
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )
        self.by_word = bool(suffix) and np.array_equal(full_text_ids, per_word_ids)

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. No special tokens are added."""
        ids, lengths = [np.empty(0, np.uint32)], []
        for chunk in slice_by_bytes(texts, _BYTES_PER_CHUNK):
            strings = [
                text.decode(errors="replace")
                for text in texts[chunk].to_numpy(zero_copy_only=False)
            ]
            chunk_ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(chunk_ids), np.uint32))
            lengths.extend(map(len, chunk_ids))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words like ``encode``, but without the per-text overhead. Requires ``by_word``.

        Words are concatenated and encoded in batches. An alphabetic word ends at its first end-of-word
        token. Any other word may contain several such tokens, so it is followed by a separator.
        """
        # Each task has one core, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        is_alphabetic = pc.match_substring_regex(
            words.view(pa.string()), r"^\pL+$"
        ).to_numpy(zero_copy_only=False)
        separator_ids = self.encode(pa.array([_SEPARATOR]))[0]
        encoded_batches = [
            *self._in_hundreds(words.filter(is_alphabetic), b" ", self.word_ends, 0),
            *self._in_hundreds(
                words.filter(~is_alphabetic),
                _SEPARATOR,
                separator_ids[-1:],
                len(separator_ids),
            ),
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_batches))
        positions = (
            np.where(
                is_alphabetic,
                np.cumsum(is_alphabetic),
                is_alphabetic.sum() + np.cumsum(~is_alphabetic),
            )
            - 1
        )
        return (
            ids[
                expand_ranges(
                    lengths_to_offsets(lengths)[positions], lengths[positions]
                )
            ],
            lengths[positions],
        )

    def _in_hundreds(
        self,
        words: pa.BinaryArray,
        separator: bytes,
        boundary_ids: np.ndarray,
        n_separator_tokens: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode batches of words joined by ``separator`` and split the output at ``boundary_ids``.

        A batch falls back to per-word encoding if its boundary token count differs from its word count.
        """
        is_boundary = np.isin(np.arange(self.tokenizer.get_vocab_size()), boundary_ids)
        delimited_words = pc.binary_join_element_wise(
            words, pa.scalar(b""), pa.scalar(separator)
        )
        for chunk in slice_by_bytes(delimited_words, _JOINED_BYTES):
            joined_text = (
                flatten_bytes(delimited_words[chunk])[0]
                .tobytes()
                .decode(errors="replace")
            )
            ids = np.array(
                self.tokenizer.encode_batch_fast(
                    [joined_text], add_special_tokens=False
                )[0].ids,
                np.uint32,
            )
            offsets = np.append(0, np.flatnonzero(is_boundary[ids]) + 1)
            lengths = np.diff(offsets) - n_separator_tokens
            if len(lengths) == chunk.stop - chunk.start:
                yield ids[expand_ranges(offsets[:-1], lengths)], lengths
            else:
                yield self.encode(words[chunk])
