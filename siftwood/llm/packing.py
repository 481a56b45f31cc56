"""Pack related documents into training sequences using lexical retrieval (Zhao et al., 2024).

Each sequence starts with a seed document and is filled with its top unused BM25 neighbours from the whole
corpus. A document that overflows is split, and its remainder seeds another sequence. Only the last
sequence can be partially filled.

Documents are hash-partitioned into index shards. A second, smaller shuffle partitions each shard's distinct
words so they can be counted and, if the tokenizer supports it, encoded once for the whole corpus. A
single-shard corpus is packed by one task. Otherwise, batches of seeds query all shards (``retrieval``) and
claim their neighbours (``kernels.claims``), and a second pass over the texts splits their token ids into
the planned pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from siftwood.llm.frames import count_partitions, select_texts
from siftwood.llm.kernels.bm25 import (
    Bm25,
    PostingsShard,
    UnusedDocumentIndex,
    count_term_frequencies,
)
from siftwood.llm.kernels.claims import TokenAllocator
from siftwood.llm.kernels.ragged import lengths_to_offsets, expand_ranges, sums
from siftwood.llm.kernels.words import (
    encode,
    fast_hash_strings,
    assign_shards,
    split_words,
)
from siftwood.llm.memory import release_memory
from siftwood.llm.parcels import (
    PARCEL_SCHEMA,
    WORDS,
    Channel,
    get_response_indices,
    filter_by_channels,
    map_shards,
    cogroup_shards,
    materialise_parcels,
)
from siftwood.llm.retrieval import INDEX, CorpusIndex
from siftwood.llm.tokens import Encoder
from siftwood.operators.frames import get_parallelism, broadcast_with_classes
from siftwood.sources.workspace import ScratchScope

_WORDS = Channel("words", word=WORDS, holders=np.uint32)
_ENTRIES = Channel("entries", term=np.int64, holders=np.int64, n_ids=np.uint32)
_IDS = Channel("ids", id=np.uint32)
_PLACES = Channel(
    "places", document=np.uint32, start=np.int64, length=np.int64, position=np.int64
)
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Per-row overhead in addition to the text, so that shards of empty texts are also bounded in size.
_ROW_BYTES = 64
_PIECES_AT_ONCE = 1 << 19
_CHANGED = "The documents changed while they were being packed"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the tokens into sequences of at most ``sequence_length``.

    BM25 terms are split on ASCII whitespace, and document length is the length of the text.
    Every seed is compared with every unused document, so the cost is quadratic in corpus size.
    Each task indexes about ``shard_bytes`` of text or searches a few million postings at a time.
    The driver holds a few values per document. The input is read more than once and must return
    the same rows each time.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within that sequence, and ``ids`` as little-endian uint32
    values. Sequence ids are consecutive from 0 and do not depend on input partitioning.

    Null or empty texts encode to just ``end_id``, and long texts span as many sequences as needed. Score
    ties are broken by the smaller id. Rows with a null id are dropped, and duplicate rows are each packed.
    Other columns are ignored. Empty input produces an empty result.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = documents.sparkSession
    texts = select_texts(documents, id_col, text_col)
    n_docs, n_bytes = texts.agg(
        count("*"), coalesce(F.sum(F.length("text")), lit(0))
    ).first()
    n_shards = count_partitions(n_bytes + n_docs * _ROW_BYTES, shard_bytes)
    encoder = Encoder(tokenizer_path)
    packer = _Packer(
        encoder=broadcast_with_classes(spark, encoder),
        bm25=Bm25(n_docs, max(n_bytes, 1) / max(n_docs, 1)),
        word_shards=count_partitions(n_shards, 4, 2 * get_parallelism(spark)),
        end_id=end_id,
        sequence_length=sequence_length,
    )
    sharded_texts = texts.withColumn("shard", pmod(xxhash64("doc_id"), lit(n_shards)))
    entries = map_shards(
        map_shards(sharded_texts, n_shards, packer.list_words),
        packer.word_shards,
        packer.look_up,
    )
    if encoder.by_word:
        packer = replace(packer, encoder=None)
    del encoder
    if n_shards == 1:
        return cogroup_shards(sharded_texts, entries, n_shards, packer.pack, _PIECES)
    with ScratchScope(spark) as scope:
        entries = scope.keep(materialise_parcels(entries))
        index_df = cogroup_shards(
            sharded_texts,
            filter_by_channels(entries, _ENTRIES),
            n_shards,
            packer.index,
            INDEX,
        )
        index = CorpusIndex(index_df, packer.bm25)
        placements = [
            scope.keep(materialise_parcels(spark.createDataFrame(table, PARCEL_SCHEMA)))
            for table in _plan_placements(index, sequence_length)
        ]
    return cogroup_shards(
        sharded_texts,
        reduce(DataFrame.union, placements, entries),
        n_shards,
        packer.cut,
        _PIECES,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda ids, piece_ids: concat(ids, piece_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def fill_sequences(
    unused_docs: UnusedDocumentIndex, lengths: list[int], capacity: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each piece's document, start, length and global position in the concatenated sequences."""
    position, neighbours = 0, iter(())
    while unused_docs.remaining:
        document = next(neighbours) if position % capacity else unused_docs.first()
        start = 0
        while start < lengths[document]:
            if position % capacity == 0:
                neighbours = unused_docs.neighbours(document)
            length = min(lengths[document] - start, capacity - position % capacity)
            yield document, start, length, position
            start = start + length
            position = position + length


def _plan_placements(index: CorpusIndex, capacity: int) -> Iterator[pa.Table]:
    """Yield parcels of piece placements, routed to the shard that holds each document."""
    allocator = TokenAllocator(index.lengths, capacity)
    pending = []
    for pieces in allocator.rounds(index.search):
        pending.append(pieces)
        if (
            allocator.position == allocator.end
            or sum(map(len, pending)) >= _PIECES_AT_ONCE
        ):
            documents, starts, sizes, positions = np.concatenate(pending).T
            columns = {
                "document": index.places[documents],
                "start": starts,
                "length": sizes,
                "position": positions,
            }
            yield pa.table(_PLACES.send(index.shards[documents], 0, **columns))
            pending = []


@dataclass(frozen=True)
class _Shard:
    """A shard's documents. ``words`` indexes into ``terms``, ``holders`` (document frequencies) and ``n_ids``."""

    doc_ids: np.ndarray
    texts: pa.BinaryArray
    n_bytes: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    n_ids: np.ndarray


@dataclass(frozen=True)
class _Packer:
    """Executor-side packing steps.

    ``encoder`` is None for steps that look up token ids per word, so that workers can release it.
    """

    encoder: Broadcast | None
    bm25: Bm25
    word_shards: int
    end_id: int
    sequence_length: int

    def list_words(self, shard: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        _, _, codes, offsets, vocabulary = _read_shard(rows)
        doc_freqs = np.bincount(count_term_frequencies(codes, offsets)[1])
        yield _WORDS.send(
            self._homes(vocabulary), shard, word=vocabulary, holders=doc_freqs
        )

    def look_up(self, shard: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        requests = _WORDS.read(parcels)
        encoder = self.encoder.value
        codes, vocabulary = encode(requests.word)
        ids = np.empty(0, np.uint32)
        n_ids = np.zeros(len(vocabulary), np.int64)
        if encoder.by_word:
            ids, n_ids = encoder.encode_words(vocabulary)
        terms = codes.astype(np.int64) * self.word_shards + shard
        doc_freqs = np.bincount(codes, requests.holders)[codes]
        yield _ENTRIES.send(
            requests.sender, shard, term=terms, holders=doc_freqs, n_ids=n_ids[codes]
        )
        requested_ids = ids[
            expand_ranges(lengths_to_offsets(n_ids)[codes], n_ids[codes])
        ]
        yield _IDS.send(
            np.repeat(requests.sender, n_ids[codes]), shard, id=requested_ids
        )

    def pack(
        self, _: int, rows: pa.Table, parcels: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Pack a corpus that fits in a single shard and yield its pieces."""
        docs = self._looked_up(rows, parcels)
        ids, lengths = self._encoded(docs, parcels)
        unused_docs = UnusedDocumentIndex(
            docs.words, docs.bounds, docs.n_bytes, docs.holders, self.bm25
        )
        pieces = fill_sequences(unused_docs, lengths.tolist(), self.sequence_length)
        yield self._pieces(
            docs.doc_ids, ids, lengths, np.fromiter(pieces, np.dtype((np.int64, 4))).T
        )

    def index(
        self, shard: int, rows: pa.Table, parcels: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Build this shard's postings. Only each word's token count is needed, not its token ids."""
        docs = self._looked_up(rows, parcels)
        lengths = (
            sums(docs.n_ids[docs.words], docs.bounds) + 1
            if self.encoder is None
            else self._encoded(docs, parcels)[1]
        )
        postings = PostingsShard.of(
            docs.words, docs.bounds, docs.n_bytes, docs.terms, docs.holders
        )
        yield pa.record_batch(
            {
                "shard": [shard],
                "doc_ids": [docs.doc_ids],
                "lengths": [lengths],
                "postings": [postings.pack()],
            }
        )

    def cut(
        self, _: int, rows: pa.Table, parcels: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Split this shard's documents into pieces according to the corpus-wide placement plan."""
        docs = self._looked_up(rows, parcels)
        plan = _PLACES.read(parcels)
        ids, lengths = self._encoded(docs, parcels)
        if not np.array_equal(np.bincount(plan.document, plan.length), lengths):
            raise ValueError(_CHANGED)
        yield self._pieces(
            docs.doc_ids,
            ids,
            lengths,
            (plan.document, plan.start, plan.length, plan.position),
        )

    def _looked_up(self, rows: pa.Table, parcels: pa.Table) -> _Shard:
        doc_ids, texts, codes, offsets, vocabulary = _read_shard(rows)
        entries = _ENTRIES.read(parcels)
        shard_ids = self._homes(vocabulary)
        if not np.array_equal(np.bincount(shard_ids), np.bincount(entries.sender)):
            raise ValueError(_CHANGED)
        words = get_response_indices(shard_ids)[codes]
        n_bytes = pc.binary_length(texts).to_numpy()
        return _Shard(
            doc_ids,
            texts,
            n_bytes,
            words,
            offsets,
            entries.term,
            entries.holders,
            entries.n_ids,
        )

    def _encoded(
        self, docs: _Shard, parcels: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's concatenated token ids and the token count per document."""
        release_memory()
        if self.encoder is None:
            starts = lengths_to_offsets(docs.n_ids)[docs.words]
            n_ids = docs.n_ids.astype(np.int64)[docs.words]
            ids = _IDS.read(parcels).id[expand_ranges(starts, n_ids)]
            lengths = sums(n_ids, docs.bounds)
        else:
            ids, lengths = self.encoder.value.encode(docs.texts)
        return (
            np.insert(ids, np.cumsum(lengths), self.end_id).astype("<u4", copy=False),
            lengths + 1,
        )

    def _pieces(
        self,
        doc_ids: np.ndarray,
        ids: np.ndarray,
        lengths: np.ndarray,
        placements: Iterable[np.ndarray],
    ) -> pa.RecordBatch:
        documents, starts, sizes, positions = placements
        id_offsets = lengths_to_offsets(lengths)[documents] + starts
        return pa.record_batch(
            {
                "doc_id": doc_ids[documents],
                "start": starts,
                "length": sizes,
                "doc_tokens": lengths[documents],
                "sequence_id": positions // self.sequence_length,
                "offset": positions % self.sequence_length,
                "ids": [
                    ids[start:end].tobytes()
                    for start, end in zip(
                        id_offsets.tolist(), (id_offsets + sizes).tolist()
                    )
                ],
            }
        )

    def _homes(self, vocabulary: pa.BinaryArray) -> np.ndarray:
        return assign_shards(fast_hash_strings(vocabulary), self.word_shards)


def _read_shard(rows: pa.Table) -> tuple:
    """Return a shard's document ids, texts and dictionary-encoded words, sorted to be independent of input order."""
    release_memory()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = rows["text"].combine_chunks()
    words = split_words(texts)
    codes, vocabulary = encode(words.strings())
    return rows["doc_id"].to_numpy(), texts, codes, words.bounds, vocabulary
