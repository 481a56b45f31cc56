"""Queries that run the corpus operators on full tables with production settings. Each takes ``(spark, data_dir)``.

Where an operator returns texts or token ids, its query returns their checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
    try_element_at,
)

from siftwood.llm.decontamination import mark_contamination
from siftwood.llm.exact_dedup import find_exact_copies
from siftwood.llm.jaccard_join import near_duplicate_components
from siftwood.llm.language_model import fit_language_model
from siftwood.llm.packing import pack_documents
from siftwood.llm.quality import fit_quality_model
from siftwood.llm.substring_dedup import remove_repeated_windows
from siftwood.llm.suffix_dedup import remove_repeated_bytes
from siftwood.llm.toxicity import ToxicityModel, fit_toxicity_model
from siftwood.llm.warc import read_warc, write_warc
from siftwood.operators.frames import spread
from siftwood.sources.tables import read_table
from siftwood.sources.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents with their BM25 neighbours into 2,048-token sequences, returning one row per document chunk."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and return counts and a checksum per document."""
    deduplicated_df = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on five-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as dictionary-compressed WARC files, then read back each record's metadata."""
    folder = resolve_output_folder(spark, "archived_pages", folder)
    write_warc(read_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 80% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=5)
    model = fit_language_model(documents.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-labelling model trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    n_lines = size("result.lines").alias("n_lines")
    n_bad_lines = size(F.filter("result.lines", lambda line: ~line.good)).alias(
        "n_bad_lines"
    )
    return _select_predictions(
        documents, model.score(), is_held_out, n_lines, n_bad_lines
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return counts and a checksum per document."""
    deduplicated_df = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    duplicates_df = find_exact_copies(read_table(spark, data_dir, "documents"))
    return duplicates_df.withColumn("text_sha256", lower(F.hex("sha256"))).drop(
        "sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word windows of benchmark items, and summarise the matched items."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    contamination_df = mark_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and nearest example, using nearest-neighbour voting on 75% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity_model(documents, read_table(spark, data_dir, "labels"))
    nearest = try_element_at("result.neighbours", lit(1))
    neighbour_cols = nearest.doc_id.alias("nearest_example"), nearest.similarity.alias(
        "nearest_similarity"
    )
    return _select_predictions(
        documents, model.score(), _in_fold(2, of=4), *neighbour_cols
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the production toxicity model, holding out 25% of the labels for evaluation."""
    return fit_toxicity_model(documents, labels.filter(~_in_fold(2, of=4)))


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack with the production tokenizer from ``tokenizer_dir`` or ``$TOKENIZER_DIR``, and add ``ids_crc32``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packed_df = pack_documents(documents, tokenizer_path, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _select_predictions(
    documents: DataFrame, result: Column, is_held_out: Column, *extra_cols: Column
) -> DataFrame:
    scored_df = spread(documents.select("doc_id", "text")).select(
        "doc_id", result.alias("result")
    )
    predicted = (col("result.score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "result.score",
        predicted.alias("predicted"),
        *extra_cols,
    )
