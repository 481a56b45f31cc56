"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from siftwood.functions.hashing import hash_threshold
from siftwood.llm.frames import settle
from siftwood.operators.sampling import oversampled_count
from siftwood.sources.workspace import drop_scratch_tables


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, id_col: str, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` ids labelled 0 or 1, returning ``doc_id``, ``text``, ``label`` and the hash ``draw``.

    Other labels, including null, are ignored. An id with both labels is treated as 1. The sampled ids
    are broadcast to avoid shuffling the texts.
    """
    valid_labels = labels.select(
        col(id_col).cast("long").alias("doc_id"),
        col(label_col).cast("double").alias("label"),
    )
    valid_labels = (
        valid_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", xxhash64("doc_id"))
    matched_labels = settle(matched_labels)
    candidates = matched_labels.filter(
        col("draw")
        <= hash_threshold(oversampled_count(limit) / max(matched_labels.count(), 1))
    )
    return texts.join(
        broadcast(settle(candidates.orderBy("draw").limit(limit))), "doc_id"
    )


def collect_examples(examples: DataFrame, size: Column, budget: int) -> pa.Table:
    """Collect one row per example to the driver, in ``draw`` order, while the total ``size`` fits in ``budget``."""
    materialised = settle(examples.withColumn("size", size))
    eligible = materialised.filter(col("size") <= budget).dropDuplicates(["doc_id"])
    sizes = eligible.select("draw", "size").toArrow().sort_by("draw")
    over_budget_draws = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > budget
    ]
    collected = (
        eligible.filter(col("draw") < int(over_budget_draws[0]))
        if len(over_budget_draws)
        else eligible
    ).toArrow()
    drop_scratch_tables(materialised)
    return collected.sort_by("draw").combine_chunks()
