"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each round maps every node to the member of its neighbourhood with the lowest hash, which shrinks the graph
by a constant factor regardless of its topology. Once few enough edges remain, a single task resolves them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from siftwood.llm.frames import salted_lookup, settle
from siftwood.sources.workspace import ScratchScope

LINKS_PER_TASK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in ``left`` or ``right`` with its ``component``, identified by its smallest node id."""
    with ScratchScope(edges_df.sparkSession) as scope:
        edges_df, mappings = settle(edges_df.select("left", "right")), []
        while edges_df.count() > LINKS_PER_TASK:
            mappings.append(
                settle(_choose_contraction_targets(edges_df, seed=len(mappings)))
            )
            edges_df = settle(_contract_edges(edges_df, mappings[-1]))
        labels_df = edges_df.coalesce(1).mapInArrow(
            _resolve_components_locally, "node long, component long"
        )
        for mapping_df in reversed(mappings):
            joined_df = salted_lookup(
                mapping_df, labels_df.toDF("target", "component"), "target", "node"
            )
            labels_df = settle(
                joined_df.select(
                    "node", coalesce("component", "target").alias("component")
                )
            )
        if mappings:
            min_nodes_df = labels_df.groupBy("component").agg(
                F.min("node").alias("smallest")
            )
            with_min_node_df = salted_lookup(
                labels_df, min_nodes_df, "component", "node"
            )
            labels_df = with_min_node_df.select(
                "node", col("smallest").alias("component")
            )
        return scope.keep(settle(labels_df))


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory, returning the nodes and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def _choose_contraction_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(c, lit(seed)).alias("hash"), col(c).alias("node"))
        for c in edges_df.columns
    ]
    candidates_df = edges_df.select(
        explode(array("left", "right")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer").node.alias("target"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    edges_df = salted_lookup(
        edges_df, mapping_df.toDF("left", "new_left"), "left", "right"
    )
    edges_df = salted_lookup(
        edges_df, mapping_df.toDF("right", "new_right"), "right", "left"
    )
    canonical_df = edges_df.select(
        least("new_left", "new_right"), greatest("new_left", "new_right")
    ).toDF("left", "right")
    return canonical_df.filter(col("left") != col("right")).distinct()


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        yield pa.record_batch(
            list(local_connected_components(edges["left"], edges["right"])),
            ["node", "component"],
        )
