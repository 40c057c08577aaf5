"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import materialize

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for every non-root node with an edge, where root is the smallest node in its component.

    Each iteration contracts size-bounded edge partitions to stars, then applies the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in the
    longest path. Edges of high-degree nodes are reduced by partial aggregation and never collected in a single task.
    """
    while True:
        edges_df = materialize(edges_df)
        partitioned_df = edges_df.repartition(edges_df.count() // links_per_task + 1)
        stars_df = materialize(
            partitioned_df.mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _stars_are_disjoint(stars_df):
            return stars_df.withColumnRenamed("other", "root")
        edges_df = _small_star(materialize(_large_star(stars_df)))


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots, (left, right) = np.arange(len(nodes)), np.split(node_indices, 2)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        yield pa.record_batch(
            list(
                contract_to_stars(edges["node"].to_numpy(), edges["other"].to_numpy())
            ),
            ["node", "other"],
        )


def _stars_are_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every leaf belongs to exactly one star."""
    endpoints_df = stars_df.selectExpr(
        "inline(array(struct(node, 1 AS leaf), struct(other AS node, 0 AS leaf)))"
    )
    node_stats_df = endpoints_df.groupBy("node").agg(
        F.max("leaf").alias("leaf"), F.count("*").alias("links")
    )
    return node_stats_df.filter("leaf = 1 AND links > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood's minimum. All edges point from larger to smaller."""
    endpoints_df = edges_df.select(
        F.explode(F.array("node", "other")).alias("end"), "other"
    )
    neighbour_stats_df = endpoints_df.groupBy("end").agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )
    joined_df = join_skewed(
        edges_df,
        materialize(neighbour_stats_df.withColumnRenamed("end", "other")),
        "other",
        "degree",
    )
    return joined_df.select("node", F.col("lowest").alias("other")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbour_stats_df = edges_df.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )
    joined_df = join_skewed(edges_df, materialize(neighbour_stats_df), "node", "degree")
    return joined_df.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()
