"""Connected components of the near-duplicate graph."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.llm.arrays import mix64
from flightmill.llm.crowds import KEY_COUNT_COLUMN, skew_join_summaries, key_rows
from flightmill.llm.tasks import Columns, Store, map_groups

EDGES_PER_TASK = 1_000_000

_INITIAL_BUCKETS = 8


def connected_components(
    links: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by one of the component's nodes.

    ``links`` must be a materialised edge list with columns ``a`` and ``b``.

    Each iteration hash-partitions the edges into buckets, so high-degree nodes cannot skew a task.
    Nodes get a new random rank, and each is assigned the lowest-ranked root it is connected to in
    any bucket. Edges between different roots form the next iteration's graph. The graph shrinks by
    a constant factor regardless of its shape, so even a long chain needs only O(log n) iterations.
    Skew joins relabel the edges of high-degree nodes and the members of large components without
    shuffling them.
    """
    root_mappings, edge_count = [], links.count()
    while edge_count or not root_mappings:
        num_buckets = max(
            math.ceil(edge_count / edges_per_task),
            1 if root_mappings else _INITIAL_BUCKETS,
        )
        bucketed = links.groupBy(F.pmod(F.xxhash64("a", "b"), num_buckets))
        schema = "node long, leader long, rank long, degree long"
        local_roots = map_groups(
            bucketed, partial(_find_local_roots, len(root_mappings)), schema
        )
        root = F.min_by("leader", "rank").alias("leader")
        root_mappings.append(
            store(
                local_roots.groupBy("node").agg(
                    root, F.sum("degree").alias(KEY_COUNT_COLUMN)
                )
            )
        )
        if num_buckets == 1:
            break
        partly_relabelled = store(_relabel_endpoint(links, "a", root_mappings[-1]))
        cross_edges = _relabel_endpoint(
            partly_relabelled, "b", root_mappings[-1]
        ).filter("a != b")
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        links = store(cross_edges.select(*endpoints).distinct())
        edge_count = links.count()

    components = root_mappings.pop().select("node", F.col("leader").alias("component"))
    for root_mapping in reversed(root_mappings):
        roots = root_mapping.groupBy("leader").agg(key_rows())
        roots = roots.join(components.toDF("leader", "component"), "leader", "left")
        roots = store(roots.withColumn("component", F.coalesce("component", "leader")))
        components = store(
            skew_join_summaries(
                root_mapping.drop(KEY_COUNT_COLUMN), roots, "leader"
            ).drop("leader")
        )
    return components


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``(a, b)`` into ``roots`` and return each node's smallest connected node."""
    while (unmerged := (a := roots[a]) != (b := roots[b])).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _relabel_endpoint(
    links: DataFrame, endpoint_col: str, root_mapping: DataFrame
) -> DataFrame:
    joined = skew_join_summaries(
        links, root_mapping.withColumnRenamed("node", endpoint_col), endpoint_col
    )
    return joined.drop(endpoint_col).withColumnRenamed("leader", endpoint_col)


def _find_local_roots(salt: int, links: pa.Table) -> Columns:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    ranks = mix64(mix64(endpoints) + salt).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    roots = union_components(np.arange(len(ranks)), *node_indices.reshape(2, -1))
    nodes = endpoints[first_indices]
    degrees = np.bincount(node_indices)
    return {
        "node": nodes,
        "leader": nodes[roots],
        "rank": ranks[roots],
        "degree": degrees,
    }
