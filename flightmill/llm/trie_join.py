"""Hamming-distance self-join of 64-bit codes, by traversing node pairs of their binary trie.

The traversal descends two nodes at a time, tracks the Hamming distance between their prefixes, and
prunes the pair once it exceeds the budget. Spark expands the top of the trie, with one row per code
and node pair, and keeps splitting any pair that has too many codes for one task. Each remaining
subtree is traversed locally in a task.

Two matching codes have at most half of their differing bits in one of their halves. The trie is
therefore traversed twice, once with the halves swapped, using half the budget for the first 32
bits, where it is densest. This loses no matches.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.execution import measure_size
from flightmill.llm.components import union_components
from flightmill.llm.tasks import Columns, Store, map_groups

CODES_PER_TASK = 250_000

_STRIDE = 4
_PAIRS_PER_BATCH = 50_000
_NODE_PAIR_KEYS = ["turned", "depth", "node", "difference"]


def find_spanning_edges(
    codes: DataFrame,
    max_distance: int,
    store: Store,
    codes_per_task: int = CODES_PER_TASK,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all matching code pairs.

    ``codes`` must be materialized and hold distinct ``code`` values. Each task emits a spanning
    forest rather than every pair it finds.
    """
    code, is_swapped = F.col("code"), F.col("turned")
    halves_swapped = F.shiftleft(code, 32).bitwiseOR(F.shiftrightunsigned(code, 32))
    orientations = codes.select(code, F.explode(F.lit([False, True])).alias("turned"))
    frontier = orientations.select(
        is_swapped,
        F.when(is_swapped, halves_swapped).otherwise(code).alias("code"),
        F.lit(0).cast("long").alias("difference"),
    )
    subtrees = []
    for depth in range(_STRIDE, 65, _STRIDE):
        frontier = _expand_frontier(
            frontier, depth, _distance_budget(depth, max_distance)
        )
        sizes = frontier.groupBy(_NODE_PAIR_KEYS).count()
        oversized = measure_size(
            store(sizes.filter(F.col("count") > max(codes_per_task, 2)).drop("count"))
        )
        if not oversized.row_count:
            break
        subtrees.append(
            frontier.join(oversized.join_side(), _NODE_PAIR_KEYS, "left_anti")
        )
        frontier = store(
            frontier.join(oversized.join_side(), _NODE_PAIR_KEYS, "left_semi")
        )
    pairs = reduce(DataFrame.unionByName, subtrees, frontier).groupBy(_NODE_PAIR_KEYS)
    return map_groups(pairs, partial(_link_subtrees, max_distance), "a long, b long")


def iter_close_pairs(
    codes: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of codes within ``max_distance``, inside one node or between two nodes.

    ``codes`` must be sorted and distinct, so that a node is an index range. Each column of
    ``pairs`` holds the bounds of two nodes and the Hamming distance between their prefixes. The
    traversal is depth-first over batches of columns to bound memory use.
    """
    prefixes = codes >> (64 - depth)
    split = np.count_nonzero(prefixes == prefixes[0])
    distance = np.bitwise_count(prefixes[0] ^ prefixes[-1])
    stack = [
        (
            depth,
            np.array([[0], [split], [split % len(codes)], [len(codes)], [distance]]),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, is_leaf_pair], pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(codes[a] ^ codes[b]) <= max_distance
        yield np.stack([a, b])[:, is_match & (a != b)]
        if is_leaf_pair.all():
            continue

        a, a_end, b, b_end, distance = pairs[:, ~is_leaf_pair]
        bit = np.uint64(1 << (63 - depth))
        a_split, b_split = (
            codes.searchsorted((codes[start] | bit) & ~(bit - 1)) for start in (a, b)
        )
        pairs = np.hstack(
            [
                [a, a_split, b, b_split, distance],
                [a_split, a_end, b_split, b_end, distance],
                [a, a_split, b_split, b_end, distance + 1],
                [a_split, a_end, b, b_split, distance + 1],
            ]
        )
        non_empty = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])
        within_budget = pairs[4] <= _distance_budget(depth + 1, max_distance)
        pairs = pairs[:, non_empty & within_budget & (pairs[0] <= pairs[2])]
        for start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            stack.append((depth + 1, pairs[:, start : start + _PAIRS_PER_BATCH]))


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= 32 else max_distance


def _expand_frontier(frontier: DataFrame, depth: int, budget: int) -> DataFrame:
    """Replicate each code to every pair of its node at ``depth`` and a node within the budget."""
    flip_masks = [mask for mask in range(1 << _STRIDE) if mask.bit_count() <= budget]
    difference = F.shiftleft("difference", _STRIDE).bitwiseOR(F.col("flip"))
    prefix = F.shiftrightunsigned("code", 64 - depth)
    return (
        frontier.withColumn("flip", F.explode(F.lit(flip_masks)))
        .filter(F.bit_count(difference) <= budget)
        .select(
            "turned",
            F.lit(depth).alias("depth"),
            F.least(prefix, prefix.bitwiseXOR(difference)).alias("node"),
            difference.alias("difference"),
            "code",
        )
    )


def _link_subtrees(max_distance: int, pair: pa.Table) -> Columns:
    is_swapped, depth, _, difference = (
        pair[name][0].as_py() for name in _NODE_PAIR_KEYS
    )
    codes = np.sort(pair["code"].to_numpy().view(np.uint64))
    roots = np.arange(len(codes))
    # Skip pairs with an empty side: the non-empty node is already covered by its self-pair.
    if not difference or (codes[0] ^ codes[-1]) >> (64 - depth):
        for a, b in iter_close_pairs(codes, depth, max_distance):
            roots = union_components(roots, a, b)
    codes = (codes << 32 | codes >> 32 if is_swapped else codes).view(np.int64)
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return {"a": codes[roots[non_roots]], "b": codes[non_roots]}
