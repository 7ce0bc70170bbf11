"""Approximate maximum inner product search, with one vantage-point tree per shard.

The tree indexes the normalized vectors. Each node splits its rows at their median distance from a
vantage point, and the triangle inequality gives a lower bound on the distance from a normalized
query to the far subtree. Combined with that subtree's vector norms, this gives an upper bound on
its inner products. The subtree is pruned if, with the distance multiplied by the relaxation factor,
the bound is below the k-th best score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.llm.search import ShardLayout, TopKNeighbours, Points, search_in_blocks

NEIGHBOURS = 20
RELAXATION = 6.0
MIN_RECALL = 0.96
LEAF_ROWS = 256

# Number of queries each task samples to calibrate the relaxation factor.
CALIBRATION_QUERIES = 50

# Floating-point tolerances on the unit sphere, so that a tie is never pruned.
_COSINE_SLACK = 1e-12
_DISTANCE_SLACK = 1e-6

_QUERIES_PER_BATCH = 2_000


def nearest_vectors(
    queries: DataFrame,
    rows: DataFrame,
    k: int = NEIGHBOURS,
    relaxation: float = RELAXATION,
    min_recall: float = MIN_RECALL,
    layout: ShardLayout = ShardLayout(),
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Every row is indexed. Scores are exact inner
    products in double precision, and ties go to the smaller id.

    With a ``relaxation`` of 1 the search is exact; larger values scan fewer rows and may miss
    neighbours. Recall depends on the data, so each task first checks a sample of
    CALIBRATION_QUERIES queries against exact search, and lowers the factor until their recall
    reaches ``min_recall``. Pass ``min_recall=0`` to disable calibration.

    A query's candidates are the rows with a different id and the same dimension; all are returned
    if there are fewer than ``k``. A row is ignored if its id or vector is null, or if the vector is
    zero or has a null or non-finite component. Rows are deduplicated by id.
    """
    if relaxation < 1 or leaf_rows < 1:
        raise ValueError("the relaxation and the rows of a leaf are at least 1")
    search = partial(_search_shard, k, relaxation, min_recall, leaf_rows)
    neighbours = search_in_blocks(
        _filter_valid_vectors(queries),
        _filter_valid_vectors(rows),
        F.array_size,
        search,
        k,
        layout,
    )
    return neighbours.select(
        "query_id", "rank", "vec_id", (0.0 - F.col("cost")).alias("score")
    )


@dataclass(frozen=True)
class _Node:
    """A subtree's row indices and norm range. The first child's rows lie within ``radius``."""

    rows: np.ndarray
    shortest: float
    longest: float
    vantage: np.ndarray | None = None
    radius: float = 0.0
    children: tuple["_Node", ...] = ()


class _VantagePointTree:
    """The vantage-point tree of one shard."""

    def __init__(self, rows: Points, leaf_rows: int):
        self._vectors = rows.values.astype(float)
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        self._leaf_rows = leaf_rows
        self._random = np.random.default_rng(0)
        self._root = self._build(np.arange(len(rows.ids)))

    def search(
        self, queries: Points, relaxation: float, nearest: TopKNeighbours
    ) -> TopKNeighbours:
        """Update and return ``nearest`` with each query's candidates from all unpruned leaves."""
        query_vectors = queries.values.astype(float)
        query_norms = np.linalg.norm(query_vectors, axis=1)
        # Cached rather than recomputed, since rounding can put a query on either side of a split.
        initial_leaves = np.full(len(query_vectors), -1)

        def scan_leaf(leaf: _Node, query_idx: np.ndarray) -> None:
            approx_scores = query_vectors[query_idx] @ self._vectors[leaf.rows].T
            thresholds = -nearest.bound[query_idx]
            if len(leaf.rows) > nearest.k and (unset := np.isinf(thresholds)).any():
                thresholds[unset] = np.partition(approx_scores[unset], -nearest.k - 1)[
                    :, -nearest.k - 1
                ]
            thresholds -= _COSINE_SLACK * query_norms[query_idx] * leaf.longest
            hit_queries, hit_rows = np.nonzero(approx_scores >= thresholds[:, None])
            hit_queries, hit_rows = query_idx[hit_queries], leaf.rows[hit_rows]
            # Sum in component order, so that equal vectors get equal scores in every task.
            products = (
                a[hit_queries] * b[hit_rows]
                for a, b in zip(query_vectors.T, self._vectors.T)
            )
            nearest.offer(hit_queries, hit_rows, -sum(products))

        def visit(
            node: _Node,
            query_idx: np.ndarray,
            distance_bounds: np.ndarray,
            first_pass: bool,
        ) -> None:
            """Scan each query's own leaf on the first pass and other unpruned leaves on the second.

            A leaf is identified by its first row.
            """
            if not node.children:
                if first_pass:
                    initial_leaves[query_idx] = node.rows[0]
                return scan_leaf(
                    node,
                    (
                        query_idx
                        if first_pass
                        else query_idx[initial_leaves[query_idx] != node.rows[0]]
                    ),
                )
            margins = (
                _cosines_to_distances(
                    query_vectors[query_idx] @ node.vantage / query_norms[query_idx]
                )
                - node.radius
            )
            for child, is_far in zip(node.children, (margins >= 0, margins < 0)):
                child_bounds = np.where(
                    is_far,
                    np.maximum(distance_bounds, np.abs(margins)),
                    distance_bounds,
                )
                relaxed_bounds = relaxation * np.maximum(
                    child_bounds - _DISTANCE_SLACK, 0
                )
                cosines = 1 - relaxed_bounds**2 / 2 + _COSINE_SLACK
                max_scores = (
                    np.maximum(cosines * child.shortest, cosines * child.longest)
                    * query_norms[query_idx]
                )
                should_visit = (
                    ~is_far if first_pass else max_scores >= -nearest.bound[query_idx]
                )
                if should_visit.any():
                    visit(
                        child,
                        query_idx[should_visit],
                        child_bounds[should_visit],
                        first_pass,
                    )

        for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
            query_idx = np.arange(
                start, min(start + _QUERIES_PER_BATCH, len(query_vectors))
            )
            for first_pass in (True, False):
                visit(self._root, query_idx, np.full(len(query_idx), -1.0), first_pass)
        return nearest

    def _build(self, rows: np.ndarray) -> _Node:
        norms, mid = self._lengths[rows], len(rows) // 2
        if len(rows) <= self._leaf_rows:
            return _Node(rows, norms.min(), norms.max())
        vantage_idx = self._random.choice(rows)
        vantage = self._vectors[vantage_idx] / self._lengths[vantage_idx]
        distances = _cosines_to_distances(self._vectors[rows] @ vantage / norms)
        order = np.argpartition(distances, mid)
        children = self._build(rows[order[:mid]]), self._build(rows[order[mid:]])
        return _Node(
            rows, norms.min(), norms.max(), vantage, distances[order[mid]], children
        )


def _search_shard(
    k: int,
    relaxation: float,
    min_recall: float,
    leaf_rows: int,
    queries: Points,
    rows: Points,
    nearest: TopKNeighbours,
) -> None:
    tree = _VantagePointTree(rows, leaf_rows)
    if relaxation > 1 and min_recall > 0:
        sample_idx = np.random.default_rng(0).permutation(len(queries.ids))[
            :CALIBRATION_QUERIES
        ]
        sample = queries.take(np.sort(sample_idx))

        def search_sample(factor: float) -> set[tuple[int, int]]:
            table = tree.search(sample, factor, TopKNeighbours(sample, rows, k)).table()
            return set(zip(table["query_id"].to_pylist(), table["vec_id"].to_pylist()))

        exact = search_sample(1)
        while relaxation > 1 and len(
            exact & search_sample(relaxation)
        ) < min_recall * len(exact):
            relaxation = max(0.8 * relaxation, 1)
    tree.search(queries, relaxation, nearest)


def _filter_valid_vectors(points: DataFrame) -> DataFrame:
    vectors = points.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "id", "value"
    )
    # Spark orders NaN above infinity, so the infinity check also rejects NaN.
    max_abs = F.greatest(F.array_max("value"), -F.array_min("value"))
    has_no_nulls = F.array_size(F.array_compact("value")) == F.array_size("value")
    return vectors.filter(
        F.col("id").isNotNull() & (max_abs > 0) & (max_abs < np.inf) & has_no_nulls
    )


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
