"""Shared nearest-neighbour search utilities: row shards, query blocks and top-k selection."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.llm.arrays import changes, concat_ranges
from flightmill.llm.tasks import prepare_session


@dataclass(frozen=True)
class ShardLayout:
    """Partition sizes: each task indexes one shard of rows and searches it for one query block.

    Rows and queries are hash-partitioned by id, so duplicate vectors do not cause skew.
    """

    shard_rows: int = 50_000
    block_queries: int = 20_000
    min_shards: int = 4


@dataclass(frozen=True)
class Points:
    """Ids in ascending order, with one row of ``values`` holding each id's vector or code."""

    ids: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "Points":
        return Points(self.ids[indices], self.values[indices])


class TopKNeighbours:
    """Track the ``k`` lowest-cost rows seen for each query, breaking ties by smaller id."""

    def __init__(self, queries: Points, rows: Points, k: int):
        self.k = k
        self._query_ids = queries.ids
        self._row_ids = rows.ids
        self._costs = np.full((len(queries.ids), k), np.inf)
        self._rows = np.full((len(queries.ids), k), -1)

    @property
    def bound(self) -> np.ndarray:
        """Each query's k-th lowest cost, or infinity until it has k neighbours."""
        return self._costs[:, -1]

    def offer(self, queries: np.ndarray, rows: np.ndarray, costs: np.ndarray) -> None:
        """Merge (query, row) index pairs into the top k, ignoring duplicates and self-matches."""
        mask = (costs <= self.bound[queries]) & (
            self._query_ids[queries] != self._row_ids[rows]
        )
        affected_queries = np.unique(queries[mask])
        k = self.k
        queries = np.concatenate([affected_queries.repeat(k), queries[mask]])
        rows = np.concatenate([self._rows[affected_queries].ravel(), rows[mask]])
        costs = np.concatenate([self._costs[affected_queries].ravel(), costs[mask]])
        order = np.lexsort([rows, costs, queries])
        order = order[changes(queries[order]) | changes(rows[order])]
        ranks = concat_ranges(0, np.bincount(queries[order]))
        order, ranks = order[ranks < k], ranks[ranks < k]
        self._rows[queries[order], ranks] = rows[order]
        self._costs[queries[order], ranks] = costs[order]

    def table(self) -> pa.Table:
        queries, ranks = np.nonzero(self._rows >= 0)
        vec_ids = self._row_ids[self._rows[queries, ranks]]
        costs = self._costs[queries, ranks]
        return pa.table(
            {"query_id": self._query_ids[queries], "vec_id": vec_ids, "cost": costs}
        )


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    width: Callable[[str], Column],
    search: Callable[[Points, Points, TopKNeighbours], None],
    k: int,
    layout: ShardLayout,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``cost`` for each query's global top ``k``.

    Both inputs have ``id`` and ``value`` (an array or bytes), and only values of equal ``width``
    are compared. Inputs are deduplicated by id, keeping the smallest value.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    prepare_session(rows.sparkSession)
    n_shards = max(math.ceil(rows.count() / layout.shard_rows), layout.min_shards)
    n_blocks = max(math.ceil(queries.count() / layout.block_queries), 1)

    def partition(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        deduped = df.groupBy("id").agg(F.min("value").alias("value"))
        return deduped.select(
            F.col("id").alias("id"),
            "value",
            width("value").alias("width"),
            F.pmod(F.xxhash64("id"), n_buckets).cast("int").alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        ).groupBy("width", "shard", "block")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_points = _table_to_points(block)
        candidates = _drop_excess_duplicates(_table_to_points(shard), k)
        top_k = TopKNeighbours(query_points, candidates, k)
        if block.num_rows and shard.num_rows:
            search(query_points, candidates, top_k)
        return top_k.table()

    groups = partition(queries, "block", n_blocks, "shard", n_shards)
    groups = groups.cogroup(partition(rows, "shard", n_shards, "block", n_blocks))
    hits = groups.applyInArrow(search_shard, "query_id long, vec_id long, cost double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "cost").filter(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    keys = ["query_id", "vec_id"]
    hits = exact.select(keys).join(
        retrieved.select(*keys, F.lit(1).alias("hit")), keys, "left"
    )
    [(hit_rate,)] = hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).collect()
    return 1.0 if hit_rate is None else hit_rate


def _table_to_points(table: pa.Table) -> Points:
    if not table.num_rows:
        return Points(np.zeros(0, np.int64), np.zeros((0, 1)))
    table = table.sort_by("id")
    column = table["value"].combine_chunks()
    if pa.types.is_nested(column.type):
        values = column.flatten().to_numpy()
    else:
        values = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    return Points(table["id"].to_numpy(), values.reshape(table.num_rows, -1))


def _drop_excess_duplicates(rows: Points, k: int) -> Points:
    """Keep the first ``k + 1`` copies of each value, enough for a top ``k`` plus a self-match."""
    row_bytes = rows.values.view(
        f"V{rows.values.itemsize * rows.values.shape[1]}"
    ).ravel()
    _, group_ids, counts = np.unique(row_bytes, return_inverse=True, return_counts=True)
    return rows.take(
        np.sort(np.argsort(group_ids, kind="stable")[concat_ranges(0, counts) <= k])
    )
