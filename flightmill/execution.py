"""Helpers for checkpointing, caching, join hints, partitioning and concurrent Spark actions."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightmill import storage

MAX_BROADCAST_BYTES = 32 << 20


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to truncate lineage and survive executor loss."""
    storage.get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def preserve_partitioning(df: DataFrame) -> DataFrame:
    """Expose a materialized DataFrame's partition count to the planner without repartitioning.

    Large data is unaffected. For single-partition data this eliminates shuffles, which otherwise
    dominate an iterative job's runtime. Use it only before steps that do not multiply the row
    count.
    """
    return df.coalesce(max(df.rdd.getNumPartitions(), 1))


@contextmanager
def persisted(rows: DataFrame, *, fill: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. An existing cache is left untouched.

    ``fill`` materializes the cache eagerly, so that concurrent jobs do not each compute it.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        rows.persist()
        if fill:
            rows.select().write.format("noop").mode("overwrite").save()
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    row_count: int
    byte_count: int

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or else a sort-merge hint."""
        return self.rows.hint(
            "broadcast" if self.byte_count <= MAX_BROADCAST_BYTES else "merge"
        )


def measure_size(rows: DataFrame) -> SizedDataFrame:
    """Count rows and estimate the byte size of a flat DataFrame, which should be checkpointed."""
    row_bytes = F.lit(8 * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    [(row_count, byte_count)] = (
        preserve_partitioning(rows).agg(F.count("*"), F.sum(row_bytes)).collect()
    )
    return SizedDataFrame(rows, row_count, byte_count or 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count configured for the data size, at least one per core."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_row_count(
    rows: DataFrame, row_count: int, rows_per_task: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` so that tasks average at most ``rows_per_task`` rows.

    Adaptive query execution never adds partitions, and coalesces them by compressed size, which is
    a poor predictor of the memory needed to group or sort their rows.
    """
    if row_count <= rows_per_task:
        return rows.repartition(*keys)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(row_count / rows_per_task), cores), *keys)


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition scanned or checkpointed data to use all cores before expensive per-row work.

    A DataFrame with at least one partition per core is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently, so one can start while another is finishing.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
