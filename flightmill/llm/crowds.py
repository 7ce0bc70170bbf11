"""Skew-aware join of rows to per-key summaries, where a hot key may hold a large share of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hot key has more than MIN_CROWD rows and more than 1 / MAX_HOT_KEYS of all rows, so there are
# fewer than MAX_HOT_KEYS hot keys regardless of table size.
MIN_CROWD = 10_000
MAX_HOT_KEYS = 100_000

KEY_COUNT_COLUMN = "key_rows"


def key_rows() -> Column:
    """Return the aggregate that counts the rows per key, aliased as ``KEY_COUNT_COLUMN``."""
    return F.count("*").alias(KEY_COUNT_COLUMN)


def skew_join_summaries(rows: DataFrame, summaries: DataFrame, *keys: str) -> DataFrame:
    """Inner join two materialised DataFrames on ``keys``, handling hot keys separately.

    ``summaries`` must have one narrow row per key and include ``KEY_COUNT_COLUMN``.

    Hot keys use a broadcast join and only the remaining rows are shuffled, so a hot key's rows are
    never shuffled into a single task, with or without adaptive query execution.
    """
    [(total_rows, max_key_count)] = (
        summaries.agg(F.sum(KEY_COUNT_COLUMN), F.max(KEY_COUNT_COLUMN))
        .fillna(0)
        .collect()
    )
    skew_threshold = max(MIN_CROWD, total_rows // MAX_HOT_KEYS)
    join_keys = list(keys)
    shuffle_side = summaries.drop(KEY_COUNT_COLUMN).hint("shuffle_hash")
    if max_key_count <= skew_threshold:
        return rows.join(shuffle_side, join_keys)
    hot_summaries = F.broadcast(
        summaries.filter(F.col(KEY_COUNT_COLUMN) > skew_threshold).drop(
            KEY_COUNT_COLUMN
        )
    )
    return (
        rows.join(hot_summaries, join_keys, "left_anti")
        .join(shuffle_side, join_keys)
        .unionByName(rows.join(hot_summaries, join_keys))
    )
