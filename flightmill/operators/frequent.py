"""Single-pass, bounded-memory detection of frequent values and hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.functions.rows import row_hash

# A sketch that tracks k values overestimates a count by at most SKETCH_ERROR * total_rows / k.
SKETCH_ERROR = 3.5

# Per-task sketches are first merged in this many groups, so no single task receives them all.
MERGE_GROUPS = 256

# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS = 10_000
HOT_KEYS_TRACKED = 10_000


def find_frequent_values(df: DataFrame, value: Column, tracked: int) -> DataFrame:
    """Return each frequent ``item`` with its estimated ``count`` and the exact row ``total``.

    Counts are never underestimated, and are overestimated by at most
    ``SKETCH_ERROR * total / tracked``. Every value whose count exceeds twice that is returned.
    """
    sketch_size = F.lit(tracked)
    merged = (
        df.select(
            value.alias("value"),
            F.pmod(F.spark_partition_id(), MERGE_GROUPS).alias("lot"),
        )
        .groupBy("lot")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), sketch_size
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant so that empty input, which has no sketch to merge, yields no row.
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), sketch_size)
    return merged.select(F.inline(estimates), "total")


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    The predicate only selects between two exact strategies, so estimation errors do not affect
    results. At most ``HOT_KEYS_TRACKED`` hashes are collected to the driver.
    """
    key_hash = row_hash(keys)
    hot_keys = find_frequent_values(df, key_hash, HOT_KEYS_TRACKED).filter(
        F.col("count") >= min_rows
    )
    hot_hashes = [row.item for row in hot_keys.collect()]
    return key_hash.isin(hot_hashes) if hot_hashes else None
