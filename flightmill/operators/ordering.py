"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.execution import checkpoint


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort all rows and prepend a 1-based ``position`` column.

    Each range partition numbers its own rows. Only one summary row per partition is collected to
    the driver to compute its offset. The checkpoint pins the sampled range boundaries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.max("_row")).collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    for (partition_id, _, max_row_id), running_count in zip(
        partitions, accumulate(size for _, size, _ in partitions)
    ):
        offsets[partition_id] = running_count - max_row_id
    position = F.col("_row") + F.lit(offsets)[F.col("_range")]
    return sorted_df.select(position.alias("position"), *df.columns)


def top_n_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``; tasks emit only their local top N."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")
