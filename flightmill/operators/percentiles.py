"""Exact percentiles of integer columns, such as minutes and miles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, levels: Sequence[int]
) -> DataFrame:
    """Return each group's non-null count (``reported``) and a ``p<level>`` column per level.

    Uses the nearest-rank method: the smallest value with at least ``level`` percent of the group at
    or below it. Rows are first aggregated into a histogram, so a group's cost depends on its number
    of distinct values rather than its row count.
    """
    histogram = (
        rows.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    window = Window.partitionBy(*keys)
    rows = F.sum("count")
    running_counts = histogram.withColumns(
        {"so_far": rows.over(window.orderBy(value_col)), "reported": rows.over(window)}
    )

    def build_percentile_column(level: int) -> Column:
        meets_level = F.col("so_far") * 100 >= F.col("reported") * level
        return F.min(F.when(meets_level, F.col(value_col))).alias(f"p{level}")

    return running_counts.groupBy(*keys, "reported").agg(
        *map(build_percentile_column, levels)
    )
