"""Lead values and running counts within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, repartition_by_row_count
from flightmill.functions.rows import hash_partitioned_window
from flightmill.operators.frequent import MIN_HOT_ROWS, build_hot_key_predicate

# A task buffers its rows twice: once to deduplicate and once to sort.
TASK_ROWS = 500_000


def add_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_condition: Column | None = None,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Deduplicate rows and add sequence columns per group, sorted by ``order``, nulls first.

    Adds ``next``, a struct of the following row's ``order`` columns (null on a group's last row),
    and ``ordinal``, the running count of rows matching ``count_condition``, including the current
    row. The keys must not be null, and ``order`` must be unique across a group's distinct rows.

    Regular groups use one shuffle and a window, with the task count scaled to the row count. Skewed
    groups are range-partitioned across tasks, which exchange only each partition's first row and
    count.
    """
    count_condition = F.lit(True) if count_condition is None else count_condition
    is_hot = build_hot_key_predicate(rows, keys, min_hot_rows)
    regular_rows = rows if is_hot is None else rows.filter(~is_hot)
    regular_rows = repartition_by_row_count(
        regular_rows, regular_rows.count(), TASK_ROWS, *keys
    )
    result = _sequence_with_window(
        regular_rows.distinct(), keys, order, count_condition
    )
    if is_hot is None:
        return result
    return result.unionByName(
        _sequence_skewed_groups(
            rows.filter(is_hot).distinct(), keys, order, count_condition
        )
    )


def _sequence_with_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count_condition: Column
) -> DataFrame:
    window = hash_partitioned_window(keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            "next": F.lead(F.struct(*order)).over(window),
            "ordinal": F.count_if(count_condition).over(running_window),
        }
    )


def _sequence_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count_condition: Column
) -> DataFrame:
    partition_keys = [*keys, "_slice"]
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries = (
        partitioned.groupBy(*partition_keys)
        .agg(
            F.min(F.struct(*order)).alias("_first"),
            F.count_if(count_condition).alias("_size"),
        )
        .select(
            *partition_keys,
            F.lead("_first").over(window).alias("_after"),
            (F.sum("_size").over(window) - F.col("_size")).alias("_before"),
        )
    )
    return (
        _sequence_with_window(partitioned, partition_keys, order, count_condition)
        .join(boundaries, partition_keys)
        .select(
            *rows.columns,
            F.coalesce("next", "_after").alias("next"),
            (F.col("_before") + F.col("ordinal")).alias("ordinal"),
        )
    )
