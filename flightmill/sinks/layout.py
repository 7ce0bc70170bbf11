"""Repartitioning strategies that control the number of output files per date partition."""

import posixpath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, measure_size, get_shuffle_partitions
from flightmill.schema import DATE_COLUMN

# Session settings for date-partitioned writes. Each task uses concurrent writers with small buffers
# for its few dates instead of sorting and spilling, and shuffle files are cleaned up immediately.
CONCURRENT_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(16 << 20),
    "spark.sql.files.maxRecordsPerFile": "0",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# These settings also make each task read one whole file, so files written from ``by_day`` can be
# converted to another format without a shuffle.
FILE_PER_TASK_SETTINGS = {
    **CONCURRENT_WRITE_SETTINGS,
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def has_one_file_per_day(df: DataFrame) -> bool:
    """Return whether each date partition has a single input file, without opening any files."""
    partition_dirs = [posixpath.dirname(path) for path in df.inputFiles()]
    return len(set(partition_dirs)) == len(partition_dirs)


def by_day(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Repartition by date so that each day is written as one file, regardless of size.

    Each day is written by a single task. With ``max_rows``, a day is instead split across as many
    tasks and files as needed, at the cost of materializing the rows one more time.
    """
    if max_rows is not None:
        return repartition_by_row_limit(df, max_rows)
    return df.repartition(get_shuffle_partitions(df.sparkSession), DATE_COLUMN)


def repartition_by_row_limit(df: DataFrame, max_rows: int) -> DataFrame:
    """Split each day into chunks of exactly ``max_rows`` rows plus a remainder, one task per chunk.

    Writing with the same per-file limit yields the fewest possible files per day. Rows are numbered
    within each input partition and only the per-day counts are shuffled, so no day has to be moved
    to a single task. The checkpoint keeps the row IDs stable across task retries.
    """
    numbered_df = checkpoint(
        df.sortWithinPartitions(DATE_COLUMN).withColumns(
            {"split": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("share_day").orderBy("share_split")
    )
    offsets_df = checkpoint(
        numbered_df.groupBy(
            F.col(DATE_COLUMN).alias("share_day"), F.col("split").alias("share_split")
        )
        .agg(F.count("*").alias("rows"), F.max("row").alias("last_row"))
        .select(
            "share_day",
            "share_split",
            (running_count - F.col("last_row") - 1).alias("offset"),
        )
    )
    join_condition = F.col(DATE_COLUMN).eqNullSafe(F.col("share_day")) & (
        F.col("split") == F.col("share_split")
    )
    chunk_id = F.floor((F.col("row") + F.col("offset")) / max_rows)
    return (
        numbered_df.join(measure_size(offsets_df).join_side(), join_condition)
        .select(*df.columns, chunk_id.alias("lot"))
        .repartition(DATE_COLUMN, "lot")
        .drop("lot")
    )
