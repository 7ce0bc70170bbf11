"""Small-file compaction for date-partitioned exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint
from flightmill.schema import DATE_COLUMN
from flightmill.sinks.exports import Export
from flightmill.sinks.folder import in_partitions, get_partition_values


def compact(export: Export) -> DataFrame:
    """Rewrite each fragmented date partition as one file, leaving other partitions untouched.

    Fragmented partitions are identified from the file listing. If the export limits rows per file,
    its rows are counted instead, and each partition gets the fewest files that satisfy the limit.

    An interrupted run loses no data, and the next call completes it. Returns ``files_before``,
    ``files_after`` and ``row_count`` for each partition.
    """
    export.recover()
    if max_rows := export.max_rows_per_file:
        stats_before = checkpoint(export.files_per_day())
        has_excess_files = F.col("file_count") > F.ceil(F.col("row_count") / max_rows)
        is_fragmented = has_excess_files | (F.col("largest_file_rows") > max_rows)
    else:
        stats_before = checkpoint(export.file_counts())
        is_fragmented = F.col("file_count") > 1
    if fragmented_dates := get_partition_values(
        stats_before.filter(is_fragmented), DATE_COLUMN
    ):
        export.rewrite(
            export.read().filter(in_partitions(DATE_COLUMN, fragmented_dates))
        )

    stats_before = stats_before.select(
        F.col(DATE_COLUMN).alias("day"), F.col("file_count").alias("files_before")
    )
    return stats_before.join(
        export.files_per_day(), F.col("day").eqNullSafe(F.col(DATE_COLUMN))
    ).select(
        DATE_COLUMN,
        "files_before",
        F.col("file_count").alias("files_after"),
        "row_count",
    )
