"""Per-file metadata derived from the delivery directory listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.functions.dates import LANDING_SHIFT_DAYS, file_date, landing_date
from flightmill.sources.deliveries import filter_json_files


def list_dated_files(
    listing: DataFrame, lines: DataFrame, shift_days: int = LANDING_SHIFT_DAYS
) -> DataFrame:
    """Return the listed JSON files with their ``file_date``, ``landing_date`` and ``line_count``."""
    line_counts = lines.groupBy("file_name").count()
    return (
        filter_json_files(listing)
        .join(line_counts, "file_name", "left")
        .select(
            *listing.columns,
            file_date("file_name").alias("file_date"),
            landing_date("file_name", shift_days).alias("landing_date"),
            F.coalesce("count", F.lit(0)).alias("line_count"),
        )
    )
