"""File-level checks for duplicate deliveries, late arrivals and record lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmill.functions.dates import file_date
from flightmill.schema import DATE_COLUMN, select_flight_fields
from flightmill.sources.listing import list_dated_files
from flightmill.sources.parsing import parse_lines

# Number of 15-digit hexadecimal chunks taken from each line's SHA-256 digest.
_DIGEST_PARTS = 4


def find_duplicate_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return listed files that contain the same lines, in any order, as a file received earlier.

    A file's fingerprint is its line count and the chunk-wise sums of 240 bits of each line's digest.
    The sums ignore order but not duplicates, and are aggregated map-side, so no lines are shuffled.
    """
    digest_parts = [
        F.conv(F.substring("digest", 1 + 15 * part, 15), 16, 10)
        .cast("long")
        .cast("decimal(28)")
        for part in range(_DIGEST_PARTS)
    ]
    fingerprints = (
        lines.select("file_name", F.sha2("raw_line", 256).alias("digest"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.array(*map(F.sum, digest_parts)).alias("sums"),
        )
    )
    fingerprint_window = Window.partitionBy("line_count", "sums").orderBy(
        "received_at", "file_name"
    )
    return (
        fingerprints.join(listing, "file_name")
        .withColumn("original_file", F.first("file_name").over(fingerprint_window))
        .filter(F.col("file_name") != F.col("original_file"))
        .select("file_name", "original_file", "line_count")
    )


def build_delivery_calendar(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the file count, line count and arrival lag for every day in the file date range."""
    calendar = (
        list_dated_files(listing, lines)
        .agg(F.sequence(F.min("file_date"), F.max("file_date")).alias("days"))
        .select(F.explode("days").alias("file_date"))
    )
    return (
        calendar.join(list_dated_files(listing, lines), "file_date", "left")
        .groupBy("file_date")
        .agg(
            F.count("file_name").alias("file_count"),
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
            F.min("received_at").alias("first_received_at"),
        )
        .withColumn(
            "days_to_arrive", F.datediff(F.to_date("first_received_at"), "file_date")
        )
    )


def compute_record_lag(lines: DataFrame) -> DataFrame:
    """Count records by file date and lag in days. Late-arriving records have a positive lag."""
    dated_lines = lines.select(file_date("file_name").alias("file_date"), "raw_line")
    record_count = F.col("record_count")
    return (
        parse_lines(dated_lines, select_flight_fields(DATE_COLUMN))
        .groupBy("file_date", F.datediff("file_date", DATE_COLUMN).alias("lag_days"))
        .agg(F.count("*").alias("record_count"))
        .withColumn(
            "share",
            record_count / F.sum(record_count).over(Window.partitionBy("file_date")),
        )
    )
