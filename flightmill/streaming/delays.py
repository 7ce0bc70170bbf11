"""Streaming per-airport delay metrics that never drop late-arriving data."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmill.functions.clock import departure_timestamp, is_clock_time, is_late
from flightmill.functions.dates import month_start
from flightmill.functions.rows import all_not_null
from flightmill.schema import DATE_COLUMN, select_flight_fields
from flightmill.sinks.folder import Partitions, in_partitions, get_partition_values
from flightmill.sinks.warehouse import TableSpec, Warehouse
from flightmill.streaming.runner import StreamConfig, start_merge_stream, upsert

DELAY_WINDOWS = TableSpec(
    "airport_delay_windows",
    select_flight_fields("source_airport")
    .add("window_start", "timestamp_ntz")
    .add("departures", "long")
    .add("delayed", "long")
    .add("max_delay", "long")
    .add("month", "date"),
    ("month",),
)
DELAY_EPISODES = TableSpec(
    "delay_episodes",
    select_flight_fields("source_airport")
    .add("first_moment", "timestamp_ntz")
    .add("last_moment", "timestamp_ntz")
    .add("delayed", "long")
    .add("max_delay", "long")
    .add("month", "date"),
    ("month",),
)

# Maximum gap between consecutive delayed departures in the same episode.
EPISODE_GAP = timedelta(minutes=30)


def watch_windows(
    flights: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain per-airport departure and delay metrics in 1-hour windows sliding every 30 minutes."""
    updates = (
        _get_timed_departures(flights)
        .groupBy("source_airport", F.window("moment", "60 minutes", "30 minutes"))
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_late("departure_delay")).alias("delayed"),
            F.max("departure_delay").alias("max_delay"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "month": month_start("window.start"),
            }
        )
        .drop("window")
    )
    merge = partial(upsert, keys=["source_airport", "window_start"])
    return start_merge_stream(updates, warehouse.table(DELAY_WINDOWS), merge, schedule)


def watch_episodes(
    flights: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Sessionize each airport's delayed departures into episodes, partitioned by start month.

    The table is the only state: each delayed departure starts as its own episode and is merged with
    stored episodes within ``EPISODE_GAP``. Spark's session windows would either require a watermark,
    which drops late data, or re-emit every episode after each micro-batch.
    """
    updates = _get_timed_departures(flights.filter(is_late("departure_delay"))).select(
        "source_airport",
        F.col("moment").alias("first_moment"),
        F.col("moment").alias("last_moment"),
        F.lit(1).alias("delayed"),
        F.col("departure_delay").alias("max_delay"),
        month_start("moment").alias("month"),
    )
    table = warehouse.table(DELAY_EPISODES)
    return start_merge_stream(
        updates, table, unite_episodes, schedule, reach=_get_adjacent_months
    )


def unite_episodes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge each airport's episodes that overlap or are within ``EPISODE_GAP`` of each other.

    Episodes are pre-aggregated by start time, so a window partition has at most one row per minute.
    """
    aggregations = [
        F.max("last_moment").alias("last_moment"),
        F.sum("delayed").alias("delayed"),
        F.max("max_delay").alias("max_delay"),
    ]
    airport_window = Window.partitionBy("source_airport").orderBy("first_moment")
    max_previous_end = F.max("last_moment").over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored.unionByName(batch)
        .groupBy("source_airport", "first_moment")
        .agg(*aggregations)
        .withColumn("begins", F.col("first_moment") > max_previous_end + EPISODE_GAP)
        .withColumn("episode", F.count_if("begins").over(airport_window))
        .groupBy("source_airport", "episode")
        .agg(F.min("first_moment").alias("first_moment"), *aggregations)
        .withColumn("month", month_start("first_moment"))
    )


def _get_timed_departures(flights: DataFrame) -> DataFrame:
    valid_df = flights.filter(
        all_not_null("source_airport", DATE_COLUMN) & is_clock_time("departure_time")
    )
    return valid_df.withColumn("moment", departure_timestamp())


def _get_adjacent_months(stored: DataFrame, months: Partitions) -> Partitions:
    """Return the start-month partitions of stored episodes within ``EPISODE_GAP`` of ``months``."""
    spanned_months = F.sequence(
        month_start(F.col("first_moment") - EPISODE_GAP),
        month_start(F.col("last_moment") + EPISODE_GAP),
        F.expr("INTERVAL 1 MONTH"),
    )
    episode_months_df = stored.withColumn("touched", F.explode(spanned_months))
    return get_partition_values(
        episode_months_df.filter(in_partitions("touched", months)), "month"
    )
