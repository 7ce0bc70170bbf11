"""Streaming daily flight counts that never drop late-arriving data.

Each micro-batch rewrites only the affected partitions. Airline counts are partitioned by month, and
the much higher-cardinality route counts by day.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmill.execution import persisted, get_shuffle_partitions
from flightmill.functions.dates import month_start
from flightmill.operators.counts import AIRLINE_DAY_KEYS, ROUTE_DAY_KEYS, airline_counts
from flightmill.operators.membership import sift
from flightmill.schema import (
    DATE_COLUMN,
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    select_flight_fields,
)
from flightmill.session import overridden
from flightmill.sinks import layout
from flightmill.sinks.folder import (
    FolderChange,
    Folder,
    commit,
    in_partitions,
    get_partition_values,
)
from flightmill.sinks.warehouse import TableSpec, Warehouse
from flightmill.streaming.runner import (
    StreamConfig,
    start_idempotent_stream,
    start_merge_stream,
    upsert,
)

LIVE_AIRLINE_COUNTS = TableSpec(
    "live_airline_counts",
    select_flight_fields(*AIRLINE_DAY_KEYS).add("count", "long").add("month", "date"),
    ("month",),
)
LIVE_ROUTE_COUNTS = TableSpec(
    "live_distinct_route_counts",
    select_flight_fields(*ROUTE_DAY_KEYS).add("count", "long"),
    (DATE_COLUMN,),
)

# Target number of records per deduplication task.
TASK_ROWS = 500_000


def count_airlines(
    flights: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Start a stream that upserts the flight ``count`` per day and airline."""
    updates = airline_counts(flights).withColumn("month", month_start(DATE_COLUMN))
    merge = partial(upsert, keys=AIRLINE_DAY_KEYS)
    return start_merge_stream(
        updates, warehouse.table(LIVE_AIRLINE_COUNTS), merge, schedule
    )


def count_distinct_routes(
    flights: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Start a stream that maintains the deduplicated flight ``count`` per day and route.

    Records already counted are stored under the checkpoint directory as date-partitioned Parquet.
    Each micro-batch scans only its own dates and commits its new records together with their counts.
    """
    table = warehouse.table(LIVE_ROUTE_COUNTS)
    dedup_state = Folder(
        table.spark,
        f"{schedule.checkpoint_dir}/seen/records",
        FLIGHT_SCHEMA,
        [DATE_COLUMN],
    )
    dedup_state.create_if_absent()

    def commit_new_records(staged: Folder, step_id: str) -> None:
        if dates := get_partition_values(staged.read(), DATE_COLUMN):
            increments_df = staged.read().select(
                *ROUTE_DAY_KEYS, F.lit(1).alias("count")
            )
            combined_df = (
                table.read()
                .filter(in_partitions(DATE_COLUMN, dates))
                .unionByName(increments_df)
            )
            merged_df = combined_df.groupBy(*ROUTE_DAY_KEYS).agg(
                F.sum("count").alias("count")
            )
            commit(
                [
                    FolderChange(table, merged_df, dates),
                    FolderChange(dedup_state, None, adds=True, draft=staged),
                ],
                step_id,
            )

    def process_batch(batch: DataFrame, step_id: str) -> None:
        with persisted(batch):
            counts_df = (
                batch.groupBy(DATE_COLUMN)
                .count()
                .withColumn(DATE_COLUMN, F.col(DATE_COLUMN).cast("string"))
            )
            if not (counts_by_date := dict(counts_df.collect())):
                return
            seen_df = dedup_state.read().filter(
                in_partitions(DATE_COLUMN, counts_by_date)
            )
            batch_size = sum(counts_by_date.values())
            num_partitions = max(
                (batch_size + seen_df.count()) // TASK_ROWS,
                get_shuffle_partitions(batch.sparkSession),
            )
            settings = {
                **layout.CONCURRENT_WRITE_SETTINGS,
                "spark.sql.shuffle.partitions": str(num_partitions),
            }
            new_df = dedup_state.arrange(get_new_records(batch, batch_size, seen_df))
            with overridden(new_df.sparkSession, settings), dedup_state.drafted(
                new_df
            ) as staged:
                commit_new_records(staged, step_id)

    return start_idempotent_stream(
        flights.select(*FLIGHT_COLUMNS).to(FLIGHT_SCHEMA),
        table,
        process_batch,
        schedule,
    )


def get_new_records(batch: DataFrame, batch_size: int, seen_df: DataFrame) -> DataFrame:
    """Return the distinct records in a batch of ``batch_size`` rows that are not in ``seen_df``.

    All columns are compared. ``seen_df`` is prefiltered so that only candidate matches are shuffled,
    and map-side aggregation prevents a heavily duplicated record from causing skew.
    """
    candidates_df, _ = sift(seen_df, batch, batch_size)
    return (
        batch.withColumn("is_new", F.lit(True))
        .unionByName(candidates_df.withColumn("is_new", F.lit(False)))
        .groupBy(*FLIGHT_COLUMNS)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
