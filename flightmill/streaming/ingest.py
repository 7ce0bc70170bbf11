"""Streaming ingestion of flight deliveries and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmill.functions.dates import FLIGHT_SHIFT_DAYS
from flightmill.operators.shift import shift_dates
from flightmill.operators.versions import CHANGE_ORDER
from flightmill.schema import FLIGHT_COLUMNS, select_flight_fields
from flightmill.sinks.warehouse import FLIGHTS, TableSpec, Warehouse
from flightmill.streaming import feeds
from flightmill.streaming.runner import (
    StreamConfig,
    start_idempotent_stream,
    start_merge_stream,
    upsert,
)

CORRECTED_FLIGHTS = TableSpec(
    "corrected_flights",
    select_flight_fields(*FLIGHT_COLUMNS)
    .add("change_id", "long")
    .add("changed_at", "timestamp_ntz")
    .add("id_range", "long"),
    ("id_range",),
)

# A correction can change a flight's date but not its ID, so the table is partitioned by ID range.
# Recent flights have nearby IDs, so a batch touches few partitions. Range numbers are taken modulo
# ID_RANGES, which caps the partition count even when IDs are sparse.
ID_RANGE_BITS = 14
ID_RANGES = 16_384


def ingest_flights(
    source: str,
    warehouse: Warehouse,
    schedule: StreamConfig,
    days: int = FLIGHT_SHIFT_DAYS,
    max_files: int = feeds.FILES_PER_BATCH,
) -> StreamingQuery:
    """Append records from incoming JSON Lines files to the flights table exactly once.

    Files whose names start with "_" or "." or contain a colon are discovered at startup and after
    each batch. They may be delayed until the next regular file arrives, but are never lost.
    """
    spark = warehouse.spark
    table = warehouse.table(FLIGHTS)
    staging_dir = f"{schedule.checkpoint_dir}/copies"

    def append_batch(batch: DataFrame, step: str) -> None:
        table.append(batch, step)
        feeds.copy_files_with_unsupported_names(spark, source, staging_dir)

    flights = shift_dates(
        feeds.read_delivery_stream(spark, source, staging_dir, max_files), days
    )
    return start_idempotent_stream(flights, table, append_batch, schedule)


def ingest_corrections(
    changes: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain a table of each corrected flight's latest version, handling out-of-order changes.

    The state store holds the latest change per ID, including deletes, so a late-arriving older
    change cannot overwrite a newer one or restore a deleted flight. Stale and duplicate changes
    trigger no rewrite; any other change rewrites only its ID range partition.
    """
    latest_change = F.max(F.struct(*CHANGE_ORDER, "is_delete", *FLIGHT_COLUMNS))
    latest_changes = (
        changes.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest_change.alias("winner"))
        .select("winner.*")
        .withColumn(
            "id_range", F.pmod(F.shiftright("id", ID_RANGE_BITS), F.lit(ID_RANGES))
        )
    )

    def merge_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return upsert(stored, batch, ["id"]).filter(
            ~F.col("is_delete").eqNullSafe(True)
        )

    def get_unapplied_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
        stored_versions = stored.select("id", F.col("change_id").alias("held"))
        expected_change_id = F.when(~F.col("is_delete"), F.col("change_id"))
        return batch.join(stored_versions, "id", "left").filter(
            ~expected_change_id.eqNullSafe(F.col("held"))
        )

    return start_merge_stream(
        latest_changes,
        warehouse.table(CORRECTED_FLIGHTS),
        merge_changes,
        schedule,
        news=get_unapplied_changes,
    )
