"""Validated load from raw files to published outputs, with quarantine and a per-file audit."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmill import storage
from flightmill.execution import checkpoint, measure_size, persisted, run_concurrently
from flightmill.functions.dates import FLIGHT_SHIFT_DAYS
from flightmill.functions.rows import matching_condition_names
from flightmill.operators.shift import shift_dates
from flightmill.operators.versions import latest_deliveries
from flightmill.plans.etl import Destination, publish
from flightmill.quality.lines import BAD_LINE_SCHEMA, check_lines
from flightmill.quality.rules import build_violation_conditions
from flightmill.schema import DATE_COLUMN, FLIGHT_SCHEMA
from flightmill.sinks.warehouse import Table, TableSpec
from flightmill.sources import deliveries

QUARANTINED_LINES = TableSpec("quarantined_lines", BAD_LINE_SCHEMA)
QUARANTINED_RECORDS = TableSpec(
    "quarantined_records", StructType([*BAD_LINE_SCHEMA[:3], *FLIGHT_SCHEMA])
)
LOAD_AUDIT = TableSpec(
    "load_account",
    StructType()
    .add("file_name", "string")
    .add("outcome", "string")
    .add(DATE_COLUMN, "date")
    .add("item_count", "long"),
)


def load_validated(
    source: str,
    listing: DataFrame,
    destination: Destination,
    days: int = FLIGHT_SHIFT_DAYS,
) -> Table:
    """Publish the latest valid record per id from the listed files and return the audit table.

    Lines that are 'broken' or 'mistyped' and records that fail validation ('invalid') are
    quarantined unchanged with their file name, line number and reason, so a bad redelivery never
    overwrites valid data. The latest valid record per id is 'published'; the rest are 'superseded'.

    Every table is fully overwritten, so reruns are idempotent. Raises RuntimeError if any output's
    daily flight counts differ from the published counts in the audit table.
    """
    spark = listing.sparkSession
    specs = (QUARANTINED_LINES, QUARANTINED_RECORDS, LOAD_AUDIT)
    bad_lines, bad_records, audit_table = tables = [
        destination.warehouse.table(spec) for spec in specs
    ]
    storage.require_outside(
        spark, source, *destination.folders, *(table.path for table in tables)
    )

    listed_files = measure_size(checkpoint(listing)).join_side()
    files = deliveries.resolve_source(spark, source)
    lines = deliveries.read_numbered_lines(spark, files).join(
        listed_files, "file_name", "left_semi"
    )
    is_bad_line = F.col("raw_line").isNotNull()
    is_valid = F.col("reason").isNull()
    with persisted(_explode_lines(lines), fill=True) as items:
        latest_records = checkpoint(
            latest_deliveries(items.filter(is_valid), listed_files)
        )
        outcome = (
            F.when(is_bad_line, F.col("reason"))
            .when(is_valid, "superseded")
            .otherwise("invalid")
        )
        # Reclassify each latest record with counts of -1 superseded and +1 published to avoid a join.
        count_deltas = [
            _select_audit_counts(items, outcome, 1),
            _select_audit_counts(latest_records, "superseded", -1),
        ]
        audit_counts = (
            reduce(
                DataFrame.union,
                count_deltas,
                _select_audit_counts(latest_records, "published", 1),
            )
            .groupBy("file_name", "outcome", DATE_COLUMN)
            .agg(F.sum("items").alias("item_count"))
            .filter(F.col("item_count") > 0)
        )
        writes = {
            bad_lines: items.filter(is_bad_line),
            bad_records: items.filter(~is_bad_line & ~is_valid),
            audit_table: shift_dates(audit_counts, days),
        }
        write_tasks = (
            partial(table.replace, df.hint("rebalance")) for table, df in writes.items()
        )
        run_concurrently(spark, write_tasks)
    publish(shift_dates(latest_records, days), destination, files=files)
    _verify_output_counts(audit_table, destination)
    return audit_table


def _explode_lines(lines: DataFrame) -> DataFrame:
    """Return one row per rejected line, with its raw text, and one per record in the other lines."""
    is_rejected = F.col("reason").isNotNull()
    records = F.when(is_rejected, F.array(F.lit(None).cast(FLIGHT_SCHEMA))).otherwise(
        F.col("records")
    )
    violated_rules = F.when(
        F.greatest(*build_violation_conditions().values()),
        matching_condition_names(build_violation_conditions()),
    )
    return (
        check_lines(lines)
        .withColumn("raw_line", F.when(is_rejected, F.col("raw_line")))
        .select(*BAD_LINE_SCHEMA.names, F.posexplode(records))
        .select(
            *BAD_LINE_SCHEMA.names, F.struct("line_no", "pos").alias("place"), "col.*"
        )
        .withColumn("reason", F.coalesce("reason", F.array_join(violated_rules, ",")))
    )


def _select_audit_counts(df: DataFrame, outcome: Column | str, delta: int) -> DataFrame:
    audit_columns = F.lit(outcome).alias("outcome"), F.lit(delta).alias("items")
    return df.select("file_name", DATE_COLUMN, *audit_columns)


def _verify_output_counts(audit_table: Table, destination: Destination) -> None:
    outputs = F.explode(F.lit(list(destination.outputs)))
    expected = audit_table.read().filter(F.col("outcome") == "published")
    actual = destination.daily_summary().select("output", DATE_COLUMN, "flight_count")
    count_diffs = actual.union(
        expected.select(outputs, DATE_COLUMN, -F.col("item_count"))
    )
    count_diffs = count_diffs.groupBy("output", DATE_COLUMN).agg(
        F.sum("flight_count").alias("surplus")
    )
    if mismatch := count_diffs.filter(F.col("surplus") != 0).first():
        raise RuntimeError(
            f"the outputs disagree with the account of the load: {mismatch}"
        )
