"""Load an external warehouse through a staging directory and audit the loaded data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmill import storage
from flightmill.execution import run_concurrently
from flightmill.functions.dates import FLIGHT_SHIFT_DAYS
from flightmill.functions.rows import row_hash
from flightmill.operators.shift import shift_dates
from flightmill.plans.etl import PUBLISHED_TABLES, SUMMARIES
from flightmill.plans.ledger import note_full_load
from flightmill.sinks.bigquery import BigQueryWarehouse
from flightmill.sinks.folder import Folder
from flightmill.sinks.warehouse import FLIGHTS, Warehouse
from flightmill.sources.deliveries import read_flights, resolve_source


def load_warehouse(
    spark: SparkSession,
    source: str,
    staging_dir: str,
    warehouse: Warehouse | BigQueryWarehouse,
    days: int = FLIGHT_SHIFT_DAYS,
) -> DataFrame:
    """Stage the flights and both count summaries as Parquet, then load each into its table.

    No table is modified until all three are staged, so a parsing failure leaves the warehouse
    unchanged. Returns one row per ``table_name`` with ``staged_rows``, ``loaded_rows`` (read back
    from the warehouse) and ``checksums_match``.
    """
    staged = {
        spec.name: Folder(spark, f"{staging_dir}/{spec.name}", spec.schema)
        for spec in PUBLISHED_TABLES
    }
    tables = {spec.name: warehouse.table(spec) for spec in PUBLISHED_TABLES}
    table_paths = [table.path for table in tables.values() if isinstance(table, Folder)]
    for folder in staged.values():
        storage.require_outside(spark, source, folder.path, *table_paths)
        storage.require_outside(spark, folder.path, *table_paths)

    files = resolve_source(spark, source)
    staged[FLIGHTS.name].replace(shift_dates(read_flights(spark, files), days))
    flights = staged[FLIGHTS.name].read()
    summary_jobs = [
        partial(staged[name].replace, aggregate(flights))
        for name, aggregate in SUMMARIES.items()
    ]
    run_concurrently(spark, summary_jobs)

    load_jobs = [
        partial(table.replace, staged[name].read()) for name, table in tables.items()
    ]
    run_concurrently(spark, load_jobs)
    note_full_load(tables[FLIGHTS.name], files)

    audits = (
        audit_load(name, staged[name].read(), table.read())
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, audits)


def audit_load(table_name: str, staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Reconcile staged and loaded rows by count and sum of row hashes, without shuffling them."""
    sign = F.col("side")
    combined = staged.withColumn("side", F.lit(1)).unionByName(
        loaded.withColumn("side", F.lit(-1))
    )
    checksum_diff = F.sum(row_hash(staged.columns).cast("decimal(20)") * sign)
    return combined.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(sign > 0).alias("staged_rows"),
        F.count_if(sign < 0).alias("loaded_rows"),
        (F.coalesce(checksum_diff, F.lit(0)) == 0).alias("checksums_match"),
    )
