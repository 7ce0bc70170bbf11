"""Table loads from source files: full load, date range backfill and load deduplicated by id."""

from pyspark.sql import DataFrame

from flightmill import storage
from flightmill.functions.dates import FLIGHT_SHIFT_DAYS, flown_between
from flightmill.operators.shift import shift_dates
from flightmill.operators.versions import latest_deliveries
from flightmill.plans.ledger import note_full_load
from flightmill.schema import DATE_COLUMN, FLIGHT_COLUMNS, select_flight_fields
from flightmill.sinks.folder import get_partition_values
from flightmill.sinks.warehouse import FLIGHTS, Table, TableSpec, Warehouse
from flightmill.sources import deliveries

LATEST_FLIGHTS = TableSpec(
    "latest_flights",
    select_flight_fields(*FLIGHT_COLUMNS)
    .add("file_name", "string")
    .add("copies", "long"),
    (DATE_COLUMN,),
)


def load_flights(
    source: str, warehouse: Warehouse, days: int = FLIGHT_SHIFT_DAYS
) -> Table:
    """Create or replace only the flights table from the files in ``source``."""
    table = warehouse.table(FLIGHTS)
    storage.require_outside(warehouse.spark, source, table.path)
    files = deliveries.resolve_source(warehouse.spark, source)
    table.replace(shift_dates(deliveries.read_flights(warehouse.spark, files), days))
    note_full_load(table, files)
    return table


def backfill_days(
    source: str,
    warehouse: Warehouse,
    start_date: str,
    end_date: str,
    days: int = FLIGHT_SHIFT_DAYS,
) -> Table:
    """Backfill an inclusive range of published dates in the flights table.

    All of ``source`` is scanned because late-arriving records appear in later files. Partitions in
    the range with no source records end up empty; partitions outside it are untouched.
    """
    table = warehouse.table(FLIGHTS)
    table.recover()
    in_range = flown_between(start_date, end_date)
    source_flights = shift_dates(deliveries.read_flights(warehouse.spark, source), days)
    table.rewrite(
        source_flights.filter(in_range),
        get_partition_values(table.read().filter(in_range), DATE_COLUMN),
    )
    return table


def load_latest_flights(
    source: str,
    manifest: DataFrame,
    warehouse: Warehouse,
    days: int = FLIGHT_SHIFT_DAYS,
) -> Table:
    """Create or replace a table of the latest record per id, so resent files add no duplicates.

    ``manifest`` maps each ``file_name`` to its ``received_at``; unlisted files are excluded.
    """
    records = deliveries.read_flights_with_origin(warehouse.spark, source)
    table = warehouse.table(LATEST_FLIGHTS)
    storage.require_outside(warehouse.spark, source, table.path)
    table.replace(shift_dates(latest_deliveries(records, manifest), days))
    return table
