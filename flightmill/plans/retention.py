"""Retention: archive expired partitions while keeping the full history of daily counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.functions.dates import flown_before
from flightmill.plans.etl import Destination
from flightmill.plans.staged_load import audit_load
from flightmill.schema import DATE_COLUMN
from flightmill.session import overridden
from flightmill.sinks import layout
from flightmill.sinks.folder import FolderChange, commit, get_partition_values
from flightmill.sinks.warehouse import ARCHIVE, FLIGHTS, Table


def archive_old_days(cutoff: str, destination: Destination) -> Table:
    """Archive partitions before ``cutoff`` and drop them from the flights table and exports.

    The archive is append-only, even when late-arriving records make a date expire again. New
    archive files are read back and verified against the table before any partition is dropped, and
    all five outputs change in one commit. Undated flights never expire, and retained partitions are
    untouched. Single-file partitions are streamed to the archive split by split, without a shuffle.
    """
    destination.recover()
    table = destination.tables[FLIGHTS.name]
    archive = destination.warehouse.table(ARCHIVE)
    archive.create_if_absent()
    expired = table.read().filter(flown_before(cutoff))
    if expired_dates := get_partition_values(expired, DATE_COLUMN):
        archive_append = FolderChange(
            archive, expired, adds=True, check=partial(_verify_archive, expired)
        )
        deletes = [
            FolderChange(output, None, expired_dates)
            for output in (table, *destination.exports.values())
        ]
        with overridden(archive.spark, layout.CONCURRENT_WRITE_SETTINGS):
            commit([archive_append, *deletes])
    return archive


def _verify_archive(expired: DataFrame, archived: DataFrame) -> None:
    is_match = (F.col("staged_rows") == F.col("loaded_rows")) & F.col("checksums_match")
    if (
        mismatch := audit_load(ARCHIVE.name, expired, archived)
        .filter(~is_match)
        .first()
    ):
        raise RuntimeError(
            f"the archive's new files do not hold the expired flights: {mismatch}"
        )
