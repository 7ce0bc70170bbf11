"""Landing zone for raw source lines, partitioned by the shifted date from each file name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmill import storage
from flightmill.execution import checkpoint, persisted
from flightmill.functions.dates import (
    FLIGHT_SHIFT_DAYS,
    LANDING_SHIFT_DAYS,
    landing_date,
)
from flightmill.operators.shift import shift_dates
from flightmill.plans.etl import Destination, publish_from_table
from flightmill.plans.ledger import note_full_load
from flightmill.schema import DATE_COLUMN
from flightmill.sinks.folder import NULL_PARTITION, Folder
from flightmill.sinks.formats import TEXT
from flightmill.sinks.warehouse import FLIGHTS
from flightmill.sources import deliveries
from flightmill.sources.parsing import parse_lines

LANDED_LINE_SCHEMA = (
    StructType().add("landing_date", "string").add("raw_line", "string")
)


def land_files(
    spark: SparkSession, source: str, landing_dir: str, days: int = LANDING_SHIFT_DAYS
) -> Sequence[storage.FileEntry]:
    """Overwrite the landing zone with the lines of ``source``, partitioned by landing date.

    Files that share a date are all kept, and undated files go to the null partition. Nothing is
    parsed or shuffled: each task copies its input split. Returns the ingested files.
    """
    storage.require_outside(spark, source, landing_dir)
    landing_zone = Folder(
        spark, landing_dir, LANDED_LINE_SCHEMA, ["landing_date"], TEXT
    )
    files = deliveries.resolve_source(spark, source)
    lines = deliveries.read_verbatim(spark, files, **TEXT.options)
    landing_zone.replace(
        lines.withColumn("landing_date", landing_date("file_name", days)), arranged=True
    )
    return files


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every ``raw_line`` in the landing zone with its ``landing_date``."""
    partition_dir = F.substring_index(F.substring_index("file_path", "/", -2), "/", 1)
    partition_value = F.nullif(
        F.substring_index(partition_dir, "=", -1), F.lit(NULL_PARTITION)
    )
    lines = deliveries.read_verbatim(spark, landing_dir)
    return lines.select(partition_value.alias("landing_date"), "raw_line")


def land_and_load(
    spark: SparkSession,
    source: str,
    landing_dir: str,
    destination: Destination,
    landing_shift_days: int = LANDING_SHIFT_DAYS,
    flight_shift_days: int = FLIGHT_SHIFT_DAYS,
) -> DataFrame:
    """Copy the source files to the landing zone, then parse and publish their records.

    Returns the ``record_count`` per landing date and published date.
    """
    for input_path in (source, landing_dir):
        storage.require_outside(spark, input_path, *destination.folders)
    files = land_files(spark, source, landing_dir, landing_shift_days)
    line_without_bom = F.ltrim("raw_line", F.lit(deliveries.BYTE_ORDER_MARK))
    records = parse_lines(
        read_landed_lines(spark, landing_dir).withColumn("raw_line", line_without_bom)
    )
    with persisted(shift_dates(records, flight_shift_days)) as flights:
        counts = flights.groupBy("landing_date", DATE_COLUMN).agg(
            F.count("*").alias("record_count")
        )
        counts = checkpoint(counts)
        destination.tables[FLIGHTS.name].replace(flights)
    note_full_load(destination.tables[FLIGHTS.name], files)
    publish_from_table(destination)
    return counts
