"""Queries that write tables and exports from a dataset directory and read the results back.

Each call writes to a new path under the shared working directory.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from flightmill import storage
from flightmill.operators import counts
from flightmill.operators.queries import SHIFTED_FLIGHTS_SQL, shifted_flights
from flightmill.sinks import formats
from flightmill.sinks.exports import Export
from flightmill.sinks.warehouse import AIRLINE_COUNTS, ROUTE_COUNTS, Warehouse


def airline_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table of flight counts per day and airline."""
    table = Warehouse.scratch(spark).table(AIRLINE_COUNTS)
    table.replace(counts.airline_counts(shifted_flights(spark, data_dir)))
    return table.read()


def route_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table of flight counts per day and route."""
    table = Warehouse.scratch(spark).table(ROUTE_COUNTS)
    table.replace(counts.route_counts(shifted_flights(spark, data_dir)))
    return table.read()


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flights as Parquet, one file per day."""
    return _write_export(spark, data_dir, formats.PARQUET).read()


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flights as JSON Lines, one file per day."""
    return _write_export(spark, data_dir, formats.JSON).read()


def csv_lossless_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flights as CSV, preserving nulls, empty strings and surrounding whitespace."""
    return _write_export(spark, data_dir, formats.LOSSLESS_CSV).read()


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flights as plain CSV, one file per day. String values are trimmed."""
    return _write_export(spark, data_dir, formats.CSV).read()


def _trimmed_column_sql(name: str) -> str:
    return rf"nullif(regexp_replace({name}, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS {name}"


def trimmed_flights_sql(flights_sql: str) -> str:
    """Build SQL that returns ``flights_sql`` as it would appear after a plain CSV round trip."""
    return f"""
SELECT * REPLACE ({_trimmed_column_sql("airline_code")}, {_trimmed_column_sql("source_airport")},
                  {_trimmed_column_sql("destination_airport")})
FROM ({flights_sql})
"""


TRIMMED_FLIGHTS_SQL = trimmed_flights_sql(SHIFTED_FLIGHTS_SQL)


def size_limited_export(
    spark: SparkSession, data_dir: str, max_rows_per_file: int | None = None
) -> DataFrame:
    """Export to the fewest files allowed by a per-file row limit (default: 1/200 of all rows)."""
    flights = shifted_flights(spark, data_dir)
    if max_rows_per_file is None:
        max_rows_per_file = max(1, math.ceil(flights.count() / 200))
    export = Export(
        spark,
        _new_export_path(spark, formats.PARQUET),
        formats.PARQUET,
        max_rows_per_file,
    )
    export.replace(flights)
    return export.files_per_day()


SIZE_LIMITED_EXPORT_SQL = f"""
WITH days AS (
  SELECT flight_date, count(*) AS row_count, ceil(sum(count(*)) OVER () / 200)::BIGINT AS max_rows
  FROM ({SHIFTED_FLIGHTS_SQL})
  GROUP BY flight_date)
SELECT flight_date, row_count, ceil(row_count / max_rows)::BIGINT AS file_count,
       least(row_count, max_rows) AS largest_file_rows
FROM days
"""


def export_day_range_read(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2022-02-01",
    last_day: str = "2022-02-07",
) -> DataFrame:
    """Export all flights, then compute airline totals for a date range using partition pruning."""
    export = _write_export(spark, data_dir, formats.PARQUET)
    return counts.airline_totals(export.read_days(first_day, last_day))


AIRLINE_RANGE_TOTALS_SQL = f"""
SELECT airline_code, count(*) AS flight_count, count(DISTINCT flight_date) AS day_count
FROM ({SHIFTED_FLIGHTS_SQL})
WHERE flight_date BETWEEN '2022-02-01' AND '2022-02-07'
GROUP BY ALL
"""


def _new_export_path(spark: SparkSession, file_format: formats.FileFormat) -> str:
    return f"{storage.new_folder(spark, 'exports')}/flights.{file_format.name}"


def _write_export(
    spark: SparkSession, data_dir: str, file_format: formats.FileFormat
) -> Export:
    export = Export(spark, _new_export_path(spark, file_format), file_format)
    export.replace(shifted_flights(spark, data_dir))
    return export
