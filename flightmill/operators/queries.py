"""Date shift and daily count queries over a dataset directory, with their DuckDB equivalents."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.operators import counts
from flightmill.operators.shift import shift_dates
from flightmill.sources import dataset


def shifted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flight records, shifted to their published dates."""
    return shift_dates(dataset.flights(spark, data_dir))


SHIFTED_FLIGHTS_SQL = (
    "SELECT * REPLACE (flight_date + 753 AS flight_date) FROM flight_records"
)


def airline_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per published date and airline."""
    return counts.airline_counts(shifted_flights(spark, data_dir))


AIRLINE_DAILY_COUNTS_SQL = f"""
SELECT flight_date, airline_code, count(*) AS "count"
FROM ({SHIFTED_FLIGHTS_SQL})
GROUP BY ALL
"""


def route_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per published date, origin and destination."""
    return counts.route_counts(shifted_flights(spark, data_dir))


ROUTE_DAILY_COUNTS_SQL = f"""
SELECT flight_date, source_airport, destination_airport, count(*) AS "count"
FROM ({SHIFTED_FLIGHTS_SQL})
GROUP BY ALL
"""


def airline_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full airline report, sorted and numbered by day and airline."""
    return counts.sorted_airline_counts(shifted_flights(spark, data_dir))


AIRLINE_COUNTS_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY flight_date NULLS FIRST, airline_code NULLS FIRST) AS position, *
FROM ({AIRLINE_DAILY_COUNTS_SQL})
ORDER BY position
"""


def route_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full route report, sorted and numbered by day, origin and destination."""
    return counts.sorted_route_counts(shifted_flights(spark, data_dir))


ROUTE_COUNTS_SORTED_SQL = f"""
SELECT row_number() OVER (
         ORDER BY flight_date NULLS FIRST, source_airport NULLS FIRST,
                  destination_airport NULLS FIRST) AS position, *
FROM ({ROUTE_DAILY_COUNTS_SQL})
ORDER BY position
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of both the airline report and the route report."""
    return counts.preview_counts(shifted_flights(spark, data_dir))


PREVIEW_SQL = f"""
SELECT report, position::INT AS position, flight_date, airline_code, source_airport,
       destination_airport, "count"
FROM (SELECT 'airline' AS report, * FROM ({AIRLINE_COUNTS_SORTED_SQL})
      UNION ALL BY NAME
      SELECT 'route' AS report, * FROM ({ROUTE_COUNTS_SORTED_SQL}))
WHERE position <= 20
"""
