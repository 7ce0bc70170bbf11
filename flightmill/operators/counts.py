"""Daily flight counts per airline and per route.

Rows are not deduplicated. Codes are matched exactly, and null keys form their own group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.operators.ordering import top_n_rows, with_global_row_number
from flightmill.schema import DATE_COLUMN, ROUTE_COLUMNS

AIRLINE_DAY_KEYS = (DATE_COLUMN, "airline_code")
ROUTE_DAY_KEYS = (DATE_COLUMN, *ROUTE_COLUMNS)

PREVIEW_ROWS = 20


def airline_counts(flights: DataFrame) -> DataFrame:
    """Return the flight ``count`` per day and airline."""
    return flights.groupBy(*AIRLINE_DAY_KEYS).count()


def route_counts(flights: DataFrame) -> DataFrame:
    """Return the flight ``count`` per day and route. Routes are directional."""
    return flights.groupBy(*ROUTE_DAY_KEYS).count()


def sorted_airline_counts(flights: DataFrame) -> DataFrame:
    """Return airline counts, sorted and numbered by day and airline, nulls first."""
    return with_global_row_number(airline_counts(flights), AIRLINE_DAY_KEYS)


def sorted_route_counts(flights: DataFrame) -> DataFrame:
    """Return route counts, sorted and numbered by day, origin and destination, nulls first."""
    return with_global_row_number(route_counts(flights), ROUTE_DAY_KEYS)


def airline_totals(flights: DataFrame) -> DataFrame:
    """Return each airline's total ``flight_count`` and number of operating days (``day_count``)."""
    return (
        airline_counts(flights)
        .groupBy("airline_code")
        .agg(
            F.sum("count").alias("flight_count"),
            F.count(DATE_COLUMN).alias("day_count"),
        )
    )


def preview_flights(flights: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``limit`` arbitrary flights for display, stopping the scan early."""
    return flights.limit(limit)


def preview_counts(flights: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows of each sorted report, tagged with a ``report`` column."""
    airlines = top_n_rows(airline_counts(flights), AIRLINE_DAY_KEYS, limit)
    routes = top_n_rows(route_counts(flights), ROUTE_DAY_KEYS, limit)
    return (
        airlines.withColumn("report", F.lit("airline"))
        .unionByName(
            routes.withColumn("report", F.lit("route")), allowMissingColumns=True
        )
        .select("report", "position", *AIRLINE_DAY_KEYS, *ROUTE_COLUMNS, "count")
    )
