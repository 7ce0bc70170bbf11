"""Shift flights to their published dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.functions.dates import FLIGHT_SHIFT_DAYS
from flightmill.schema import DATE_COLUMN


def shift_dates(flights: DataFrame, days: int = FLIGHT_SHIFT_DAYS) -> DataFrame:
    """Add calendar days to ``flight_date``. Null dates and all other columns are unchanged."""
    return flights.withColumn(DATE_COLUMN, F.date_add(DATE_COLUMN, days))
