"""Column expressions for delays and for scheduled times stored as HHMM integers (905 is 09:05)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# Minimum delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15


def is_late(delay_col: str) -> Column:
    """Check whether the delay is at least LATE_MINUTES; null if the delay is null."""
    return F.col(delay_col) >= LATE_MINUTES


def is_clock_time(time_col: str) -> Column:
    """Check for a valid HHMM time (0 to 2359, minutes below 60); null if the time is null."""
    return F.col(time_col).between(0, 2359) & (F.col(time_col) % 100 < 60)


def hour_of_day(time_col: str) -> Column:
    """Extract the hour (0 to 23) from an HHMM time; null if the time is invalid."""
    return F.when(is_clock_time(time_col), (F.col(time_col) / 100).cast("int"))


def minute_of_day(time_col: str) -> Column:
    """Convert an HHMM time to minutes since midnight; null if the time is invalid."""
    return hour_of_day(time_col) * 60 + F.col(time_col) % 100


def clock_time(minutes: Column) -> Column:
    """Convert minutes since midnight to an HHMM time."""
    return F.floor(minutes / 60) * 100 + minutes % 60


def block_minutes() -> Column:
    """Return the scheduled duration, treating an arrival before departure as the next day."""
    return F.pmod(
        minute_of_day("arrival_time") - minute_of_day("departure_time"), MINUTES_PER_DAY
    )


def scheduled_arrival_minute() -> Column:
    """Return the scheduled arrival in minutes since the start of the departure day."""
    return minute_of_day("departure_time") + block_minutes()


def departure_timestamp() -> Column:
    """Return the scheduled departure as a timestamp without time zone."""
    since_midnight = F.make_dt_interval(mins=minute_of_day("departure_time"))
    return F.col("flight_date").cast("timestamp_ntz") + since_midnight
