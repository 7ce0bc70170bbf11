"""Parsing, arithmetic and filters for flight dates and dates in file names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmill.schema import DATE_COLUMN

# Default offsets, in calendar days, for record dates and file name dates respectively.
# They are independent and are never both applied to the same date.
FLIGHT_SHIFT_DAYS = 753
LANDING_SHIFT_DAYS = 723

# Date format in file names.
FILE_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Date format in records: year, month and day, with an optional time and time zone.
_CLOCK = r"(?:[01]?\d|2[0-4]):[0-5]\d(?::(?:[0-5]\d|60)(?:[.,]\d+)?)?(?: ?[AaPp][Mm])?"
_ZONE = r" ?(?:Z|UTC|GMT|[+-]\d\d(?::?\d\d)?)"
_TIME = rf"(?:[T ]{_CLOCK}|T[012]\d(?:[0-5]\d){{0,2}})(?:{_ZONE})?"
RECORD_DATE_PATTERN = rf"\A(\d{{4}}-\d\d?-\d\d?)(?:{_TIME})?\z"


def parse_record_date(text: Column) -> Column:
    """Parse a date string, discarding any time component; null if it is malformed or invalid."""
    return F.when(text.rlike(RECORD_DATE_PATTERN), text.try_cast("date"))


def file_date(file_name: Column | str) -> Column:
    """Extract the first ``YYYY-MM-DD`` date from a file name; null if it is missing or invalid."""
    return F.regexp_extract(file_name, FILE_DATE_PATTERN, 0).try_cast("date")


def landing_date(
    file_name: Column | str, shift_days: int = LANDING_SHIFT_DAYS
) -> Column:
    """Return a file's landing partition as a ``YYYY-MM-DD`` string; null for an undated name."""
    return F.date_add(file_date(file_name), shift_days).cast("string")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def flown_before(cutoff_date: str) -> Column:
    """Check whether ``flight_date`` is earlier than a ``YYYY-MM-DD`` cutoff."""
    return F.col(DATE_COLUMN) < date.fromisoformat(cutoff_date)


def flown_between(first_day: str, last_day: str) -> Column:
    """Check whether ``flight_date`` is within an inclusive range of ``YYYY-MM-DD`` dates."""
    start_date = date.fromisoformat(first_day)
    end_date = date.fromisoformat(last_day)
    if start_date > end_date:
        raise ValueError(
            f"the first day, {start_date}, comes after the last, {end_date}"
        )
    return F.col(DATE_COLUMN).between(start_date, end_date)
