"""Explicit schema definitions. This library never infers a schema from data."""

from pyspark.sql.types import StructType

# The twelve fields of a flight record, in published column order.
FLIGHT_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("flight_num", "integer")
    .add("airline_code", "string")
    .add("flight_date", "date")
    .add("source_airport", "string")
    .add("destination_airport", "string")
    .add("distance", "long")
    .add("departure_time", "long")
    .add("arrival_time", "long")
    .add("departure_delay", "long")
    .add("arrival_delay", "long")
    .add("airtime", "long")
)
FLIGHT_COLUMNS = tuple(FLIGHT_SCHEMA.names)

DATE_COLUMN = "flight_date"
ROUTE_COLUMNS = ("source_airport", "destination_airport")
CODE_COLUMNS = ("airline_code", *ROUTE_COLUMNS)

# A change record is either a delete or an upsert containing the full new row.
CHANGE_SCHEMA = StructType(
    StructType()
    .add("change_id", "long")
    .add("changed_at", "timestamp_ntz")
    .add("is_delete", "boolean")
    .fields
    + FLIGHT_SCHEMA.fields
)

LINE_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("line_no", "long")
    .add("raw_line", "string")
)
LISTING_SCHEMA = (
    StructType().add("file_name", "string").add("received_at", "timestamp_ntz")
)
AIRLINE_SCHEMA = (
    StructType().add("airline_code", "string").add("airline_name", "string")
)
AIRPORT_SCHEMA = (
    StructType()
    .add("airport_code", "string")
    .add("airport_name", "string")
    .add("area", "string")
)


def select_flight_fields(*names: str) -> StructType:
    """Return a new schema of the named flight fields, which callers can safely extend."""
    return StructType([FLIGHT_SCHEMA[name] for name in names])
