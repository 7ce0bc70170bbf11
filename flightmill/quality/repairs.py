"""Repairs for data quality issues where the intended value is unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, MapType, StringType, StructField

from flightmill.execution import checkpoint, measure_size
from flightmill.functions.clock import is_clock_time
from flightmill.functions.dates import parse_record_date
from flightmill.functions.distances import is_plausible_distance
from flightmill.functions.rows import all_not_null, matching_condition_names
from flightmill.quality.records import find_unknown_codes
from flightmill.schema import CODE_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightmill.sources.parsing import parse_line_objects, with_records


def salvage_records(lines: DataFrame) -> DataFrame:
    """Restore recoverable fields that the load parses as null and return the affected records.

    Handles keys in the wrong case, integers that are quoted or end in ".0", and DD/MM/YYYY dates.
    ``salvaged_fields`` lists the restored fields. Only lines with a null field after the initial
    parse are reparsed.
    """
    has_null = F.exists(
        "records", lambda record: ~all_not_null(*map(record.getField, FLIGHT_COLUMNS))
    )
    parsed_as_strings = parse_line_objects(
        F.col("eased"), MapType(StringType(), StringType())
    )
    restored_columns = [
        F.coalesce(F.col("loaded")[field.name], _recover_field(field)).alias(field.name)
        for field in FLIGHT_SCHEMA
    ]
    salvaged_fields = matching_condition_names(
        {
            name: F.isnull(f"loaded.{name}") & F.isnotnull(name)
            for name in FLIGHT_COLUMNS
        }
    )
    return (
        with_records(lines)
        .withColumns(
            {"loaded": F.col("records"), "sent": F.when(has_null, parsed_as_strings)}
        )
        .select("file_name", "line_no", F.inline(F.arrays_zip("loaded", "sent")))
        # Emit the fields from a generator so the filter below does not recompute them.
        .select(
            "file_name",
            "line_no",
            "loaded",
            F.inline(F.array(F.struct(*restored_columns))),
        )
        .withColumn("salvaged_fields", F.array_join(salvaged_fields, ","))
        .filter(F.col("salvaged_fields") != "")
        .drop("loaded")
    )


def clean_flights(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Clean and deduplicate flights, counting the input rows for each result in ``copies``.

    Padded or lowercase codes are replaced with the matching lookup code. Invalid clock times,
    distances and airtimes become null. Nothing is filtered out, so ``copies`` sums to the input count.
    """
    unknown_codes = find_unknown_codes(flights, airlines, airports)
    suggestions = measure_size(
        checkpoint(unknown_codes.filter(F.isnotnull("suggested_code")))
    ).join_side()
    for name in CODE_COLUMNS:
        corrections = suggestions.filter(F.col("column_name") == name)
        flights = (
            flights.join(
                corrections.select(F.col("code").alias(name), "suggested_code"),
                name,
                "left",
            )
            .withColumn(name, F.coalesce("suggested_code", name))
            .drop("suggested_code")
        )
    validity_checks = {
        name: is_clock_time(name) for name in ("departure_time", "arrival_time")
    }
    validity_checks |= {
        "distance": is_plausible_distance(),
        "airtime": F.col("airtime") > 0,
    }
    return (
        flights.withColumns(
            {
                name: F.when(is_valid, F.col(name))
                for name, is_valid in validity_checks.items()
            }
        )
        .groupBy(*FLIGHT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def _recover_field(field: StructField) -> Column:
    """Leniently parse the first non-null raw value whose key matches the field name, ignoring case."""
    matching_entries = F.map_filter(
        "sent", lambda key, value: (F.lower(key) == field.name) & value.isNotNull()
    )
    raw_value = F.get(F.map_values(matching_entries), 0)
    if isinstance(field.dataType, StringType):
        return raw_value
    if isinstance(field.dataType, DateType):
        iso_date = F.regexp_replace(raw_value, r"^(\d\d)/(\d\d)/(\d{4})$", "$3-$2-$1")
        return parse_record_date(iso_date)
    return F.regexp_extract(raw_value, r"^(-?\d+)(\.0+)?$", 1).try_cast(field.dataType)
