"""Profiling of parsed flight records: column statistics, unknown codes and duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, measure_size
from flightmill.functions.rows import matching_condition_names
from flightmill.functions.text import normalize_code
from flightmill.schema import CODE_COLUMNS, DATE_COLUMN, FLIGHT_COLUMNS, ROUTE_COLUMNS


def profile_columns(flights: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, plus the min and max, per day and column.

    For string columns, the min and max are lengths. All columns are profiled in a single pass.
    """
    column_names = [name for name in FLIGHT_COLUMNS if name != DATE_COLUMN]

    def build_value_struct(name: str) -> Column:
        number, text = (
            (None, F.col(name)) if name in CODE_COLUMNS else (F.col(name), None)
        )
        return F.struct(
            F.lit(column_names.index(name)).alias("column"),
            F.lit(number).cast("long").alias("number"),
            F.lit(text).cast("string").alias("text"),
        )

    value_or_length = F.coalesce("number", F.length("text"))
    return (
        flights.select(
            DATE_COLUMN, F.inline(F.array(*map(build_value_struct, column_names)))
        )
        .groupBy(DATE_COLUMN, "column", "number", "text")
        .count()
        .groupBy(DATE_COLUMN, F.lit(column_names)[F.col("column")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(value_or_length.isNull(), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def find_unknown_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return codes missing from the lookup tables, suggesting the normalized code if it is known."""
    known_codes = airlines.select(
        F.lit("airline_code").alias("column_name"), F.col("airline_code").alias("code")
    ).union(airports.select(F.explode(F.lit(list(ROUTE_COLUMNS))), "airport_code"))
    suggestions = known_codes.select(
        "column_name",
        F.col("code").alias("tidied"),
        F.col("code").alias("suggested_code"),
    )
    return (
        flights.unpivot([], list(CODE_COLUMNS), "column_name", "code")
        .filter(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.count("*").alias("row_count"))
        # An anti join would be pushed below the aggregation, where frequent codes cause skew.
        .join(
            known_codes.withColumn("listed", F.lit(True)),
            ["column_name", "code"],
            "left",
        )
        .filter(F.col("listed").isNull())
        .withColumn("tidied", normalize_code("code"))
        .join(suggestions, ["column_name", "tidied"], "left")
        .select("column_name", "code", "row_count", "suggested_code")
    )


def find_duplicate_ids(flights: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count, distinct version count and conflicting columns.

    Duplicates are first found from the id column alone, so only their rows are compared in full.
    """
    flights_with_id = flights.filter(F.col("id").isNotNull())
    duplicate_ids = checkpoint(
        flights_with_id.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    # Spark splits a skewed join partition only if no later step relies on the partitioning by id.
    duplicate_rows = checkpoint(
        flights_with_id.join(measure_size(duplicate_ids).join_side(), "id", "left_semi")
    )

    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    conflicting_columns = matching_condition_names(
        {name: has_conflict(name) for name in FLIGHT_COLUMNS if name != "id"}
    )
    return (
        duplicate_rows.groupBy(*FLIGHT_COLUMNS)
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.array_join(conflicting_columns, ",").alias("differing_columns"),
        )
    )
