"""Validation rules that a flight record must pass before it is published."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from flightmill.execution import run_concurrently
from flightmill.functions.clock import is_clock_time
from flightmill.functions.rows import all_not_null, matching_condition_names
from flightmill.schema import (
    CODE_COLUMNS,
    DATE_COLUMN,
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    select_flight_fields,
)
from flightmill.sinks.folder import Folder

BAD_FLIGHT_SCHEMA = select_flight_fields(*FLIGHT_COLUMNS).add(
    "broken_rules", ArrayType(StringType())
)


def build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to the condition under which a record violates it.

    Nulls violate only ``missing_key``; the other conditions evaluate to null, which is not a violation.
    """
    return {
        "missing_key": ~all_not_null("id", DATE_COLUMN, *CODE_COLUMNS),
        "same_airport": F.col("source_airport") == F.col("destination_airport"),
        "bad_clock": ~is_clock_time("departure_time") | ~is_clock_time("arrival_time"),
        "bad_distance": F.col("distance") <= 0,
        "bad_airtime": F.col("airtime") <= 0,
    }


def quarantine_bad_flights(
    flights: DataFrame, quarantine_dir: str, accepted_dir: str
) -> DataFrame:
    """Quarantine invalid records with their ``broken_rules`` and write the rest to ``accepted_dir``.

    Returns the ``bad_rows`` count per day and ``rule`` with the daily total ``day_rows``, computed
    from the written data. The rule 'any' counts each invalid record once.
    """
    quarantine = Folder(flights.sparkSession, quarantine_dir, BAD_FLIGHT_SCHEMA)
    accepted = Folder(flights.sparkSession, accepted_dir, FLIGHT_SCHEMA)
    is_bad = F.greatest(*build_violation_conditions().values())
    bad_flights = flights.filter(is_bad).withColumn(
        "broken_rules", matching_condition_names(build_violation_conditions())
    )
    run_concurrently(
        flights.sparkSession,
        [
            partial(quarantine.replace, bad_flights.hint("rebalance")),
            partial(accepted.replace, flights.filter(~is_bad)),
        ],
    )
    return (
        quarantine.read()
        .unionByName(accepted.read(), allowMissingColumns=True)
        .groupBy(DATE_COLUMN, "broken_rules")
        .count()
        .withColumn("day_rows", F.sum("count").over(Window.partitionBy(DATE_COLUMN)))
        .withColumn("rule", F.explode(F.array_append("broken_rules", "any")))
        .groupBy(DATE_COLUMN, "rule")
        .agg(F.sum("count").alias("bad_rows"), F.max("day_rows").alias("day_rows"))
    )
