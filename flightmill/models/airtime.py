"""Imputation of missing airtimes by linear regression on distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, measure_size
from flightmill.functions.distances import is_plausible_distance
from flightmill.schema import DATE_COLUMN


def impute_airtimes(flights: DataFrame) -> DataFrame:
    """Return an ``estimated_airtime`` for each completed flight with a null airtime.

    Estimates come from a per-airline least-squares regression of airtime on distance. Airlines with
    fewer than two distinct distances fall back to the global regression. All regressions are fitted
    in a single pass.
    """
    valid_flights = flights.filter(is_plausible_distance())
    fit = F.struct(
        F.regr_intercept("airtime", "distance").alias("intercept"),
        F.regr_slope("airtime", "distance").alias("slope"),
    )
    coefficients = checkpoint(
        valid_flights.filter(F.col("airtime") > 0)
        .rollup("airline_code")
        .agg(
            (F.grouping("airline_code") == 1).alias("overall"),
            F.when(F.min("distance") < F.max("distance"), fit).alias("line"),
        )
        .select("airline_code", "overall", "line.*")
    )
    global_fit = (
        coefficients.filter("overall").select(F.struct("intercept", "slope")).scalar()
    )
    estimate = F.coalesce(
        F.col("intercept") + F.col("slope") * F.col("distance"),
        global_fit["intercept"] + global_fit["slope"] * F.col("distance"),
    )
    return (
        valid_flights.filter(
            F.col("airtime").isNull() & F.col("arrival_delay").isNotNull()
        )
        .join(measure_size(coefficients).join_side(), "airline_code", "left")
        .select(
            "id",
            "airline_code",
            DATE_COLUMN,
            "distance",
            estimate.alias("estimated_airtime"),
        )
    )
