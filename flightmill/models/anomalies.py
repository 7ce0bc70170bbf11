"""Anomaly scoring of flight records against per-route baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, measure_size
from flightmill.functions.clock import block_minutes
from flightmill.functions.rows import all_not_null
from flightmill.operators.percentiles import exact_percentiles
from flightmill.schema import ROUTE_COLUMNS

# Minimum number of values of a feature for a route to get its own baseline.
MIN_ROUTE_VALUES = 5

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_QUARTILE_RANGE = 1.349


def anomaly_features() -> dict[str, Column]:
    """Return the features to score: single fields, and residuals that check their consistency."""
    minutes_lost = F.col("arrival_delay").cast("double") - F.col("departure_delay")
    return {
        "distance": F.col("distance").cast("double"),
        "block_minutes": block_minutes().cast("double"),
        "airtime": F.col("airtime").cast("double"),
        "minutes_lost": minutes_lost,
        "ground_minutes": block_minutes() + minutes_lost - F.col("airtime"),
    }


def compute_route_baselines(flights: DataFrame) -> DataFrame:
    """Compute the median (``centre``) and robust ``spread`` per route and feature (``trait``).

    Groups with too few values are omitted. Quartiles are used because outliers would skew a mean.
    """
    values = (
        flights.filter(all_not_null(*ROUTE_COLUMNS))
        .select(
            *ROUTE_COLUMNS,
            *(value.alias(name) for name, value in anomaly_features().items()),
        )
        .unpivot(list(ROUTE_COLUMNS), list(anomaly_features()), "trait", "value")
    )
    spread = (F.col("p75") - F.col("p25")) / NORMAL_QUARTILE_RANGE
    return (
        exact_percentiles(values, [*ROUTE_COLUMNS, "trait"], "value", (25, 50, 75))
        .filter(F.col("reported") >= MIN_ROUTE_VALUES)
        .select(
            *ROUTE_COLUMNS,
            "trait",
            F.col("p50").alias("centre"),
            spread.alias("spread"),
        )
    )


def score_flights(flights: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each record's anomaly ``score`` and its most anomalous feature as ``reason``.

    The score is that feature's absolute robust z-score against the route baseline, or 0 if no
    feature can be compared. The spread is floored at the median across routes, so that a few
    near-identical flights do not inflate scores. Routes without a baseline fall back to the
    distribution across all routes.
    """
    baselines = checkpoint(baselines)
    quartiles = F.percentile_approx("centre", [0.25, 0.5, 0.75])
    global_baselines = baselines.groupBy("trait").agg(
        quartiles[1].alias("centre"),
        ((quartiles[2] - quartiles[0]) / NORMAL_QUARTILE_RANGE).alias("between_routes"),
        F.greatest(F.percentile_approx("spread", 0.5), F.lit(1.0)).alias(
            "within_route"
        ),
    )
    route_baselines = checkpoint(
        baselines.groupBy(*ROUTE_COLUMNS)
        .pivot("trait", list(anomaly_features()))
        .agg(F.first("centre").alias("centre"), F.first("spread").alias("spread"))
    )

    deviations = {}
    # Safe to collect: one row per feature.
    for baseline in global_baselines.collect():
        centre = F.coalesce(f"{baseline.trait}_centre", F.lit(baseline.centre))
        spread = F.coalesce(
            f"{baseline.trait}_spread",
            F.lit(baseline.between_routes + baseline.within_route),
        )
        spread = F.greatest(spread, F.lit(baseline.within_route))
        deviations[baseline.trait] = (
            F.abs(anomaly_features()[baseline.trait] - centre) / spread
        )
    feature_names = F.lit([None, *deviations]).cast("array<string>")
    max_position = F.array_position("deviations", F.col("score")).cast("int")
    return (
        flights.join(
            measure_size(route_baselines).join_side(), list(ROUTE_COLUMNS), "left"
        )
        .withColumn("deviations", F.array(F.lit(0.0), *deviations.values()))
        .withColumn("score", F.array_max("deviations"))
        .select(
            *flights.columns,
            "score",
            F.element_at(feature_names, max_position).alias("reason"),
        )
    )
