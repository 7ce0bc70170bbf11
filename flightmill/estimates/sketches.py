"""Distinct counts, quantiles and frequent routes from mergeable summaries of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.functions.dates import month_start
from flightmill.functions.rows import all_not_null
from flightmill.operators.frequent import SKETCH_ERROR, find_frequent_values
from flightmill.operators.percentiles import exact_percentiles
from flightmill.schema import DATE_COLUMN, ROUTE_COLUMNS, select_flight_fields
from flightmill.sinks.warehouse import TableSpec

SERVICE_KEYS = ("airline_code", "flight_num")
SERVICE_SKETCHES = TableSpec(
    "daily_service_sketches",
    select_flight_fields("source_airport", DATE_COLUMN).add("sketch", "binary"),
)

# 2^14 registers: at most 16 KB per sketch, with a standard error under one percent.
SKETCH_BITS = 14


def daily_service_sketches(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of (airline, flight number) pairs per origin airport and day."""
    return (
        flights.filter(all_not_null("source_airport", DATE_COLUMN, *SERVICE_KEYS))
        .groupBy("source_airport", DATE_COLUMN)
        .agg(F.hll_sketch_agg(F.xxhash64(*SERVICE_KEYS), SKETCH_BITS).alias("sketch"))
    )


def estimate_monthly_services(daily_sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct ``services`` per airport and month."""
    return daily_sketches.groupBy(
        "source_airport", month_start(DATE_COLUMN).alias("month_start")
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("services"))


def compute_delay_quantiles(
    flights: DataFrame, levels: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute each airline's arrival ``delay`` at each percentile ``level``.

    Delays are whole minutes, so their histogram is a mergeable summary that gives exact results.
    """
    delay_by_level = F.map_from_arrays(
        F.lit(list(levels)), F.array(*(f"p{level}" for level in levels))
    )
    return (
        exact_percentiles(flights, ["airline_code"], "arrival_delay", levels)
        .select("*", F.explode(delay_by_level).alias("level", "delay"))
        .select("airline_code", "level", "reported", "delay")
    )


def find_frequent_routes(flights: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all routes that account for at least ``min_share`` of flights.

    False positives are possible, but none has a share below ``min_share / 2``.
    ``estimated_flights`` never undercounts, and overcounts by at most ``min_share / 3`` of the
    total.
    """
    sketch_capacity = math.ceil(3 * SKETCH_ERROR / min_share)
    # Prefix the key with the origin's length, since an airport code may contain any separator.
    route_key = F.concat(
        F.length(ROUTE_COLUMNS[0]).cast("string"), F.lit(":"), *ROUTE_COLUMNS
    )
    origin_length = F.substring_index("item", ":", 1)
    airport_codes = F.substr("item", F.length(origin_length) + 2)
    return (
        find_frequent_values(
            flights.filter(all_not_null(*ROUTE_COLUMNS)), route_key, sketch_capacity
        )
        .filter(F.col("count") / F.col("total") >= min_share)
        .select(
            F.left(airport_codes, origin_length.cast("int")).alias(ROUTE_COLUMNS[0]),
            F.substr(airport_codes, origin_length.cast("int") + 1).alias(
                ROUTE_COLUMNS[1]
            ),
            F.col("count").alias("estimated_flights"),
        )
    )
