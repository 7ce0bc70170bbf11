"""All-pairs shortest paths between airports, computed with iterative joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, measure_size, ensure_min_parallelism
from flightmill.schema import CODE_COLUMNS, ROUTE_COLUMNS

SOURCE, DESTINATION = ROUTE_COLUMNS

# Up to this frontier size, joining with all known paths costs less than the iterations it saves.
SMALL_PATH_COUNT = 100_000


def fewest_legs(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the fewest ``legs`` between the listed airports that each listed airline connects."""
    edges = _filter_to_listed_airports(
        checkpoint(flights.select(*CODE_COLUMNS).distinct()), airports
    )
    edges = edges.join(airlines, "airline_code", "left_semi").withColumn(
        "length", F.lit(1)
    )
    return shortest_paths(edges, ["airline_code"]).drop("length")


def shortest_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the minimum ``total_distance`` between listed airports, with ties broken by ``legs``.

    A route's length is the minimum positive distance recorded for it.
    """
    routes = flights.filter(F.col("distance") > 0).groupBy(*ROUTE_COLUMNS)
    edges = _filter_to_listed_airports(
        checkpoint(routes.agg(F.min("distance").alias("length"))), airports
    )
    return shortest_paths(edges).withColumnRenamed("length", "total_distance")


def shortest_paths(
    edges: DataFrame,
    group_keys: Sequence[str] = (),
    doubling_threshold: int = SMALL_PATH_COUNT,
) -> DataFrame:
    """Compute all-pairs shortest paths within each group, minimizing ``length``, then ``legs``.

    ``edges`` must have one row per ``group_keys`` value and route, with a positive ``length``.

    Once all shortest paths of up to ``depth`` legs are known, each longer one starts with a
    shortest path of exactly ``depth`` legs, so only that frontier is extended. A large frontier is
    extended by one edge. A frontier no larger than ``doubling_threshold`` or the edge count is
    extended by all known paths, which doubles the depth, so long chains take only a few iterations.
    """
    keys = [*group_keys, *ROUTE_COLUMNS]
    endpoints_differ = F.col(SOURCE) != F.col(DESTINATION)
    edges = checkpoint(edges.filter(endpoints_differ))
    cost, radix = _encode_edge_cost(edges)
    best_paths = edges.select(*keys, cost.alias("cost"))
    legs = F.col("cost") % radix
    direct_paths = frontier = measure_size(best_paths)
    depth = 1
    while frontier.row_count:
        if frontier.row_count <= max(direct_paths.row_count, doubling_threshold):
            extended = _extend_paths(
                frontier.join_side(),
                ensure_min_parallelism(best_paths, DESTINATION),
                group_keys,
            )
            depth *= 2
        else:
            extended = _extend_paths(
                ensure_min_parallelism(frontier.rows, SOURCE),
                direct_paths.join_side(),
                group_keys,
            )
            depth += 1
        candidates = best_paths.unionByName(extended.filter(endpoints_differ))
        best_paths = checkpoint(
            candidates.groupBy(*keys).agg(F.min("cost").alias("cost"))
        )
        frontier = measure_size(best_paths.filter(legs == depth))
    length = F.call_function("div", F.col("cost"), F.lit(radix))
    return best_paths.select(
        *keys, length.alias("length"), legs.cast("int").alias("legs")
    )


def _encode_edge_cost(edges: DataFrame) -> tuple[Column, int]:
    """Encode length and legs as ``length * radix + legs`` and return that cost and the radix.

    The minimum of a number can use hash aggregation, whereas a struct would require a sort.
    """
    edge_count, max_length = edges.agg(F.count("*"), F.max("length")).first()
    # A shortest path never repeats an edge, and a candidate concatenates two shortest paths.
    radix = 2 * edge_count + 1
    fits_long = ((max_length or 0) + 1) * radix * radix < 2**63
    return (
        F.col("length").cast("long" if fits_long else "decimal(38)") * radix + 1,
        radix,
    )


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    prefixes = prefixes.withColumnRenamed(DESTINATION, "via")
    suffixes = suffixes.withColumnsRenamed({SOURCE: "via", "cost": "onward_cost"})
    cost = F.col("cost") + F.col("onward_cost")
    return prefixes.join(suffixes, [*group_keys, "via"]).select(
        *group_keys, *ROUTE_COLUMNS, cost.alias("cost")
    )


def _filter_to_listed_airports(edges: DataFrame, airports: DataFrame) -> DataFrame:
    for endpoint in ROUTE_COLUMNS:
        edges = edges.join(
            airports.select(F.col("airport_code").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    return edges
