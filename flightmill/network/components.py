"""Connected components of the route network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmill import storage
from flightmill.execution import (
    SizedDataFrame,
    checkpoint,
    preserve_partitioning,
    measure_size,
)
from flightmill.functions.rows import all_not_null
from flightmill.schema import DATE_COLUMN, ROUTE_COLUMNS


def find_connected_components(
    flights: DataFrame, network_keys: Sequence[str] = ("airline_code", DATE_COLUMN)
) -> DataFrame:
    """Label each network's airports with their ``component`` (its minimum code) and its size.

    The graph is treated as undirected. Each iteration contracts every airport into its
    highest-degree neighbour and drops the resulting self-loops. A hub and its spokes collapse in
    one iteration and a chain shrinks by a constant fraction, so few iterations are needed, each on
    a much smaller graph.
    """
    spark = flights.sparkSession
    with storage.staging_folder(spark, storage.get_shared_root(spark)) as staging_dir:
        contractions = _contract_graph(
            flights.filter(all_not_null(*network_keys, *ROUTE_COLUMNS)),
            network_keys,
            staging_dir,
        )

    members = contractions.pop().rows
    for leaders in reversed(contractions):
        final_leaders = members.withColumnRenamed("leader", "last").withColumnRenamed(
            "airport", "leader"
        )
        members = leaders.rows.join(
            final_leaders, [*network_keys, "leader"], "left"
        ).select(*network_keys, "airport", F.coalesce("last", "leader").alias("leader"))
    component_window = Window.partitionBy(*network_keys, "leader")
    return members.select(
        *network_keys,
        "airport",
        F.min("airport").over(component_window).alias("component"),
        F.count("*").over(component_window).alias("component_size"),
    )


def _contract_graph(
    routes: DataFrame, network_keys: Sequence[str], staging_dir: str
) -> list[SizedDataFrame]:
    """Contract until no edges remain, and return each iteration's ``leader`` per ``airport``.

    Edges are written to Parquet because a checkpoint would inherit its plan's size estimate. Each
    iteration cubes that estimate, until query planning takes longer than execution.
    """
    contractions = []
    while True:
        edges = routes.select(
            *network_keys,
            F.least(*ROUTE_COLUMNS).alias("a"),
            F.greatest(*ROUTE_COLUMNS).alias("b"),
        )
        path = f"{staging_dir}/links-{len(contractions)}"
        edges.distinct().write.parquet(path)
        edges = preserve_partitioning(
            routes.sparkSession.read.schema(edges.schema).parquet(path)
        )
        if contractions and edges.isEmpty():
            return contractions
        leaders = measure_size(
            _select_leaders(edges, network_keys, seed=len(contractions))
        )
        contractions.append(leaders)
        for endpoint_col, leader_col in zip(("a", "b"), ROUTE_COLUMNS):
            leader_lookup = leaders.join_side().withColumnsRenamed(
                {"airport": endpoint_col, "leader": leader_col}
            )
            edges = edges.join(leader_lookup, [*network_keys, endpoint_col])
        routes = edges.filter(F.col(ROUTE_COLUMNS[0]) != F.col(ROUTE_COLUMNS[1]))


def _select_leaders(
    edges: DataFrame, network_keys: Sequence[str], seed: int
) -> DataFrame:
    """Map each airport to the highest-degree vertex among itself and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("a").alias("candidate"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("candidate"), F.col("a").alias("neighbour")),
    )
    degree = F.count("*").over(Window.partitionBy(*network_keys, "candidate"))
    # Break ties with a hash reseeded each iteration. Breaking them by airport code would shrink a
    # sorted chain by only one vertex per iteration.
    priority = F.shiftleft(degree, 32) + F.hash("candidate", F.lit(seed))
    return checkpoint(
        edges.select(*network_keys, F.inline(both_directions))
        .withColumn("standing", priority)
        .withColumn("airport", F.explode(F.array("candidate", "neighbour")))
        .groupBy(*network_keys, "airport")
        .agg(F.max_by("candidate", "standing").alias("leader"))
    )
