"""Restatement history of published counts, used to reconcile past reports with corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, measure_size
from flightmill.operators.counts import AIRLINE_DAY_KEYS
from flightmill.operators.versions import version_history


def compute_airline_count_restatements(
    flights: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute each daily airline count before and after every date on which it was restated.

    An original row is valid until the first correction to its id; a corrected version is valid
    from ``valid_from`` to ``valid_to``. Each period contributes +1 at its start and -1 at its end,
    so a running total of the deltas gives the point-in-time count without recounting per day.
    """
    keyed_changes = changes.filter(F.col("id").isNotNull())
    first_changes = checkpoint(
        keyed_changes.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    )
    originals = flights.join(measure_size(first_changes).join_side(), "id", "left")
    periods = originals.unionByName(version_history(changes), allowMissingColumns=True)

    def delta_at(time_column: str, delta: int) -> Column:
        return F.struct(
            F.to_date(time_column).alias("restated_on"), F.lit(delta).alias("step")
        )

    # Original rows have a null valid_from, which sorts first and seeds the running total.
    deltas = F.array(
        delta_at("valid_from", 1),
        F.when(F.isnotnull("valid_to"), delta_at("valid_to", -1)),
    )
    running_total = F.sum("step").over(
        Window.partitionBy(*AIRLINE_DAY_KEYS).orderBy("restated_on")
    )
    return (
        periods.select(*AIRLINE_DAY_KEYS, F.inline(deltas))
        .groupBy(*AIRLINE_DAY_KEYS, "restated_on")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "count_before": running_total - F.col("step"),
                "count_after": running_total,
            }
        )
        .filter(F.isnotnull("restated_on") & (F.col("step") != 0))
        .drop("step")
    )
