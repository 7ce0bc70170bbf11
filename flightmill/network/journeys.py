"""Earliest arrival times from the busiest hub to every other airport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, measure_size, persisted
from flightmill.functions.clock import (
    is_clock_time,
    scheduled_arrival_minute,
    minute_of_day,
)
from flightmill.functions.rows import all_not_null
from flightmill.schema import DATE_COLUMN, ROUTE_COLUMNS


def earliest_arrivals(
    flights: DataFrame, origin: str | None = None, min_layover: int = 45
) -> DataFrame:
    """Return the earliest ``arrival_minute`` per day at each airport reachable from ``origin``.

    An itinerary uses flights from a single date on any airline, with at least ``min_layover``
    minutes between them. The origin defaults to the airport with the most departures.

    All days are processed together. Each iteration expands only the airports whose arrival time
    improved in the previous one, until no arrival time improves.
    """
    valid_flights = flights.filter(
        all_not_null(DATE_COLUMN, *ROUTE_COLUMNS)
        & is_clock_time("departure_time")
        & is_clock_time("arrival_time")
    )
    timetable = valid_flights.groupBy(
        DATE_COLUMN,
        F.col("source_airport").alias("via"),
        F.col("destination_airport").alias("airport"),
        minute_of_day("departure_time").alias("leaves_at"),
    ).agg(
        F.min(scheduled_arrival_minute()).alias("arrival_minute"),
        F.count("*").alias("flights"),
    )

    with persisted(timetable):
        origin_col = F.lit(
            _find_busiest_airport(timetable) if origin is None else origin
        ).cast("string")
        legs = timetable.filter(F.col("airport") != origin_col)
        arrivals = _update_earliest_arrivals(legs.filter(F.col("via") == origin_col))
        while (frontier := measure_size(arrivals.filter("improved"))).row_count:
            ready_times = frontier.join_side().select(
                DATE_COLUMN,
                F.col("airport").alias("via"),
                (F.col("arrival_minute") + min_layover).alias("ready_at"),
            )
            connections = legs.join(ready_times, [DATE_COLUMN, "via"]).filter(
                F.col("leaves_at") >= F.col("ready_at")
            )
            arrivals = _update_earliest_arrivals(connections, arrivals)
    return arrivals.select(
        DATE_COLUMN, origin_col.alias("origin"), "airport", "arrival_minute"
    )


def _find_busiest_airport(timetable: DataFrame) -> str | None:
    departures = timetable.groupBy("via").agg(F.sum("flights").alias("flights"))
    busiest = departures.orderBy(F.desc("flights"), "via").first()
    return busiest.via if busiest else None


def _update_earliest_arrivals(
    new_arrivals: DataFrame, best_arrivals: DataFrame | None = None
) -> DataFrame:
    """Merge in new arrivals, keeping the earliest per day and airport and flagging ``improved``."""
    columns = [DATE_COLUMN, "airport", "arrival_minute"]
    candidates = new_arrivals.select(*columns, F.lit(None).cast("long").alias("before"))
    if best_arrivals is not None:
        previous = best_arrivals.select(
            *columns, F.col("arrival_minute").alias("before")
        )
        candidates = candidates.union(previous)
    earliest = F.min("arrival_minute")
    is_improved = ~earliest.eqNullSafe(F.min("before"))
    return checkpoint(
        candidates.groupBy(DATE_COLUMN, "airport").agg(
            earliest.alias("arrival_minute"), is_improved.alias("improved")
        )
    )
