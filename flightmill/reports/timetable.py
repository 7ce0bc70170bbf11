"""Airport timetable reports, aggregated per minute to avoid self-joining flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.functions.clock import (
    MINUTES_PER_DAY,
    clock_time,
    is_clock_time,
    scheduled_arrival_minute,
    minute_of_day,
)
from flightmill.functions.rows import all_not_null, hash_partitioned_window
from flightmill.schema import CODE_COLUMNS, DATE_COLUMN


def find_peak_hours(flights: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find the earliest time window with the most departures for each airport and day."""
    group_keys = ["source_airport", DATE_COLUMN]
    window = (
        hash_partitioned_window(group_keys)
        .orderBy("minute")
        .rangeBetween(0, window_minutes - 1)
    )
    peak_sort_key = F.col("in_span") * MINUTES_PER_DAY - F.col("minute")
    return (
        flights.filter(all_not_null(*group_keys) & is_clock_time("departure_time"))
        .groupBy(*group_keys, minute_of_day("departure_time").alias("minute"))
        .count()
        .withColumn("in_span", F.sum("count").over(window))
        .groupBy(*group_keys)
        .agg(
            clock_time(F.max_by("minute", peak_sort_key)).alias("peak_start"),
            F.max("in_span").alias("peak_departures"),
            F.sum("count").alias("day_departures"),
        )
    )


def count_connections(
    flights: DataFrame, min_wait: int = 45, max_wait: int = 180
) -> DataFrame:
    """Count same-airline connections by airport, airline and arrival date.

    An arrival connects to departures ``min_wait`` to ``max_wait`` minutes later, excluding return
    flights to its origin. Both departure counts are differences of running totals, which avoids a
    self-join and limits each window partition to one row per minute, even at a hub.
    """
    if not 0 <= min_wait <= max_wait <= MINUTES_PER_DAY:
        raise ValueError(
            "the waits must be in order and lie between 0 minutes and a day"
        )
    group_keys = ["airport", "airline_code", "arrival_date"]
    by_other_airport = (
        _build_flight_events(flights, max_wait)
        .groupBy(*group_keys, "minute", "other")
        .agg(
            F.count_if("lands").alias("arrivals"),
            F.count_if(~F.col("lands")).alias("departures"),
        )
        .withColumn(
            "back",
            _count_departures_in_window([*group_keys, "other"], min_wait, max_wait),
        )
    )
    by_minute = by_other_airport.groupBy(*group_keys, "minute").agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum("departures").alias("departures"),
        F.sum(F.col("arrivals") * F.col("back")).alias("returns"),
        F.max("back").alias("most_back"),
        F.max_by("arrivals", "back").alias("arrivals_with_most_back"),
    )
    # An arrival has no connection if every departure in its window returns to its origin.
    # This can be true for at most one origin.
    has_only_returns = F.col("most_back") == F.col("in_reach")
    unconnected_arrivals = F.when(
        has_only_returns, F.col("arrivals_with_most_back")
    ).otherwise(0)
    return (
        by_minute.withColumn(
            "in_reach", _count_departures_in_window(group_keys, min_wait, max_wait)
        )
        .filter(F.col("in_reach") > 0)
        .groupBy(*group_keys)
        .agg(
            F.sum(F.col("arrivals") * F.col("in_reach") - F.col("returns")).alias(
                "connections"
            ),
            F.sum(F.col("arrivals") - unconnected_arrivals).alias("connected_arrivals"),
        )
        .filter(F.col("connections") > 0)
    )


def _count_departures_in_window(
    keys: list[str], min_wait: int, max_wait: int
) -> Column:
    """Count departures in each row's group ``min_wait`` to ``max_wait`` minutes after the row."""
    window = hash_partitioned_window(keys).orderBy("minute")

    def count_up_to(offset: int) -> Column:
        total = F.sum("departures").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(total, F.lit(0))

    return count_up_to(max_wait) - count_up_to(min_wait - 1)


def _build_flight_events(flights: DataFrame, max_wait: int) -> DataFrame:
    """Explode each flight into arrival and departure events.

    ``airport`` is where the event occurs and ``other`` is the opposite end of the route. Departures
    shortly after midnight are also emitted for the previous day, so its arrivals can connect.
    """

    def build_event(is_arrival: bool, day_offset: Column | int) -> Column:
        endpoint, other_endpoint = (
            ("destination", "source") if is_arrival else ("source", "destination")
        )
        minute = F.col("lands_at" if is_arrival else "leaves_at")
        return F.struct(
            F.col(f"{endpoint}_airport").alias("airport"),
            F.col(f"{other_endpoint}_airport").alias("other"),
            F.date_add(DATE_COLUMN, day_offset).alias("arrival_date"),
            (minute - day_offset * MINUTES_PER_DAY).alias("minute"),
            F.lit(is_arrival).alias("lands"),
        )

    overnight_offset = (F.col("lands_at") >= MINUTES_PER_DAY).cast("int")
    events = F.array(
        build_event(True, overnight_offset),
        build_event(False, 0),
        build_event(False, -1),
    )
    return (
        flights.filter(all_not_null(DATE_COLUMN, *CODE_COLUMNS))
        .filter(is_clock_time("departure_time") & is_clock_time("arrival_time"))
        .withColumns(
            {
                "leaves_at": minute_of_day("departure_time"),
                "lands_at": scheduled_arrival_minute(),
            }
        )
        .select("airline_code", F.inline(events))
        .filter(F.col("minute") < MINUTES_PER_DAY + max_wait)
    )
