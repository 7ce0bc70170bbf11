"""Reports on flight delays and their propagation between legs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.functions.clock import hour_of_day, is_clock_time, is_late
from flightmill.functions.rows import all_not_null
from flightmill.operators.percentiles import exact_percentiles
from flightmill.operators.sequences import add_sequence_columns
from flightmill.schema import DATE_COLUMN, ROUTE_COLUMNS


def compute_punctuality(flights: DataFrame) -> DataFrame:
    """Compute daily flight counts, late arrivals and mean delays per airline."""
    reported_count = F.count("arrival_delay")
    late_count = F.count_if(is_late("arrival_delay"))
    return flights.groupBy(DATE_COLUMN, "airline_code").agg(
        F.count("*").alias("flight_count"),
        reported_count.alias("reported"),
        late_count.alias("late"),
        F.try_divide(late_count, reported_count).alias("late_share"),
        F.avg("departure_delay").alias("mean_departure_delay"),
        F.avg("arrival_delay").alias("mean_arrival_delay"),
    )


def compute_route_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles per route."""
    return exact_percentiles(flights, ROUTE_COLUMNS, "arrival_delay", percentiles)


def compute_hourly_delays(flights: DataFrame) -> DataFrame:
    """Compute departure counts and delays per airport and hour of day."""
    departures = F.col("departures")
    total_departures = F.sum(departures).over(Window.partitionBy("source_airport"))
    return (
        flights.filter(is_clock_time("departure_time"))
        .groupBy(
            "source_airport", hour_of_day("departure_time").alias("departure_hour")
        )
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_late("departure_delay")).alias("delayed"),
            F.avg("departure_delay").alias("mean_delay"),
        )
        .withColumn("traffic_share", departures / total_departures)
    )


def compute_delay_carryover(flights: DataFrame) -> DataFrame:
    """Correlate each leg's arrival delay with the next leg's departure delay, per airline.

    Consecutive distinct legs are paired if they share a flight number and date, and the second
    departs from the first's destination. ``correlation`` is null if either delay is constant.
    """
    partition_columns = ["airline_code", "flight_num", DATE_COLUMN]
    leg_columns = ["departure_time", *ROUTE_COLUMNS, "departure_delay", "arrival_delay"]
    legs = flights.filter(
        all_not_null(*partition_columns, *ROUTE_COLUMNS)
        & is_clock_time("departure_time")
    )
    stddev_product = _spread("delay_in") * _spread("delay_out")
    return (
        add_sequence_columns(
            legs.select(*partition_columns, *leg_columns),
            partition_columns,
            leg_columns,
        )
        .filter(F.col("next.source_airport") == F.col("destination_airport"))
        .select(
            "airline_code",
            F.col("arrival_delay").alias("delay_in"),
            F.col("next.departure_delay").alias("delay_out"),
        )
        .filter(all_not_null("delay_in", "delay_out"))
        .groupBy("airline_code")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(is_late("delay_in")).alias("late_in"),
            F.count_if(is_late("delay_in") & is_late("delay_out")).alias("late_both"),
            F.try_divide(F.covar_pop("delay_in", "delay_out"), stddev_product).alias(
                "correlation"
            ),
        )
    )


def _spread(column: str) -> Column:
    """Return the population standard deviation, or null if the column is constant.

    Floating-point error could otherwise give a constant column a small positive value.
    """
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column))
