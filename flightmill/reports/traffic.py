"""Flight volume reports by day, airline, airport, route and region.

Each report aggregates before any join or window function. Partial aggregation before the shuffle
avoids skew from hub airports, and windows operate on aggregated rows, never individual flights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.execution import checkpoint
from flightmill.functions.dates import month_start
from flightmill.functions.rows import all_not_null
from flightmill.operators.counts import airline_counts, route_counts
from flightmill.schema import CODE_COLUMNS, DATE_COLUMN, ROUTE_COLUMNS

ROLLUP_LEVELS = {
    "day_airline": ["month_start", DATE_COLUMN, "airline_code"],
    "month_airline": ["month_start", "airline_code"],
    "month": ["month_start"],
    "airline": ["airline_code"],
    "total": [],
}


def rollup(flights: DataFrame) -> DataFrame:
    """Count flights at all ``ROLLUP_LEVELS``; ``level`` distinguishes subtotals from null keys."""
    columns = ROLLUP_LEVELS["day_airline"]
    grouped_flags = F.array(*(F.grouping(column) == 0 for column in columns))
    level = F.coalesce(
        *(
            F.when(
                grouped_flags == F.lit([column in grouping_set for column in columns]),
                name,
            )
            for name, grouping_set in ROLLUP_LEVELS.items()
        )
    )
    return (
        airline_counts(flights)
        .withColumn("month_start", month_start(DATE_COLUMN))
        .groupingSets(list(ROLLUP_LEVELS.values()), *columns)
        .agg(level.alias("level"), F.sum("count").alias("flight_count"))
        .select("level", *columns, "flight_count")
    )


def compute_airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Count ``departures``, ``arrivals`` and distinct ``destinations`` per airport and day."""
    is_origin = F.col("end") == 0
    return (
        route_counts(flights)
        .select("*", F.posexplode(F.array(*ROUTE_COLUMNS)).alias("end", "airport"))
        .filter(F.col("airport").isNotNull())
        .groupBy(DATE_COLUMN, "airport")
        .agg(
            _count_where(is_origin).alias("departures"),
            _count_where(~is_origin).alias("arrivals"),
            F.count_if(is_origin & all_not_null("destination_airport")).alias(
                "destinations"
            ),
        )
    )


def find_busiest_routes(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` routes by flights, breaking ties by origin, then destination."""
    rank_window = Window.partitionBy(DATE_COLUMN).orderBy(
        F.desc("count"), *ROUTE_COLUMNS
    )
    return (
        route_counts(flights.filter(all_not_null(DATE_COLUMN, *ROUTE_COLUMNS)))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            DATE_COLUMN,
            "position",
            *ROUTE_COLUMNS,
            F.col("count").alias("flight_count"),
        )
    )


def compute_rolling_weekly_totals(flights: DataFrame) -> DataFrame:
    """Compute daily counts, rolling seven-day totals and week-over-week growth per airline."""
    airline_window = Window.partitionBy("airline_code").orderBy(
        F.unix_date(DATE_COLUMN)
    )

    def rolling_sum(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("count").over(airline_window.rangeBetween(start, end)), F.lit(0)
        )

    return (
        airline_counts(flights.filter(all_not_null(DATE_COLUMN)))
        .select(
            "airline_code",
            DATE_COLUMN,
            F.col("count").alias("flight_count"),
            rolling_sum(-6, 0).alias("week_count"),
            rolling_sum(-13, -7).alias("previous_week_count"),
        )
        .withColumn("growth", F.try_divide("week_count", "previous_week_count") - 1)
    )


def compute_market_shares(flights: DataFrame) -> DataFrame:
    """Compute each airline's ``share`` of the flights between two airports, in either direction.

    ``concentration`` is the Herfindahl-Hirschman index (sum of squared shares): 1 for a monopoly.
    """
    market_window = Window.partitionBy("airport_a", "airport_b")
    return (
        flights.filter(
            all_not_null("airline_code")
            & (F.col(ROUTE_COLUMNS[0]) != F.col(ROUTE_COLUMNS[1]))
        )
        .withColumns(
            {
                "airport_a": F.least(*ROUTE_COLUMNS),
                "airport_b": F.greatest(*ROUTE_COLUMNS),
            }
        )
        .groupBy("airport_a", "airport_b", "airline_code")
        .agg(F.count("*").alias("flight_count"))
        .withColumn(
            "share", F.col("flight_count") / F.sum("flight_count").over(market_window)
        )
        .withColumn(
            "concentration", F.sum(F.col("share") * F.col("share")).over(market_window)
        )
    )


def find_service_periods(flights: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Find periods when an airline operated a route with no gap longer than ``max_gap_days``."""
    route_window = Window.partitionBy(*CODE_COLUMNS).orderBy(DATE_COLUMN)
    return (
        flights.filter(all_not_null(DATE_COLUMN, *CODE_COLUMNS))
        .groupBy(*CODE_COLUMNS, DATE_COLUMN)
        .count()
        .withColumn(
            "resumes",
            F.datediff(DATE_COLUMN, F.lag(DATE_COLUMN).over(route_window))
            > max_gap_days,
        )
        .withColumn("spell", F.count_if("resumes").over(route_window))
        .groupBy(*CODE_COLUMNS, "spell")
        .agg(
            F.min(DATE_COLUMN).alias("first_day"),
            F.max(DATE_COLUMN).alias("last_day"),
            F.count("*").alias("days_flown"),
            F.sum("count").alias("flight_count"),
        )
        .drop("spell")
    )


def detect_volume_drops(
    flights: DataFrame, lookback_weeks: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Find days when an airport's departures fell below ``threshold`` times its baseline.

    The baseline (``usual``) is the mean for the same weekday over the previous ``lookback_weeks``;
    each of those days must have had departures. Each daily count is exploded to the later dates
    whose baseline includes it, so days with no flights are also detected.
    """
    group_keys = ["source_airport", DATE_COLUMN]
    daily_counts = checkpoint(
        flights.filter(all_not_null(*group_keys)).groupBy(*group_keys).count()
    )
    max_date = daily_counts.agg(F.max(DATE_COLUMN)).scalar()
    is_prior_week = F.col("weeks_ago") > 0
    return (
        daily_counts.withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks)))
        )
        .groupBy(
            "source_airport",
            F.date_add(DATE_COLUMN, F.col("weeks_ago") * 7).alias(DATE_COLUMN),
        )
        .agg(
            _count_where(~is_prior_week).alias("departures"),
            (_count_where(is_prior_week) / lookback_weeks).alias("usual"),
            F.count_if(is_prior_week).alias("weeks_flown"),
        )
        .filter(F.col("weeks_flown") == lookback_weeks)
        .filter(
            (F.col("departures") < F.col("usual") * threshold)
            & (F.col(DATE_COLUMN) <= max_date)
        )
        .drop("weeks_flown")
    )


def compute_area_flows(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute monthly flight counts and mean distance by airline (code and name) and area pair.

    Only positive distances are included in the mean.
    """

    def build_area_lookup(endpoint: str) -> DataFrame:
        return airports.select(
            F.col("airport_code").alias(f"{endpoint}_airport"),
            F.col("area").alias(f"{endpoint}_area"),
        )

    distance = F.when(F.col("distance") > 0, F.col("distance").cast("double"))
    return (
        flights.groupBy(month_start(DATE_COLUMN).alias("month_start"), *CODE_COLUMNS)
        .agg(
            F.count("*").alias("count"),
            F.sum(distance).alias("miles"),
            F.count(distance).alias("measured"),
        )
        .join(build_area_lookup("source"), "source_airport", "left")
        .join(build_area_lookup("destination"), "destination_airport", "left")
        .join(airlines, "airline_code", "left")
        .groupBy(
            "month_start",
            "airline_code",
            "source_area",
            "destination_area",
            "airline_name",
        )
        .agg(
            F.sum("count").alias("flight_count"),
            F.try_divide(F.sum("miles"), F.sum("measured")).alias("mean_distance"),
        )
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
