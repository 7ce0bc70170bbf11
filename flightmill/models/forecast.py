"""Forecasting of daily flight volume per airline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.execution import checkpoint
from flightmill.functions.rows import all_not_null
from flightmill.operators.counts import airline_counts
from flightmill.schema import DATE_COLUMN

# The level is estimated from recent days; trend and weekday seasonality use the full history.
RECENT_DAYS = 28
HALF_LIFE_DAYS = 28.0

# Flight count at which an airline's own weekday seasonality has the same weight as the global one.
SEASONALITY_PRIOR_FLIGHTS = 3000


def forecast_volumes(
    flights: DataFrame,
    cutoff: str,
    horizon: int = 14,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts per airline for ``horizon`` days from ``cutoff``.

    Trains on all earlier days, with weights that decay by half every ``half_life`` days. Only
    recently active airlines are forecast. The forecast is the recent level plus a linear trend,
    multiplied by a weekday factor. Noisy trends are shrunk towards zero.
    """
    cutoff_date = F.lit(cutoff).cast("date")
    daily = _daily_counts(flights, cutoff_date, horizon)
    history = _clip_outliers(daily.filter(F.col("day") < 0))
    history = checkpoint(
        history.withColumn("weight", F.pow(2.0, F.col("day") / half_life))
    )
    is_recent = F.col("day").between(-RECENT_DAYS, -1) & (F.col("count") > 0)
    factors = _weekday_factors(history)
    trends = _fit_trends(history.join(factors, ["airline_code", "weekday"]))

    days_from_level = F.col("day") + (RECENT_DAYS + 1) / 2
    mean = (F.col("level") + F.col("slope") * days_from_level) * F.col("factor")
    # Approximate the Poisson median for that mean, since the median minimizes absolute error.
    median = F.greatest(F.floor(mean + 1 / 3), F.lit(0)).cast("double")
    return (
        daily.filter(F.col("day") >= 0)
        .join(daily.filter(is_recent), "airline_code", "left_semi")
        .join(factors, ["airline_code", "weekday"])
        .join(trends, "airline_code")
        .select(
            "airline_code",
            F.date_add(cutoff_date, "day").alias(DATE_COLUMN),
            F.col("count").alias("actual"),
            median.alias("forecast"),
        )
    )


def _daily_counts(flights: DataFrame, cutoff_date: Column, horizon: int) -> DataFrame:
    """Return the zero-filled flight ``count`` per airline and ``day`` offset from the cutoff.

    Days before the recent window with no flights from any airline are treated as missing data, so
    that a few records with a wrong year do not add months of zeros to the history.
    """
    in_range = F.col(DATE_COLUMN) < cutoff_date + horizon
    counts = checkpoint(
        airline_counts(flights.filter(all_not_null("airline_code") & in_range)).select(
            "airline_code", F.datediff(DATE_COLUMN, cutoff_date).alias("day"), "count"
        )
    )
    observed_days = counts.agg(F.collect_set("day")).scalar()
    recent_and_forecast_days = F.sequence(F.lit(-RECENT_DAYS), F.lit(horizon - 1))
    days = F.explode(F.array_union(observed_days, recent_and_forecast_days)).alias(
        "day"
    )
    return checkpoint(
        counts.select("airline_code")
        .distinct()
        .select("airline_code", days)
        .join(counts, ["airline_code", "day"], "left")
        .fillna(0, "count")
        .withColumn("weekday", F.pmod("day", F.lit(7)))
    )


def _clip_outliers(history: DataFrame) -> DataFrame:
    """Clip each count to a band around the centred rolling median for its weekday.

    This keeps a closure, or a backlog recorded on one date, from distorting seasonality or trend.
    """
    window = (
        Window.partitionBy("airline_code", "weekday")
        .orderBy("day")
        .rangeBetween(-14, 14)
    )
    median = F.percentile("count", 0.5).over(window)
    margin = median / 4 + 3 * F.sqrt(median + 1)
    return history.withColumn(
        "count", F.greatest(median - margin, F.least("count", median + margin))
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute weekday factors per airline, shrunk towards the global ones for small airlines."""
    # Give every weekday the same total weight, regardless of where the history starts and ends.
    weight_sum = F.sum("weight")
    target_weight = weight_sum.over(Window.partitionBy("airline_code")) / 7
    scale = target_weight / weight_sum.over(
        Window.partitionBy("airline_code", "weekday")
    )
    history = history.withColumn("weighted", F.col("count") * F.col("weight") * scale)
    weighted_count = F.sum("weighted")
    global_total = history.agg(weighted_count).scalar()
    global_counts = history.groupBy("weekday").agg(weighted_count.alias("common"))
    global_share = (F.col("common") + 1) / (global_total + 7)
    airline_total = F.sum("own").over(Window.partitionBy("airline_code"))
    share = (F.col("own") + SEASONALITY_PRIOR_FLIGHTS * global_share) / (
        airline_total + SEASONALITY_PRIOR_FLIGHTS
    )
    return (
        history.groupBy("airline_code", "weekday")
        .agg(weighted_count.alias("own"))
        .join(global_counts, "weekday")
        .select("airline_code", "weekday", (7 * share).alias("factor"))
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Estimate each airline's recent daily ``level`` and trend ``slope``.

    The slope is shrunk by t^2 / (t^2 + 4), where t is its t-statistic.
    """
    day = F.col("day")
    weight = F.col("weight")
    deseasonalized = F.col("count") / F.col("factor")

    def covariance(a: Column, b: Column) -> Column:
        return F.sum(weight * a * b) - F.sum(weight * a) * F.sum(weight * b) / F.sum(
            weight
        )

    raw_slope = covariance(day, deseasonalized) / covariance(day, day)
    ss_explained = raw_slope * covariance(day, deseasonalized)
    ss_residual = F.greatest(
        covariance(deseasonalized, deseasonalized) - ss_explained, F.lit(1e-9)
    )
    signal = ss_explained * (F.sum(weight) ** 2 / F.sum(weight**2) - 2)
    slope = raw_slope * signal / (signal + 4 * ss_residual)
    level = F.avg(F.when(F.col("day") >= -RECENT_DAYS, F.col("count")))
    return history.groupBy("airline_code").agg(
        level.alias("level"), slope.alias("slope")
    )
