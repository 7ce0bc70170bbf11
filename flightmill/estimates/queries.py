"""Sketch and sampling queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.estimates import sketches
from flightmill.estimates.sampling import stratified_sample
from flightmill.sinks.warehouse import Warehouse
from flightmill.sources import dataset


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per airport and merge them to estimate monthly distinct services."""
    table = Warehouse.scratch(spark).table(sketches.SERVICE_SKETCHES)
    table.replace(sketches.daily_service_sketches(dataset.flights(spark, data_dir)))
    return sketches.estimate_monthly_services(table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail arrival delays for each airline."""
    return sketches.compute_delay_quantiles(dataset.flights(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes with an estimated share of at least 0.001 of all flights."""
    return sketches.find_frequent_routes(dataset.flights(spark, data_dir))


def stratified_flight_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible one percent sample of each airline's flights for spot checks."""
    return stratified_sample(dataset.flights(spark, data_dir), seed=seed)
