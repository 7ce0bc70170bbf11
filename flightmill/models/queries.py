"""Queries that train and apply models on a dataset folder. Training uses days before ``cutoff``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmill import storage
from flightmill.functions.clock import is_late
from flightmill.functions.rows import all_not_null
from flightmill.models import anomalies, clusters, delays
from flightmill.models.airtime import impute_airtimes
from flightmill.models.forecast import forecast_volumes
from flightmill.schema import DATE_COLUMN
from flightmill.sources import dataset

DEFAULT_CUTOFF = "2020-02-24"


def arrival_delay_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train, save and reload the arrival delay model, then score flights from the cutoff on."""
    has_delays = all_not_null("departure_delay", "arrival_delay")
    flights = dataset.flights(spark, data_dir).filter(has_delays)
    model_dir = storage.new_folder(spark, "delay-model")
    delays.train_delay_model(flights.filter(F.col(DATE_COLUMN) < cutoff), model_dir)
    return delays.predict_delays(
        flights.filter(F.col(DATE_COLUMN) >= cutoff), model_dir
    ).select(
        "id",
        "airline_code",
        DATE_COLUMN,
        "departure_delay",
        "arrival_delay",
        "predicted_delay",
    )


def late_arrival_risk(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train, save and reload the late arrival model, then score flights from the cutoff on."""
    flights = dataset.flights(spark, data_dir).filter(all_not_null("arrival_delay"))
    model_dir = storage.new_folder(spark, "risk-model")
    delays.train_risk_model(flights.filter(F.col(DATE_COLUMN) < cutoff), model_dir)
    return delays.predict_risks(
        flights.filter(F.col(DATE_COLUMN) >= cutoff), model_dir
    ).select(
        "id",
        "airline_code",
        DATE_COLUMN,
        is_late("arrival_delay").alias("is_late"),
        "risk",
    )


def airtime_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing airtimes for completed flights."""
    return impute_airtimes(dataset.flights(spark, data_dir))


IMPUTED_AIRTIMES_SQL = """
WITH used AS (
  SELECT *, CASE WHEN airtime > 0 THEN distance END AS known_distance
  FROM flight_records
  WHERE distance BETWEEN 1 AND 12500),
lines AS (
  SELECT airline_code, grouping(airline_code) = 1 AS overall,
         regr_intercept(airtime, known_distance) AS intercept,
         regr_slope(airtime, known_distance) AS slope
  FROM used
  GROUP BY ROLLUP (airline_code)
  HAVING count(DISTINCT known_distance) > 1)
SELECT id, used.airline_code, flight_date, distance,
       coalesce(own.intercept + own.slope * distance, common.intercept + common.slope * distance)
         AS estimated_airtime
FROM used
LEFT JOIN lines AS own ON own.airline_code = used.airline_code
LEFT JOIN lines AS common ON common.overall
WHERE airtime IS NULL AND arrival_delay IS NOT NULL
"""


def airline_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily flights per airline for the two weeks from the cutoff."""
    return forecast_volumes(dataset.flights(spark, data_dir), cutoff)


def airport_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into five clusters by their distribution of departure times."""
    flights = dataset.flights(spark, data_dir)
    airports = dataset.airports(spark, data_dir)
    return clusters.cluster_profiles(
        clusters.build_departure_profiles(flights, airports)
    )


def unusual_flight_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its anomaly score for its route and its most anomalous feature."""
    flights = dataset.flights(spark, data_dir)
    return anomalies.score_flights(flights, anomalies.compute_route_baselines(flights))
