"""Network analysis queries over a dataset directory, with their DuckDB equivalents."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.network import paths
from flightmill.network.components import find_connected_components
from flightmill.network.journeys import earliest_arrivals
from flightmill.network.pagerank import pagerank
from flightmill.reports.queries import TIMED_FLIGHTS_SQL
from flightmill.sources import dataset


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network, weighted by flight count."""
    return pagerank(dataset.flights(spark, data_dir))


def airline_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs between each connected airport pair, per airline."""
    return paths.fewest_legs(
        dataset.flights(spark, data_dir),
        dataset.airlines(spark, data_dir),
        dataset.airports(spark, data_dir),
    )


_LISTED_AIRPORT_FLIGHTS_SQL = """
SELECT * FROM flight_records
WHERE source_airport IN (SELECT airport_code FROM airports)
  AND destination_airport IN (SELECT airport_code FROM airports)
  AND source_airport <> destination_airport
"""
FEWEST_LEGS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
  SELECT DISTINCT airline_code, source_airport, destination_airport
  FROM ({_LISTED_AIRPORT_FLIGHTS_SQL}) SEMI JOIN airlines USING (airline_code)),
paths(airline_code, source_airport, destination_airport, legs)
USING KEY (airline_code, source_airport, destination_airport) AS (
  SELECT *, 1 FROM links
  UNION ALL
  SELECT DISTINCT paths.airline_code, paths.source_airport, links.destination_airport, legs + 1
  FROM paths JOIN links
    ON links.airline_code = paths.airline_code AND links.source_airport = paths.destination_airport
  WHERE NOT EXISTS (
    FROM recurring.paths AS known
    WHERE known.airline_code = paths.airline_code AND known.source_airport = paths.source_airport
      AND known.destination_airport = links.destination_airport))
SELECT * FROM paths WHERE source_airport <> destination_airport
"""


def shortest_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest flown distance between each pair of airports."""
    flights = dataset.flights(spark, data_dir)
    airports = dataset.airports(spark, data_dir)
    return paths.shortest_distances(flights, airports)


SHORTEST_DISTANCES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
  SELECT source_airport, destination_airport, min(distance) AS distance
  FROM ({_LISTED_AIRPORT_FLIGHTS_SQL})
  WHERE distance > 0
  GROUP BY ALL),
paths(source_airport, destination_airport, total_distance, legs)
USING KEY (source_airport, destination_airport) AS (
  SELECT *, 1 FROM links
  UNION ALL
  SELECT paths.source_airport, links.destination_airport, min(paths.total_distance + distance),
         min(paths.legs) + 1
  FROM paths
  JOIN links ON links.source_airport = paths.destination_airport
  LEFT JOIN recurring.paths AS known ON known.source_airport = paths.source_airport
   AND known.destination_airport = links.destination_airport
  WHERE coalesce(paths.total_distance + distance < known.total_distance, true)
  GROUP BY 1, 2)
SELECT * FROM paths WHERE source_airport <> destination_airport
"""


def daily_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's network on each day."""
    return find_connected_components(dataset.flights(spark, data_dir))


DAILY_COMPONENTS_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
  SELECT DISTINCT airline_code, flight_date,
         unnest([source_airport, destination_airport]) AS airport,
         unnest([destination_airport, source_airport]) AS neighbour
  FROM flight_records
  WHERE COLUMNS('airline_code|flight_date|airport') IS NOT NULL),
reached AS (
  SELECT airline_code, flight_date, airport, airport AS start FROM links
  UNION
  SELECT airline_code, flight_date, neighbour, start
  FROM reached JOIN links USING (airline_code, flight_date, airport))
SELECT airline_code, flight_date, airport, min(start) AS component, count(*) AS component_size
FROM reached
GROUP BY ALL
"""


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest scheduled arrival per day and airport, starting from the busiest hub."""
    return earliest_arrivals(dataset.flights(spark, data_dir))


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE legs AS MATERIALIZED ({TIMED_FLIGHTS_SQL}),
landings AS (
  SELECT flight_date, source_airport AS origin, destination_airport AS airport, lands_at
  FROM legs
  WHERE source_airport = (SELECT source_airport FROM legs GROUP BY 1 ORDER BY -count(*), 1 LIMIT 1)
  UNION
  SELECT flight_date, origin, destination_airport, legs.lands_at
  FROM landings JOIN legs USING (flight_date)
  WHERE source_airport = airport AND leaves_at >= landings.lands_at + 45)
SELECT flight_date, origin, airport, min(lands_at) AS arrival_minute
FROM landings
WHERE airport <> origin
GROUP BY ALL
"""
