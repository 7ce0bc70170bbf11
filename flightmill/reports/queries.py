"""Report entry points that read a dataset directory, each with its equivalent DuckDB query."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.operators.queries import (
    AIRLINE_DAILY_COUNTS_SQL,
    ROUTE_DAILY_COUNTS_SQL,
    SHIFTED_FLIGHTS_SQL,
    shifted_flights,
)
from flightmill.operators.shift import shift_dates
from flightmill.reports import delays, restatements, timetable, traffic
from flightmill.sources import dataset


def is_clock_time_sql(column: str) -> str:
    """Return a SQL predicate that checks whether a column holds a valid HHMM time."""
    return f"({column} BETWEEN 0 AND 2359 AND {column} % 100 < 60)"


def minute_of_day_sql(column: str) -> str:
    """Return a SQL expression that converts an HHMM time to minutes since midnight."""
    return f"({column} // 100 * 60 + {column} % 100)"


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily airline counts to month, airline and grand total levels."""
    return traffic.rollup(shifted_flights(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""
SELECT CASE grouping(month_start, flight_date, airline_code)
         WHEN 0 THEN 'day_airline' WHEN 2 THEN 'month_airline' WHEN 3 THEN 'month'
         WHEN 6 THEN 'airline' ELSE 'total' END AS level,
       month_start, flight_date, airline_code, count(*) AS flight_count
FROM (SELECT *, date_trunc('month', flight_date)::DATE AS month_start FROM ({SHIFTED_FLIGHTS_SQL}))
GROUP BY GROUPING SETS ((month_start, flight_date, airline_code), (month_start, airline_code),
                        (month_start), (airline_code), ())
HAVING count(*) > 0
"""


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, arrivals and destinations per airport and published date."""
    return traffic.compute_airport_daily_traffic(shifted_flights(spark, data_dir))


AIRPORT_DAILY_TRAFFIC_SQL = f"""
SELECT flight_date, airport, count(*) FILTER (leaves) AS departures,
       count(*) FILTER (NOT leaves) AS arrivals,
       count(DISTINCT destination_airport) FILTER (leaves) AS destinations
FROM (SELECT *, unnest([source_airport, destination_airport]) AS airport,
             unnest([true, false]) AS leaves
      FROM ({SHIFTED_FLIGHTS_SQL}))
WHERE airport IS NOT NULL
GROUP BY ALL
"""


def busiest_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each published date."""
    return traffic.find_busiest_routes(shifted_flights(spark, data_dir))


BUSIEST_ROUTES_SQL = f"""
SELECT flight_date,
       row_number() OVER (PARTITION BY flight_date
                          ORDER BY "count" DESC, source_airport, destination_airport)::INT
         AS position,
       source_airport, destination_airport, "count" AS flight_count
FROM ({ROUTE_DAILY_COUNTS_SQL})
WHERE COLUMNS(*) IS NOT NULL
QUALIFY position <= 10
"""


def airline_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts, rolling seven-day totals and week-over-week growth per airline."""
    return traffic.compute_rolling_weekly_totals(shifted_flights(spark, data_dir))


ROLLING_WEEK_SQL = f"""
WITH daily AS ({AIRLINE_DAILY_COUNTS_SQL}),
weeks AS (
  SELECT today.airline_code, today.flight_date, today."count" AS flight_count,
         sum(if(today.flight_date - past.flight_date < 7, past."count", 0))::BIGINT AS week_count,
         sum(if(today.flight_date - past.flight_date < 7, 0, past."count"))::BIGINT
           AS previous_week_count
  FROM daily AS today JOIN daily AS past
    ON today.airline_code IS NOT DISTINCT FROM past.airline_code
   AND today.flight_date - past.flight_date BETWEEN 0 AND 13
  GROUP BY ALL)
SELECT *, week_count / nullif(previous_week_count, 0) - 1 AS growth FROM weeks
"""


def route_airline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airline market shares and market concentration for each airport pair."""
    return traffic.compute_market_shares(dataset.flights(spark, data_dir))


MARKET_SHARES_SQL = """
WITH counts AS (
  SELECT least(source_airport, destination_airport) AS airport_a,
         greatest(source_airport, destination_airport) AS airport_b,
         airline_code, count(*) AS flight_count
  FROM flight_records
  WHERE airline_code IS NOT NULL AND source_airport <> destination_airport
  GROUP BY ALL),
shares AS (
  SELECT *, flight_count / sum(flight_count) OVER (PARTITION BY airport_a, airport_b) AS share
  FROM counts)
SELECT *, sum(share * share) OVER (PARTITION BY airport_a, airport_b) AS concentration FROM shares
"""


def route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each airline opened, suspended and resumed each route."""
    return traffic.find_service_periods(shifted_flights(spark, data_dir))


SERVICE_PERIODS_SQL = f"""
WITH days AS (
  SELECT airline_code, source_airport, destination_airport, flight_date, count(*) AS flights
  FROM ({SHIFTED_FLIGHTS_SQL})
  GROUP BY ALL),
gaps AS (
  SELECT *, flight_date - lag(flight_date) OVER (
           PARTITION BY airline_code, source_airport, destination_airport ORDER BY flight_date)
           AS gap
  FROM days
  WHERE COLUMNS(*) IS NOT NULL),
spells AS (
  SELECT *, max(flight_date) FILTER (gap IS NULL OR gap > 7) OVER (
           PARTITION BY airline_code, source_airport, destination_airport ORDER BY flight_date)
           AS first_day
  FROM gaps)
SELECT airline_code, source_airport, destination_airport, first_day, max(flight_date) AS last_day,
       count(*) AS days_flown, sum(flights)::BIGINT AS flight_count
FROM spells
GROUP BY ALL
"""


def airport_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an airport's departures fell below half of its baseline."""
    return traffic.detect_volume_drops(shifted_flights(spark, data_dir))


VOLUME_DROPS_SQL = f"""
WITH daily AS (
  SELECT source_airport, flight_date, count(*) AS flights
  FROM ({SHIFTED_FLIGHTS_SQL})
  WHERE source_airport IS NOT NULL AND flight_date IS NOT NULL
  GROUP BY ALL),
calendar AS (
  SELECT source_airport,
         unnest(generate_series(min(flight_date), (SELECT max(flight_date) FROM daily),
                                INTERVAL 1 DAY))::DATE AS flight_date
  FROM daily
  GROUP BY source_airport)
SELECT source_airport, flight_date, coalesce(flights, 0) AS departures,
       avg(flights) OVER earlier AS usual
FROM calendar LEFT JOIN daily USING (source_airport, flight_date)
WINDOW earlier AS (PARTITION BY source_airport, dayofweek(flight_date) ORDER BY flight_date
                   ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
QUALIFY count(flights) OVER earlier = 4 AND departures < usual / 2
"""


def area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly flight counts and mean distance by airline (code and name) and area pair."""
    return traffic.compute_area_flows(
        shifted_flights(spark, data_dir),
        dataset.airlines(spark, data_dir),
        dataset.airports(spark, data_dir),
    )


AREA_FLOWS_SQL = f"""
SELECT date_trunc('month', flight_date)::DATE AS month_start, airline_code,
       origin.area AS source_area, target.area AS destination_area, airline_name,
       count(*) AS flight_count, avg(distance) FILTER (distance > 0) AS mean_distance
FROM ({SHIFTED_FLIGHTS_SQL})
LEFT JOIN airlines USING (airline_code)
LEFT JOIN airports AS origin ON origin.airport_code = source_airport
LEFT JOIN airports AS target ON target.airport_code = destination_airport
GROUP BY ALL
"""


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flight counts, late arrivals and mean delays per airline."""
    return delays.compute_punctuality(shifted_flights(spark, data_dir))


PUNCTUALITY_SQL = f"""
SELECT flight_date, airline_code, count(*) AS flight_count, count(arrival_delay) AS reported,
       count(*) FILTER (arrival_delay >= 15) AS late, late / nullif(reported, 0) AS late_share,
       avg(departure_delay) AS mean_departure_delay, avg(arrival_delay) AS mean_arrival_delay
FROM ({SHIFTED_FLIGHTS_SQL})
GROUP BY flight_date, airline_code
"""


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 arrival delays for each route."""
    return delays.compute_route_percentiles(dataset.flights(spark, data_dir))


ROUTE_PERCENTILES_SQL = """
SELECT source_airport, destination_airport, len(delays) AS reported,
       delays[(50 * reported + 99) // 100] AS p50, delays[(90 * reported + 99) // 100] AS p90,
       delays[(99 * reported + 99) // 100] AS p99
FROM (SELECT source_airport, destination_airport,
             list(arrival_delay ORDER BY arrival_delay) AS delays
      FROM flight_records
      WHERE arrival_delay IS NOT NULL
      GROUP BY ALL)
"""


def airport_hourly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures and departure delays by airport and hour of day."""
    return delays.compute_hourly_delays(dataset.flights(spark, data_dir))


HOURLY_DELAYS_SQL = f"""
SELECT source_airport, (departure_time // 100)::INT AS departure_hour, count(*) AS departures,
       count(*) FILTER (departure_delay >= 15) AS delayed, avg(departure_delay) AS mean_delay,
       count(*) / sum(count(*)) OVER (PARTITION BY source_airport) AS traffic_share
FROM flight_records
WHERE {is_clock_time_sql("departure_time")}
GROUP BY source_airport, departure_hour
"""


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how arrival delays propagate to the next leg for each airline."""
    return delays.compute_delay_carryover(dataset.flights(spark, data_dir))


DELAY_CARRYOVER_SQL = f"""
WITH legs AS (
  SELECT DISTINCT * EXCLUDE (id, distance, arrival_time, airtime)
  FROM flight_records
  WHERE COLUMNS('airline_code|flight_num|flight_date|airport') IS NOT NULL
    AND {is_clock_time_sql("departure_time")}),
pairs AS (
  SELECT airline_code, arrival_delay AS delay_in, lead(departure_delay) OVER rotation AS delay_out
  FROM legs
  WINDOW rotation AS (
    PARTITION BY airline_code, flight_num, flight_date
    ORDER BY departure_time, source_airport, destination_airport, departure_delay NULLS FIRST,
             arrival_delay NULLS FIRST)
  QUALIFY lead(source_airport) OVER rotation = destination_airport)
SELECT airline_code, count(*) AS pair_count, count(*) FILTER (delay_in >= 15) AS late_in,
       count(*) FILTER (delay_in >= 15 AND delay_out >= 15) AS late_both,
       CASE WHEN min(delay_in) < max(delay_in) AND min(delay_out) < max(delay_out)
         THEN corr(delay_in, delay_out) END AS correlation
FROM pairs
WHERE delay_in IS NOT NULL AND delay_out IS NOT NULL
GROUP BY airline_code
"""


def connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled same-airline connections per airport and day."""
    return timetable.count_connections(dataset.flights(spark, data_dir))


TIMED_FLIGHTS_SQL = f"""
SELECT airline_code, flight_date, source_airport, destination_airport,
       {minute_of_day_sql("departure_time")} AS leaves_at,
       {minute_of_day_sql("arrival_time")} + if(arrival_time < departure_time, 1440, 0) AS lands_at
FROM flight_records
WHERE COLUMNS('flight_date|airport') IS NOT NULL
  AND {is_clock_time_sql("departure_time")} AND {is_clock_time_sql("arrival_time")}
"""
CONNECTION_COUNTS_SQL = f"""
WITH legs AS MATERIALIZED (SELECT *, row_number() OVER () AS leg FROM ({TIMED_FLIGHTS_SQL})),
onward AS (
  SELECT airline_code, source_airport, destination_airport, flight_date - days AS flight_date,
         leaves_at + 1440 * days AS leaves_at
  FROM (SELECT *, unnest([0, 1, 2]) AS days FROM legs))
SELECT legs.destination_airport AS airport, legs.airline_code,
       legs.flight_date + (lands_at // 1440)::INT AS arrival_date,
       count(*) AS connections, count(DISTINCT leg) AS connected_arrivals
FROM legs JOIN onward
  ON onward.airline_code = legs.airline_code AND onward.flight_date = legs.flight_date
 AND onward.source_airport = legs.destination_airport
 AND onward.destination_airport <> legs.source_airport
 AND onward.leaves_at - lands_at BETWEEN 45 AND 180
GROUP BY ALL
"""


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most departures for each airport and day."""
    return timetable.find_peak_hours(dataset.flights(spark, data_dir))


PEAK_HOURS_SQL = f"""
WITH spans AS (
  SELECT source_airport, flight_date, departure_time AS peak_start,
         count(*) OVER (PARTITION BY source_airport, flight_date
                        ORDER BY {minute_of_day_sql("departure_time")}
                        RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS peak_departures,
         count(*) OVER (PARTITION BY source_airport, flight_date) AS day_departures
  FROM flight_records
  WHERE source_airport IS NOT NULL AND flight_date IS NOT NULL
    AND {is_clock_time_sql("departure_time")})
SELECT DISTINCT ON (source_airport, flight_date) *
FROM spans
ORDER BY peak_departures DESC, peak_start
"""


def airline_count_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when, and by how much, corrections changed each published daily airline count."""
    changes = shift_dates(dataset.changes(spark, data_dir))
    return restatements.compute_airline_count_restatements(
        shifted_flights(spark, data_dir), changes
    )


COUNT_RESTATEMENTS_SQL = f"""
WITH closing AS (
  SELECT id, changed_at::DATE AS restated_on, is_delete, flight_date + 753 AS flight_date,
         airline_code
  FROM flight_changes
  WHERE id IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY id, restated_on ORDER BY changed_at DESC, change_id DESC)),
states AS (
  SELECT * FROM closing
  UNION ALL
  SELECT id, '-infinity'::DATE, false, flight_date, airline_code FROM ({SHIFTED_FLIGHTS_SQL})),
replaced AS (
  SELECT id, restated_on,
         lag(restated_on, 1, '-infinity'::DATE) OVER (PARTITION BY id ORDER BY restated_on) AS since
  FROM closing),
moves AS (
  SELECT flight_date, airline_code, restated_on, 1 AS move FROM states WHERE NOT is_delete
  UNION ALL
  SELECT flight_date, airline_code, replaced.restated_on, -1
  FROM replaced JOIN states ON states.id = replaced.id AND states.restated_on = since
  WHERE NOT is_delete)
SELECT flight_date, airline_code, restated_on,
       (sum(sum(move)) OVER history - sum(move))::BIGINT AS count_before,
       (sum(sum(move)) OVER history)::BIGINT AS count_after
FROM moves
GROUP BY flight_date, airline_code, restated_on
WINDOW history AS (PARTITION BY flight_date, airline_code ORDER BY restated_on)
QUALIFY isfinite(restated_on) AND count_before <> count_after
"""
