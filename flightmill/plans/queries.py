"""Correction and retention jobs over a dataset directory, with their DuckDB equivalents.

Each call builds its tables in a new warehouse in the shared working directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightmill.operators.counts import route_counts
from flightmill.operators.queries import SHIFTED_FLIGHTS_SQL, shifted_flights
from flightmill.operators.shift import shift_dates
from flightmill.plans import retention
from flightmill.schema import FLIGHT_COLUMNS
from flightmill.sinks.queries import trimmed_flights_sql
from flightmill.sinks.warehouse import (
    AIRLINE_COUNTS,
    ARCHIVE,
    FLIGHTS,
    ROUTE_COUNTS,
    Warehouse,
)
from flightmill.sources import dataset

LIVE_CHANGES_SQL = """
SELECT * EXCLUDE (change_id, changed_at, is_delete) REPLACE (flight_date + 753 AS flight_date),
       change_id, changed_at
FROM flight_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_delete
"""


CORRECTED_FLIGHTS_SQL = f"""
SELECT * FROM ({SHIFTED_FLIGHTS_SQL}) ANTI JOIN flight_changes USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at) FROM ({LIVE_CHANGES_SQL})
"""


def daily_outputs_sql(flights_sql: str) -> str:
    """Build SQL for the expected daily counts of all six outputs after publishing these flights."""
    return f"""
SELECT unnest(['flights', 'flights.csv', 'flights.parquet', 'flights.json',
               'count_total_flight_airlines_per_day', 'count_flight_travels_per_day']) AS output,
       flight_date, unnest([flights, flights, flights, flights, airlines, routes]) AS row_count,
       flights AS flight_count
FROM (SELECT flight_date, count(*) AS flights, count(DISTINCT [airline_code]) AS airlines,
             count(DISTINCT [source_airport, destination_airport]) AS routes
      FROM ({flights_sql})
      GROUP BY flight_date)
"""


def _output_sql(
    name: str, rows_sql: str, columns: Sequence[str] = FLIGHT_COLUMNS
) -> str:
    values_sql = ", ".join(
        f"""coalesce("{column}"::VARCHAR, '~')""" for column in columns
    )
    flight_count_sql = '"count"' if "count" in columns else "1"
    return f"""
SELECT '{name}' AS output, flight_date, count(*) AS row_count,
       sum({flight_count_sql})::BIGINT AS flight_count,
       sum(('0x' || md5(concat_ws('|', {values_sql}))[:8])::BIGINT)::BIGINT AS checksum
FROM ({rows_sql})
GROUP BY flight_date
"""


def output_checksums_sql(flights_sql: str, is_archived: str = "false") -> str:
    """Build SQL like :func:`daily_outputs_sql`, adding checksums and an archive output."""
    active_sql = f"FROM everything WHERE ({is_archived}) IS NOT TRUE"
    lossless_outputs = ("flights", "flights.parquet", "flights.json")
    queries = [_output_sql(name, active_sql) for name in lossless_outputs]
    queries.append(_output_sql("flights.csv", trimmed_flights_sql(active_sql)))
    queries.append(_output_sql("archive", f"FROM everything WHERE {is_archived}"))
    for spec in (AIRLINE_COUNTS, ROUTE_COUNTS):
        keys = ", ".join(spec.schema.names[:-1])
        counts_sql = f'SELECT {keys}, count(*) AS "count" FROM everything GROUP BY ALL'
        queries.append(_output_sql(spec.name, counts_sql, spec.schema.names))
    return (
        f"WITH everything AS MATERIALIZED ({flights_sql}) {'UNION ALL'.join(queries)}"
    )


CORRECTED_OUTPUTS_SQL = output_checksums_sql(CORRECTED_FLIGHTS_SQL)


ARCHIVED_OUTPUTS_SQL = output_checksums_sql(
    SHIFTED_FLIGHTS_SQL, "flight_date < '2022-02-10'"
)


ROUTE_COUNT_CHANGES_SQL = f"""
SELECT flight_date, source_airport, destination_airport,
       count(*) FILTER (NOT corrected) AS count_before, count(*) FILTER (corrected) AS count_after
FROM (SELECT *, false AS corrected FROM ({SHIFTED_FLIGHTS_SQL})
      UNION ALL
      SELECT *, true FROM ({CORRECTED_FLIGHTS_SQL}))
GROUP BY ALL
HAVING count_before <> count_after
"""


FLIGHT_VERSION_HISTORY_SQL = """
SELECT change_id, (count(*) FILTER (NOT is_delete) OVER history)::INT AS version,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       * EXCLUDE (change_id, changed_at, is_delete)
FROM (SELECT DISTINCT * FROM flight_changes WHERE id IS NOT NULL)
WINDOW history AS (PARTITION BY id ORDER BY changed_at, change_id)
QUALIFY NOT is_delete
"""
