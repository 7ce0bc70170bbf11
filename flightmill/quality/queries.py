"""Data quality queries over a dataset directory, each with its DuckDB equivalent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from flightmill import storage
from flightmill.execution import ensure_min_parallelism
from flightmill.functions.dates import RECORD_DATE_PATTERN
from flightmill.operators.queries import SHIFTED_FLIGHTS_SQL, shifted_flights
from flightmill.quality import files, lines, reconciliation, records, repairs, rules
from flightmill.reports.queries import is_clock_time_sql
from flightmill.schema import CODE_COLUMNS, DATE_COLUMN, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightmill.sinks.queries import TRIMMED_FLIGHTS_SQL
from flightmill.sources import dataset
from flightmill.sources.queries import (
    DATED_FILES_SQL,
    FILE_DATE_SQL,
    JSON_LINES_SQL,
    LINE_OBJECTS_SQL,
    OBJECT_FIELDS_SQL,
    RECORD_LINEAGE_SQL,
    json_lines,
)


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine input lines that are malformed or contain a type mismatch."""
    output_dir = storage.new_folder(spark, "line-check")
    raw_lines = ensure_min_parallelism(json_lines(spark, data_dir))
    return lines.quarantine_bad_lines(
        raw_lines, f"{output_dir}/quarantine", f"{output_dir}/accepted"
    )


_MISTYPED_SQL = ", ".join(
    f"CASE WHEN {name} IS NULL AND json_type(object, '$.{name}') <> 'NULL' THEN '{name}' END"
    for name in FLIGHT_COLUMNS
)
BAD_LINES_SQL = f"""
WITH objects AS (SELECT *, {OBJECT_FIELDS_SQL} FROM ({LINE_OBJECTS_SQL})),
fields AS (
  SELECT file_name, line_no, raw_line, object IS NULL AS broken, unnest([{_MISTYPED_SQL}]) AS field
  FROM objects)
SELECT file_name, line_no, CASE WHEN broken THEN 'broken' ELSE 'mistyped' END AS reason,
       string_agg(DISTINCT field, ',' ORDER BY field) AS bad_fields, raw_line
FROM fields
WHERE broken OR field IS NOT NULL
GROUP BY ALL
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types observed in the input files."""
    return lines.detect_schema_drift(
        ensure_min_parallelism(json_lines(spark, data_dir))
    )


SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
  SELECT file_name, unnest(map_entries(raw_line::JSON::MAP(VARCHAR, JSON))) AS field
  FROM ({JSON_LINES_SQL})
  WHERE CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' END)
SELECT field.key AS json_key,
       CASE coalesce(json_type(field.value), 'NULL')
         WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
         WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
         ELSE if(regexp_full_match(field.value::VARCHAR, '-?[0-9]+'), 'integer', 'decimal')
       END AS value_kind,
       field.key IN {FLIGHT_COLUMNS} AS declared,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM fields
GROUP BY ALL
"""


def flight_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid flight records and count the violations per day and rule."""
    output_dir = storage.new_folder(spark, "rule-check")
    flights = dataset.flights(spark, data_dir)
    return rules.quarantine_bad_flights(
        flights, f"{output_dir}/quarantine", f"{output_dir}/accepted"
    )


RULE_FAILURES_SQL = f"""
WITH checked AS (
  SELECT flight_date, count(*) OVER (PARTITION BY flight_date) AS day_rows,
         id IS NULL OR airline_code IS NULL OR flight_date IS NULL OR source_airport IS NULL
           OR destination_airport IS NULL AS missing_key,
         source_airport = destination_airport AS same_airport,
         NOT ({is_clock_time_sql("departure_time")} AND {is_clock_time_sql("arrival_time")}) AS bad_clock,
         distance <= 0 AS bad_distance,
         airtime <= 0 AS bad_airtime,
         missing_key OR same_airport OR bad_clock OR bad_distance OR bad_airtime AS "any"
  FROM flight_records)
SELECT flight_date, rule, count(*) AS bad_rows, day_rows
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (flight_date, day_rows)) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
"""


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline and airport codes missing from the lookup tables, with suggested matches."""
    return records.find_unknown_codes(
        dataset.flights(spark, data_dir),
        dataset.airlines(spark, data_dir),
        dataset.airports(spark, data_dir),
    )


UNKNOWN_CODES_SQL = f"""
WITH listed AS (
  SELECT 'airline_code' AS column_name, airline_code AS code FROM airlines
  UNION ALL
  SELECT unnest(['source_airport', 'destination_airport']), airport_code FROM airports),
used AS (UNPIVOT flight_records ON {", ".join(CODE_COLUMNS)} INTO NAME column_name VALUE code),
unlisted AS (
  SELECT column_name, code, count(*) AS row_count
  FROM used ANTI JOIN listed USING (column_name, code)
  GROUP BY ALL)
SELECT unlisted.*, listed.code AS suggested_code
FROM unlisted LEFT JOIN listed ON listed.column_name = unlisted.column_name
 AND listed.code = translate(trim(unlisted.code, ' '), '{ascii_lowercase}', '{ascii_uppercase}')
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, minimum and maximum per day and column."""
    return records.profile_columns(dataset.flights(spark, data_dir))


def _profile_sql(name: str) -> str:
    value_or_length = f"length({name})" if name in CODE_COLUMNS else f"{name}::BIGINT"
    return f"""
SELECT flight_date, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       min({value_or_length}) AS min_value, max({value_or_length}) AS max_value
FROM flight_records
GROUP BY flight_date
"""


COLUMN_PROFILE_SQL = "UNION ALL".join(
    _profile_sql(name) for name in FLIGHT_COLUMNS if name != DATE_COLUMN
)


def repeated_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight ids that have exact duplicates or conflicting versions."""
    return records.find_duplicate_ids(dataset.flights(spark, data_dir))


_CONFLICTING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in FLIGHT_COLUMNS
)
DUPLICATE_IDS_SQL = f"""
SELECT id, count(*) AS row_count, count(DISTINCT flight) AS version_count,
       concat_ws(',', {_CONFLICTING_COLUMNS_SQL}) AS differing_columns
FROM flight_records AS flight
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose content was already delivered under another name."""
    raw_lines = ensure_min_parallelism(dataset.lines(spark, data_dir))
    return files.find_duplicate_files(dataset.listing(spark, data_dir), raw_lines)


DUPLICATE_FILES_SQL = """
WITH contents AS (
  SELECT file_name, received_at, list(raw_line ORDER BY raw_line) AS content
  FROM flight_files JOIN flight_lines USING (file_name)
  GROUP BY ALL)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name)
         AS original_file,
       len(content) AS line_count
FROM contents
QUALIFY file_name <> original_file
"""


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and arrival lag for each calendar day."""
    return files.build_delivery_calendar(
        dataset.listing(spark, data_dir), dataset.lines(spark, data_dir)
    )


DELIVERY_CALENDAR_SQL = f"""
WITH dated AS (SELECT * FROM ({DATED_FILES_SQL}) JOIN flight_files USING (file_name)),
calendar AS (
  SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
  FROM dated)
SELECT file_date, count(file_name) AS file_count,
       coalesce(sum(line_count), 0)::BIGINT AS line_count, min(received_at) AS first_received_at,
       (min(received_at)::DATE - file_date)::INT AS days_to_arrive
FROM calendar LEFT JOIN dated USING (file_date)
GROUP BY file_date
"""


def late_record_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between records' flight dates and the date in their file name."""
    return files.compute_record_lag(ensure_min_parallelism(json_lines(spark, data_dir)))


RECORD_LAG_SQL = f"""
SELECT file_date, (file_date - flight_date)::INT AS lag_days, count(*) AS record_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_date) AS share
FROM (SELECT flight_date, {FILE_DATE_SQL} AS file_date FROM ({RECORD_LINEAGE_SQL}))
GROUP BY file_date, lag_days
"""


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three exports, read them back and reconcile them against the source."""
    export_root = storage.new_folder(spark, "exports")
    return reconciliation.export_and_reconcile(
        shifted_flights(spark, data_dir), export_root
    )


EXPORT_RECONCILIATION_SQL = f"""
WITH source AS ({SHIFTED_FLIGHTS_SQL}),
days AS (
  SELECT flight_date, count(*) FILTER (NOT lost) AS day_rows, count(*) FILTER (lost) AS lost_rows
  FROM (SELECT flight_date, false AS lost FROM source
        UNION ALL
        SELECT flight_date, true FROM (FROM source EXCEPT ALL FROM ({TRIMMED_FLIGHTS_SQL})))
  GROUP BY ALL)
SELECT unnest(['csv', 'parquet', 'json']) AS export_format, flight_date,
       day_rows AS source_rows, day_rows AS export_rows,
       unnest([lost_rows, 0, 0]) AS missing_rows, unnest([lost_rows, 0, 0]) AS extra_rows
FROM days
"""


def salvaged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input records whose mistyped or misnamed fields can be recovered."""
    return repairs.salvage_records(ensure_min_parallelism(json_lines(spark, data_dir)))


def _recovered_sql(name: str) -> str:
    value_sql = f"[e.value FOR e IN entries IF lower(e.key) = '{name}' AND e.value IS NOT NULL][1]"
    if name == DATE_COLUMN:
        iso_date_sql = (
            rf"regexp_replace({value_sql}, '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\2-\1')"
        )
        value_sql = f"regexp_extract({iso_date_sql}, '{RECORD_DATE_PATTERN}', 1)"
    elif name not in CODE_COLUMNS:
        value_sql = rf"regexp_extract({value_sql}, '^(-?\d+)(\.0+)?$', 1)"
    return f"try_cast({value_sql} AS {FLIGHT_SCHEMA[name].dataType.simpleString()})"


_RESTORED_SQL = ", ".join(
    f"coalesce({name}, {_recovered_sql(name)}) AS {name}" for name in FLIGHT_COLUMNS
)
_SALVAGED_SQL = ", ".join(
    f"CASE WHEN loaded.{name} IS NULL AND {_recovered_sql(name)} IS NOT NULL THEN '{name}' END"
    for name in FLIGHT_COLUMNS
)
SALVAGED_RECORDS_SQL = f"""
SELECT file_name, line_no, {_RESTORED_SQL}, concat_ws(',', {_SALVAGED_SQL}) AS salvaged_fields
FROM (SELECT *, {OBJECT_FIELDS_SQL},
             [{{key: key, value: object ->> key}} FOR key IN json_keys(object)] AS entries
      FROM ({LINE_OBJECTS_SQL})) AS loaded
WHERE salvaged_fields <> ''
"""


def cleaned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated flights with codes normalized and invalid values set to null."""
    return repairs.clean_flights(
        dataset.flights(spark, data_dir),
        dataset.airlines(spark, data_dir),
        dataset.airports(spark, data_dir),
    )


def _normalized_code_sql(name: str, code_type: str) -> str:
    known_codes = f"(SELECT {code_type}_code FROM {code_type}s)"
    normalized = (
        f"translate(trim({name}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
    )
    return f"if({name} NOT IN {known_codes} AND {normalized} IN {known_codes}, {normalized}, {name}) AS {name}"


CLEANED_FLIGHTS_SQL = f"""
SELECT *, count(*) AS copies
FROM (SELECT * REPLACE (
        {_normalized_code_sql("airline_code", "airline")},
        {_normalized_code_sql("source_airport", "airport")},
        {_normalized_code_sql("destination_airport", "airport")},
        if({is_clock_time_sql("departure_time")}, departure_time, NULL) AS departure_time,
        if({is_clock_time_sql("arrival_time")}, arrival_time, NULL) AS arrival_time,
        if(distance BETWEEN 1 AND 12500, distance, NULL) AS distance,
        if(airtime > 0, airtime, NULL) AS airtime)
      FROM flight_records)
GROUP BY ALL
"""
