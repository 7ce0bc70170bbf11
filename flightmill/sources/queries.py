"""Queries over the deliveries archived in a dataset directory, each with its DuckDB equivalent."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.functions.dates import RECORD_DATE_PATTERN, file_date, landing_date
from flightmill.sources import dataset, deliveries
from flightmill.sources.listing import list_dated_files
from flightmill.sources.parsing import parse_lines

FILE_DATE_SQL = (
    "try_cast(regexp_extract(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)"
)
LANDING_DATE_SQL = f"strftime({FILE_DATE_SQL} + 723, '%Y-%m-%d')"


def json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the JSON deliveries."""
    return deliveries.filter_json_files(dataset.lines(spark, data_dir))


JSON_LINES_SQL = "SELECT * FROM flight_lines WHERE ends_with(file_name, '.json')"


def extract_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered line's file name, line number and the date in the file name."""
    lines = json_lines(spark, data_dir)
    return lines.select(
        "file_name", "line_no", file_date("file_name").alias("file_date")
    )


LINE_FILE_DATES_SQL = f"""
SELECT file_name, line_no, {FILE_DATE_SQL} AS file_date FROM ({JSON_LINES_SQL})
"""


def shift_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered line's file name, line number and landing date (shifted file date)."""
    lines = json_lines(spark, data_dir)
    return lines.select(
        "file_name", "line_no", landing_date("file_name").alias("landing_date")
    )


LINE_LANDING_DATES_SQL = f"""
SELECT file_name, line_no, {LANDING_DATE_SQL} AS landing_date FROM ({JSON_LINES_SQL})
"""


def dated_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered JSON files with their file dates, landing dates and line counts."""
    files = list_dated_files(
        dataset.listing(spark, data_dir), dataset.lines(spark, data_dir)
    )
    return files.drop("received_at")


DATED_FILES_SQL = f"""
SELECT file_name, {FILE_DATE_SQL} AS file_date, {LANDING_DATE_SQL} AS landing_date,
       count(line_no) AS line_count
FROM flight_files LEFT JOIN flight_lines USING (file_name)
WHERE ends_with(file_name, '.json')
GROUP BY file_name
"""


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered record with its source file name and line number."""
    return parse_lines(json_lines(spark, data_dir))


# One row per JSON object in a line; a malformed line yields one row with a null object.
LINE_OBJECTS_SQL = f"""
WITH lines AS (
  SELECT *, CASE
    WHEN NOT json_valid(raw_line) THEN [NULL::JSON]
    WHEN json_type(raw_line) = 'OBJECT' THEN [raw_line::JSON]
    WHEN json_type(raw_line) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(raw_line, '$[*]'))
      THEN json_extract(raw_line, '$[*]')
    ELSE [NULL::JSON] END AS objects
  FROM ({JSON_LINES_SQL})
  WHERE trim(raw_line, ' ' || chr(9)) <> '')
SELECT * EXCLUDE (objects), unnest(objects) AS object, generate_subscripts(objects, 1) AS place
FROM lines
"""


def _integer_field(name: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type(object, '$.{name}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(object ->> '$.{name}' AS {sql_type}), NULL) AS {name}"


OBJECT_FIELDS_SQL = f"""
{_integer_field("id")},
{_integer_field("flight_num", "INT")},
object ->> '$.airline_code' AS airline_code,
try_cast(regexp_extract(object ->> '$.flight_date', '{RECORD_DATE_PATTERN}', 1) AS DATE)
  AS flight_date,
object ->> '$.source_airport' AS source_airport,
object ->> '$.destination_airport' AS destination_airport,
{_integer_field("distance")},
{_integer_field("departure_time")},
{_integer_field("arrival_time")},
{_integer_field("departure_delay")},
{_integer_field("arrival_delay")},
{_integer_field("airtime")}
"""

RECORD_LINEAGE_SQL = (
    f"SELECT file_name, line_no, {OBJECT_FIELDS_SQL} FROM ({LINE_OBJECTS_SQL})"
)
