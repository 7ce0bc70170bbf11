"""Checks on raw input lines that detect data the load would silently drop."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightmill.execution import persisted, run_concurrently
from flightmill.functions.rows import matching_condition_names
from flightmill.schema import CODE_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightmill.sinks.folder import Folder
from flightmill.sources import parsing

BAD_LINE_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("line_no", "long")
    .add("reason", "string")
    .add("bad_fields", "string")
    .add("raw_line", "string")
)

# String columns accept any value, so only these can have type mismatches.
_TYPED_COLUMNS = sorted(set(FLIGHT_COLUMNS) - set(CODE_COLUMNS))
_RAW_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in _TYPED_COLUMNS]
)

# Matches a string of any length, even an unterminated one, without recursion or backtracking.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_JSON_TYPE_BY_PREFIX = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def check_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed ``records`` and, for a bad line, its ``reason`` and ``bad_fields``.

    A line is 'broken' unless it is blank, a JSON object or an array of objects. It is 'mistyped' if
    the load's parser turns a non-null raw value into null. Only the few lines where ``is_plain`` is
    false are reparsed to inspect their raw values.
    """
    records = F.col("records")
    raw_records = F.col("sent")
    mistyped_fields = matching_condition_names(
        {
            name: _count_non_null(raw_records[name]) > _count_non_null(records[name])
            for name in _TYPED_COLUMNS
        }
    )
    parsed_as_strings = parsing.parse_line_objects(F.col("eased"), _RAW_STRING_SCHEMA)
    reason = F.when(records.isNull(), "broken").when(
        F.col("bad_fields") != "", "mistyped"
    )
    return (
        parsing.with_records(lines)
        .withColumn(
            "sent", F.when(~F.col("is_plain") & records.isNotNull(), parsed_as_strings)
        )
        .withColumn(
            "bad_fields",
            F.when(raw_records.isNotNull(), F.array_join(mistyped_fields, ",")),
        )
        .withColumns(
            {"reason": reason, "bad_fields": F.nullif("bad_fields", F.lit(""))}
        )
        .drop("sent", "is_plain", "eased")
    )


def quarantine_bad_lines(
    lines: DataFrame, quarantine_dir: str, accepted_dir: str
) -> DataFrame:
    """Quarantine bad lines unchanged and write the other lines' records to ``accepted_dir``.

    Returns the quarantined lines.
    """
    quarantine = Folder(lines.sparkSession, quarantine_dir, BAD_LINE_SCHEMA)
    accepted = Folder(lines.sparkSession, accepted_dir, FLIGHT_SCHEMA)
    is_bad = F.col("reason").isNotNull()
    # The raw text of valid lines is no longer needed and would more than double the cache size.
    checked_lines = check_lines(lines).withColumn(
        "raw_line", F.when(is_bad, F.col("raw_line"))
    )
    with persisted(checked_lines, fill=True):
        run_concurrently(
            lines.sparkSession,
            [
                partial(
                    quarantine.replace, checked_lines.filter(is_bad).hint("rebalance")
                ),
                partial(
                    accepted.replace,
                    checked_lines.filter(~is_bad).select(F.inline("records")),
                ),
            ],
        )
    return quarantine.read()


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the top-level keys and value types of lines containing exactly one JSON object.

    Parsing into a string map makes "12" and 12 indistinguishable. Prefixing every JSON string with
    "s" lets each value's type be inferred from its first character after a single parse.
    """
    prefixed_json = parsing.rewrite_for_parser_limits(F.col("marked"))
    # No prefixed line has the sentinel key "end", so it comes second only after one complete object.
    objects = F.from_json(
        F.concat(F.lit("["), prefixed_json, F.lit(',{"end":0}]')),
        "array<map<string,string>>",
        {**parsing.JSON_OPTIONS, "allowSingleQuotes": "false"},
    )
    fields = F.when(F.map_contains_key(F.get("objects", 1), "end"), F.get("objects", 0))
    long_key = F.get(F.map_values(F.get("objects", 0)), F.col("pos") - 1)
    key = F.when(F.col("key") == parsing.LONG_KEY_VALUE, long_key).otherwise(
        F.col("key")
    )
    json_key = F.substr("key", F.lit(2)).alias("json_key")
    return (
        lines.filter(parsing.opens_with(F.col("raw_line"), "{"))
        .withColumn("marked", F.regexp_replace("raw_line", _JSON_STRING, '"s$1'))
        .select("file_name", objects.alias("objects"))
        .select("file_name", "objects", F.posexplode(fields))
        .filter(F.col("key") != parsing.LONG_KEY)
        .groupBy(
            "file_name",
            key.alias("key"),
            _infer_json_type(F.col("value")).alias("value_kind"),
        )
        .count()
        .groupBy(json_key, "value_kind")
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("file_count"))
        .select(
            "json_key",
            "value_kind",
            F.col("json_key").isin(*FLIGHT_COLUMNS).alias("declared"),
            "line_count",
            "file_count",
        )
    )


def _count_non_null(array: Column) -> Column:
    return F.size(F.array_compact(array))


def _infer_json_type(prefixed_value: Column) -> Column:
    json_type = F.when(prefixed_value.isNull(), "null")
    for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
        json_type = json_type.when(prefixed_value.startswith(prefix), type_name)
    return json_type.when(
        F.ltrim(prefixed_value, F.lit("-0123456789")) == "", "integer"
    ).otherwise("decimal")
