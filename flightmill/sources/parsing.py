"""Parse raw JSON lines into flight records with the declared schema.

Parsing never fails on bad input. An object yields one record and an array yields one per object; a
blank line yields none and a malformed line yields one all-null record. Missing or mistyped fields
become null without affecting the other fields, and unknown keys are ignored.

Files, streams and the line archive all share this parser, so validation and loading see exactly the
same records. ``spark.read.json`` is not used because it treats a syntax error inside a declared
field as an invalid value and continues, which lets values from malformed lines through.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from flightmill.functions.dates import parse_record_date
from flightmill.schema import FLIGHT_SCHEMA

JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

LONG_KEY, LONG_KEY_VALUE = "long key", "its value"

# Spark's parser rejects keys longer than 50,000 bytes and nesting deeper than 1,000 levels.
_MAX_KEY_LENGTH = 10_000
_MAX_DEPTH = 900

_JSON_SPACE = r"[ \t\r\n]*"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def parse_lines(lines: DataFrame, schema: StructType = FLIGHT_SCHEMA) -> DataFrame:
    """Replace ``raw_line`` with its parsed records. A ``schema`` with fewer fields parses faster."""
    null_record_array = F.array(F.lit(None).cast(schema))
    records = F.inline(F.coalesce("records", null_record_array))
    return with_records(lines, schema).select(*lines.columns, records).drop("raw_line")


def with_records(lines: DataFrame, schema: StructType = FLIGHT_SCHEMA) -> DataFrame:
    """Add each line's parsed ``records`` (null if malformed) and an ``is_plain`` flag.

    A plain line is a single object that conforms to the schema. This common case is parsed only once.
    ``eased`` holds the text the records were parsed from, for callers that parse it differently.
    """
    for step in _parsing_steps(lines.sparkSession.sparkContext, tuple(schema)):
        lines = lines.withColumns(step)
    return lines.drop("first_try")


def parse_line_objects(line: Column, schema: StructType | MapType) -> Column:
    """Parse a raw line into an array of objects: empty for a blank line, null if parsing fails."""
    json_array = (
        F.when(opens_with(line, "{"), F.concat(F.lit("["), line, F.lit("]")))
        .when(opens_with(line, "["), line)
        .when(line.rlike(rf"\A{_JSON_SPACE}\z"), "[]")
    )
    return F.from_json(json_array, ArrayType(schema), JSON_OPTIONS)


def rewrite_for_parser_limits(line: Column) -> Column:
    """Rewrite a line to fit Spark's two non-configurable parser limits without changing its validity.

    An oversized key becomes the value of LONG_KEY, and its original value moves to LONG_KEY_VALUE.
    Content nested hundreds of levels deep is dropped. Short lines pass through without inspection.
    """
    short_string = rf'"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH}}}+"'
    long_key_pattern = (
        rf'\G((?:[^"]++|{short_string}|{_STRING}(?!{_JSON_SPACE}:))*+)({_STRING})'
    )
    rekeyed_line = F.regexp_replace(
        line, long_key_pattern, f'$1"{LONG_KEY}":$2,"{LONG_KEY_VALUE}"'
    )

    tokens = F.regexp_extract_all(
        rekeyed_line, F.lit(rf'(?:[^"\[\]{{}}]++|{_STRING})++|.'), 0
    )
    nesting_depth = _fold_with_depth(
        tokens, 0, lambda acc, _, depth: F.greatest(acc, depth)
    )

    def append_within_depth_limit(acc: Column, token: Column, depth: Column) -> Column:
        return F.when(depth < _MAX_DEPTH, F.concat(acc, token)).otherwise(acc)

    pruned_line = _fold_with_depth(tokens, "", append_within_depth_limit)
    return (
        F.when(F.octet_length(line) <= 2 * _MAX_DEPTH, line)
        .when(
            (nesting_depth >= _MAX_DEPTH) & _is_well_formed(rekeyed_line), pruned_line
        )
        .otherwise(rekeyed_line)
    )


def opens_with(line: Column, bracket: str) -> Column:
    """Return whether the line's first non-whitespace character is ``bracket``."""
    return line.rlike(rf"\A{_JSON_SPACE}\{bracket}")


@lru_cache(maxsize=8)
def _parsing_steps(
    _: SparkContext, fields: tuple[StructField, ...]
) -> list[dict[str, Column]]:
    """Build the columns for :func:`with_records`. Cached per SparkContext because this is slow."""
    line = F.col("raw_line")
    first_pass = F.col("first_try")
    # Read dates as strings, because Spark would accept any string that merely starts with a date.
    date_columns = [
        field.name for field in fields if isinstance(field.dataType, DateType)
    ]
    read_fields = [
        StructField(f.name, StringType()) if f.name in date_columns else f
        for f in fields
    ]

    def parse_dates(record: Column) -> Column:
        values = {field.name: record[field.name] for field in fields}
        values |= {name: parse_record_date(record[name]) for name in date_columns}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    is_parsed = is_plain = first_pass.isNotNull() & first_pass["_fault"].isNull()
    for name in date_columns:
        is_plain &= (
            first_pass[name].isNull() | parse_record_date(first_pass[name]).isNotNull()
        )
    sanitized_line = F.col("eased")
    records = F.when(is_parsed, F.array(parse_dates(first_pass))).when(
        _is_well_formed(sanitized_line),
        F.transform(
            parse_line_objects(sanitized_line, StructType(read_fields)), parse_dates
        ),
    )
    first_pass_schema = StructType([*read_fields, StructField("_fault", StringType())])
    return [
        {"first_try": F.from_json(line, first_pass_schema, JSON_OPTIONS)},
        {"eased": F.when(is_parsed, line).otherwise(rewrite_for_parser_limits(line))},
        {"records": records, "is_plain": is_plain},
    ]


def _is_well_formed(line: Column) -> Column:
    """Validate syntax with an empty schema, so syntax errors cannot be mistaken for bad values."""
    return F.forall(parse_line_objects(line, StructType()), F.isnotnull)


def _fold_with_depth(
    tokens: Column,
    initial_value: int | str,
    combine: Callable[[Column, Column, Column], Column],
) -> Column:
    """Reduce a line's tokens with ``combine(result, token, nesting depth of the token)``."""

    def update_state(acc: Column, token: Column) -> Column:
        token_depth = acc["depth"] - token.isin("]", "}").cast("int")
        next_depth = token_depth + token.isin("[", "{").cast("int")
        return F.struct(
            next_depth.alias("depth"),
            combine(acc.result, token, token_depth).alias("result"),
        )

    initial_state = F.struct(
        F.lit(0).alias("depth"), F.lit(initial_value).alias("result")
    )
    return F.aggregate(tokens, initial_state, update_state).result
