"""Fuzz tests comparing the reader and line checks with Python's JSON parser."""

import json
import random
from collections import Counter

import pytest

from flightmill.quality import lines as line_checks
from flightmill.sources import deliveries
from tests.support import bag, write_json_lines

FIELDS = ("airline_code", "airtime", "flight_num", "id")
BITS = {"airtime": 63, "flight_num": 31, "id": 63}
JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}


def generate_fuzzed_lines() -> list[str]:
    """Generate synthetic JSON lines with up to three characters replaced, inserted or deleted."""
    rng = random.Random(8)
    record = '{"id": 12, "airline_code": "A\\"é", "x": {"id": [1, "]"]}, "flight_num": 214748364, '
    record += '"airtime": null}'
    lines = []
    for _ in range(10_000):
        line = rng.choice([record, f"[{record}, {record}]"])
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",:\\ \t.-e09x'])
                + line[pos + pos % 2 :]
            )
        lines.append(line)
    return [line for line in lines if not has_trailing_text(line)]


def has_trailing_text(line: str) -> bool:
    """Check for text after a complete JSON value, which Spark ignores but Python rejects."""
    try:
        return json.JSONDecoder().raw_decode(line.strip())[1] < len(line.strip())
    except ValueError:
        return False


def parse_json_objects(line: str) -> list[dict] | None:
    try:
        value = json.loads(line)
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(obj, dict) for obj in objects) else None


def loaded(record: dict, field: str):
    value = record.get(field)
    if field not in BITS:
        return value
    return (
        value
        if type(value) is int and -(2 ** BITS[field]) <= value < 2 ** BITS[field]
        else None
    )


def parse_lines_strictly(lines: list[str]) -> Counter:
    records = (record for line in lines for record in parse_json_objects(line) or [{}])
    return Counter(
        tuple(loaded(record, field) for field in FIELDS) for record in records
    )


# Synthetic malformed line: a tab replaces the closing quote, and Spark keeps parsing past it.
UNTERMINATED_STRING_LINE = '{"id": 1, "airline_code": "A\t, "airtime": 2}'
LINES = [
    *generate_fuzzed_lines(),
    UNTERMINATED_STRING_LINE,
    f"[{UNTERMINATED_STRING_LINE}, {{}}]",
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    path = tmp_path_factory.mktemp("mangled") / "lines.json"
    write_json_lines(path, LINES)
    return str(path)


def test_read_flights_matches_strict_parser(spark, source):
    assert bag(
        deliveries.read_flights(spark, source).select(*FIELDS)
    ) == parse_lines_strictly(LINES)


def test_null_filter_finds_all_malformed_lines(spark, source):
    null_id_count = sum(
        count
        for record, count in parse_lines_strictly(LINES).items()
        if record[-1] is None
    )
    assert (
        deliveries.read_flights(spark, source).filter("id IS NULL").count()
        == null_id_count
    )


def test_check_lines_matches_strict_parser(spark, source):
    def classify_line(line: str) -> tuple:
        records = parse_json_objects(line)
        if records is None:
            return "broken", None
        bad_fields = [
            field
            for field in FIELDS
            if any(loaded(r, field) is not r.get(field) for r in records)
        ]
        return ("mistyped", ",".join(bad_fields)) if bad_fields else (None, None)

    checked_df = line_checks.check_lines(deliveries.read_lines(spark, source))
    rows = checked_df.select("raw_line", "reason", "bad_fields").collect()
    assert [row for row in rows if row[1:] != classify_line(row.raw_line)] == []


def test_schema_drift_report_matches_strict_parser(spark, source):
    parsed_lines = (
        parse_json_objects(line) or [{}]
        for line in LINES
        if line.lstrip().startswith("{")
    )
    fields = (field for [record] in parsed_lines for field in record.items())
    expected = Counter((key, JSON_TYPE_NAMES[type(value)]) for key, value in fields)
    rows = line_checks.detect_schema_drift(
        deliveries.read_lines(spark, source)
    ).collect()
    assert {row[:2]: row.line_count for row in rows} == expected
