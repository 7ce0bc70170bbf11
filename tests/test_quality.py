from datetime import date

import pytest

from flightmill.quality import lines, repairs, rules
from flightmill.quality.reconciliation import reconcile
from flightmill.schema import AIRLINE_SCHEMA, AIRPORT_SCHEMA, LINE_SCHEMA
from flightmill.sources.parsing import parse_lines
from tests import awkward
from tests.support import NULL_FLIGHT, bag, make_flight, make_df


def make_lines_df(spark, raw_lines):
    rows = [
        {"file_name": "a.json", "line_no": line_no, "raw_line": raw_line}
        for line_no, raw_line in enumerate(raw_lines, 1)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def test_quarantines_invalid_lines_and_loads_valid_lines(spark, tmp_path):
    # Synthetic invalid lines.
    invalid_lines = {
        '{"id": 1': ("broken", None),
        "[{}, null]": ("broken", None),
        '{"id": "1", "airtime": 1.0, "distance": 3}': ("mistyped", "airtime,id"),
        '[{"flight_date": "soon"}, {"flight_date": 5}, {"id": 2}]': (
            "mistyped",
            "flight_date",
        ),
    }
    valid_lines = [
        "",
        '{"id": 3, "airtime": null, "AIRTIME": "x"}',
        '[{"id": 4}, {"id": 4}]',
    ]
    quarantined_df = lines.quarantine_bad_lines(
        make_lines_df(spark, [*invalid_lines, *valid_lines]),
        str(tmp_path / "bad"),
        str(tmp_path / "good"),
    )
    assert {
        row.raw_line: (row.reason, row.bad_fields) for row in quarantined_df.collect()
    } == invalid_lines
    accepted_df = spark.read.parquet(str(tmp_path / "good"))
    assert bag(accepted_df) == bag(
        NULL_FLIGHT | {"id": flight_id} for flight_id in (3, 4, 4)
    )


def test_schema_drift_infers_types_from_json_literals(spark):
    type_by_literal = {
        "1": "integer",
        "-" + "9" * 60: "integer",
        "1.0": "decimal",
        "1e2": "decimal",
        '"1"': "string",
        '"null"': "string",
        '"' + 'a\\"' * 30_000 + '"': "string",
        "null": "null",
        "true": "boolean",
        "[]": "array",
        '{"nested": 1}': "object",
    }
    object_lines = [
        f'{{"{i}": {literal}}}' for i, literal in enumerate(type_by_literal)
    ]
    # Synthetic lines that are not exactly one valid JSON object.
    ignored_lines = [
        '{"a": 1} x',
        '{"a": 1},{"end": 0}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": "b',
    ]
    rows = lines.detect_schema_drift(
        make_lines_df(spark, object_lines + ignored_lines)
    ).collect()
    assert {row.json_key: row.value_kind for row in rows} == {
        str(i): json_type for i, json_type in enumerate(type_by_literal.values())
    }


# Synthetic oversized fields, as (key, value, JSON type of the value).
OVERSIZED_CASES = {
    "long key": ("k" * 60_000, "true", "boolean"),
    "long key of wide characters": (
        "😀" * 30_000,
        '{"' + "k" * 60_000 + '": 1}',
        "object",
    ),
    "long number": ("n", "9" * 1100, "integer"),
    "deep arrays": ("n", "[" * 1100 + "]" * 1100, "array"),
    "deep objects": ("n", '{"]": 1, "a":' * 1100 + "0" + "}" * 1100, "object"),
}


@pytest.mark.parametrize("case", OVERSIZED_CASES)
def test_parses_record_with_oversized_unknown_field(spark, case):
    key, value, json_type = OVERSIZED_CASES[case]
    code = "[" * 70_000
    valid_line = (
        f'{{"id": 1, "airline_code": "{code}", "{key}" : {value}, "airtime": 2}}'
    )
    lines_df = make_lines_df(
        spark,
        [
            valid_line,
            valid_line[:-1],
            f"[{valid_line}]",
            f'{{"id": 1, "airtime": {value}}}',
        ],
    )
    parsed_df = parse_lines(lines_df).select("line_no", "id", "airline_code", "airtime")
    expected = [
        (1, 1, code, 2),
        (2, None, None, None),
        (3, 1, code, 2),
        (4, 1, None, None),
    ]
    assert sorted(parsed_df.collect()) == expected
    checked_rows = lines.check_lines(lines_df).orderBy("line_no").collect()
    assert [row.reason for row in checked_rows] == [None, "broken", None, "mistyped"]
    drift_df = lines.detect_schema_drift(lines_df.filter("line_no < 4")).drop(
        "declared", "file_count"
    )
    expected_types = {
        "id": "integer",
        "airline_code": "string",
        key: json_type,
        "airtime": "integer",
    }
    assert bag(drift_df) == {(*field, 1): 1 for field in expected_types.items()}


def test_parses_large_json_array_on_one_line(spark):
    line = (
        "[" + ",".join(f'{{"id": {flight_id}}}' for flight_id in range(200_000)) + "]"
    )
    assert (
        parse_lines(make_lines_df(spark, [line])).filter("id IS NOT NULL").count()
        == 200_000
    )


def test_date_parsing_accepts_only_time_suffixes(spark):
    valid_suffixes = [
        "",
        "T10:00",
        " 9:05:59",
        "T23:59:59.123Z",
        " 10:00:00 +01:00",
        "T1030",
        " 1:15 PM",
    ]
    invalid_suffixes = [
        " banana",
        "Tuesday",
        " to 2020-02-07",
        "T",
        " ",
        " 25:00",
        "T10:00 or so",
        r"\n",
    ]
    lines_df = make_lines_df(
        spark,
        [
            f'{{"flight_date": "2020-01-05{suffix}"}}'
            for suffix in valid_suffixes + invalid_suffixes
        ],
    )
    checked_rows = lines.check_lines(lines_df).orderBy("line_no").collect()
    expected = [(date(2020, 1, 5), None)] * len(valid_suffixes) + [
        (None, "flight_date")
    ] * len(invalid_suffixes)
    assert [
        (row.records[0].flight_date, row.bad_fields) for row in checked_rows
    ] == expected
    assert repairs.salvage_records(lines_df).isEmpty()


def test_union_of_accepted_and_quarantined_flights_equals_input(spark, tmp_path):
    invalid_flight = make_flight(
        id=None, destination_airport="AAA", arrival_time=60, distance=0, airtime=-1
    )
    flights = [*awkward.flights(), invalid_flight]
    rules.quarantine_bad_flights(
        make_df(spark, flights), f"{tmp_path}/bad", f"{tmp_path}/good"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad")
    accepted_df = spark.read.parquet(f"{tmp_path}/good")
    assert bag(quarantined_df.drop("broken_rules")) + bag(accepted_df) == bag(flights)
    violations = {row[:-1]: row.broken_rules for row in quarantined_df.collect()}
    assert violations[tuple(invalid_flight.values())] == list(
        rules.build_violation_conditions()
    )
    assert violations[tuple(NULL_FLIGHT.values())] == ["missing_key"]


def test_reconciliation_matches_duplicate_rows_one_to_one(spark):
    source = [make_flight(), make_flight(), make_flight(), NULL_FLIGHT]
    corrupted = [
        make_flight(),
        make_flight(airtime=None),
        make_flight(flight_date="2020-01-02"),
    ]
    exports = {"whole": make_df(spark, source), "damaged": make_df(spark, corrupted)}
    assert set(bag(reconcile(make_df(spark, source), exports))) == {
        ("whole", date(2020, 1, 1), 3, 3, 0, 0),
        ("whole", None, 1, 1, 0, 0),
        ("damaged", date(2020, 1, 1), 3, 2, 2, 1),
        ("damaged", date(2020, 1, 2), 0, 1, 0, 1),
        ("damaged", None, 1, 0, 1, 0),
    }


def test_reconciliation_compares_rows_only_for_mismatched_exports(spark, tmp_path):
    source = [make_flight(id=1, airtime=5), make_flight(id=2, airtime=6), NULL_FLIGHT]
    swapped = [make_flight(id=1, airtime=6), make_flight(id=2, airtime=5), NULL_FLIGHT]
    exports = {}
    for name, flights in {"whole": source, "swapped": swapped}.items():
        make_df(spark, flights).write.parquet(str(tmp_path / name))
        exports[name] = spark.read.parquet(str(tmp_path / name))
    report_df = reconcile(make_df(spark, source), exports)
    assert not set(report_df.inputFiles()) & set(exports["whole"].inputFiles())
    assert bag(report_df) == {
        ("whole", date(2020, 1, 1), 2, 2, 0, 0): 1,
        ("whole", None, 1, 1, 0, 0): 1,
        ("swapped", date(2020, 1, 1), 2, 2, 2, 2): 1,
        ("swapped", None, 1, 1, 0, 0): 1,
    }


def test_salvages_only_unambiguous_values(spark):
    # Synthetic invalid lines.
    raw_lines = [
        '[{"id": 1}, {"id": "2", "airtime": 70.0, "distance": 1.5, "flight_date": "02/01/2020"}]',
        '{"id": 3, "ID": 4, "airline_code": null, "Airline_Code": " a"}',
        '{"id": "NA", "flight_num": "3000000000", "flight_date": "30/02/2020"}',
        '{"id": "5"',
    ]
    expected = [
        (
            1,
            {"id": 2, "flight_date": date(2020, 1, 2), "airtime": 70},
            "id,flight_date,airtime",
        ),
        (2, {"id": 3, "airline_code": " a"}, "airline_code"),
    ]
    assert set(bag(repairs.salvage_records(make_lines_df(spark, raw_lines)))) == {
        ("a.json", line_no, *(NULL_FLIGHT | fields).values(), salvaged_fields)
        for line_no, fields, salvaged_fields in expected
    }


def test_clean_flights_deduplicates_after_repair(spark):
    airlines = make_df(spark, [{"airline_code": "AA"}], AIRLINE_SCHEMA)
    airports = make_df(spark, [{"airport_code": "AAA"}], AIRPORT_SCHEMA)
    flights = [
        make_flight(airline_code=" aa", airtime=0),
        make_flight(source_airport="aaa", airtime=None),
        make_flight(airline_code="zz", departure_time=2400),
    ]
    assert bag(
        repairs.clean_flights(make_df(spark, flights), airlines, airports)
    ) == bag(
        [
            make_flight(airtime=None, copies=2),
            make_flight(airline_code="zz", departure_time=None, copies=1),
        ]
    )


def test_clean_flights_nulls_out_of_range_distances(spark):
    flights = make_df(
        spark, [make_flight(distance=miles) for miles in (0, 1, 12_500, 12_501, 99_999)]
    )
    lookup_dfs = make_df(spark, [], AIRLINE_SCHEMA), make_df(spark, [], AIRPORT_SCHEMA)
    cleaned_df = repairs.clean_flights(flights, *lookup_dfs).select(
        "distance", "copies"
    )
    assert dict(cleaned_df.collect()) == {1: 1, 12_500: 1, None: 3}
