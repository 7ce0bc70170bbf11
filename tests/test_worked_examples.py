"""Test reports and quality checks on ties, nulls and boundaries against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from flightmill.models import queries as models
from flightmill.quality import queries as quality
from flightmill.reports import queries as reports
from flightmill.sinks import queries as sinks
from flightmill.sources import queries as sources
from tests import awkward
from tests.support import MALFORMED_LINE, NULL_FLIGHT, make_flight

# The default flight date and its published value after the date shift.
FLOWN = date(2020, 1, 1)
SHIFTED = date(2022, 1, 23)
JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a query on only the given tables, rounding floats to 9 decimals."""

    def run_query(query, flights=(), **tables) -> set[tuple]:
        data_dir = awkward.write_dataset(
            tmp_path, {"flight_records": flights, **tables}
        )
        rows = query(spark, data_dir).collect()
        assert len(set(rows)) == len(rows)
        return {
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        }

    return run_query


def later(days: int, **fields) -> dict:
    return make_flight(flight_date=FLOWN + timedelta(days), **fields)


def route(source: str | None, destination: str | None, **fields) -> dict:
    return make_flight(source_airport=source, destination_airport=destination, **fields)


def make_delivery_tables(
    lines_by_file: dict[str, list[str]], received_days: dict[str, int]
) -> dict:
    """Build the line and file tables from file contents and arrival days in January 2020."""
    return {
        "flight_lines": [
            {"file_name": name, "line_no": line_no, "raw_line": line}
            for name, lines in lines_by_file.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "flight_files": [
            {"file_name": name, "received_at": datetime(2020, 1, day, 23, 59)}
            for name, day in received_days.items()
        ],
    }


def test_dated_file_scan(result):
    lines_by_file = {
        "x2020-01-01_2020-03-03.json": ["", "a", "a"],
        "unlisted.json": ["a"],
    }
    file_names = [
        "x2020-01-01_2020-03-03.json",
        "2020-02-30_2020-01-01.json",
        "2020-01-01.JSON",
    ]
    assert result(
        sources.dated_file_scan,
        **make_delivery_tables(lines_by_file, dict.fromkeys(file_names, 2)),
    ) == {
        (file_names[0], FLOWN, "2021-12-24", 3),
        (file_names[1], None, None, 0),
    }


def test_export_day_range_read(result):
    flights = [
        *map(later, (8, 9, 9, 15, 16)),
        later(10, airline_code=None),
        NULL_FLIGHT,
    ]
    assert result(sinks.export_day_range_read, flights) == {("AA", 3, 2), (None, 1, 1)}


def test_traffic_rollup(result):
    assert result(
        reports.traffic_rollup, [later(8), later(8), later(9), NULL_FLIGHT]
    ) == {
        ("day_airline", JANUARY, date(2022, 1, 31), "AA", 2),
        ("day_airline", FEBRUARY, FEBRUARY, "AA", 1),
        ("month_airline", JANUARY, None, "AA", 2),
        ("month_airline", FEBRUARY, None, "AA", 1),
        ("month", JANUARY, None, None, 2),
        ("month", FEBRUARY, None, None, 1),
        ("airline", None, None, "AA", 3),
        *(
            (level, None, None, None, 1)
            for level in ("day_airline", "month_airline", "month")
        ),
        ("airline", None, None, None, 1),
        ("total", None, None, None, 4),
    }


def test_airport_daily_traffic(result):
    flights = [route("A", "B"), route("A", "B"), route("A", "A"), route("A", None)]
    flights += [route(None, "a", flight_date=None), NULL_FLIGHT]
    assert result(reports.airport_daily_traffic, flights) == {
        (SHIFTED, "A", 4, 1, 2),
        (SHIFTED, "B", 0, 2, 0),
        (None, "a", 0, 1, 0),
    }


def test_busiest_routes_per_day(result):
    tied_codes = [*"0123AZab", "Ａ", "\U0001f6eb"]
    flights = [route("A", code) for code in reversed(tied_codes)] + [
        route("Z", "A")
    ] * 2
    flights += [route("A", None), route("A", "B", flight_date=None)] * 3
    expected = {
        (SHIFTED, rank, "A", code, 1) for rank, code in enumerate(tied_codes[:9], 2)
    }
    assert result(reports.busiest_routes_per_day, flights) == expected | {
        (SHIFTED, 1, "Z", "A", 2)
    }


def test_airline_rolling_week(result):
    flights = [later(days, airline_code=None) for days in (0, 0, 6, 7, 13, 14)] + [
        NULL_FLIGHT
    ]
    metrics_by_day = {
        0: (2, 2, 0, None),
        6: (1, 3, 0, None),
        7: (1, 2, 2, 0.0),
        14: (1, 2, 2, 0.0),
    }
    metrics_by_day[13] = (1, 2, 3, -0.333333333)
    expected = {
        (None, SHIFTED + timedelta(days), *metrics)
        for days, metrics in metrics_by_day.items()
    }
    assert result(reports.airline_rolling_week, flights) == expected


def test_route_airline_share(result):
    flights = [route("a", "Z")] * 2 + [
        route("Z", "a"),
        route("Z", "a", airline_code="aa"),
    ]
    flights += [route("a", "a"), route("a", None), route("a", "Z", airline_code=None)]
    assert result(reports.route_airline_share, flights) == {
        ("Z", "a", "AA", 3, 0.75, 0.625),
        ("Z", "a", "aa", 1, 0.25, 0.625),
    }


def test_area_flows(result):
    flights = [
        make_flight(distance=100),
        route("AAA", "???", distance=201),
        make_flight(distance=0),
    ]
    flights += [route("aaa", "AAA", airline_code="BB", distance=-1), NULL_FLIGHT]
    airlines = [{"airline_code": code, "airline_name": "Same"} for code in ("AA", "BB")]
    airports = [
        {"airport_code": "AAA", "area": "north"},
        {"airport_code": "BBB", "area": None},
    ]
    assert result(
        reports.area_flows, flights, airlines=airlines, airports=airports
    ) == {
        (JANUARY, "AA", "north", None, "Same", 3, 150.5),
        (JANUARY, "BB", None, "north", "Same", 1, None),
        (None, None, None, None, None, 1, None),
    }


def test_airline_punctuality(result):
    delays = [(-4, 14), (None, 15), (1, None), (0, -9), (None, 0)]
    flights = [
        make_flight(departure_delay=dep_delay, arrival_delay=arr_delay)
        for dep_delay, arr_delay in delays
    ]
    assert result(reports.airline_punctuality, [*flights, NULL_FLIGHT]) == {
        (SHIFTED, "AA", 5, 4, 1, 0.25, -1.0, 5.0),
        (None, None, 1, 0, 0, None, None, None),
    }


def test_airport_hourly_delays(result):
    delays = {0: 14, 59: 15, 30: -5, 2359: None, 60: 99, 2400: 99, -1: 99, None: 99}
    flights = [
        route(None, "A", departure_time=hhmm, departure_delay=delay)
        for hhmm, delay in delays.items()
    ]
    assert result(reports.airport_hourly_delays, flights) == {
        (None, 0, 3, 1, 8.0, 0.75),
        (None, 23, 1, 0, None, 0.25),
    }


def test_column_profile(result):
    values = [("", -1), ("é\U0001f6eb", 2**62), ("", None), (None, -1)]
    flights = [make_flight(airline_code=code, distance=miles) for code, miles in values]
    actual = result(quality.column_profile, [*flights, NULL_FLIGHT])
    assert len(actual) == 22
    assert actual > {
        (FLOWN, "airline_code", 4, 1, 2, 0, 2),
        (FLOWN, "distance", 4, 1, 2, -1, 2**62),
        (FLOWN, "flight_num", 4, 0, 1, 10, 10),
        (None, "source_airport", 1, 1, 0, None, None),
    }


def test_unknown_codes(result):
    flights = [
        route("AAA", None, airline_code=code)
        for code in (" ss ", " ss ", "ß", "SS\t", "")
    ]
    flights.append(route("aaa", "SS", airline_code="SS"))
    lookup_tables = {
        "airlines": [{"airline_code": "SS"}],
        "airports": [{"airport_code": "AAA"}],
    }
    assert result(quality.unknown_codes, flights, **lookup_tables) == {
        ("airline_code", " ss ", 2, "SS"),
        *(("airline_code", code, 1, None) for code in ("ß", "SS\t", "")),
        ("source_airport", "aaa", 1, "AAA"),
        ("destination_airport", "SS", 1, None),
    }


def test_repeated_flight_ids(result):
    flights = (
        [make_flight(id=1, airtime=None)] * 2
        + [make_flight(id=2)] * 2
        + [make_flight(id=3)]
    )
    flights += [
        make_flight(id=2, airtime=None, airline_code="AA "),
        NULL_FLIGHT,
        NULL_FLIGHT,
    ]
    expected = {(1, 2, 1, ""), (2, 3, 2, "airline_code,airtime")}
    assert result(quality.repeated_flight_ids, flights) == expected


def test_redelivered_files(result):
    duplicate_files = {
        "a.json": [*"xxy"],
        "Z.txt": [*"yxx"],
        "0.json": [*"xyx"],
        "unlisted": [*"xxy"],
    }
    received_days = {
        "a.json": 1,
        "Z.txt": 1,
        "0.json": 2,
        "other": 3,
        "empty": 1,
        "empty too": 2,
    }
    assert result(
        quality.redelivered_files,
        **make_delivery_tables(duplicate_files | {"other": [*"xyy"]}, received_days),
    ) == {
        ("a.json", "Z.txt", 3),
        ("0.json", "Z.txt", 3),
    }


def test_delivery_calendar(result):
    received_days = {"2020-01-01.json": 5, "b2020-01-01.json": 2, "2020-01-03.json": 2}
    tables = make_delivery_tables(
        {"2020-01-01.json": ["", ""]},
        received_days | {"2020-01-09.txt": 9, "x.json": 1},
    )
    assert result(quality.delivery_calendar, **tables) == {
        (date(2020, 1, 1), 2, 2, datetime(2020, 1, 2, 23, 59), 1),
        (date(2020, 1, 2), 0, 0, None, None),
        (date(2020, 1, 3), 1, 0, datetime(2020, 1, 2, 23, 59), -1),
    }


def test_late_record_lag(result):
    late = '{"flight_date": "2019-12-30"}'
    early = '{"flight_date": "2020-1-2T10:00"}'
    lines_by_file = {
        "2020-01-01.json": [f"[{late}, {late}]", early, "", MALFORMED_LINE],
        "x.json": [late],
    }
    assert result(
        quality.late_record_lag,
        **make_delivery_tables(lines_by_file | {"y.txt": [late]}, {}),
    ) == {
        (FLOWN, 2, 2, 0.5),
        (FLOWN, -1, 1, 0.25),
        (FLOWN, None, 1, 0.25),
        (None, None, 1, 1.0),
    }


def test_airtime_imputation(result):
    with_airtime = [
        ("AA", 100, 30),
        ("AA", 300, 50),
        ("BB", 200, 70),
        ("AA", 12_501, 9),
        ("BB", 900, 0),
    ]
    missing_airtime = [("AA", 12_500), ("BB", 1), (None, 400), ("AA", 0)]
    flights = [
        make_flight(airline_code=code, distance=miles, airtime=airtime)
        for code, miles, airtime in with_airtime
    ]
    flights += [
        make_flight(airline_code=code, distance=miles, airtime=None)
        for code, miles in missing_airtime
    ]
    flights.append(make_flight(airtime=None, arrival_delay=None))
    assert result(models.airtime_imputation, flights) == {
        (1, "AA", FLOWN, 12_500, 1270.0),
        (1, "BB", FLOWN, 1, 30.1),
        (1, None, FLOWN, 400, 70.0),
    }
