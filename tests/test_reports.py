"""Edge-case tests for the reports, with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from flightmill.reports import delays, restatements, timetable, traffic
from flightmill.schema import CHANGE_SCHEMA
from tests import awkward
from tests.support import bag, make_flight, make_df

START_DATE = date(2020, 1, 1)


def day(offset: int) -> date:
    return START_DATE + timedelta(offset)


def make_leg(
    route: str, departure_time: int, arrival_time: int = 2359, **fields
) -> dict:
    airports = {"source_airport": route[0], "destination_airport": route[1]}
    return make_flight(
        **airports, departure_time=departure_time, arrival_time=arrival_time, **fields
    )


def test_connections_respect_layover_limits_across_midnight_and_exclude_round_trips(
    spark,
):
    next_day = {"flight_date": day(1)}
    flights = [
        *[make_leg("AH", 2000, 2300)] * 2,
        make_leg("HB", 2344),
        make_leg("HB", 2345),
        make_leg("HB", 200, **next_day),
        make_leg("HB", 201, **next_day),
        make_leg("HA", 30, **next_day),
        make_leg("HB", 30, airline_code="BB", **next_day),
        make_leg("CH", 2300, 116),
        make_leg("BH", 2300, 100),
    ]
    result_df = timetable.count_connections(make_df(spark, flights))
    assert set(bag(result_df)) == {("H", "AA", day(0), 4, 2), ("H", "AA", day(1), 1, 1)}


def test_count_connections_rejects_min_wait_above_max_wait(spark):
    with pytest.raises(ValueError):
        timetable.count_connections(make_df(spark, []), min_wait=60, max_wait=30)


def test_peak_hour_ties_resolve_to_earliest(spark):
    times = [700, 800, 859, 859, 1000, 1030, 1059, 2359]
    result_df = timetable.find_peak_hours(
        make_df(spark, [make_flight(departure_time=time) for time in times])
    )
    assert tuple(result_df.first()) == ("AAA", START_DATE, 800, 3, 8)


def test_eight_day_gap_ends_service_period(spark):
    flights = make_df(
        spark, [make_flight(flight_date=day(offset)) for offset in (0, 0, 7, 15)]
    )
    periods = {row[3:] for row in traffic.find_service_periods(flights).collect()}
    assert periods == {(day(0), day(7), 2, 3), (day(15), day(15), 1, 1)}


def test_zero_flight_day_is_volume_drop_only_within_data_date_range(spark):
    weekly_flights = [make_flight(flight_date=day(offset)) for offset in (0, 7, 14, 21)]
    other_airport_flight = make_flight(flight_date=day(28), source_airport="ZZZ")
    assert traffic.detect_volume_drops(make_df(spark, weekly_flights)).isEmpty()
    result_df = traffic.detect_volume_drops(
        make_df(spark, [*weekly_flights, other_airport_flight])
    )
    assert set(bag(result_df)) == {("AAA", day(28), 0, 1.0)}


def test_carryover_correlation_is_null_for_constant_delay(spark):
    rotation = [
        *[make_leg("AB", 800, arrival_delay=15)] * 2,
        make_leg("BC", 900, departure_delay=20, arrival_delay=14),
        make_leg("CD", 1000, departure_delay=20),
        make_leg("XY", 1100),
    ]
    assert tuple(delays.compute_delay_carryover(make_df(spark, rotation)).first()) == (
        "AA",
        2,
        1,
        1,
        None,
    )


def test_constant_delay_correlation_is_null_despite_rounding_across_partitions(
    spark, settings
):
    flights = [
        leg | {"airline_code": f"A{delay}", "flight_num": flight_num}
        for delay in range(1, 30)
        for flight_num in range(100)
        for leg in (
            make_leg("AB", 800, arrival_delay=flight_num),
            make_leg("BC", 900, departure_delay=delay),
        )
    ]
    with settings({"spark.sql.adaptive.enabled": "false"}):
        rows = delays.compute_delay_carryover(make_df(spark, flights)).collect()
    assert {row.correlation for row in rows} == {None}


def test_restatements_match_full_recompute_for_each_change_date(spark):
    flights = awkward.flights()
    changes = awkward.changes()
    sorted_changes = sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    )

    def count_flights_as_of(as_of_date: date) -> Counter:
        applied_changes = [
            change
            for change in sorted_changes
            if change["changed_at"].date() <= as_of_date
        ]
        latest_changes = {
            change["id"]: change
            for change in applied_changes
            if change["id"] is not None
        }
        rows = [flight for flight in flights if flight["id"] not in latest_changes]
        rows += [
            change for change in latest_changes.values() if not change["is_delete"]
        ]
        return Counter((row["flight_date"], row["airline_code"]) for row in rows)

    expected = Counter()
    for change_date in {change["changed_at"].date() for change in changes}:
        before, after = count_flights_as_of(
            change_date - timedelta(1)
        ), count_flights_as_of(change_date)
        changed_keys = [key for key in before | after if before[key] != after[key]]
        expected.update(
            (*key, change_date, before[key], after[key]) for key in changed_keys
        )
    result_df = restatements.compute_airline_count_restatements(
        make_df(spark, flights), make_df(spark, changes, CHANGE_SCHEMA)
    )
    assert bag(result_df) == expected
