from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from flightmill.functions import clock
from flightmill.functions.dates import file_date, flown_between, landing_date
from flightmill.functions.rows import row_hash
from flightmill.functions.text import normalize_code
from flightmill.schema import LISTING_SCHEMA
from tests.support import make_flight, make_df


def test_first_date_in_file_name_determines_landing_date(spark):
    expected = {
        "2019-12-31.json": (date(2019, 12, 31), "2021-12-23"),
        "flights_2020-02-29_a.json": (date(2020, 2, 29), "2022-02-21"),
        "2020-01-01_to_2020-01-07.json": (date(2020, 1, 1), "2021-12-24"),
        "2020-13-45_2020-01-01.json": (None, None),
        "20200101.json": (None, None),
        "undated.json": (None, None),
    }
    listing_df = make_df(
        spark, [{"file_name": name} for name in expected], LISTING_SCHEMA
    )
    result_df = listing_df.select(
        "file_name", file_date("file_name"), landing_date("file_name")
    )
    assert {name: tuple(dates) for name, *dates in result_df.collect()} == expected


@pytest.mark.parametrize(
    "days", [("2020-01-02", "2020-01-01"), ("2020-02-30", "2020-03-01")]
)
def test_flown_between_rejects_invalid_date_range(days):
    with pytest.raises(ValueError):
        flown_between(*days)


def test_minute_of_day_converts_only_valid_hhmm_times(spark):
    expected = {
        0: 0,
        905: 545,
        2359: 1439,
        60: None,
        1275: None,
        2400: None,
        -1: None,
        2**62: None,
    }
    flights_df = make_df(spark, [make_flight(departure_time=time) for time in expected])
    result_df = flights_df.select(
        "departure_time", clock.minute_of_day("departure_time")
    )
    assert dict(result_df.collect()) == expected


def test_arrival_time_before_departure_rolls_over_to_next_day(spark):
    flights = [
        make_flight(departure_time=2300, arrival_time=time) for time in (30, 2300, 2330)
    ]
    result_df = make_df(spark, flights).select(
        "arrival_time", clock.scheduled_arrival_minute()
    )
    assert dict(result_df.collect()) == {30: 1470, 2300: 1380, 2330: 1410}


def test_departure_timestamp_ignores_session_time_zone_dst(spark, settings):
    dst_gap_df = make_df(
        spark, [make_flight(flight_date="2020-03-08", departure_time=230)]
    )
    with settings({"spark.sql.session.timeZone": "America/New_York"}):
        [(timestamp,)] = dst_gap_df.select(clock.departure_timestamp()).collect()
    assert timestamp == datetime(2020, 3, 8, 2, 30)


def test_row_hash_distinguishes_null_positions(spark):
    flights_df = make_df(
        spark,
        [make_flight(distance=5, airtime=None), make_flight(distance=None, airtime=5)],
    )
    assert flights_df.select(row_hash(["distance", "airtime"])).distinct().count() == 2


def test_normalize_code_only_trims_spaces_and_uppercases_ascii(spark):
    normalized_df = spark.range(1).select(normalize_code(F.lit("  aßı\t ")))
    assert normalized_df.first()[0] == "Aßı\t"
