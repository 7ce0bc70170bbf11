import json
from datetime import date, datetime

import pytest

from flightmill.operators.counts import route_counts
from flightmill.plans import loads
from flightmill.schema import CHANGE_SCHEMA, LISTING_SCHEMA
from flightmill.sinks.folder import NULL_PARTITION
from flightmill.sinks.warehouse import FLIGHTS, Table
from flightmill.storage import ProgressLog
from tests.support import (
    MALFORMED_LINE,
    NULL_FLIGHT,
    bag,
    change,
    list_data_files,
    write_json_lines,
    make_flight,
    make_df,
)


def make_flight_on_day(day: int, **fields) -> dict:
    return make_flight(flight_date=date(2020, 1, day), **fields)


def loaded(warehouse) -> list[tuple]:
    table = warehouse.table(FLIGHTS)
    df = warehouse.spark.read.parquet(table.path).select("load_run", "file_name", "id")
    assert bag(df.select("id")) == bag(table.read().select("id"))
    return sorted(map(tuple, df.collect()))


def test_load_flights_shifts_dates(warehouse, tmp_path):
    write_json_lines(
        tmp_path / "inbox" / "a.json",
        [make_flight_on_day(1), make_flight_on_day(1), MALFORMED_LINE],
    )
    table = loads.load_flights(str(tmp_path / "inbox"), warehouse, days=3)
    assert bag(table.read()) == bag(
        [make_flight_on_day(4), make_flight_on_day(4), NULL_FLIGHT]
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, warehouse, tmp_path):
    table = warehouse.table(FLIGHTS)
    table.replace(
        make_df(
            spark, [*(make_flight_on_day(day) for day in (1, 2, 3, 5)), NULL_FLIGHT]
        )
    )
    files_before = list_data_files(table.path)
    write_json_lines(
        tmp_path / "inbox" / "a.json",
        [*(make_flight_on_day(day, id=2) for day in (1, 2, 2, 4)), MALFORMED_LINE],
    )
    for _ in range(2):
        loads.backfill_days(
            str(tmp_path / "inbox"), warehouse, "2020-01-02", "2020-01-04", days=0
        )
        backfilled = [make_flight_on_day(day, id=2) for day in (2, 2, 4)]
        assert bag(table.read()) == bag(
            [make_flight_on_day(1), *backfilled, make_flight_on_day(5), NULL_FLIGHT]
        )
    files_after = list_data_files(table.path)
    for day in ("2020-01-01", "2020-01-05", NULL_PARTITION):
        assert files_after[f"flight_date={day}"] == files_before[f"flight_date={day}"]


def test_load_latest_flights_keeps_entire_latest_record_per_id(
    spark, warehouse, tmp_path
):
    array_line = json.dumps([{"id": 1, "airtime": 4}, {"id": 1, "airtime": 5}])
    write_json_lines(
        tmp_path / "inbox" / "z early.json",
        [{"id": 1, "distance": 1}, {"id": 2}, {}, {}],
    )
    write_json_lines(tmp_path / "inbox" / "a tied.json", [{"id": 1, "airtime": 2}])
    write_json_lines(
        tmp_path / "inbox" / "b tied.json", [{"id": 1, "airtime": 3}, array_line]
    )
    write_json_lines(tmp_path / "inbox" / "unlisted.json", [{"id": 1, "airtime": 6}])
    received_days = {"z early.json": 1, "a tied.json": 2, "b tied.json": 2}
    listing = [
        {"file_name": name, "received_at": datetime(2020, 1, day)}
        for name, day in received_days.items()
    ]
    listing = make_df(spark, listing, LISTING_SCHEMA)
    latest_df = loads.load_latest_flights(
        str(tmp_path / "inbox"), listing, warehouse
    ).read()
    assert bag(
        latest_df.select("id", "distance", "airtime", "file_name", "copies")
    ) == {
        (1, None, 5, "b tied.json", 5): 1,
        (2, None, None, "z early.json", 1): 1,
        (None, None, None, "z early.json", 1): 2,
    }
