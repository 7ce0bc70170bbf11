"""Test streaming jobs with incremental file input, restarts between files and batch replay."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flightmill.schema import CHANGE_SCHEMA, FLIGHT_SCHEMA
from flightmill.sinks.warehouse import FLIGHTS
from flightmill.streaming import counts, delays, feeds, ingest
from flightmill.streaming.runner import STATE_SETTINGS, StreamConfig
from tests import awkward
from tests.support import (
    MALFORMED_LINE,
    NULL_FLIGHT,
    make_arrow_table,
    bag,
    change,
    list_data_files,
    write_json_lines,
    make_flight,
    make_df,
    crash_during_overwrite,
)

FLIGHT_RECORDS = awkward.flights()
BATCHES = [FLIGHT_RECORDS[:400], FLIGHT_RECORDS[400:]]


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    last_commit = max((checkpoint / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_stream(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"
    input_dir.mkdir()

    def run(job, table, batches, read_stream=feeds.record_feed, schema=FLIGHT_SCHEMA):
        def process_available():
            job(
                read_stream(spark, str(input_dir)),
                warehouse,
                StreamConfig(str(checkpoint)),
            ).awaitTermination()

        for batch in batches:
            file_name = f"{len(list(input_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(batch, schema), input_dir / file_name)
            process_available()
        delete_last_commit(checkpoint)
        process_available()
        return warehouse.table(table).read().drop("month", "id_range")

    return run


def departures(flights):
    for flight in flights:
        airport = flight["source_airport"]
        day = flight["flight_date"]
        hhmm = flight["departure_time"]
        if None not in (airport, day, hhmm) and 0 <= hhmm < 2400 and hhmm % 100 < 60:
            yield airport, datetime.combine(day, time(*divmod(hhmm, 100))), flight[
                "departure_delay"
            ]


def test_ingests_each_record_exactly_once(spark, warehouse, tmp_path):
    def process_available():
        source = f"{tmp_path}/inbox/*.json"
        config = StreamConfig(str(tmp_path / "checkpoint"))
        ingest.ingest_flights(
            source, warehouse, config, days=0, max_files=2
        ).awaitTermination()

    table = warehouse.table(FLIGHTS)
    write_json_lines(
        tmp_path / "inbox" / "a.json",
        [make_flight(id=1), make_flight(id=1), MALFORMED_LINE],
    )
    write_json_lines(
        tmp_path / "inbox" / "b[1].json", [make_flight(id=2, flight_date="2020-01-02")]
    )
    process_available()
    assert table.read().count() == 4
    write_json_lines(tmp_path / "inbox" / "c.json", [make_flight(id=3)])
    write_json_lines(tmp_path / "inbox" / "d.txt", [make_flight(id=4)])
    process_available()
    delete_last_commit(tmp_path / "checkpoint")
    process_available()
    expected = [
        *(make_flight(id=n) for n in (1, 1, 3)),
        make_flight(id=2, flight_date="2020-01-02"),
    ]
    assert bag(table.read()) == bag([*expected, NULL_FLIGHT])


def test_ingest_appends_files_with_special_names_to_existing_table(
    spark, warehouse, tmp_path
):
    table = warehouse.table(FLIGHTS)
    config = StreamConfig(str(tmp_path / "checkpoint"))
    table.replace(make_df(spark, [make_flight(id=0)]))
    write_json_lines(tmp_path / "inbox" / "elsewhere" / "e.json", [make_flight(id=9)])
    for ids_by_file in ({"_a.json": 1}, {".b.json": 2, "c:d.json": 3, "e.json": 4}):
        for file_name, flight_id in ids_by_file.items():
            write_json_lines(
                tmp_path / "inbox" / file_name, [make_flight(id=flight_id)]
            )
        ingest.ingest_flights(
            f"{tmp_path}/inbox/*.json", warehouse, config, 0
        ).awaitTermination()
    assert bag(table.read()) == bag(make_flight(id=flight_id) for flight_id in range(5))


def test_airline_counts_recover_from_crash_during_write(spark, run_stream):
    job = counts.count_airlines, counts.LIVE_AIRLINE_COUNTS
    run_stream(*job, BATCHES[:1])
    with pytest.raises(StreamingQueryException), crash_during_overwrite(
        losing="month=2020-01-01"
    ):
        run_stream(*job, [[make_flight()]])
    result_df = run_stream(*job, BATCHES[1:])
    flights = [make_flight(), *FLIGHT_RECORDS]
    expected_counts = Counter(
        (flight["flight_date"], flight["airline_code"]) for flight in flights
    )
    assert bag(result_df) == Counter(
        (*group, count) for group, count in expected_counts.items()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_running_stream_updates_table_after_each_batch(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    table = warehouse.table(counts.LIVE_AIRLINE_COUNTS)
    input_dir.mkdir()
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    config = StreamConfig(
        str(tmp_path / "checkpoint"), "100 milliseconds", state_partitions=3
    )
    query = counts.count_airlines(
        feeds.record_feed(spark, str(input_dir)), warehouse, config
    )
    try:
        for file_count in (1, 2):
            pq.write_table(
                make_arrow_table([make_flight()], FLIGHT_SCHEMA),
                tmp_path / "next.parquet",
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{file_count}.parquet")
            query.processAllAvailable()
            assert [row["count"] for row in table.read().collect()] == [file_count]
    finally:
        query.stop()
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_route_counts_deduplicate_across_batches(run_stream):
    batches = [BATCHES[0], BATCHES[0], FLIGHT_RECORDS]
    result_df = run_stream(
        counts.count_distinct_routes, counts.LIVE_ROUTE_COUNTS, batches
    )
    expected_counts = Counter(record[3:6] for record in bag(FLIGHT_RECORDS))
    assert bag(result_df) == Counter(
        (*group, count) for group, count in expected_counts.items()
    )


def test_deduplication_state_is_compact_and_recovers_from_crash(run_stream, tmp_path):
    job = counts.count_distinct_routes, counts.LIVE_ROUTE_COUNTS
    flights = [make_flight(id=flight_id) for flight_id in range(10_000)]
    with pytest.raises(StreamingQueryException), crash_during_overwrite("seen/records"):
        run_stream(*job, [flights[:6000]])
    assert [row["count"] for row in run_stream(*job, [flights]).collect()] == [
        len(flights)
    ]
    checkpoint_files = [
        path for path in (tmp_path / "checkpoint").rglob("*") if path.is_file()
    ]
    assert sum(path.stat().st_size for path in checkpoint_files) < 16 * len(flights)


def test_applies_latest_correction_regardless_of_arrival_order(run_stream):
    large_id = 2**40
    batches = [
        [change(1, "2020-02-02", id=1), change(2, "2020-02-02", is_delete=True, id=2)],
        [
            change(change_id, "2020-02-01", id=flight_id)
            for change_id, flight_id in [(3, 1), (4, 2), (5, -3)]
        ],
        [
            change(6, "2020-02-01", is_delete=True, id=-3),
            change(7, "2020-02-01", id=None),
        ]
        + [change(8, "2020-02-01", id=large_id)] * 2,
    ]
    job = ingest.ingest_corrections, ingest.CORRECTED_FLIGHTS
    result_df = run_stream(*job, batches, feeds.change_feed, CHANGE_SCHEMA)
    assert sorted(map(tuple, result_df.select("id", "change_id").collect())) == [
        (1, 1),
        (large_id, 8),
    ]


def test_corrections_are_idempotent_and_rewrite_only_affected_partitions(
    run_stream, warehouse
):
    def ingest_and_list_files(*changes: dict) -> dict:
        job = ingest.ingest_corrections, ingest.CORRECTED_FLIGHTS
        run_stream(*job, [changes], feeds.change_feed, CHANGE_SCHEMA)
        return list_data_files(warehouse.table(ingest.CORRECTED_FLIGHTS).path)

    upsert = change(1, "2020-02-01", id=1)
    unmatched_delete = change(3, "2020-02-01", True, id=2)
    before = ingest_and_list_files(upsert, change(2, "2020-02-01", id=20_000))
    assert ingest_and_list_files(upsert, unmatched_delete) == before
    after = ingest_and_list_files(change(4, "2020-02-02", id=1))
    assert [
        partition for partition in before if after[partition] != before[partition]
    ] == ["id_range=0"]


def test_route_counts_rewrite_only_partitions_with_new_records(run_stream, warehouse):
    def ingest_and_list_files(*flights: dict) -> dict:
        run_stream(counts.count_distinct_routes, counts.LIVE_ROUTE_COUNTS, [flights])
        return list_data_files(warehouse.table(counts.LIVE_ROUTE_COUNTS).path)

    before = ingest_and_list_files(make_flight(), make_flight(flight_date="2020-01-02"))
    after = ingest_and_list_files(
        make_flight(), make_flight(id=2, flight_date="2020-01-02")
    )
    rewritten = [
        partition for partition in before if after[partition] != before[partition]
    ]
    assert rewritten == ["flight_date=2020-01-02"]


def test_assigns_each_departure_to_two_sliding_windows(settings, run_stream):
    delays_by_window = defaultdict(list)
    for airport, event_time, delay in departures(FLIGHT_RECORDS):
        for offset in (0, 30):
            delays_by_window[
                airport, event_time - timedelta(minutes=event_time.minute % 30 + offset)
            ].append(delay)
    expected = Counter()
    for window, window_delays in delays_by_window.items():
        non_null_delays = [delay for delay in window_delays if delay is not None]
        delayed_count = sum(delay >= 15 for delay in non_null_delays)
        expected[
            (
                *window,
                len(window_delays),
                delayed_count,
                max(non_null_delays, default=None),
            )
        ] = 1
    with settings({"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert (
            bag(run_stream(delays.watch_windows, delays.DELAY_WINDOWS, BATCHES))
            == expected
        )


def expected_episodes(flights) -> Counter:
    episodes, gap = [], timedelta(minutes=30)
    delayed_flights = [
        flight for flight in flights if (flight["departure_delay"] or 0) >= 15
    ]
    for airport, event_time, delay in sorted(departures(delayed_flights)):
        if (
            episodes
            and episodes[-1][0] == airport
            and event_time - episodes[-1][2] <= gap
        ):
            _, start_time, _, count, max_delay = episodes.pop()
            episodes.append(
                (airport, start_time, event_time, count + 1, max(max_delay, delay))
            )
        else:
            episodes.append((airport, event_time, event_time, 1, delay))
    return Counter(episodes)


def test_episodes_match_reference_implementation(run_stream):
    result_df = run_stream(delays.watch_episodes, delays.DELAY_EPISODES, BATCHES)
    assert bag(result_df) == expected_episodes(FLIGHT_RECORDS)


def test_late_record_merges_episodes_across_months(run_stream):
    def make_delayed_flight(event_time: datetime) -> dict:
        hhmm = event_time.hour * 100 + event_time.minute
        return make_flight(
            flight_date=event_time.date(), departure_time=hhmm, departure_delay=15
        )

    start = datetime(2020, 1, 31, 23, 0)
    step = timedelta(minutes=30)
    event_times = [
        start + step * n for n in range((datetime(2020, 4, 1, 1) - start) // step)
    ]
    late_ts = datetime(2020, 3, 31, 23, 30)
    batches = [
        [make_delayed_flight(ts) for ts in event_times if ts != late_ts],
        [make_delayed_flight(late_ts)],
    ]
    result_df = run_stream(delays.watch_episodes, delays.DELAY_EPISODES, batches)
    assert list(bag(result_df).elements()) == [
        ("AAA", start, event_times[-1], len(event_times), 15)
    ]
