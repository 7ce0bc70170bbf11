"""End-to-end tests that run each CLI command on a few days of delivery files."""

from datetime import datetime

import pytest

from flightmill import cli
from flightmill.schema import CHANGE_SCHEMA, LISTING_SCHEMA
from tests.support import (
    MALFORMED_LINE,
    change,
    list_data_files,
    write_json_lines,
    make_flight,
    make_df,
)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    write_json_lines(
        tmp_path / "inbox" / "2020-01-01.json",
        [make_flight(id=1), make_flight(id=1), MALFORMED_LINE],
    )
    write_json_lines(
        tmp_path / "inbox" / "2020-01-02.json",
        [make_flight(id=2, flight_date="2020-01-02")],
    )
    placeholders = {
        "home": tmp_path,
        "source": f"--source {tmp_path}/inbox/*.json",
        "tables": f"--warehouse {warehouse.location} --database {warehouse.database}",
        "exports": f"--exports {tmp_path}/exports",
    }
    return lambda command: cli.run(
        spark, cli.build_parser().parse_args(command.format(**placeholders).split())
    )


@pytest.fixture
def ids(spark, warehouse):
    def read_ids(table: str) -> list[int]:
        return sorted(
            row.id or 0
            for row in spark.table(f"{warehouse.database}.{table}").collect()
        )

    return read_ids


def test_etl_correction_backfill_and_compact_commands(
    spark, run, ids, tmp_path, capsys
):
    run("etl {source} {tables} {exports} --run-id monday")
    assert "count_flight_travels_per_day" in capsys.readouterr().out
    assert ids("flights") == [0, 1, 1, 2]

    delete_df = make_df(
        spark, [change(1, "2020-02-01", is_delete=True, id=1)], CHANGE_SCHEMA
    )
    delete_df.write.parquet(str(tmp_path / "changes"))
    run("publish-corrections --changes {home}/changes {tables} {exports}")
    assert ids("flights") == [0, 2]
    run("backfill {source} {tables} --first-day 2022-01-23 --last-day 2022-01-23")
    assert ids("flights") == [0, 1, 1, 2]
    run("merge-corrections --changes {home}/changes {tables}")
    assert ids("flights") == [0, 2]
    run(
        "publish-backfill {source} {tables} {exports} --first-day 2022-01-01 --last-day 2022-01-31"
    )
    assert ids("flights") == [0, 1, 1, 2]
    run("compact {exports} --export flights.csv")
    assert "files_after" in capsys.readouterr().out


def test_landing_commands(run, ids, tmp_path):
    run("land {source} --landing {home}/landing --landing-days 1")
    assert "landing_date=2020-01-03" in list_data_files(tmp_path / "landing")
    run("--show 0 land-and-load {source} --landing {home}/landing {tables} {exports}")
    assert ids("flights") == [0, 1, 1, 2]


def test_load_commands(spark, run, ids, tmp_path):
    listing = [{"file_name": "2020-01-01.json", "received_at": datetime(2020, 1, 2)}]
    make_df(spark, listing, LISTING_SCHEMA).write.parquet(str(tmp_path / "listing"))
    run("load-latest {source} {tables} --listing {home}/listing")
    run("load-new {source} {tables}")
    assert ids("flights") == [0, 1, 1, 2]
    run("load-warehouse {source} {tables} --table-format orc --staging {home}/staging")
    assert ids("latest_flights") == [0, 1]
    assert ids("flights") == [0, 1, 1, 2]
    run("load-validated {source} {tables} {exports} --listing {home}/listing")
    assert ids("flights") == [1]


def test_publish_new_and_archive_commands(run, ids):
    run("publish-new {source} {tables} {exports}")
    run("archive {tables} {exports} --before 2022-01-24")
    assert (ids("flights"), ids("archive")) == ([0, 2], [1, 1])


def test_preview_and_check_lines_commands(run, capsys):
    run("preview {source}")
    assert "2022-01-24" in capsys.readouterr().out
    run("check-lines {source} --quarantine {home}/bad --accepted {home}/good")
    assert "|2020-01-01.json|      3|broken|" in capsys.readouterr().out


def test_stream_processes_available_files_and_terminates(run, ids):
    run("stream flights {source} {tables} --checkpoint {home}/checkpoint")
    assert ids("flights") == [0, 1, 1, 2]


def test_query_command_writes_full_result(spark, run, small_dir, tmp_path):
    run(f"query preview --data {small_dir} --output {tmp_path}/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 40


def test_incremental_load_rejects_bigquery(run):
    with pytest.raises(SystemExit, match="replaced whole"):
        run("load-new {source} --warehouse bigquery:project.dataset")
