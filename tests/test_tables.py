from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from flightmill.operators.counts import airline_counts
from flightmill.schema import DATE_COLUMN, FLIGHT_SCHEMA
from flightmill.sinks.folder import FolderChange, Folder, commit
from flightmill.sinks.warehouse import FLIGHTS, TABLE_FORMATS
from flightmill.storage import FileSystemClient, ProgressLog
from tests.support import (
    NULL_FLIGHT,
    SimulatedCrash,
    bag,
    make_flight,
    make_df,
    crash_after_calls,
    crash_during_overwrite,
)

OLD_FLIGHTS = [
    make_flight(id=1),
    make_flight(id=2, flight_date="2020-01-02"),
    NULL_FLIGHT,
]
NEW_FLIGHTS = [
    make_flight(id=3, airline_code=" a\n"),
    make_flight(id=3, airline_code=""),
]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(FLIGHTS)
    table.replace(make_df(spark, OLD_FLIGHTS))
    return table


@pytest.mark.parametrize("table_format", TABLE_FORMATS)
def test_replace_overwrites_all_rows(spark, warehouse, table, table_format):
    assert bag(table.read()) == bag(OLD_FLIGHTS)
    table = replace(warehouse, table_format=table_format).table(FLIGHTS)
    table.replace(make_df(spark, NEW_FLIGHTS))
    assert bag(table.read()) == bag(NEW_FLIGHTS)
    assert spark.sql(f"SHOW PARTITIONS {table.name}").collect() == [
        ("flight_date=2020-01-01",)
    ]


def test_read_recovers_table_dropped_from_catalog(spark, warehouse, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert bag(warehouse.table(FLIGHTS).read()) == bag(OLD_FLIGHTS)


def test_read_raises_if_table_was_never_written(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table(FLIGHTS).read()


def test_read_raises_on_catalog_location_mismatch(warehouse, table, tmp_path):
    conflicting_table = replace(warehouse, location=str(tmp_path / "elsewhere")).table(
        FLIGHTS
    )
    conflicting_table.create_if_absent()
    with pytest.raises(ValueError, match="elsewhere"):
        conflicting_table.read()


def test_location_supports_quotes_and_spaces(spark, warehouse, tmp_path):
    table = replace(warehouse, location=str(tmp_path / "it's here")).table(FLIGHTS)
    table.replace(make_df(spark, OLD_FLIGHTS))
    assert bag(table.read()) == bag(OLD_FLIGHTS)


def test_rewrite_clears_target_partitions_without_new_rows(spark, table, tmp_path):
    table.rewrite(make_df(spark, NEW_FLIGHTS), ["2020-01-01", None], step="first")
    assert bag(table.read()) == bag([OLD_FLIGHTS[1], *NEW_FLIGHTS])
    assert table.last_step() == "first"
    assert not list(tmp_path.rglob("staged-*"))


def test_interrupted_rewrite_blocks_next_rewrite(spark, table):
    with pytest.raises(SimulatedCrash), crash_during_overwrite(
        losing="flight_date=2020-01-01"
    ):
        table.rewrite(table.read().union(make_df(spark, NEW_FLIGHTS)), step="first")
    with pytest.raises(RuntimeError, match="unfinished"):
        table.rewrite(make_df(spark, NEW_FLIGHTS))
    assert table.last_step() == "first"
    assert bag(table.read()) == bag(OLD_FLIGHTS + NEW_FLIGHTS)


def test_replace_discards_interrupted_rewrite(spark, table):
    with pytest.raises(SimulatedCrash), crash_during_overwrite():
        table.rewrite(table.read(), step="first")
    table.replace(make_df(spark, NEW_FLIGHTS))
    assert table.last_step() is None
    assert bag(table.read()) == bag(NEW_FLIGHTS)


def test_rewrite_writes_once_and_archives_replaced_files(spark, table, tmp_path):
    save_patch = patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    )
    with save_patch as mock_save:
        table.rewrite(make_df(spark, NEW_FLIGHTS))
    assert mock_save.call_count == 1
    [archive_dir] = tmp_path.glob("warehouse/_replaced/flights/*")
    assert bag(
        Folder(spark, str(archive_dir), FLIGHT_SCHEMA, [DATE_COLUMN]).read()
    ) == bag(OLD_FLIGHTS[:1])


@pytest.mark.parametrize(
    ("owner", "method", "number"),
    [
        *((ProgressLog, "append", n) for n in (0, 2, 3, 5)),
        *((FileSystemClient, "move", n) for n in range(6)),
    ],
)
def test_multi_folder_commit_is_atomic(spark, tmp_path, owner, method, number):
    layouts = {"by_day": [DATE_COLUMN], "whole": [], "growing": [DATE_COLUMN]}
    folders = [
        Folder(spark, f"{tmp_path}/{name}", FLIGHT_SCHEMA, partition_cols)
        for name, partition_cols in layouts.items()
    ]
    for folder in folders:
        folder.replace(make_df(spark, OLD_FLIGHTS))
    new_df = make_df(spark, NEW_FLIGHTS)
    partitioned, unpartitioned, append_only = folders
    changes = [
        FolderChange(partitioned, new_df, [None]),
        FolderChange(unpartitioned, new_df),
        FolderChange(append_only, new_df, adds=True),
    ]
    with pytest.raises(SimulatedCrash), crash_after_calls(owner, method, number):
        commit(changes, "next")

    is_committed = method == "move" or number >= len(folders)
    assert [folder.last_step() for folder in folders] == [
        "next" if is_committed else None
    ] * 3
    expected = (
        [[OLD_FLIGHTS[1], *NEW_FLIGHTS], NEW_FLIGHTS, OLD_FLIGHTS + NEW_FLIGHTS]
        if is_committed
        else [OLD_FLIGHTS] * 3
    )
    assert [bag(folder.read()) for folder in folders] == list(map(bag, expected))
