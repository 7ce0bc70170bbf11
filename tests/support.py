"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmill.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightmill.sinks.folder import Folder
from flightmill.sources.dataset import SCHEMAS

NULL_FLIGHT = dict.fromkeys(FLIGHT_COLUMNS)

# Synthetic example of a truncated JSON line.
MALFORMED_LINE = '{"id": 1, "flight_'


def make_flight(**overrides) -> dict:
    """Build a default flight record with field overrides; ``flight_date`` may be an ISO string."""
    record = {
        "id": 1,
        "flight_num": 10,
        "airline_code": "AA",
        "flight_date": "2020-01-01",
        "source_airport": "AAA",
        "destination_airport": "BBB",
        "distance": 500,
        "departure_time": 800,
        "arrival_time": 930,
        "departure_delay": 0,
        "arrival_delay": 0,
        "airtime": 70,
    } | overrides
    if isinstance(record["flight_date"], str):
        record["flight_date"] = date.fromisoformat(record["flight_date"])
    return record


def change(
    change_id: int, changed_at: str, is_delete: bool = False, **overrides
) -> dict:
    """Build a change record; for deletes, unspecified flight fields are null."""
    flight = NULL_FLIGHT | overrides if is_delete else make_flight(**overrides)
    timestamp = datetime.fromisoformat(changed_at)
    return {
        "change_id": change_id,
        "changed_at": timestamp,
        "is_delete": is_delete,
    } | flight


def make_arrow_table(records: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType = FLIGHT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def bag(rows: DataFrame | Iterable[Mapping]) -> Counter:
    """Return rows as a multiset of tuples, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        return Counter(tuple(row) for row in rows.collect())
    return Counter(tuple(row.values()) for row in rows)


def write_json_lines(path: Path, lines: Iterable[Mapping | str]) -> None:
    """Write a JSON Lines file, serializing records and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized = (
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    )
    path.write_bytes("".join(f"{line}\n" for line in serialized).encode())


def list_data_files(directory: Path | str) -> dict[str, set[str]]:
    """Return data file names grouped by subdirectory."""
    root = Path(str(directory).removeprefix("file:"))
    files_by_dir = {}
    for path in root.rglob("part-*"):
        files_by_dir.setdefault(str(path.parent.relative_to(root)), set()).add(
            path.name
        )
    return files_by_dir


class SimulatedCrash(Exception):
    """Raised to simulate a job failure at a point chosen by the test."""


def crash_during_overwrite(path_suffix: str = "", losing: str = ""):
    """Inject a crash into ``Folder`` overwrites and switches on paths ending in ``path_suffix``.

    If ``losing`` names a subdirectory, its data files are deleted first. This simulates the
    worst case, where the old files are gone and no new files are in place yet.
    """

    def inject_crash(original):
        def wrapper(folder: Folder, arg) -> None:
            if not folder.path.endswith(path_suffix):
                return original(folder, arg)
            if losing:
                for path in Path(folder.path.removeprefix("file:"), losing).glob(
                    "part-*"
                ):
                    path.unlink()
            raise SimulatedCrash

        return wrapper

    methods = {
        name: inject_crash(getattr(Folder, name)) for name in ("_overwrite", "_switch")
    }
    return patch.multiple(Folder, **methods)


def crash_after_calls(target: type, method_name: str, max_calls: int):
    """Patch a method to run normally ``max_calls`` times, then raise ``SimulatedCrash``."""
    original = getattr(target, method_name)
    call_counter = count()

    def wrapper(*args):
        if next(call_counter) >= max_calls:
            raise SimulatedCrash
        return original(*args)

    return patch.object(target, method_name, wrapper)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order; floats use ``rtol=1e-9``."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {mismatch[0]} is not {mismatch[1]}"
            )


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
