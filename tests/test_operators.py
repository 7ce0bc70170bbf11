import math
from collections import Counter
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from flightmill.operators import counts, sequences
from flightmill.operators.frequent import (
    SKETCH_ERROR,
    find_frequent_values,
    build_hot_key_predicate,
)
from flightmill.operators.ordering import with_global_row_number
from flightmill.operators.percentiles import exact_percentiles
from flightmill.operators.sequences import add_sequence_columns
from flightmill.operators.shift import shift_dates
from flightmill.schema import FLIGHT_COLUMNS
from tests import awkward
from tests.support import bag, make_flight, make_df

JANUARY = date(2022, 1, 22)
MARCH = date(2022, 3, 23)


@pytest.fixture
def shifted(spark):
    """Date-shifted flights covering a duplicate, reversed route, leap day, null airline and null date."""
    rows = [
        ("AA", "2019-12-31", "JFK", "LAX"),
        ("AA", "2019-12-31", "LAX", "JFK"),
        ("DL", "2019-12-31", "JFK", "LAX"),
        ("DL", "2020-02-29", "ATL", "SEA"),
        ("DL", "2020-02-29", "ATL", "SEA"),
        (None, "2020-02-29", "ATL", "SEA"),
        ("UA", None, "ORD", "DEN"),
    ]
    columns = FLIGHT_COLUMNS[2:6]
    return shift_dates(
        make_df(spark, [make_flight(**dict(zip(columns, row))) for row in rows])
    )


def test_shift_dates_changes_only_flight_date(spark):
    flights = make_df(
        spark, [make_flight(flight_date="2020-02-28"), make_flight(flight_date=None)]
    )
    expected = [make_flight(flight_date="2020-03-01"), make_flight(flight_date=None)]
    assert bag(shift_dates(flights, 2)) == bag(expected)


def test_airline_counts_are_sorted(shifted):
    assert list(map(tuple, counts.sorted_airline_counts(shifted).collect())) == [
        (1, None, "UA", 1),
        (2, JANUARY, "AA", 2),
        (3, JANUARY, "DL", 1),
        (4, MARCH, None, 1),
        (5, MARCH, "DL", 2),
    ]


def test_route_counts_are_sorted(shifted):
    assert list(map(tuple, counts.sorted_route_counts(shifted).collect())) == [
        (1, None, "ORD", "DEN", 1),
        (2, JANUARY, "JFK", "LAX", 2),
        (3, JANUARY, "LAX", "JFK", 1),
        (4, MARCH, "ATL", "SEA", 3),
    ]


def test_previews_limit_output_but_aggregate_all_rows(shifted):
    assert counts.preview_flights(shifted, 3).count() == 3
    second_rows = (
        counts.preview_counts(shifted, 2)
        .filter("position > 1")
        .select("report", "count")
    )
    assert dict(second_rows.collect()) == {"airline": 2, "route": 2}


def test_global_row_numbers_are_consecutive_across_partitions(spark, settings):
    unsorted_df = spark.range(5000).select((F.col("id") * 37 % 5000).alias("value"))
    with settings(
        {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.enabled": "false"}
    ):
        numbered_df = with_global_row_number(unsorted_df, ["value"])
    assert numbered_df.rdd.getNumPartitions() == 23
    assert list(map(tuple, numbered_df.collect())) == [
        (value + 1, value) for value in range(5000)
    ]


@pytest.mark.parametrize(
    "min_hot_rows", [1, 100, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_sequence_columns_match_python_reference(spark, settings, min_hot_rows):
    order_cols = ["departure_time", "airline_code"]
    df = (
        make_df(spark, awkward.flights())
        .filter("id IS NOT NULL")
        .select("id", *order_cols)
    )
    sorted_rows = sorted(
        set(bag(df)), key=lambda row: [(value is not None, value) for value in row]
    )
    expected = []
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group, ordinal = list(group), 0
        for row, next_row in zip(group, [*group[1:], None]):
            ordinal += row[2] == "AA"
            expected.append((*row, next_row and next_row[1:], ordinal))

    with settings(
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"}
    ):
        result_df = add_sequence_columns(
            df, ["id"], order_cols, F.col("airline_code") == "AA", min_hot_rows
        )
        assert bag(result_df) == Counter(expected)


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_sequence_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(sequences, "TASK_ROWS", 1000)
    df = spark.range(size).selectExpr("id DIV 2 AS key", "id")
    rows = (
        add_sequence_columns(df, ["key"], ["id"])
        .select(F.spark_partition_id(), "next")
        .collect()
    )
    assert len(rows) == size
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 1300


def test_hot_key_predicate_matches_only_keys_above_threshold(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    assert df.filter(
        build_hot_key_predicate(df, ["key"], 5_000)
    ).distinct().collect() == [(None,)]
    assert build_hot_key_predicate(df, ["key"], 20_000) is None


def test_saturated_sketch_stays_within_error_bound(spark):
    value_expr = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(
        -F.floor(F.log2("id"))
    )
    df = spark.range(1, 60_001, numPartitions=7).select(value_expr.alias("value"))
    exact_counts = Counter(value for (value,) in df.collect())
    rows = find_frequent_values(df, F.col("value"), tracked=300).collect()
    error_bound = SKETCH_ERROR * 60_000 / 300
    assert {row.total for row in rows} == {60_000}
    assert {row.item for row in rows} >= {
        item for item, n in exact_counts.items() if n > 2 * error_bound
    }
    assert all(
        0 <= row["count"] - exact_counts[row.item] <= error_bound for row in rows
    )


def test_exact_percentiles_use_nearest_rank(spark):
    sizes = [1, 2, 10, 100, 101]
    percentiles = [1, 50, 90, 99, 100]
    df = make_df(
        spark,
        [make_flight(id=size, airtime=i + 1) for size in sizes for i in range(size)],
    )
    result_df = exact_percentiles(df, ["id"], "airtime", percentiles)
    expected = [(n, n, *(math.ceil(n * p / 100) for p in percentiles)) for n in sizes]
    assert bag(result_df) == Counter(expected)
