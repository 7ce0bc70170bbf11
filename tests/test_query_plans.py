"""Tests for physical plan properties that affect performance at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from flightmill import execution
from flightmill.operators import queries as operators
from flightmill.quality import queries as quality
from flightmill.quality import records
from flightmill.reports import queries as reports
from flightmill.schema import CHANGE_SCHEMA
from flightmill.sources import dataset
from flightmill.sources import queries as sources
from tests.support import change, get_executed_plan

# Make Spark plan a few thousand rows as it would a terabyte-scale input.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

COLUMNS_READ = {
    operators.airline_daily_counts: 2,
    operators.route_daily_counts: 3,
    quality.unknown_codes: 3,
    quality.column_profile: 12,
    reports.traffic_rollup: 2,
    reports.airport_daily_traffic: 3,
    reports.busiest_routes_per_day: 3,
    reports.airline_rolling_week: 2,
    reports.route_airline_share: 3,
    reports.route_service_spells: 4,
    reports.area_flows: 5,
    reports.airline_punctuality: 4,
    reports.route_delay_percentiles: 3,
    reports.airport_hourly_delays: 3,
    reports.connection_counts: 6,
    reports.airport_peak_hour: 3,
}


@pytest.mark.parametrize("query", COLUMNS_READ, ids=lambda query: query.__name__)
def test_flights_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, settings, small_dir, query
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(query(spark, small_dir))
    [scan] = re.finditer(r"FileScan .*flight_records.*ReadSchema: struct<(.*)>", plan)
    assert len(scan[1].split(",")) == COLUMNS_READ[query]
    assert "partial_" in plan[: scan.start()].rsplit("Exchange", 1)[1]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_filtering_records_does_not_reparse_json(spark, small_dir):
    filtered_df = sources.record_lineage(spark, small_dir).filter(
        "airtime > 100 OR id IS NULL"
    )
    assert get_executed_plan(filtered_df).count("from_json(StructField") == 1


@pytest.fixture
def crowded_flights(spark, monkeypatch, medium_dir):
    """Skewed flights where a third of the rows share one id, with broadcasting disabled."""
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", -1)
    skewed_id = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    flights = dataset.flights(spark, medium_dir).withColumn("id", skewed_id)
    return execution.checkpoint(flights.repartition(8))


def test_find_duplicate_ids_uses_skew_join_for_hot_key(settings, crowded_flights):
    checkpoint_patch = patch.object(records, "checkpoint", wraps=execution.checkpoint)
    with settings(LARGE_INPUT_SETTINGS), checkpoint_patch as checkpoint_spy:
        records.find_duplicate_ids(crowded_flights)
        [joined_df] = checkpoint_spy.call_args.args
        assert "skew=true" in get_executed_plan(joined_df)
