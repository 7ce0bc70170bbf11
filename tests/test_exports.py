import csv
import gzip
import math
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from flightmill.plans.compaction import compact
from flightmill.sinks import formats, layout
from flightmill.sinks.exports import Export, build_standard_exports
from tests.support import (
    NULL_FLIGHT,
    SimulatedCrash,
    bag,
    list_data_files,
    make_flight,
    make_df,
    crash_during_overwrite,
)

DAYS = ["2020-01-01", "2020-01-02", None]
FOLDERS = [
    "flight_date=2020-01-01",
    "flight_date=2020-01-02",
    "flight_date=__HIVE_DEFAULT_PARTITION__",
]
FLIGHTS = [
    make_flight(id=flight_id, flight_date=day) for day in DAYS for flight_id in range(8)
]

# All strings of up to three edge-case characters.
CHARACTERS = 'a ,"\\\n\r\t\0#é'
TEXTS = [
    None,
    *("".join(chars) for n in range(4) for chars in product(CHARACTERS, repeat=n)),
]


def file_counts(path) -> dict[str, int]:
    return {partition: len(names) for partition, names in list_data_files(path).items()}


@pytest.mark.parametrize("file_format", [formats.CSV, formats.JSON, formats.PARQUET])
def test_replace_writes_one_file_per_partition_and_drops_stale_partitions(
    spark, settings, tmp_path, file_format
):
    export = Export(spark, str(tmp_path / "flights"), file_format)
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        export.replace(make_df(spark, [make_flight(flight_date="1999-01-01")]))
        export.replace(make_df(spark, FLIGHTS).repartition(4))
    assert file_counts(export.path) == dict.fromkeys(FOLDERS, 1)
    assert bag(export.read()) == bag(FLIGHTS)


@pytest.mark.parametrize(
    "file_format", [formats.LOSSLESS_CSV, formats.JSON, formats.PARQUET]
)
def test_lossless_formats_round_trip_all_strings(spark, tmp_path, file_format):
    flights = [
        make_flight(airline_code=text, destination_airport=text) for text in TEXTS
    ]
    export = Export(spark, str(tmp_path / "flights"), file_format)
    export.replace(make_df(spark, flights))
    assert bag(export.read()) == bag(flights)


def test_plain_csv_loses_only_padding_and_empty_strings(spark, tmp_path):
    export = Export(spark, str(tmp_path / "flights"), formats.CSV)
    export.replace(make_df(spark, [make_flight(airline_code=text) for text in TEXTS]))
    trimmed = [
        make_flight(airline_code=(text or "").strip(" \n\r\t\0") or None)
        for text in TEXTS
    ]
    assert bag(export.read()) == bag(trimmed)


def test_text_formats_omit_header_partition_column_and_nulls(spark, tmp_path):
    for file_format in (formats.CSV, formats.JSON):
        export = Export(spark, str(tmp_path / file_format.name), file_format)
        export.replace(make_df(spark, [make_flight(airtime=None), NULL_FLIGHT]))
    [csv_file] = tmp_path.glob(f"csv/{FOLDERS[0]}/part-*")
    [json_file] = tmp_path.glob(f"json/{FOLDERS[2]}/part-*")
    expected_fields = ["1", "10", "AA", "AAA", "BBB", "500", "800", "930", "0", "0", ""]
    assert list(csv.reader(csv_file.read_text().splitlines())) == [expected_fields]
    assert json_file.read_text() == "{}\n"


@pytest.mark.parametrize("file_format", [formats.CSV, formats.JSON])
def test_format_mismatch_raises_instead_of_returning_nulls(
    spark, tmp_path, file_format
):
    Export(spark, str(tmp_path / "flights"), formats.PARQUET).replace(
        make_df(spark, FLIGHTS)
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        Export(spark, str(tmp_path / "flights"), file_format).read().collect()


@pytest.fixture
def flood(spark):
    """Return skewed data: 1,000 all-null rows across 20 Spark partitions, plus a few valid rows."""
    duplicates_df = make_df(spark, [NULL_FLIGHT] * 1000).repartition(20)
    return duplicates_df.union(make_df(spark, FLIGHTS[:8]))


def test_partitions_are_not_counted_or_split_without_row_limit(
    spark, settings, flood, tmp_path
):
    export = Export(spark, str(tmp_path / "flights"))
    export.arrange(
        flood.withColumn("flight_date", F.raise_error("read too soon").cast("date"))
    )
    with settings({"spark.sql.files.maxRecordsPerFile": "10"}):
        export.replace(flood)
    assert set(file_counts(export.path).values()) == {1}


def test_skewed_partition_is_split_across_tasks(spark, settings, flood, tmp_path):
    with settings(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    ):
        rows_per_task_df = (
            layout.by_day(flood, 100).groupBy(F.spark_partition_id()).count()
        )
        assert max(row["count"] for row in rows_per_task_df.collect()) < 500
    export = Export(spark, str(tmp_path / "flights"), max_rows_per_file=100)
    export.replace(flood)
    assert file_counts(export.path)[FOLDERS[0]] == 1
    assert all(day.largest_file_rows <= 100 for day in export.files_per_day().collect())
    assert bag(export.read()) == bag(flood)


@pytest.mark.parametrize("limit", [70, 100, 999, 1000])
def test_replace_minimizes_file_count_within_row_limit(
    spark, settings, flood, tmp_path, limit
):
    export = Export(spark, str(tmp_path / "flights"), max_rows_per_file=limit)
    with settings(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    ):
        export.replace(flood)
    assert file_counts(export.path) == {
        FOLDERS[0]: 1,
        FOLDERS[2]: math.ceil(1000 / limit),
    }
    assert (
        max(day.largest_file_rows for day in export.files_per_day().collect()) == limit
    )
    assert bag(export.read()) == bag(flood)


def test_read_days_prunes_partitions_outside_date_range(spark, tmp_path):
    export = Export(spark, str(tmp_path / "flights"))
    export.replace(make_df(spark, FLIGHTS))
    for partition in FOLDERS[1:]:
        [pruned_file] = tmp_path.glob(f"flights/{partition}/part-*")
        # Deliberately corrupt the file so that any attempt to read it fails.
        pruned_file.write_text("not Parquet")
    assert bag(export.read_days("2019-12-01", "2020-01-01")) == bag(FLIGHTS[:8])


@pytest.fixture
def fragmented(spark, tmp_path):
    export = Export(spark, str(tmp_path / "flights"))
    for flights in (FLIGHTS, FLIGHTS[8:], FLIGHTS[16:]):
        export.append(make_df(spark, flights))
    return export


def test_compaction_rewrites_only_fragmented_partitions(fragmented):
    original_rows = bag(fragmented.read())
    original_files = list_data_files(fragmented.path)[FOLDERS[0]]
    report_df = compact(fragmented).drop("flight_date")
    assert sorted(map(tuple, report_df.collect())) == [
        (1, 1, 8),
        (2, 1, 16),
        (3, 1, 24),
    ]
    assert file_counts(fragmented.path) == dict.fromkeys(FOLDERS, 1)
    assert list_data_files(fragmented.path)[FOLDERS[0]] == original_files
    assert bag(fragmented.read()) == original_rows


def test_compaction_does_not_read_single_file_partitions(fragmented, tmp_path):
    [data_file] = tmp_path.glob(f"flights/{FOLDERS[0]}/part-*")
    # Deliberately corrupt the file so that any attempt to read it fails.
    data_file.write_text("not Parquet")
    compact(fragmented)
    assert file_counts(fragmented.path) == dict.fromkeys(FOLDERS, 1)


def test_compaction_minimizes_file_count_within_row_limit(spark, fragmented):
    report_df = compact(Export(spark, fragmented.path, max_rows_per_file=15)).drop(
        "flight_date"
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (1, 1, 8),
        (2, 2, 16),
        (3, 2, 24),
    ]


def test_compaction_recovers_from_crash_after_deleting_old_files(spark, fragmented):
    original_rows = bag(fragmented.read())
    with pytest.raises(SimulatedCrash), crash_during_overwrite(losing=FOLDERS[1]):
        compact(fragmented)
    assert bag(fragmented.read()) != original_rows
    compact(Export(spark, fragmented.path))
    assert file_counts(fragmented.path) == dict.fromkeys(FOLDERS, 1)
    assert bag(fragmented.read()) == original_rows


@pytest.mark.parametrize("name", ["flights.csv", "flights.json"])
def test_text_exports_are_gzipped_and_coexist_with_uncompressed_partitions(
    spark, tmp_path, name
):
    flights = [
        make_flight(id=flight_id, flight_date=day)
        for day in DAYS[:2]
        for flight_id in range(500)
    ]
    build_standard_exports(spark, str(tmp_path), compress=False)[name].replace(
        make_df(spark, flights)
    )
    export = build_standard_exports(spark, str(tmp_path))[name]
    export.rewrite(make_df(spark, flights[500:]))
    [plain_file], [gzip_file] = (
        tmp_path.glob(f"{name}/{partition}/part-*") for partition in FOLDERS[:2]
    )
    decompressed = gzip.decompress(gzip_file.read_bytes())
    assert sorted(decompressed.splitlines()) == sorted(
        plain_file.read_bytes().splitlines()
    )
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 5
    assert bag(export.read()) == bag(flights)
