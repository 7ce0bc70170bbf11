import codecs
import gzip
import json
from datetime import date

import pytest

from flightmill.sources import deliveries
from tests.support import NULL_FLIGHT, bag, write_json_lines, make_flight

# Synthetic dirty lines, each mapped to the non-null fields of the records parsed from it.
DIRTY_LINES = {
    '{"id": 1}': [{"id": 1}],
    '{"id": 2, "flight_num": "7"}': [{"id": 2}],
    '{"id": 3000000000, "flight_num": 3000000000}': [{"id": 3000000000}],
    '{"distance": 1.0, "id": 4}': [{"id": 4}],
    '{"id": 5, "airline_code": 9}': [{"id": 5, "airline_code": "9"}],
    '{"id": 6, "flight_date": "2020-02-30"}': [{"id": 6}],
    '{"id": 7, "flight_date": "2020-1-5"}': [
        {"id": 7, "flight_date": date(2020, 1, 5)}
    ],
    '{"id": 8, "flight_date": "2020-01-05T10:00"}': [
        {"id": 8, "flight_date": date(2020, 1, 5)}
    ],
    '{"id": 9, "flight_date": "20200105"}': [{"id": 9}],
    '{"id": 10, "extra": {"airtime": 1}, "AIRLINE_CODE": "AA"}': [{"id": 10}],
    '[{"id": 11, "airtime": false}, {"id": 12}]': [{"id": 11}, {"id": 12}],
    '{"id": 13, "distance": NaN}': [{}],
    "upstream error": [{}],
    "[1, 2]": [{}],
    "null": [{}],
    "[]": [],
    " \t": [],
    "": [],
}

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.openCostInBytes": "1",
}


def test_dirty_lines_are_parsed_permissively(spark, tmp_path):
    write_json_lines(tmp_path / "dirty.json", DIRTY_LINES)
    expected = [
        NULL_FLIGHT | fields for records in DIRTY_LINES.values() for fields in records
    ]
    assert bag(deliveries.read_flights(spark, str(tmp_path))) == bag(expected)


def test_truncated_line_yields_one_null_record(spark, tmp_path):
    # Synthetic records, truncated at every possible length.
    full_lines = [
        json.dumps(value, default=str)
        for value in (make_flight(), [make_flight(), make_flight(id="x")])
    ]
    truncated_lines = [
        line[:length] for line in full_lines for length in range(1, len(line))
    ]
    write_json_lines(tmp_path / "cut.json", truncated_lines)
    assert bag(deliveries.read_flights(spark, str(tmp_path))) == bag(
        [NULL_FLIGHT] * len(truncated_lines)
    )


def test_reads_only_files_matching_glob(spark, tmp_path):
    for flight_id, name in enumerate(["a.json", "b.JSON", "c.json.tmp", "d (1).json"]):
        write_json_lines(tmp_path / name, [make_flight(id=flight_id)])
    result_df = deliveries.read_flights(spark, f"{tmp_path}/*.json")
    assert bag(result_df) == bag([make_flight(id=0), make_flight(id=3)])


def test_reads_gzip_files_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(
        codecs.BOM_UTF8 + b'{"id": 1}\r\n{"id": 2}\r{"id": 3}'
    )
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(b'{"id": 4}\n'))
    records = deliveries.read_flights(spark, str(tmp_path)).collect()
    assert sorted(record.id for record in records) == [1, 2, 3, 4]


def test_unmatched_glob_raises_but_empty_directory_does_not(spark, tmp_path):
    assert deliveries.read_flights(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        deliveries.read_flights(spark, f"{tmp_path}/*.json")


def test_line_numbers_continue_across_splits_and_file_parts(spark, settings, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 901)]
    write_json_lines(tmp_path / "1" / "long.json", lines[:600])
    write_json_lines(tmp_path / "2" / "long.json", lines[600:])
    write_json_lines(tmp_path / "1" / "short.json", ["only"])
    with settings(SMALL_SPLIT_SETTINGS):
        numbered_lines = deliveries.read_numbered_lines(
            spark, f"{tmp_path}/*/*.json"
        ).collect()
    expected = [("long.json", *line) for line in enumerate(lines, 1)] + [
        ("short.json", 1, "only")
    ]
    assert sorted(map(tuple, numbered_lines)) == expected


def test_sorting_by_place_column_restores_source_order(spark, settings, tmp_path):
    pairs = [
        json.dumps([{"id": flight_id}, {"id": flight_id + 1}])
        for flight_id in range(0, 400, 2)
    ]
    write_json_lines(tmp_path / "pairs.json", pairs)
    with settings(SMALL_SPLIT_SETTINGS):
        flights_df = deliveries.read_flights_with_origin(spark, str(tmp_path))
        assert [record.id for record in flights_df.orderBy("place").collect()] == list(
            range(400)
        )
