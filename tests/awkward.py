"""A small synthetic test dataset in which nearly every row is an edge case.

Low-cardinality dates, codes and times make ties, duplicates and boundary cases common. The data is
skewed: a third of the flights share the same ID, flight number, date and origin.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from flightmill.sources.dataset import SCHEMAS
from tests.support import NULL_FLIGHT, make_arrow_table

EDGE_CASE_CODES = [
    *(
        "",
        " ",
        " AA",
        "aa ",
        "aaa",
        "AA\t",
        "AA ",
        "A,B",
        'A"B',
        '"',
        '""',
        "A\\B",
        "A,\\",
    ),
    *(
        "\\",
        '\\"',
        "A\nB",
        "\n",
        "#A",
        "1:A",
        "ß",
        "ıı",
        "Ａ",
        "\U0001f6eb",
        "null",
        "X" * 3000,
    ),
]
AIRLINES = ["AA", "BB", "II", "SS"]
AIRPORTS = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
DAYS = [date(2019, 1, 2), date(2020, 1, 12), date(2020, 1, 31), date(2020, 2, 1)] + [
    date(2020, 1, 19) + timedelta(weeks=week) for week in range(8)
]
TIMES = [
    *(0, 1, 30, 59, 100, 244, 245, 259, 300),
    *(800, 830, 844, 845, 859, 900, 1100, 1101, 2330, 2359),
]

FILE_NAMES = [
    *("2020-01-12.json", "2020-01-12 (1).json", "_2020-01-19.json", ".2020-01-19.json"),
    *(
        "2020-01-31T10:00;a.json",
        "a+b%20[x]{y}*?\\é=#.json",
        "2020-02-30_2020-02-01.json",
    ),
    *("٢٠٢٠-٠١-٠١.json", "12020-02-025.json", "2020-02-09.JSON", "2020-02-09.json.tmp"),
]
# Synthetic malformed input lines.
EDGE_CASE_LINES = [
    *(
        "",
        "  ",
        "\t",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "[1, 2]",
        "] x",
        "no JSON",
        '{"id": 5,',
    ),
    *(
        '[{"id": 1}, {"id": 2}',
        '[{"id": 3, "airtime": "9"}, {"id": 3, "distance": 1.0}]',
    ),
    '  {"id": 4, "flight_num": 3000000000, "airline_code": 9, "AIRTIME": 1}  ',
    '{"id": 99999999999999999999, "distance": 1e3, "airtime": false, "": [], "a.b": {"id": "x"}}',
    '{"id": [1], "flight_date": "2020-02-30", "note": "say \\"hi\\" \\\\", "end": -0.5}',
    *(
        f'{{"id": 6, "flight_date": {day}}}'
        for day in (
            '"2020-1-19"',
            '"2020-01-19T10:00:00"',
            '"20200119"',
            '"19/01/2020"',
            '""',
            "5",
        )
    ),
]


def flights(count: int = 900, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)

    def sample_value(typical_values, edge_cases=()):
        draw = rng.random()
        return (
            None
            if draw < 0.04
            else rng.choice(
                edge_cases if edge_cases and draw < 0.12 else typical_values
            )
        )

    def generate_record() -> dict:
        record = {
            "id": sample_value(range(400), [-1, 2**62]),
            "flight_num": sample_value([1, 2, 3]),
            "airline_code": sample_value(AIRLINES, EDGE_CASE_CODES),
            "flight_date": sample_value(DAYS),
            "source_airport": sample_value(AIRPORTS, EDGE_CASE_CODES),
            "destination_airport": sample_value(AIRPORTS, EDGE_CASE_CODES),
            "distance": sample_value(
                range(100, 3000, 100), [0, -1, 12_500, 12_501, 2**63 - 1]
            ),
            "departure_time": sample_value(TIMES, [-1, 1275, 2400, 2**40]),
            "arrival_time": sample_value(TIMES, [-1, 60, 2400]),
            "departure_delay": sample_value([-5, 0, 14, 15, 16, 90]),
            "arrival_delay": sample_value([-20, 0, 14, 15, 16, 200]),
            "airtime": sample_value(range(20, 400), [0, -35]),
        }
        hot_key_fields = {
            "id": 7,
            "flight_num": 1,
            "flight_date": DAYS[2],
            "source_airport": "AAA",
        }
        return record | hot_key_fields if rng.random() < 1 / 3 else record

    records = [generate_record() for _ in range(count)]
    return records + rng.choices(records, k=count // 10) + [NULL_FLIGHT] * 3


def changes(count: int = 200, seed: int = 2) -> list[dict]:
    rng = random.Random(seed)
    change_records = [
        {
            "change_id": change_id,
            "changed_at": datetime(2020, 3, rng.randint(1, 3)),
            "is_delete": rng.random() < 0.3,
        }
        | record
        for change_id, record in enumerate(flights(count, seed))
    ]
    change_records += rng.choices(change_records, k=count // 5)
    rng.shuffle(change_records)
    return change_records


def tables() -> dict[str, list[dict]]:
    rng = random.Random(3)
    candidate_lines = [
        json.dumps(record, default=str) for record in flights(60, seed=4)
    ] + EDGE_CASE_LINES
    lines_by_file = {name: rng.choices(candidate_lines, k=25) for name in FILE_NAMES}
    lines_by_file["2020-02-16.json"] = EDGE_CASE_LINES
    lines_by_file["2020-02-16 reordered.json"] = EDGE_CASE_LINES[::-1]
    lines_by_file["twice.txt"], lines_by_file["other twice.txt"] = ["a", "a", "b"], [
        "a",
        "b",
        "b",
    ]
    listed_files = [*lines_by_file, "2020-02-20 without lines.json"]
    lines_by_file["2020-03-01 unlisted.json"] = EDGE_CASE_LINES
    received_times = [datetime(2020, 1, 31, 23, 59), datetime(2020, 2, 1)]
    return {
        "flight_records": flights(),
        "flight_changes": changes(),
        "flight_lines": [
            {"file_name": name, "line_no": line_no, "raw_line": line}
            for name, lines in lines_by_file.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "flight_files": [
            {"file_name": name, "received_at": rng.choice(received_times)}
            for name in listed_files
        ],
        "airlines": [
            {"airline_code": code, "airline_name": "Same"} for code in AIRLINES[1:]
        ],
        "airports": [
            {"airport_code": code, "airport_name": code, "area": area}
            for code, area in zip([*AIRPORTS[:5], "ZZZ"], ["north", "south", None] * 2)
        ],
    }


def write_dataset(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
