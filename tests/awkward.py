"""A small synthetic dataset in which every table covers the edge cases its schema allows.

The data is skewed: one series holds about a third of the rows and rules. Timestamps fall on a
coarse grid with one microsecond of jitter, so ties and exact window boundaries are common.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from gaugeline import schemas
from gaugeline.sources.datasets import table_path
from tests.support import START, make_arrow_table, timestamp_at

HOT_SERIES = "mainbus"
FAMILY = ["roof_0", "roof_1", "roof_2", "roof_3", "roof_10"]
EDGE_CASE_NAMES = ["Roof_1", "roof_1 ", "line_4_2", 'duct 6"_1', "屋根_1", "_7", "a.b"]
NAMES = [HOT_SERIES] * 7 + FAMILY + EDGE_CASE_NAMES
EDGE_CASE_VALUES = [None, None, 0, -1, -9999, 65535, 4294967295]


def _value(random: Random, base_value: float) -> int | None:
    return (
        random.choice(EDGE_CASE_VALUES) if random.random() < 0.03 else round(base_value)
    )


def _jitter(random: Random) -> float:
    return random.choice([0, 0, 0, 0, 1e-6, -1e-6])


def _with_sequence_numbers(random: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend an increasing sequence number that starts below zero and has gaps."""
    return [
        (3 * index + random.randrange(3) - 50, *row) for index, row in enumerate(rows)
    ]


def _archive_readings(random: Random) -> list[tuple]:
    rows = [
        ("lonely", timestamp_at(), 5),
        ("valueless", timestamp_at(), None),
        ("roof_0", timestamp_at(days=-20089), 1),
    ]
    rows += [
        ("roof_0", timestamp_at(-1e-6, days=-20089), 2),
        (HOT_SERIES, timestamp_at(days=4054), 3),
    ]
    for index, series in enumerate([HOT_SERIES, *FAMILY, *EDGE_CASE_NAMES]):
        step = 450 if series == HOT_SERIES else 3600
        for tick in range(-3 * 86400 // step, 3 * 86400 // step):
            hour = tick * step / 3600
            if 10 + index < hour < 12 + 2 * index:
                continue
            signal = random.gauss(
                40 + 30 * math.sin(hour * math.pi / (12 if index % 4 else 5)), 3
            )
            base_value = 7 if series == "roof_10" or -30 < hour < -18 else signal
            for _ in range(random.choice([1] * 20 + [2, 3])):
                value = (
                    round(base_value)
                    if series in FAMILY[1:]
                    else _value(random, base_value)
                )
                rows.append(
                    (series, timestamp_at(tick * step + _jitter(random)), value)
                )
    # A narrow baseline (4 to 8) for the live feed's hour; 3 and 9 fall just within its bounds.
    rows += [
        ("roof_10", timestamp_at(60 * minute, days=-5), 4 + minute % 5)
        for minute in range(10)
    ]
    random.shuffle(rows)
    return _with_sequence_numbers(random, rows)


def _arrivals(random: Random, count: int) -> list[float]:
    seconds = (random.randrange(0, 1500, 15) + _jitter(random) for _ in range(count))
    return sorted(second for second in seconds if not 400 < second < 540)


def _lag(random: Random) -> float:
    boundary_lags = [120, -60, 600, -600, 86400]
    return random.choice([0, 0, 0, 15, 15, 30, 45] * 3 + boundary_lags) + _jitter(
        random
    )


def _live_readings(random: Random) -> list[tuple]:
    rows = [(None, None, None, timestamp_at(-95))]
    for second in _arrivals(random, 900):
        series = random.choice([*NAMES, None])
        ts = None if random.random() < 0.02 else timestamp_at(second - _lag(random))
        base_value = random.randrange(3 if series == "roof_3" else 12)
        rows += [
            (series, ts, _value(random, base_value), timestamp_at(second))
        ] * random.choice([1] * 9 + [2])
    rows += [
        ("roof_10", timestamp_at(1500), 65535, timestamp_at(1500)),
        ("roof_1", timestamp_at(), None, timestamp_at(1600)),
    ]
    return _with_sequence_numbers(random, rows)


def _topic_messages(random: Random) -> list[tuple]:
    invalid_payloads = [
        None,
        "",
        "nope",
        "[1]",
        '{"series": "a"',
        '{"series":1,"timestamp":1,"value":1}',
    ]
    invalid_payloads += [
        '{"series": "a", "timestamp": -1, "value": 1}',
        '{"series": "a", "timestamp": 1}',
    ]
    rows = [("telemetry", timestamp_at(-70), None, None)]
    for second in _arrivals(random, 500):
        epoch_seconds = round(START.timestamp() + second - _lag(random), 6)
        fields = {
            "series": random.choice(NAMES),
            "timestamp": random.choice([epoch_seconds, str(epoch_seconds)]),
            "value": random.choice([int, str])(random.randrange(-2, 12)),
        }
        payload = (
            random.choice(invalid_payloads)
            if random.random() < 0.1
            else json.dumps(fields)
        )
        rows.append(
            (
                random.choice(["telemetry"] * 5 + ["Telemetry"]),
                timestamp_at(second),
                None,
                payload,
            )
        )
    messages = _with_sequence_numbers(
        random, [*rows, ("telemetry", timestamp_at(1700), "key", "nope")]
    )
    return sorted(
        messages + random.sample(messages, 30), key=lambda message: message[0]
    )


def _window_rules(random: Random) -> list[tuple]:
    return [
        (
            rule_id,
            random.choice([*NAMES, "planned_1", "planned_2", None]),
            random.choice([1, 2, 2, 3, 3, 7, 90, 0, -2, None]),
            random.choice(
                ["range", "range", "low_avg", "low_avg", "rising", None, "Range", ""]
            ),
            random.choice([None, None, 0.0, 5.0, 5.5, -1.0]),
        )
        for rule_id in range(90)
    ]


def _rule_lines(random: Random) -> list[tuple]:
    suffixes = [
        ",2,range",
        ",3,seriesB_alert",
        ",4",
        ", +03 ,low_avg, 5.5\r",
        ",2147483647,range,9",
    ]
    suffixes += [
        ",0",
        ",2147483648",
        ",2,",
        ",2, range",
        ",2,range,1e1",
        ",2,range,1,2",
        "",
    ]
    lines = [None, "", " \t", ",2"] + [
        random.choice(NAMES) + suffix for suffix in suffixes * 3
    ]
    return list(enumerate(lines, 1))


def _series_file_lines(random: Random) -> list[tuple]:
    invalid_lines = [
        None,
        "",
        "message_count 2",
        "1,,2",
        "1 2 3",
        "-1 2",
        "1735689600000 1",
        "1 1e3",
    ]
    rows = [
        ("upload-0/empty.data", 1, None),
        ("upload-0/roof_1.data.tmp", 1, "1735689600 1"),
    ]
    for path in (
        "upload-0/roof_10.data",
        "upload-1/roof_10.data",
        "a.b.data",
        "x/屋根_1.data",
    ):
        for line_no in range(1, 60):
            epoch_seconds = int(START.timestamp()) + 1800 * random.randrange(40)
            separator = random.choice([" ", "\t", ",", " , ", ".25 "])
            line = f"{epoch_seconds}{separator}{random.choice(['7', '+7.9', '-0.5', '8'])}\r"
            rows.append(
                (
                    path,
                    line_no,
                    random.choice(invalid_lines) if random.random() < 0.2 else line,
                )
            )
    return rows


def _series_specs(random: Random) -> list[tuple]:
    start = int(START.timestamp())
    return [
        (
            spec_id,
            random.choice([*NAMES, None]),
            random.choice([start] * 9 + [0, None]),
            start + random.choice([0, 7, 30, 100, 100, -1]),
            random.choice([0.1, 0.3, 1.0, 1.0, 3.0, 0.0, math.inf, math.nan]),
            random.choice(
                ["random", "trend", "trend", "periodic", "periodic", "Trend"]
            ),
            random.choice([0, 0, 3, 10, -1]),
            random.choice([10, 10, 997, 2**50, None]),
            random.choice([0.5, 1.0, 4.0, 5.0, 7.5, 0.0, None]),
        )
        for spec_id in range(200)
    ]


def _range_requests(random: Random) -> list[tuple]:
    def random_bound():
        return (
            None
            if random.random() < 0.03
            else timestamp_at(hours=random.randrange(-80, 80))
        )

    series = [*NAMES, "unknown", None]
    rows = [
        (request_id, random.choice(series), random_bound(), random_bound())
        for request_id in range(300)
    ]
    return rows + rows[:10] + [(1000 + row[0], *row[1:]) for row in rows[:10]]


def _shape_labels(random: Random) -> list[tuple]:
    shapes = ["solar", "periodic", None]
    return [
        (name, random.choice(shapes), random.random() < 0.3)
        for name in [*FAMILY, "unknown"]
    ]


def _fault_labels(random: Random) -> list[tuple]:
    return [
        (
            inspection_id,
            random.choice(NAMES),
            timestamp_at(days=random.randrange(-4, 4)).date(),
            random.choice([True, False, False, None]),
        )
        for inspection_id in range(80)
    ]


_BUILDERS = {
    "archive_readings": _archive_readings,
    "live_readings": _live_readings,
    "topic_messages": _topic_messages,
    "window_rules": _window_rules,
    "rule_lines": _rule_lines,
    "series_file_lines": _series_file_lines,
    "series_specs": _series_specs,
    "range_requests": _range_requests,
    "shape_labels": _shape_labels,
    "fault_labels": _fault_labels,
}


def table_rows(name: str) -> list[tuple]:
    """Generate the rows of a table. Feed tables are returned in arrival order."""
    return _BUILDERS[name](Random(name))


def write_tables(data_dir: Path) -> None:
    """Write every table to a data directory, with its rows in random order."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        rows = table_rows(name)
        Random(0).shuffle(rows)
        pq.write_table(make_arrow_table(rows, schema), table_path(data_dir, name))
