"""Tests for message decoding and encoding. All payloads, valid or malformed, are synthetic."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from gaugeline.operators import messages
from gaugeline.schemas import READING_SCHEMA
from gaugeline.sources.topics import FolderTopic, with_write_seq, from_kafka_records
from tests.support import assert_same_rows, timestamp_at, make_df, rows_of

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
KAFKA_RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def decode_all(spark, payloads):
    """Return the decoded reading for each payload, or its ``failed_at`` value if invalid."""
    decoded_df = messages.decode(
        make_df(spark, enumerate(payloads), "id INT, payload STRING")
    )
    rows = decoded_df.selectExpr(
        "id", "failed_at", "series", "unix_micros(ts)", "value"
    ).collect()
    return [row[1] or tuple(row[2:]) for row in sorted(rows)]


def message(series='"a"', timestamp="1", value="2"):
    return f'{{"series": {series}, "timestamp": {timestamp}, "value": {value}}}'


def assert_decoded_cases(spark, cases):
    assert dict(zip(cases, decode_all(spark, cases))) == cases


def test_values_are_truncated_exactly_and_must_fit_64_bits(spark):
    valid = {
        "-5.9": -5,
        '"5.9"': 5,
        '" +007 "': 7,
        "48e0": 48,
        "9007199254740993": 9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        "0." + "9" * 60: 0,
        "1e-400": 0,
        "0e999999999999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "1e19",
        "true",
        "null",
        "[1]",
        '"NaN"',
        '""',
        '"1 2"',
        '"5|"',
    ]
    cases = {message(value=text): ("a", 10**6, value) for text, value in valid.items()}
    assert_decoded_cases(
        spark, cases | {message(value=text): "value" for text in invalid}
    )


def test_timestamps_are_rounded_to_microseconds_and_must_be_in_range(spark):
    valid = {
        "1500000000.001": 1500000000001000,
        '"1.500000000001E9"': 1500000000001000,
        "1500000000.0000006": 1500000000000001,
        "1500000000.00000049999": 1500000000000000,
        "253402300799.999999": 253402300799999999,
        "-0.0": 0,
    }
    invalid = [
        "253402300800",
        "1738366801243",
        "-1e-9",
        '"1500000000,"',
        '"2025-01-31"',
        "false",
    ]
    cases = {
        message(timestamp=text): ("a", micros, 2) for text, micros in valid.items()
    }
    assert_decoded_cases(
        spark, cases | {message(timestamp=text): "timestamp" for text in invalid}
    )


def test_payload_must_be_single_strict_json_object(spark):
    valid = message()
    malformed = [
        None,
        "",
        "nope",
        "null",
        "5",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + valid,
    ]
    malformed += [
        f"{valid},{valid}",
        valid.replace('"', "'"),
        message(value="NaN"),
        message(value="01"),
    ]
    malformed += [valid[:-1] + ",}", valid[:-1] + ", 1: 2}", valid + ',{"last":true}]}']
    assert_decoded_cases(spark, dict.fromkeys(malformed, "json"))


def test_keys_match_exactly_at_top_level_and_last_duplicate_wins(spark):
    reading = ("a", 10**6, 2)
    cases = {
        '{"value": 9, "value": 2, "timestamp": "1", "s\\u0065ries": "a"}': reading,
        '\n{"x": {"value": 9, "y": [1.5, "}"]},\t' + message()[1:] + "\r\n": reading,
        message(series='" \\"\\u5c4b| "'): (' "屋| ', 10**6, 2),
        message(series='""'): ("", 10**6, 2),
        message(value='2, "value": null'): "value",
        message().replace("series", "Series"): "series",
        message(series="5", timestamp="null"): "series",
    }
    assert_decoded_cases(spark, cases)


def decode_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(field):
        pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
        if isinstance(field, str) and re.fullmatch(pattern, field):
            return Decimal(field)
        return field if isinstance(field, Decimal) else None

    try:
        fields = json.loads(
            payload,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return "json"
    if not isinstance(fields, dict):
        return "json"
    seconds = parse_number(fields.get("timestamp"))
    value = parse_number(fields.get("value"))
    if not isinstance(fields.get("series"), str):
        return "series"
    if seconds is None or not 0 <= seconds < 253402300800:
        return "timestamp"
    if value is None or not -(2**63) - 1 < value < 2**63:
        return "value"
    return (
        fields["series"],
        int(seconds.scaleb(6).to_integral(ROUND_HALF_UP)),
        int(value),
    )


def test_decoding_fuzzed_payloads_matches_python_reference(spark):
    rng = Random(1)
    seed_payloads = [
        message('"a\\"b"', '"17.25"', "-3.5e1"),
        message(value='10, "x": [{"y": 0}, null]'),
        message('"plain"', "17.25", '"-3"'),
    ]
    payloads = []
    for _ in range(20_000):
        text = rng.choice(seed_payloads)
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *'"\\{}[]:,.-+eE019 \n|'])
            text = text[:position] + insertion + text[position + rng.randrange(2) :]
        payloads.append(text)
    assert_decoded_cases(
        spark, {payload: decode_in_python(payload) for payload in payloads}
    )


@pytest.mark.parametrize("dialect", messages.DIALECTS)
def test_encode_decode_round_trip(spark, dialect):
    readings = [
        ('quote " and \\ and \n', timestamp_at(0.000001), 2**63 - 1),
        ("屋根 🌞", EPOCH, -(2**63)),
        ("", EPOCH + timedelta(microseconds=1), 0),
        ("a", datetime(9999, 12, 31, 23, 59, 59, 999999, UTC), 2**53 + 1),
    ]
    encoded_df = messages.encode(
        make_df(spark, readings, READING_SCHEMA), dialect
    ).select("payload")
    decoded_df = messages.decode(encoded_df).select("series", "ts", "value", "dialect")
    assert_same_rows(decoded_df, [(*reading, dialect) for reading in readings])


def test_folder_topic_assigns_increasing_ids_and_deduplicates_deliveries(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic [1]"), "t")
    for payload, delivery_id in [
        ("first", "x"),
        ("again", "x"),
        ("second", None),
        ("third", None),
    ]:
        topic.publish(make_df(spark, [(payload,)], "payload STRING"), delivery_id)
    stored = topic.read().orderBy("msg_id").collect()
    assert [row.payload for row in stored] == ["first", "second", "third"]


def test_kafka_records_convert_to_messages_in_arrival_order(spark):
    records = [
        (None, "屋".encode(), "t", 7, 9_000_000, timestamp_at(0)),
        (None, b"b", "t", 7, 9_000_001, timestamp_at(0)),
        (b"k", None, "t", 0, 3, timestamp_at(0.001)),
    ]
    messages_df = from_kafka_records(make_df(spark, records, KAFKA_RECORD_SCHEMA))
    assert [row[1:] for row in sorted(rows_of(messages_df))] == [
        ("t", timestamp_at(0), None, "屋"),
        ("t", timestamp_at(0), None, "b"),
        ("t", timestamp_at(0.001), "k", None),
    ]


def test_latest_kafka_record_wins_at_any_offset(spark):
    positions = [(0, 2047), (0, 2048), (0, 2**63 - 1), (1023, 0), (1024, 0)]
    payloads = [message(value=str(value)).encode() for value in range(len(positions))]
    rows = [
        (None, payload, "t", *position, timestamp_at())
        for payload, position in zip(payloads, positions)
    ]
    readings_df = messages.decode(
        from_kafka_records(make_df(spark, rows, KAFKA_RECORD_SCHEMA))
    )
    assert [row.value for row in readings_df.orderBy("msg_id").collect()] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert readings_df.select("msg_id").distinct().count() == 5
    first = with_write_seq(readings_df.where("value < 2"), batch_number=7).first()
    second = with_write_seq(readings_df.where("value >= 2"), batch_number=8).first()
    assert (first.value, second.value) == (1, 4) and first.seq < second.seq
