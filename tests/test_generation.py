"""Tests for synthetic series generation and text file round trips."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from gaugeline.jobs.maintenance import backfill
from gaugeline.jobs.publishing import generate_files, replay_files
from gaugeline.operators.generation import validate_specs, generate_samples
from gaugeline.operators.messages import decode
from gaugeline.operators.series_files import parse_lines
from gaugeline.operators.slots import slot_summaries
from gaugeline.plans import generation
from gaugeline.schemas import READING_SCHEMA, TABLE_SCHEMAS
from gaugeline.session import using_settings
from gaugeline.sources.archive import Archive
from gaugeline.sources.datasets import read_table
from gaugeline.sources.text_files import (
    read_lines,
    read_series_files,
    write_series_files,
)
from gaugeline.sources.topics import FolderTopic
from tests.support import START, assert_same_rows, timestamp_at, make_df, rows_of


def specs(spark, *rows):
    """Build a specs DataFrame from ``(series, seconds, rate, shape, lo, hi, period_samples)``."""
    start = int(START.timestamp())
    spec_rows = [
        (i, name, start, start + span, *rest)
        for i, (name, span, *rest) in enumerate(rows)
    ]
    return make_df(spark, spec_rows, TABLE_SCHEMAS["series_specs"])


@pytest.mark.parametrize(
    ("spec", "values"),
    [
        ((4, 1.0, "trend", 0, 10, None), [0, 2, 5, 7]),
        ((0, 1.0, "trend", 0, 10, None), []),
        (
            (3, 1.0, "trend", 0, 2**63 - 1, None),
            [i * (2**63 - 1) // 3 for i in range(3)],
        ),
        ((6, 1.0, "periodic", 0, 10, 4.0), [0, 5, 10, 5, 0, 5]),
        ((3, 2.0, "periodic", 0, 10, 5.0), [0, 4, 8, 8, 4, 0]),
        ((3, 1.0, "periodic", 0, 10, 1.0), [0, 0, 0]),
        ((3, 1.0, "periodic", 1, 2**63 - 1, 2.0), [1, 2**63 - 1, 1]),
        ((2, 1.0, "periodic", 1, 10, 1e300), [1, 1]),
        ((2, 1.0, "random", 4, 4, None), [4, 4]),
    ],
)
def test_generates_expected_values_for_each_shape(spark, spec, values):
    samples = (
        generate_samples(validate_specs(specs(spark, ("a", *spec))))
        .orderBy("i")
        .collect()
    )
    assert [row.value for row in samples] == values


@pytest.mark.parametrize("hi", [13, 3 * 2**61])
def test_random_samples_are_uniform_and_deterministic(spark, hi):
    validated_df = validate_specs(
        specs(spark, *[("a", 5000, 1.0, "random", 3, hi, None)] * 2)
    )
    samples_df = generate_samples(validated_df)
    histogram = (
        samples_df.groupBy(expr(f"floor((value - 3) / {hi - 3} * 10)"))
        .count()
        .collect()
    )
    assert sorted(row[0] for row in histogram) == list(range(10))
    assert all(abs(row[1] - 1000) < 4 * math.sqrt(1000) for row in histogram)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows_of(generate_samples(validated_df)) == rows_of(samples_df)
    assert rows_of(generate_samples(validated_df, seed=1)) != rows_of(samples_df)


def test_random_series_cover_their_grid_and_stay_in_bounds(spark, awkward_dir):
    bounds_df = (
        read_table(spark, awkward_dir, "series_specs")
        .where("shape = 'random'")
        .drop("series")
    )
    samples_df = generation.series_random(spark, awkward_dir)
    grid_df = generation.series_grid(spark, awkward_dir).join(
        bounds_df, "spec_id", "semi"
    )
    assert_same_rows(samples_df.drop("value"), grid_df)
    out_of_bounds = "value < lo OR value > greatest(lo, hi - 1)"
    assert samples_df.join(bounds_df, "spec_id").where(out_of_bounds).isEmpty()


def test_generated_files_round_trip_after_rerun(spark, tmp_path):
    names = ["plain", 'a/b "c" 100%+', "屋根.data", "_hidden", "", "plain"]
    specs_df = specs(
        spark, *((name, 9000, 1.0, "trend", 0, 99, None) for name in names)
    )
    for _ in range(2):
        generate_files(specs_df, str(tmp_path))
    lines_df = parse_lines(read_series_files(spark, str(tmp_path)))
    assert_same_rows(
        lines_df.select("series", "ts", "value"),
        generate_samples(validate_specs(specs_df)).select("series", "ts", "value"),
    )


def test_report_describes_every_spec_and_its_samples(spark, awkward_dir):
    specs_df = read_table(spark, awkward_dir, "series_specs")
    report_df = generation.generate_series_files(spark, awkward_dir)
    grid_by_spec = generation.series_grid(spark, awkward_dir).groupBy("spec_id")
    assert_same_rows(
        report_df.select("spec_id", "series"), specs_df.select("spec_id", "series")
    )
    assert_same_rows(
        report_df.where("n > 0").select("spec_id", "n", "first_ts", "last_ts"),
        grid_by_spec.agg(count("*"), F.min("ts"), F.max("ts")),
    )
    assert report_df.where(
        "valid != (reason IS NULL) OR n = 0 AND first_ts IS NOT NULL"
    ).isEmpty()
    assert not report_df.where("valid AND n = 0").isEmpty()


def test_topic_round_trip_does_not_drop_or_duplicate_samples(spark, awkward_dir):
    samples_df = generate_samples(
        validate_specs(read_table(spark, awkward_dir, "series_specs"))
    )
    summaries_df = generation.generate_replay_summarize(spark, awkward_dir)
    assert_same_rows(summaries_df, slot_summaries(samples_df, by="ts"))


def test_series_name_is_derived_from_uploaded_file_name(spark, tmp_path):
    (tmp_path / "upload 1").mkdir()
    (tmp_path / "upload 1" / "sør 6%+.b.data").write_text(
        "header\n1735689600, 4\r\n\n1735689601 5"
    )
    (tmp_path / "unfinished.data.tmp").write_text("1735689600 1\n")
    lines_df = parse_lines(read_series_files(spark, str(tmp_path)))
    assert_same_rows(
        lines_df.select("series", "line_no", "ts", "value"),
        [
            ("sør 6%+.b", *line)
            for line in [
                (1, None, None),
                (2, timestamp_at(), 4),
                (3, None, None),
                (4, timestamp_at(1), 5),
            ]
        ],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "long.txt").write_text(
        "".join(f"{number}\n" for number in range(1, 5001))
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = rows_of(read_lines(spark, str(tmp_path)).select("line_no", "line"))
    assert lines == rows_of((number, str(number)) for number in range(1, 5001))


def test_special_series_names_round_trip_through_replay_and_backfill(spark, tmp_path):
    names = ["_spare", ".x", "bus:1", "plain", "屋根" + "\"q'" * 58]
    readings = [
        (name, timestamp_at(second), second) for name in names for second in (1, 2)
    ]
    write_series_files(
        make_df(spark, readings, READING_SCHEMA), str(tmp_path / "generated")
    )
    (tmp_path / "uploaded").mkdir()
    for name in names:
        (tmp_path / "uploaded" / f"{name}.data").write_text(
            "1735689601 1\r\n1735689602 2\n"
        )

    for source in ("generated", "uploaded"):
        lines_df = read_series_files(spark, str(tmp_path / source))
        quarantine_path = str(tmp_path / "refused")
        archive = Archive(spark, str(tmp_path / f"{source}-archive"))
        topic = FolderTopic(spark, str(tmp_path / f"{source}-topic"), "t")
        backfill(archive, lines_df, quarantine_path)
        replay_files(lines_df, topic, quarantine_path)
        for actual_df in (archive.read(), decode(topic.read())):
            assert_same_rows(actual_df.select("series", "ts", "value"), readings)
