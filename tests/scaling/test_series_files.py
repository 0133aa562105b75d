"""Test that writing series files requires no per-series directory or rename."""

from gaugeline.operators.series_files import parse_lines
from gaugeline.schemas import READING_SCHEMA
from gaugeline.session import using_settings
from gaugeline.sources.text_files import read_series_files, write_series_files
from tests.support import assert_same_rows, timestamp_at, make_df

READINGS = [
    (f"rig:{rig}", timestamp_at(second), second)
    for rig in range(40)
    for second in range(3)
]


def read_parsed_readings(spark, directory):
    return parse_lines(read_series_files(spark, str(directory))).select(
        "series", "ts", "value"
    )


def test_each_task_commits_one_directory_and_failed_output_is_ignored(spark, tmp_path):
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_series_files(
            make_df(spark, READINGS, READING_SCHEMA).repartition(2, "series"),
            str(tmp_path),
        )
    [output_dir] = tmp_path.iterdir()
    assert sum(path.is_dir() for path in output_dir.rglob("*")) == 2
    # Simulate uncommitted output from a failed task.
    (output_dir / "_part-failed").mkdir()
    (output_dir / "_part-failed" / "series=rig.data").write_text("1735689600 1\n")
    assert_same_rows(read_parsed_readings(spark, tmp_path), READINGS)


def test_series_files_round_trip_on_remote_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gaugeline.sources.files.is_local", lambda *_: False)
    write_series_files(make_df(spark, READINGS[:6], READING_SCHEMA), str(tmp_path))
    assert_same_rows(read_parsed_readings(spark, tmp_path), READINGS[:6])
