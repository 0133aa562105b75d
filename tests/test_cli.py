"""End-to-end CLI tests: specs and files are published to a topic, then alerted on and aggregated."""

import pytest

from gaugeline.cli import main
from gaugeline.sources.archive import Archive
from gaugeline.sources.datasets import read_table, table_path
from gaugeline.sources.tables import read_stored
from tests.support import assert_same_rows, timestamp_at, rows_of


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: read_stored(spark, str(tmp_path / name))


def test_pipeline_from_files_to_alerts_and_statistics(
    spark, tmp_path, run, table, capsys
):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "roof.data").write_text(
        "1735689600 1\nnot a reading\n1735693200 20\n"
    )
    (tmp_path / "rules.csv").write_text("roof,2,range\nshed,2,rising\nroof,0\n")
    topic_args = "--topic sensors --topic-folder @topic"

    run(f"replay @files {topic_args} --quarantine @refused")
    run(
        f"monitor {topic_args} --archive @archive --home @monitor --rules @rules.csv --until end"
        " --register gaugeline.alerting.rules:RISING"
    )
    assert rows_of(table("refused").select("line_no", "line")) == [(2, "not a reading")]
    assert rows_of(table("monitor/rules").where("NOT accepted").select("rule_id")) == [
        (3,)
    ]
    assert rows_of(table("monitor/results").select("rule_id", "status")) == [
        (1, "alert"),
        (2, "no_data"),
    ]

    (tmp_path / "files" / "roof.data").write_text("1735693200 5\n")
    run("backfill @files --archive @archive --quarantine @refused")
    run("compact --archive @archive")
    run("statistics --archive @archive --output @statistics --grains day")
    run("scan roof 2025-01-01T01:00 2025-01-02 --archive @archive --output @scan")
    assert rows_of(table("statistics").select("grain", "sum_value", "n")) == [
        ("day", 6, 2)
    ]
    assert rows_of(table("scan")) == [(1, "roof", timestamp_at(hours=1), 5)]

    history_args = "--topic history --topic-folder @topic"
    run(f"republish --archive @archive {history_args} --dialect string")
    run(f"capture {history_args} --archive @copy --home @capture --until caught-up")
    original, copy = (
        Archive(spark, str(tmp_path / name)) for name in ("archive", "copy")
    )
    assert_same_rows(copy.read().drop("seq"), original.read().drop("seq"))

    run("retain --archive @archive --summaries @hourly --cutoff 2025-01-01T01:00")
    capsys.readouterr()
    run("superseded @archive")
    assert original.read().count() == table("hourly").count() == 1
    assert len(capsys.readouterr().out.splitlines()) == 3

    run(
        "statistics --archive @archive --summaries @hourly --output @statistics --grains year"
    )
    assert rows_of(table("statistics").select("grain", "sum_value", "n")) == [
        ("year", 6, 2)
    ]
    for _ in range(2):
        run("clean --archive @copy --output @clean --quarantine @held")
    assert (table("clean").count(), table("held").count()) == (2, 0)
    run(f"silence {topic_args} --home @silence --rules @rules.csv --until end")
    assert table("silence/heard").count() == 1


def test_file_replay_and_direct_publish_produce_same_summaries(run, table, awkward_dir):
    specs_path = table_path(awkward_dir, "series_specs")
    run(f"generate {specs_path} @files --output @report")
    run("replay @files --topic files --topic-folder @topic --quarantine @refused")
    run(
        f"publish {specs_path} --topic direct --topic-folder @topic --quarantine @invalid"
    )
    for name in ("files", "direct"):
        run(
            f"summarize --topic {name} --topic-folder @topic --home @by-{name} --until end"
        )
    run("count --topic files --topic-folder @topic --home @count --until end")
    assert_same_rows(table("by-files/summaries"), table("by-direct/summaries"))
    assert table("invalid").count() == table("report").where("NOT valid").count()
    assert rows_of(table("count/progress").select("running_total")) == rows_of(
        table("report").groupBy().sum("n")
    )


def test_feed_jobs_and_queries(run, table, awkward_dir):
    feed_args = f"--feed {table_path(awkward_dir, 'live_readings')} --until end"
    run(
        f"judge {feed_args} --home @judge --rules {table_path(awkward_dir, 'window_rules')}"
    )
    run(f"query latest_status {awkward_dir} --output @latest")
    run(f"maintain tiles {feed_args} --home @tiles")
    assert_same_rows(table("judge/status"), table("latest"))
    assert not table("tiles/tiles").isEmpty()


@pytest.mark.parametrize(
    ("detector", "output"), [("baseline", "deviations"), ("adaptive", "anomalies")]
)
def test_detectors_use_an_archive(
    spark, tmp_path, run, table, awkward_dir, detector, output
):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.upsert(read_table(spark, awkward_dir, "archive_readings"))
    feed_args = f"--feed {table_path(awkward_dir, 'live_readings')} --until end"
    run(f"detect {detector} {feed_args} --home @detect --archive @archive")
    assert not table(f"detect/{output}").where("value > 10000").isEmpty()


def test_missing_folder_reports_clear_error(run, capsys):
    with pytest.raises(SystemExit):
        run("replay @nowhere --topic t --topic-folder @topic --quarantine @refused")
    assert "folder of series files not found" in capsys.readouterr().err
