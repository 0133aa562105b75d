"""Tests for tables, the archive and its maintenance jobs, including reruns and interruptions."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeline.jobs.maintenance import (
    RetentionManager,
    backfill,
    compact_write_log,
    write_statistics,
)
from gaugeline.operators.series_files import with_series_name
from gaugeline.schemas import TABLE_SCHEMAS
from gaugeline.sources.archive import Archive
from gaugeline.sources.tables import (
    PartitionedTable,
    Table,
    current_writes,
    keep_latest_by,
    read_stored,
    superseded_folders,
)
from tests.support import assert_same_rows, timestamp_at, make_df, rows_of


def make_archive_df(spark, *rows):
    return make_df(spark, rows, TABLE_SCHEMAS["archive_readings"])


def collect_readings(archive):
    return rows_of(archive.read().select("series", "ts", "value"))


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive {of}, [readings]"))


def test_numbered_appends_are_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id BIGINT")
    assert table.read().isEmpty()
    for write_id in (0, 0, 2, 2):
        table.append(spark.range(write_id, write_id + 1), write_id)
    with pytest.raises(ValueError, match="write 1 comes after write 2"):
        table.append(spark.range(1, 2), 1)
    assert rows_of(table.read()) == [(0,), (2,)]
    assert rows_of(table.read(before=2)) == [(0,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id BIGINT")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id")
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_compaction_preserves_concurrent_appends(spark, tmp_path):
    schema = "key STRING, version INT"
    merge = keep_latest_by(["key"], "version")
    table = Table(spark, str(tmp_path), schema, merge=merge)
    table.append(make_df(spark, [("a", 2), ("b", 1)], schema))
    table.append(make_df(spark, [("a", 1)], schema))

    def append_during_compaction(df):
        table.append(make_df(spark, [("b", 3)], schema))
        return df

    Table(
        spark, table.path, schema, merge=merge, lay_out=append_during_compaction
    ).compact()
    assert rows_of(table.read()) == [("a", 2), ("b", 3)]
    assert len(superseded_folders(spark, table.path)) == 2


def test_cleanup_removes_only_folders_written_by_same_instance(spark, tmp_path):
    Table(spark, str(tmp_path), "id BIGINT").replace(spark.range(1))
    [other_writer_folder] = tmp_path.iterdir()
    table = Table(spark, str(tmp_path), "id BIGINT")
    for size in range(2, 6):
        table.replace(spark.range(size))
        table.discard_own_superseded(keep=1)
    assert other_writer_folder.exists() and len(list(tmp_path.iterdir())) == 3
    assert table.read().count() == 5


def test_upsert_keeps_highest_seq_regardless_of_write_order(spark, archive):
    archive.upsert(
        make_archive_df(
            spark,
            (5, "a", timestamp_at(), 1),
            (1, "A", timestamp_at(), 2),
            (9, "a", timestamp_at(), None),
        )
    )
    archive.upsert(
        make_archive_df(spark, (4, "a", timestamp_at(), 3), (2, "A", timestamp_at(), 4))
    )
    expected = rows_of([("a", timestamp_at(), 1), ("A", timestamp_at(), 4)])
    assert collect_readings(archive) == expected
    archive.compact()
    assert collect_readings(archive) == expected


def test_compaction_rewrites_only_changed_partitions_and_lists_superseded_folders(
    spark, archive
):
    archive.upsert(
        make_archive_df(
            spark, *((1, "a", timestamp_at(days=day), 1) for day in range(3))
        )
    )
    archive.upsert(make_archive_df(spark, (2, "a", timestamp_at(days=1), 2)))
    expected = collect_readings(archive)
    archive.compact()
    rewritten = Path(archive.table.path).glob("write=*-compact-*/*/*/day=*")
    assert [folder.name for folder in rewritten] == ["day=2"]
    superseded = superseded_folders(spark, archive.table.path)
    assert len(superseded) == 2
    for file in (
        file for folder in superseded for file in Path(folder).rglob("*.parquet")
    ):
        file.write_text("made unreadable for the test")
    assert collect_readings(archive) == expected
    assert read_stored(spark, archive.table.path).count() == 3


def test_range_read_prunes_date_partitions(spark, archive):
    for seq in (1, 2):
        archive.upsert(
            make_archive_df(
                spark,
                *((seq, "a", timestamp_at(days=day), seq) for day in range(-3, 3))
            )
        )
    for file in Path(archive.table.path).glob("*/year=2024/month=12/day=29/*.parquet"):
        file.write_text("made unreadable for the test")
    actual_df = archive.read_range(
        "a", timestamp_at(days=-1), timestamp_at(days=1)
    ).select("ts", "value")
    assert_same_rows(actual_df, [(timestamp_at(days=-1), 2), (timestamp_at(), 2)])


def test_compaction_and_statistics_reruns_overwrite_output(spark, archive, tmp_path):
    log_df = make_archive_df(
        spark,
        (1, "a", timestamp_at(), 1),
        (2, "a", timestamp_at(), 5),
        (3, "a", timestamp_at(60), 7),
    )
    for _ in range(2):
        compact_write_log(log_df, archive.table.path)
        stats_df = write_statistics(
            archive.read(), str(tmp_path / "statistics"), ["year", "hour"]
        )
    assert_same_rows(
        stats_df,
        [(grain, "a", timestamp_at(), 7, 5, 12, 2, 6.0) for grain in ("hour", "year")],
    )


def test_backfill_is_idempotent_and_unaffected_by_redelivery(spark, archive, tmp_path):
    original_df = make_archive_df(spark, (7, "a", timestamp_at(), 1))
    archive.upsert(original_df)
    uploads = [("x/a.data", 1, "1735689600 2"), ("x/a.data", 2, "1735689601 3")]
    lines_df = with_series_name(
        make_df(spark, uploads, TABLE_SCHEMAS["series_file_lines"])
    )
    outcomes = [
        backfill(archive, lines_df, str(tmp_path / "refused")).select("outcome")
        for _ in "12"
    ]
    archive.upsert(original_df)
    assert list(map(rows_of, outcomes)) == [
        [("inserted",), ("updated",)],
        [("confirmed",)] * 2,
    ]
    assert collect_readings(archive) == rows_of(
        [("a", timestamp_at(), 2), ("a", timestamp_at(1), 3)]
    )


def test_interrupted_retention_does_not_drop_or_duplicate_readings(
    spark, archive, tmp_path
):
    retention = RetentionManager(archive, str(tmp_path / "hourly"))

    def get_totals():
        return tuple(retention.read_tiers().agg(F.sum("n"), F.sum("sum_value")).first())

    archive.upsert(
        make_archive_df(
            spark,
            (3, "a", timestamp_at(60), 1),
            (1, "a", timestamp_at(2400), 2),
            (2, "a", timestamp_at(9000), 4),
        )
    )
    retention.summarize(timestamp_at(1800))
    assert get_totals() == (3, 7)
    retention.apply(timestamp_at(1800))
    assert get_totals() == (3, 7) and archive.read().count() == 2
    archive.upsert(
        make_archive_df(
            spark, (4, "a", timestamp_at(30), 8), (3, "a", timestamp_at(60), 1)
        )
    )
    assert get_totals() == (4, 15)
    retention.apply(timestamp_at(3600))
    assert_same_rows(
        retention.read_tiers(),
        [
            ("hourly", "a", timestamp_at(), 8, 1, 11, 3),
            ("raw", "a", timestamp_at(9000), 4, 4, 4, 1),
        ],
    )


def test_retention_counts_each_key_once_and_quarantines_late_updates(
    spark, archive, tmp_path
):
    retention = RetentionManager(archive)
    archive.upsert(
        make_archive_df(
            spark, *((seq, "a", timestamp_at(60 * seq), 10) for seq in (1, 2, 3))
        )
    )
    retention.apply(timestamp_at(hours=2))
    archive.upsert(
        make_archive_df(
            spark, (7, "a", timestamp_at(60), 10), (8, "a", timestamp_at(120), 99)
        )
    )
    uploads = [("x/a.data", 1, "1735689601 5"), ("x/a.data", 2, "1735689780 77")]
    lines_df = with_series_name(
        make_df(spark, uploads, TABLE_SCHEMAS["series_file_lines"])
    )
    for expected in (["inserted", "set_aside"], ["confirmed", "set_aside"]):
        outcomes_df = backfill(archive, lines_df, str(tmp_path / "refused"))
        assert_same_rows(outcomes_df.select("outcome"), zip(expected))
    for _ in range(2):
        retention.apply(timestamp_at(hours=2))
        assert_same_rows(
            retention.read_tiers(), [("hourly", "a", timestamp_at(), 10, 5, 35, 4)]
        )
    quarantined = [
        (timestamp_at(60), 10),
        (timestamp_at(120), 99),
        (timestamp_at(180), 77),
    ]
    assert_same_rows(archive.set_aside.read().select("ts", "value"), quarantined)
    assert archive.read().isEmpty()
    with pytest.raises(ValueError, match="summaries of this archive are not at"):
        RetentionManager(archive, str(tmp_path / "elsewhere"))


def test_retention_recovers_from_failure_between_ledger_and_summary_writes(
    spark, archive
):
    archive.upsert(
        make_archive_df(
            spark, (1, "a", timestamp_at(60), 1), (2, "a", timestamp_at(120), 2)
        )
    )
    archive.summarized.append(archive.read())
    archive.upsert(make_archive_df(spark, (3, "a", timestamp_at(30), 4)))
    retention = RetentionManager(archive)
    assert retention.read_tiers().agg(F.sum("sum_value")).first()[0] == 7
    retention.apply(timestamp_at(hours=1))
    assert_same_rows(
        retention.read_tiers(), [("hourly", "a", timestamp_at(), 4, 1, 7, 3)]
    )


def test_incremental_log_compaction_does_not_rewrite_compacted_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id BIGINT")
    for write_id in range(13):
        table.append(spark.range(write_id, write_id + 1, numPartitions=1), write_id)
        table.tidy(appends=3)
    assert_same_rows(table.read(), zip(range(13)))
    assert_same_rows(read_stored(spark, table.path), zip(range(13)))
    assert [
        spark.read.parquet(str(folder)).count() for folder in tmp_path.glob("*compact*")
    ] == [3] * 4
    assert (
        len(current_writes(spark, table.path)) == 2
        and len(list(tmp_path.glob("*append*"))) == 4
    )


def test_incremental_compaction_rewrites_only_active_partition(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id BIGINT, day BIGINT", ["day"])
    folder_counts = []
    for write_id in range(20):
        df = spark.range(write_id, write_id + 1, numPartitions=1).selectExpr(
            "*", "sign(id) AS day"
        )
        table.append(df.withColumn("day", col("day").cast("long")), write_id)
        table.tidy(appends=4)
        input_folders = {Path(file).parent for file in table.read().inputFiles()}
        folder_counts.append((len(input_folders), len(list(tmp_path.iterdir()))))
    assert folder_counts[8:12] == folder_counts[16:]
    assert not any(tmp_path.glob("*compact*/day=0"))
    assert_same_rows(table.read().select("id"), zip(range(20)))
