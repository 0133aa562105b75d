"""Test that retention joins readings to its ledger only when needed to determine the outcome."""

import pytest

from gaugeline.jobs.maintenance import RetentionManager
from gaugeline.schemas import TABLE_SCHEMAS
from gaugeline.sources.archive import Archive
from tests.support import assert_same_rows, timestamp_at, make_df


@pytest.fixture
def archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    rows = [
        (1, "a", timestamp_at(), 1),
        (2, "a", timestamp_at(60), 2),
        (3, "a", timestamp_at(hours=2), 4),
    ]
    archive.upsert(make_df(spark, rows, TABLE_SCHEMAS["archive_readings"]))
    return archive


def test_first_run_without_concurrent_writes_has_no_joins(archive, stored_plans):
    retention = RetentionManager(archive)
    retention.apply(timestamp_at(hours=1))
    assert not any("Join" in plan for _, plan in stored_plans)
    assert_same_rows(retention.hourly.read(), [("a", timestamp_at(), 2, 1, 3, 2)])
    assert_same_rows(archive.read().select("value"), [(4,)])


def test_writes_between_rollup_and_delete_are_preserved(spark, archive):
    class RetentionWithConcurrentWrites(RetentionManager):
        def summarize(self, cutoff):
            super().summarize(cutoff)
            late_writes = [
                (4, "a", timestamp_at(30), 8),
                (5, "a", timestamp_at(60), 16),
            ]
            archive.upsert(
                make_df(spark, late_writes, TABLE_SCHEMAS["archive_readings"])
            )

    RetentionWithConcurrentWrites(archive).apply(timestamp_at(hours=1))
    assert_same_rows(archive.read().select("value"), [(4,), (8,)])
    assert_same_rows(archive.set_aside.read().select("value"), [(16,)])
