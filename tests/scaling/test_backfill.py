"""Test that a backfill shuffles only the stored readings that an upload may replace."""

from gaugeline.jobs.maintenance import backfill
from gaugeline.operators.series_files import with_series_name
from gaugeline.schemas import TABLE_SCHEMAS
from gaugeline.sources.archive import Archive
from tests.support import assert_same_rows, timestamp_at, make_df


def test_archive_is_prefiltered_before_join_with_uploads(spark, tmp_path, stored_plans):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.upsert(
        make_df(
            spark,
            [(1, "a", timestamp_at(), 1), (2, "b", timestamp_at(), 5)],
            TABLE_SCHEMAS["archive_readings"],
        )
    )
    lines = make_df(
        spark, [("x/a.data", 1, "1735689600 2")], TABLE_SCHEMAS["series_file_lines"]
    )
    outcomes = backfill(archive, with_series_name(lines), str(tmp_path / "refused"))
    [join_plan] = [plan for _, plan in stored_plans if "LeftOuter" in plan]
    assert "LeftSemi" in join_plan.partition("LeftOuter")[2]
    assert_same_rows(outcomes, [("a", timestamp_at(), 2, "updated")])
    assert_same_rows(archive.read().select("series", "value"), [("a", 2), ("b", 5)])
