"""Test that a hot key does not make the archive load pre-aggregate the entire write log."""

import pytest

from gaugeline.operators import readings
from gaugeline.operators.spread import TASK_ROWS_SETTING
from gaugeline.plans.catalog import all_queries
from gaugeline.session import using_settings
from tests.support import assert_same_rows, timestamp_at, rows_of
from tests.test_streaming import LandingZone


@pytest.fixture
def grouped_early(monkeypatch) -> set[tuple]:
    """Record the keys whose writes are pre-aggregated before range partitioning."""
    keys, original = set(), readings.latest_writes

    def spy(writes):
        keys.update(rows_of(writes.select("series", "ts")))
        return original(writes)

    monkeypatch.setattr(readings, "latest_writes", spy)
    return keys


@pytest.mark.parametrize(
    "name",
    [
        "republish_archive",
        "series_range_scan",
        "readings_archive",
    ],
)
def test_only_hot_keys_are_preaggregated(spark, tmp_path, grouped_early, name):
    hot_key_writes = [
        (seq, "mainbus", timestamp_at(seq % 2), seq) for seq in range(100)
    ]
    corrected_writes = [
        (seq, "mainbus", timestamp_at(seq // 2), seq) for seq in range(100, 140)
    ]
    landing = LandingZone(tmp_path, "archive_readings")
    landing.add(
        [*hot_key_writes, *corrected_writes, (140, "mainbus", timestamp_at(0), None)]
    )
    with using_settings(spark, {TASK_ROWS_SETTING: "20"}):
        result = all_queries()[name](spark, landing.data_dir)
    latest = [write[1:] for write in hot_key_writes[-2:] + corrected_writes[1::2]]
    assert_same_rows(result.select("series", "ts", "value"), latest)
    assert grouped_early == {("mainbus", timestamp_at(0)), ("mainbus", timestamp_at(1))}
