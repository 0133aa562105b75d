"""Test that updating many series' models in one call matches updating each separately."""

from gaugeline.streaming.anomalies import LevelTracker
from tests.support import make_arrow_table, assert_same_rows, rows_of

SLOTS_SCHEMA = (
    "series STRING, slot BIGINT, q1 BIGINT, median BIGINT, q3 BIGINT, "
    "level DOUBLE, spread DOUBLE, updates BIGINT, trusted BOOLEAN"
)


def test_batched_series_are_tracked_independently(spark):
    slots_by_series = [
        [("known", slot, 9, 10 + slot, 30, 12.0, 2.0, 7, True) for slot in (4, 1, 2)],
        [("new", slot, 50, 60, 70 + slot, None, None, None, None) for slot in range(7)],
        [("once", 3, 1, 1, 1, None, None, None, None)],
    ]
    track = LevelTracker().follow
    expected = [
        row
        for slots in slots_by_series
        for row in rows_of(track(make_arrow_table(slots, SLOTS_SCHEMA)))
    ]
    assert_same_rows(
        track(
            make_arrow_table(
                [row for slots in slots_by_series for row in slots], SLOTS_SCHEMA
            )
        ),
        expected,
    )
