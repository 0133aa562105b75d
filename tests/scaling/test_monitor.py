"""Test that rule monitor micro-batches never broadcast their rules through the driver."""

import pytest

from gaugeline.plans import monitoring


@pytest.mark.parametrize(
    "query",
    [
        monitoring.stream_status_changes,
        monitoring.dashboard_latest_status,
        monitoring.stream_window_alerts,
        monitoring.alerts_sink,
    ],
)
def test_micro_batches_do_not_broadcast_rules(spark, awkward_dir, stored_plans, query):
    assert not query(spark, awkward_dir).isEmpty()
    assert not [path for path, plan in stored_plans if "BroadcastExchange" in plan]
