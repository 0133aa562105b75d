"""Predict whether a rule that is currently 'ok' is about to alert."""

from pyspark.sql import DataFrame

from gaugeline.alerting.tuning import DIRECTION, HAS_THRESHOLD, severity
from gaugeline.models.training import with_features, with_class_probabilities
from gaugeline.sources.scratch import materialize

_BY_RULE = "PARTITION BY rule_id ORDER BY slot"
_CUMULATIVE_WINDOW = f"OVER ({_BY_RULE} ROWS UNBOUNDED PRECEDING)"
_TRAILING_WINDOW = f"OVER ({_BY_RULE} ROWS 11 PRECEDING)"

# No feature looks ahead. `margin` is the distance to the threshold, clipped to dampen error codes.
_FEATURES = {
    "is_range": "int(rule = 'range')",
    "length": "ln(window_size)",
    "readings": "log1p(n)",
    "closeness": "margin",
    "usual_margin": f"avg(margin) {_CUMULATIVE_WINDOW}",
    "least_recent_margin": f"min(margin) {_TRAILING_WINDOW}",
    "relative_margin": f"asinh(margin / (0.05 + stddev_pop(margin) {_CUMULATIVE_WINDOW}))",
    "alert_rate": f"ln(0.01 + avg(alerting) {_CUMULATIVE_WINDOW})",
    "recent_alert_rate": f"sqrt(avg(alerting) {_TRAILING_WINDOW})",
    "silence_rate": f"avg(int(n = 0)) {_CUMULATIVE_WINDOW}",
}


def alert_risks(results: DataFrame, first_slot: int, horizon: int = 4) -> DataFrame:
    """Predict the alert risk within ``horizon`` slots for each 'ok' result from ``first_slot`` on.

    To avoid data leakage, the model trains only on results whose entire horizon precedes
    ``first_slot``. Data that arrives after a slot therefore never affects its score.
    """
    label_window = f"OVER ({_BY_RULE} ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)"
    ok_df = (
        results.where(HAS_THRESHOLD)
        .withColumn("severity", severity())
        .selectExpr(
            "*",
            f"greatest(-6, least(6, asinh({DIRECTION} * threshold - severity))) AS room",
            "int(status = 'alert') AS alerting",
        )
        .selectExpr("*", "if(n > 0, room, NULL) AS margin")
        .selectExpr(
            "rule_id",
            "slot",
            "status",
            f"max(alerting) {label_window} AS label",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
        .where("status = 'ok'")
    )
    ok_df = with_features(materialize(ok_df), list(_FEATURES))
    scored_df = with_class_probabilities(
        ok_df.where(f"slot >= {first_slot}"),
        ok_df.where(f"slot + {horizon} < {first_slot} AND label IS NOT NULL"),
        ["rule_id", "slot"],
        numTrees=20,
        maxDepth=6,
        minInstancesPerNode=20,
    )
    return scored_df.selectExpr("rule_id", "slot", "probabilities[1] AS risk")
