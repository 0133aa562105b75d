"""Classify series by shape and detect faulty days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    lit,
    max_by,
)

from gaugeline.models.features import (
    DEVIATION_FEATURES,
    SHAPE_FEATURES,
    day_deviations,
    shape_features,
)
from gaugeline.models.training import with_features, with_class_probabilities
from gaugeline.sources.scratch import materialize


def latest_verdicts(inspections: DataFrame) -> DataFrame:
    """Return the latest non-null ``faulty`` inspection result for each series and date."""
    days = inspections.where("faulty IS NOT NULL").groupBy("series", "reading_date")
    return days.agg(max_by("faulty", "inspection_id").alias("faulty"))


def classify_shapes(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each series' shape from its readings, training on labels that aren't held out."""
    train_labels = labels.where("shape IS NOT NULL AND NOT held_out")
    shapes = sorted(
        row.shape for row in train_labels.select("shape").distinct().collect()
    )
    if not shapes:
        counts = readings.groupBy("series").agg(count("*").alias("n"))
        return counts.selectExpr("*", "string(NULL) AS predicted_shape")
    series = with_features(materialize(shape_features(readings)), SHAPE_FEATURES)
    label = array_position(lit(shapes), col("shape")) - 1
    train_df = series.join(train_labels, "series").withColumn("label", label)
    scored = with_class_probabilities(
        series, train_df, ["series"], len(shapes), numTrees=60, maxDepth=7
    )
    argmax_position = expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    predicted = element_at(lit(shapes), argmax_position).alias("predicted_shape")
    return scored.select("series", "n", predicted)


def with_anomaly_score(readings: DataFrame) -> DataFrame:
    """Return daily deviation features and a ``score``, their L2 norm after per-series scaling."""
    squared_terms = (
        f"pow({name} / (0.1 + median(abs({name})) OVER (PARTITION BY series)), 2)"
        for name in DEVIATION_FEATURES
    )
    return day_deviations(readings).selectExpr(
        "*", f"sqrt({' + '.join(squared_terms)}) AS score"
    )


def fault_probabilities(
    readings: DataFrame, inspections: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the fault probability of each day from ``cutoff`` on, training on earlier days."""
    key_cols = ["series", "reading_date"]
    days = with_features(
        materialize(with_anomaly_score(readings)),
        [*DEVIATION_FEATURES, "score", "ticks"],
    )
    is_before_cutoff = col("reading_date") < cutoff
    train_df = days.join(latest_verdicts(inspections.where(is_before_cutoff)), key_cols)
    train_df = train_df.selectExpr("*", "int(faulty) AS label")
    scored = with_class_probabilities(
        days.where(~is_before_cutoff),
        train_df,
        key_cols,
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=2,
    )
    return scored.selectExpr(*key_cols, "n", "probabilities[1] AS fault_probability")
