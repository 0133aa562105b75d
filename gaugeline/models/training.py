"""Utilities for reproducible MLlib model training."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

SEED = 7

_ROWS_PER_PARTITION = 20_000
_MAX_PARTITIONS = 20_000


def with_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector, rounded to remove noise from floating-point summation order."""
    rounded_sql = ", ".join(f"rint(double({column}) * 1e6) / 1e6" for column in columns)
    return rows.withColumn("features", array_to_vector(expr(f"array({rounded_sql})")))


@contextmanager
def stable_layout(
    rows: DataFrame, key: Sequence[str], count: int
) -> Iterator[DataFrame]:
    """Yield the ``count`` rows, cached with deterministic partitioning and sort order.

    MLlib draws random numbers per partition, so a seed alone doesn't make training reproducible.
    """
    num_partitions = min(count // _ROWS_PER_PARTITION + 1, _MAX_PARTITIONS)
    cached_df = (
        rows.repartition(num_partitions, *key).sortWithinPartitions(*key).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def with_class_probabilities(
    rows: DataFrame,
    train_df: DataFrame,
    key: Sequence[str],
    num_classes: int = 2,
    **forest_params: int,
) -> DataFrame:
    """Train a random forest on ``train_df`` and add class ``probabilities`` to ``rows``.

    ``train_df`` needs ``features`` and a zero-based ``label``. If it contains fewer than two
    classes, every row gets the class priors instead.
    """
    counts_by_label = dict(train_df.groupBy("label").count().collect())
    counts = [counts_by_label.get(label, 0) for label in range(num_classes)]
    if sum(count > 0 for count in counts) < 2:
        priors = [
            count / sum(counts) if any(counts) else 1 / num_classes for count in counts
        ]
        return rows.withColumn("probabilities", lit(priors))
    # MLlib rejects more than 100 classes unless the label metadata declares the class count.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    train_df = train_df.select(*key, "features", "label").withMetadata(
        "label", label_metadata
    )
    with stable_layout(train_df, key, sum(counts)) as cached_df:
        model = RandomForestClassifier(seed=SEED, **forest_params).fit(cached_df)
    # Copying drops the training summary, which would serialize the SparkSession into every task.
    return (
        model.copy()
        .transform(rows)
        .withColumn("probabilities", vector_to_array("probability"))
    )
