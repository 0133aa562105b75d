"""Tests for ML models: holdout accuracy, data leakage and reproducibility."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count
from gaugeline.models import classifiers, curves
from gaugeline.operators.slots import Span
from gaugeline.plans.inputs import READINGS_SQL, archived_readings
from gaugeline.schemas import READING_SCHEMA
from gaugeline.session import using_settings
from gaugeline.sources.datasets import read_table
from tests.support import assert_same_rows, timestamp_at, make_df, run_sql

DAY_KEY = ["series", "reading_date"]
HOURLY_SQL = f"""
    WITH {READINGS_SQL}
    SELECT series, ts::DATE AS reading_date, hour(ts) AS hour, avg(value) AS mean, count(*) AS n
    FROM readings GROUP BY ALL
"""
VERDICTS_SQL = """
    SELECT series, reading_date, arg_max(faulty, inspection_id) AS faulty
    FROM fault_labels WHERE faulty IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def hourly(data_dir):
    return run_sql(HOURLY_SQL, data_dir).to_pandas()


@pytest.fixture(scope="module")
def verdicts(data_dir):
    return run_sql(VERDICTS_SQL, data_dir).to_pandas()


def with_day_and_hour(df) -> pd.DataFrame:
    columns = ["*", "date(hour_start) AS reading_date", "hour(hour_start) AS hour"]
    return df.selectExpr(columns).drop("hour_start").toPandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def standardize_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna()
    pdf = pdf[pdf.min(axis=1) < pdf.max(axis=1)]
    return pdf.sub(pdf.mean(axis=1), axis=0).div(pdf.std(axis=1, ddof=0), axis=0)


def override_shuffle_partitions(spark):
    return using_settings(spark, {"spark.sql.shuffle.partitions": "3"})


def test_classifiers_handle_empty_or_single_class_training_data(spark, awkward_dir):
    readings_df = archived_readings(spark, awkward_dir)
    labels_df = read_table(spark, awkward_dir, "shape_labels")
    for label_filter, expected_shape in [("false", None), ("shape = 'solar'", "solar")]:
        predictions = classifiers.classify_shapes(
            readings_df, labels_df.where(label_filter)
        ).collect()
        assert {row.predicted_shape for row in predictions} == {expected_shape}
    inspections_df = read_table(spark, awkward_dir, "fault_labels")
    scores_df = classifiers.fault_probabilities(
        readings_df, inspections_df, date(1900, 1, 1)
    )
    assert {row.fault_probability for row in scores_df.collect()} == {0.5}


def test_similar_days_matches_other_series_when_one_dominates_blocks(spark):
    rows = [("many", timestamp_at(hours=hour), hour % 24) for hour in range(24 * 200)]
    rows += [("few", timestamp_at(hours=hour), -(hour % 24)) for hour in range(24 * 3)]
    readings_df = make_df(spark, rows, READING_SCHEMA)
    neighbors_df = curves.similar_days(
        readings_df, curves.day_curves(readings_df), candidates=1
    )
    counts_df = (
        neighbors_df.groupBy(DAY_KEY).count().groupBy("series", "count").agg(count("*"))
    )
    assert_same_rows(counts_df, [("many", 3, 200), ("few", 5, 3)])
