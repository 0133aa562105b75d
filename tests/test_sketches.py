"""Tests that sketch estimates are within tolerance of the exact results."""

import numpy as np
import pytest

from gaugeline.analytics import sketches
from gaugeline.plans import statistics, streams
from tests.support import run_sql


def assert_near_rank(values, estimate, quantile, rank_error):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


@pytest.fixture(params=["typical", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"


def test_family_quantiles(spark, data_dir):
    sql = """SELECT regexp_replace(series, '_[0-9]+$', '') AS family, list(value) AS v
             FROM archive_readings WHERE value IS NOT NULL GROUP BY ALL"""
    values = run_sql(sql, data_dir).to_pandas().set_index("family")["v"]
    rows = statistics.approx_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(values)
    for row in rows:
        assert row.n == len(values[row.family])
        assert_near_rank(
            values[row.family], row.estimate, row.quantile_pct / 100, 0.005
        )


def test_quantiles_of_large_integers_are_observed_values(spark):
    writes_df = spark.range(200_000).selectExpr(
        "'a' AS series", f"{2**60} + 2 * id + 1 AS value"
    )
    [row] = sketches.family_quantiles(writes_df, [25]).collect()
    assert_near_rank(2**60 + 2 * np.arange(200_000) + 1, row.estimate, 0.25, 0.005)


def test_active_series(spark, data_dir):
    sql = """SELECT grain, epoch_us(date_trunc(grain, make_timestamp(epoch_us(ts)))) AS start,
                 count(*) AS n, count(DISTINCT series) AS active
             FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM archive_readings)
             WHERE value IS NOT NULL GROUP BY ALL"""
    exact = {
        (row["grain"], row["start"]): row for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates_df = statistics.approx_active_series(spark, data_dir)
    for row in estimates_df.selectExpr(
        "*", "unix_micros(period_start) AS start"
    ).collect():
        expected = exact.pop((row.grain, row.start))
        assert row.n == expected["n"]
        assert row.active_series == pytest.approx(expected["active"], rel=0.05, abs=2)
    assert not exact


def test_active_series_estimate_is_invariant_to_duplicates_and_row_order(spark):
    writes_df = spark.range(0, 40_000, numPartitions=1).selectExpr(
        "string(id) AS series", "timestamp_seconds(0) AS ts", "id AS value"
    )
    variants = (writes_df, writes_df.union(writes_df).repartition(5))
    results = (sketches.active_series(df).collect() for df in variants)
    [estimate] = {row.active_series for rows in results for row in rows}
    assert estimate == pytest.approx(40_000, rel=0.02)


def test_heavy_hitter_series(spark, data_dir):
    sql = """SELECT series, count(*) AS n FROM archive_readings GROUP BY ALL
             HAVING 200 * n >= (SELECT count(*) FROM archive_readings)"""
    exact = {row["series"]: row["n"] for row in run_sql(sql, data_dir).to_pylist()}
    assert dict(statistics.approx_heavy_series(spark, data_dir).collect()) == exact


def test_fleet_overview(spark, data_dir):
    sql = """SELECT epoch_us(arrived_at) // 60000000 AS minute, list(value) AS v,
                 count(DISTINCT series) AS active
             FROM live_readings WHERE series IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""
    exact = {row["minute"]: row for row in run_sql(sql, data_dir).to_pylist()}
    overview_df = streams.stream_approx_fleet_stats(spark, data_dir)
    for row in overview_df.selectExpr(
        "*", "unix_seconds(minute_start) div 60 AS minute"
    ).collect():
        expected = exact.pop(row.minute)
        assert row.n == len(expected["v"])
        assert row.active_series == pytest.approx(expected["active"], rel=0.05, abs=2)
        assert_near_rank(expected["v"], row.p50, 0.5, 0.01)
        assert_near_rank(expected["v"], row.p95, 0.95, 0.01)
    assert not exact
