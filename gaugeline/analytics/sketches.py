"""Fleet-wide estimates from mergeable sketches: one scan, and only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from gaugeline.analytics.rollups import explode_periods
from gaugeline.functions.series import family_of
from gaugeline.functions.time import grain_start
from gaugeline.operators.readings import filter_valid_readings

# Sketch sizes: about 0.1% rank error for quantiles and 0.6% standard error for distinct counts.
_KLL_K = 2048
_HLL_LOG_BUCKETS = 15


def value_sketch() -> Column:
    """Aggregate ``value`` into a KLL sketch that preserves 64-bit integer precision."""
    return kll_sketch_agg_bigint("value", _KLL_K)


def series_sketch() -> Column:
    """Aggregate ``series`` into a HyperLogLog sketch, hashing first so empty names are counted."""
    return hll_sketch_agg(xxhash64("series"), _HLL_LOG_BUCKETS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the number of distinct series in a sketch.

    An unmerged sketch's estimate depends on row order. Merging the sketch with itself makes the
    estimate depend only on the set of series.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def family_quantiles(writes: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of each family's values. Every estimate is an observed value."""
    by_family = filter_valid_readings(writes).groupBy(family_of())
    sketches = by_family.agg(count("*").alias("n"), value_sketch().alias("sketch"))
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = arrays_zip(
        lit(list(percentiles)).alias("quantile_pct"),
        kll_sketch_get_quantile_bigint("sketch", ranks).alias("estimate"),
    )
    estimates = sketches.select("family", "n", inline(quantiles))
    return estimates.select("family", "quantile_pct", "n", "estimate")


def active_series(writes: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct series count per hour, day and month."""
    by_hour = filter_valid_readings(writes).groupBy(
        grain_start("ts", "hour").alias("start")
    )
    return (
        by_hour.agg(count("*").alias("n"), series_sketch().alias("sketch"))
        .select("*", explode_periods(["hour", "day", "month"], "start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n").alias("n"),
            distinct_estimate(hll_union_agg("sketch")).alias("active_series"),
        )
    )


def heavy_hitter_series(writes: DataFrame, min_share: float) -> DataFrame:
    """Return the series that account for at least ``min_share`` of all writes.

    An exact count shuffles one row per series and task, which is as cheap as merging frequent-items
    sketches and avoids a single-task merge.
    """
    total = writes.agg(count("*")).scalar()
    counts = writes.groupBy("series").agg(count("*").alias("est_rows"))
    return counts.where(col("est_rows") / total >= min_share)
