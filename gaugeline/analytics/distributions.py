"""Value distributions and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, collect_list, expr, size, struct

from gaugeline.analytics.rollups import reading_date
from gaugeline.functions.numbers import MAX_LONG
from gaugeline.functions.series import family_of
from gaugeline.functions.time import hour_of_day
from gaugeline.operators.blocks import split_groups
from gaugeline.operators.quantiles import cumulative_counts, exact_percentiles
from gaugeline.operators.readings import COMPLETE
from gaugeline.operators.salting import salted_join
from gaugeline.operators.spread import with_columns_once
from gaugeline.sources.scratch import materialize

_SERIES_HOUR = ["series", "hour_of_day"]


def daily_percentiles(readings: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact percentiles per series and date, in columns such as ``p05``."""
    percentile_columns = {
        f"p{percentile:02d}": percentile for percentile in percentiles
    }
    dated = readings.select("*", reading_date())
    return exact_percentiles(
        dated, ["series", "reading_date"], "value", percentile_columns
    )


def hour_of_day_medians(readings: DataFrame) -> DataFrame:
    """Compute the count ``n`` and ``median_value`` per series and ``hour_of_day``."""
    by_hour = readings.withColumn("hour_of_day", hour_of_day("ts"))
    return exact_percentiles(
        by_hour, ["series", "hour_of_day"], "value", {"median_value": 50}
    )


def family_histograms(readings: DataFrame, bin_width: int) -> DataFrame:
    """Compute a histogram of values per family, with each bin's count and cumulative share."""
    bin_start = expr(f"value - pmod(value, {bin_width}) AS bin_start")
    bins = cumulative_counts(
        readings.select("*", family_of(), bin_start), ["family"], "bin_start"
    )
    return bins.selectExpr(
        "family", "bin_start", "count AS n", "up_to / n AS cumulative_share"
    )


def robust_outliers(
    readings: DataFrame, deviations: int = 6, min_readings: int = 10
) -> DataFrame:
    """Detect outliers per series and hour of day using the median absolute deviation (MAD).

    An outlier differs from its group's median by more than ``deviations * max(MAD, 1)``.
    Normal-sized groups are each collected into one array. Oversized groups are detected by
    sampling, and their statistics are computed from value counts instead.
    """
    by_hour = readings.where(COMPLETE).select("series", "ts", "value")
    by_hour = by_hour.withColumn("hour_of_day", hour_of_day("ts"))
    threshold_sql = f"try_multiply({deviations}, greatest(mad, 1))"
    split_points = split_groups(by_hour, _SERIES_HOUR, "ts").cuts
    if split_points is None:
        return _outliers_of_small_groups(by_hour, threshold_sql, min_readings)
    skewed_keys = broadcast(split_points.select(_SERIES_HOUR))
    small_groups, large_groups = (
        by_hour.join(skewed_keys, _SERIES_HOUR, how) for how in ("anti", "semi")
    )
    return _outliers_of_small_groups(small_groups, threshold_sql, min_readings).union(
        _outliers_of_large_groups(
            materialize(large_groups), threshold_sql, min_readings
        )
    )


def _abs_deviation_sql(value: str) -> str:
    abs_diff = (
        f"try_subtract(greatest({value}, median_value), least({value}, median_value))"
    )
    return f"coalesce({abs_diff}, {MAX_LONG})"


def _outliers_of_small_groups(
    by_hour: DataFrame, threshold_sql: str, min_readings: int
) -> DataFrame:
    def lower_median(values: str) -> Column:
        return expr(f"get(sort_array({values}), int((size(members) - 1) div 2))")

    groups = (
        by_hour.repartition(*_SERIES_HOUR)
        .groupBy(_SERIES_HOUR)
        .agg(collect_list(struct("ts", "value")).alias("members"))
        .where(size("members") >= min_readings)
    )
    groups = with_columns_once(groups, median_value=lower_median("members.value"))
    deviation_lambda = f"member -> {_abs_deviation_sql('member.value')}"
    groups = with_columns_once(
        groups, mad=lower_median(f"transform(members, {deviation_lambda})")
    )
    outliers_sql = f"inline(filter(members, {deviation_lambda} > {threshold_sql}))"
    return groups.selectExpr("series", outliers_sql, "median_value", "mad")


def _outliers_of_large_groups(
    by_hour: DataFrame, threshold_sql: str, min_readings: int
) -> DataFrame:
    """Detect outliers in groups too large to collect into an array.

    There are no more such groups than split points, so their statistics can be broadcast as well.
    """

    def with_abs_deviation(group_stats: DataFrame) -> DataFrame:
        joined = by_hour.join(broadcast(group_stats), _SERIES_HOUR)
        return joined.withColumn("distance", expr(_abs_deviation_sql("value")))

    medians = materialize(
        hour_of_day_medians(by_hour).where(f"n >= {min_readings}").drop("n")
    )
    mads = exact_percentiles(
        with_abs_deviation(medians), _SERIES_HOUR, "distance", {"mad": 50}
    )
    return (
        with_abs_deviation(mads.join(medians, _SERIES_HOUR))
        .where(f"distance > {threshold_sql}")
        .select("series", "ts", "value", "median_value", "mad")
    )


def underperforming_days(readings: DataFrame, min_members: int = 3) -> DataFrame:
    """Find days on which a series' mean is below half the median of its family's daily means."""
    group_keys = ["family", "reading_date"]
    daily_means = readings.groupBy("series", reading_date()).agg(
        avg("value").alias("avg_value")
    )
    daily_means = materialize(daily_means.select("*", family_of()))
    family_medians = exact_percentiles(
        daily_means,
        group_keys,
        "avg_value",
        {"family_median": 50},
        identity=["series", "reading_date"],
    )
    return (
        salted_join(
            daily_means,
            family_medians.withColumnRenamed("n", "members"),
            group_keys,
            spread_by="series",
        )
        .where(
            f"members >= {min_members} AND family_median > 0 AND avg_value < family_median / 2"
        )
        .select(
            "series", "family", "reading_date", "avg_value", "members", "family_median"
        )
    )
