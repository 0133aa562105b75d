"""Lookups by series and time, for a single request or a table of requests.

Requests are never joined to readings, because the join would explode for a series with many of
both. Instead, request bounds are unioned with the readings, sorted and processed in a single pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by

from gaugeline.analytics.sequences import time_ordered_blocks
from gaugeline.functions.summaries import MAX, SUM, merge_summaries
from gaugeline.operators.blocks import split_groups
from gaugeline.sources.scratch import materialize


def with_time_rank(readings: DataFrame) -> DataFrame:
    """Sort readings by series and time, adding ``place``, the 1-based rank within each series."""
    blocks = time_ordered_blocks(readings)
    ranked = blocks.with_rows(blocks.rows.selectExpr("*", "1L AS place")).running(
        {"place": SUM}
    )
    return ranked.select("place", "series", "ts", "value").orderBy("series", "ts")


def values_as_of(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """For each request, return its series' latest reading at or before ``from_ts``."""
    distinct_requests = requests.select("request_id", "series", "from_ts").distinct()
    lookup_times = (
        requests.selectExpr("series", "from_ts AS at", "true AS asked")
        .dropna()
        .distinct()
    )
    timeline = readings.selectExpr("series", "ts AS at", "struct(ts, value) AS reading")
    timeline = timeline.unionByName(lookup_times, allowMissingColumns=True)
    matches = (
        split_groups(timeline, ["series"], "at")
        .running({"reading": MAX})
        .where("asked")
    )
    matches = matches.selectExpr("series", "at AS from_ts", "reading.*")
    age_sql = "unix_micros(from_ts) - unix_micros(ts) AS age_us"
    return distinct_requests.join(matches, ["series", "from_ts"], "left").selectExpr(
        "request_id", "series", "from_ts", "ts", "value", age_sql
    )


def range_statistics(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """For each request, compute statistics for its series over ``[from_ts, to_ts)``.

    Request bounds split each series into numbered segments. A segment tree over their summaries
    answers any request from at most two nodes per level, regardless of how requests overlap.
    """
    range_keys = ["series", "from_ts", "to_ts"]
    ranges = (
        requests.where("series IS NOT NULL AND from_ts < to_ts")
        .select(range_keys)
        .distinct()
    )
    segments = materialize(_summarize_segments(ranges, readings))
    segment_ranges = ranges.join(
        segments.selectExpr("series", "start AS from_ts", "stretch AS first"),
        range_keys[:2],
    ).join(
        segments.selectExpr("series", "start AS to_ts", "stretch AS stop"),
        range_keys[::2],
    )
    range_stats = (
        _covering_nodes(segment_ranges)
        .join(_build_segment_tree(segments), ["series", "level", "node"])
        .groupBy(range_keys)
        .agg(*_merge_segments())
    )
    request_stats = requests.distinct().join(range_stats, range_keys, "left")
    return request_stats.selectExpr(
        "request_id",
        "series",
        "coalesce(n, 0) AS n",
        "min_value",
        "max_value",
        "sum_value / n AS avg_value",
        "opening_value",
        "closing_value",
    )


def _merge_segments() -> list[Column]:
    return [
        *merge_summaries(),
        F.min("opening_ts").alias("opening_ts"),
        min_by("opening_value", "opening_ts").alias("opening_value"),
        F.max("closing_ts").alias("closing_ts"),
        max_by("closing_value", "closing_ts").alias("closing_value"),
    ]


def _summarize_segments(ranges: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate readings between consecutive bounds; ``stretch`` is the 1-based segment index."""
    bounds = ranges.selectExpr(
        "series", "explode(array(from_ts, to_ts)) AS at", "1L AS stretch"
    )
    timeline = readings.selectExpr("series", "ts AS at", "value")
    timeline = timeline.unionByName(bounds.distinct(), allowMissingColumns=True)
    indexed = split_groups(timeline, ["series"], "at").running({"stretch": SUM})
    row_summaries = indexed.where("stretch IS NOT NULL").selectExpr(
        "*",
        *(
            f"value AS {prefix}_value"
            for prefix in ("max", "min", "opening", "closing")
        ),
        *(
            f"if(value IS NULL, NULL, at) AS {prefix}_ts"
            for prefix in ("opening", "closing")
        ),
        "double(value) AS sum_value",
        "bigint(value IS NOT NULL) AS n",
    )
    return row_summaries.groupBy("series", "stretch").agg(
        F.min("at").alias("start"), *_merge_segments()
    )


def _tree_levels_sql(index: str) -> str:
    """Return SQL for the tree levels where ``index`` is outside node 0, which is never queried."""
    return f"explode(sequence(0, length(bin({index})) - 1)) AS level"


def _build_segment_tree(segments: DataFrame) -> DataFrame:
    """Build a tree where node k aggregates segments ``[k * 2**level, (k + 1) * 2**level)``."""
    return (
        segments.where("n > 0")
        .selectExpr("*", _tree_levels_sql("stretch"))
        .groupBy("series", "level", expr("shiftright(stretch, level) AS node"))
        .agg(*_merge_segments())
    )


def _covering_nodes(segment_ranges: DataFrame) -> DataFrame:
    """Return the nodes fully contained in segments ``[first, stop)`` whose parents are not."""
    boundary_nodes = (
        "array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))"
    )
    return (
        segment_ranges.selectExpr("*", _tree_levels_sql("stop - first"))
        .selectExpr(
            "*",
            "shiftright(first - 1, level) + 1 AS low",
            "shiftright(stop, level) AS high",
        )
        .where("low < high")
        .selectExpr("*", f"explode({boundary_nodes}) AS node")
        .where("node IS NOT NULL")
    )
