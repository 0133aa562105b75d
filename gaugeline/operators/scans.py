"""Distributed prefix scans over sequences too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from gaugeline.operators.salting import unique_column_name

Scan = tuple[Column, Callable[[Column], Column], Callable[[Column, Column], Column]]


def exclusive_prefix_sum(value: Column) -> Scan:
    """Define a scan that sums ``value`` over all preceding rows; 0 for the first row."""
    return value.cast("long"), F.sum, lambda left, right: left + right


def exclusive_prefix_max(value: Column) -> Scan:
    """Define a scan for the maximum ``value`` over all preceding rows; 0 for the first row.

    ``value`` must be non-negative.
    """
    return value.cast("long"), F.max, greatest


def prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    page: Column,
    order: Sequence[str | Column],
    **scans: Scan
) -> DataFrame:
    """Add a column for each scan, partitioned by ``keys`` and ordered by ``page``, then ``order``.

    Pages are scanned in parallel. Only their totals, one row per page, are scanned sequentially.
    """
    page_col = unique_column_name("page")
    carry_col = unique_column_name("carry")
    paged = rows.withColumn(page_col, page)
    frame = (Window.unboundedPreceding, -1)
    page_window = Window.partitionBy(*keys).orderBy(page_col).rowsBetween(*frame)
    row_window = Window.partitionBy(*keys, page_col).orderBy(*order).rowsBetween(*frame)

    total_exprs, carry_exprs, results = [], [], {}
    for name, (value, agg_fn, combine_fn) in scans.items():
        total_exprs.append(agg_fn(value).alias(name))
        carry_exprs.append(
            coalesce(agg_fn(col(name)).over(page_window), lit(0)).alias(name)
        )
        results[name] = combine_fn(
            col(carry_col)[name], coalesce(agg_fn(value).over(row_window), lit(0))
        )
    carries = paged.groupBy(*keys, page_col).agg(*total_exprs)
    carries = carries.select(*keys, page_col, struct(*carry_exprs).alias(carry_col))
    return (
        paged.join(carries, [*keys, page_col])
        .withColumns(results)
        .drop(page_col, carry_col)
    )
