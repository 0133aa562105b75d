"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeline.functions.summaries import SUM
from gaugeline.operators.blocks import split_groups

READING_KEY = ("series", "ts")


def cumulative_counts(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    identity: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Return ``count``, cumulative count ``up_to`` and group size ``n`` per group and value.

    Equal values are pre-aggregated before the shuffle, and high-cardinality groups are summed
    block by block. ``identity`` lists the columns that uniquely identify a row.
    """
    blocks = split_groups(rows, keys, column, identity)
    counts = blocks.rows.groupBy(*blocks.block_keys, column).count()
    counts = counts.selectExpr("*", "count AS up_to", "count AS n")
    return blocks.with_rows(counts).running({"up_to": SUM}, totals=["n"]).drop("block")


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    identity: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Return each group's size ``n`` and its nearest-rank percentiles.

    Each ``name: p`` entry selects the value at rank ``ceil(p * n / 100)``. There is no
    interpolation, so the 50th percentile of an even-sized group is the lower middle value.
    """
    return pick_percentiles(
        cumulative_counts(rows, keys, column, identity), keys, column, percentiles
    )


def pick_percentiles(
    counts: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute :func:`exact_percentiles` from precomputed :func:`cumulative_counts`."""
    percentile_exprs = [
        expr(f"min(if(up_to * 100 >= n * {percentile}, {column}, NULL))").alias(name)
        for name, percentile in percentiles.items()
    ]
    return counts.groupBy(*keys).agg(F.max("n").alias("n"), *percentile_exprs)
