"""Mergeable summary statistics: maximum, minimum, sum and count."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class Merge(NamedTuple):
    """SQL for merging partial aggregates, ignoring nulls.

    Attributes:
        function: The SQL aggregate function that merges a column of partial aggregates.
        pair: A SQL template that merges two partial aggregates, ``{earlier}`` and ``{later}``.
    """

    function: str
    pair: str


MAX = Merge("max", "greatest({earlier}, {later})")
MIN = Merge("min", "least({earlier}, {later})")
SUM = Merge("sum", "coalesce({earlier} + {later}, {earlier}, {later})")

SUMMARY_MERGES = {"max_value": MAX, "min_value": MIN, "sum_value": SUM, "n": SUM}
SUMMARY_COLUMNS = tuple(SUMMARY_MERGES)


def summarize(wide: bool = False) -> list[Column]:
    """Return aggregate expressions that summarize the ``value`` column.

    A sum that overflows 64 bits raises an error unless ``wide`` is set, which uses ``DECIMAL(38)``.
    """
    summand = "cast(value AS DECIMAL(28))" if wide else "value"
    return [
        expr("max(value) AS max_value"),
        expr("min(value) AS min_value"),
        expr(f"sum({summand}) AS sum_value"),
        expr("count(value) AS n"),
    ]


def merge_summaries() -> list[Column]:
    """Return aggregate expressions that merge partial summaries into one."""
    return [
        expr(f"{merge.function}({name}) AS {name}")
        for name, merge in SUMMARY_MERGES.items()
    ]


def summary_mean() -> Column:
    """Return a summary's mean as ``avg_value``, or null if the summary is empty."""
    return expr("try_divide(double(sum_value), n) AS avg_value")


def describe() -> list[Column]:
    """Return count, min, max and mean aggregates of the ``value`` column for display."""
    return [
        expr("count(value) AS n"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("avg(value) AS avg_value"),
    ]
