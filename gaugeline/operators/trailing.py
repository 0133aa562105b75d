"""Trailing window aggregates whose cost is independent of the window width.

Spark's window frames require a constant width and recompute a sliding minimum or maximum for every
row. This module instead splits the axis into panes as wide as the window (van Herk 1992; Gil and
Werman 1993). Each window is then a prefix (head) of one pane plus a suffix (tail) of the previous
pane, computed by a forward running aggregate and a backward one over copies of the earlier rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.summaries import Merge
from gaugeline.operators.blocks import split_groups, single_block_per_group

# Collects a window's non-null entries, oldest first. Only valid for panes that are never split.
ORDERED_LIST = Merge("collect_list", "concat(reverse({earlier}), {later})")


def aggregate_trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    width: str | int,
    aggregates: Mapping[str, Merge],
    split_by: Sequence[str] | None = None,
    has_content: str = "true",
) -> DataFrame:
    """Replace each column in ``aggregates`` with its aggregate over the row's trailing window.

    The window covers the group's rows in ``(order_col - width, order_col]``, where ``order_col`` is
    an integer column. ``width`` is a number, or a column that is constant within a group. If a
    window may be too large for one task, pass columns that uniquely identify a row as ``split_by``.
    Rows that fail the ``has_content`` predicate must be null in all aggregated columns, and are not
    copied to the next pane.
    """
    reaches_next_pane = f"({has_content}) AND pmod({order_col}, {width}) > 0"
    # Place each copy at the last position whose window still includes the original row.
    position = f"({order_col} + _copy * ({width} - 1))"
    exploded = rows.selectExpr(
        "*", f"explode(if({reaches_next_pane}, array(0, 1), array(0))) AS _copy"
    ).selectExpr(
        "*",
        f"{position} AS _position",
        f"{position} - pmod({position}, {width}) AS _pane",
        *(f"if(_copy = 0, {name}, NULL) AS _head_{name}" for name in aggregates),
        *(f"if(_copy = 1, {name}, NULL) AS _tail_{name}" for name in aggregates),
    )
    pane_keys = [*keys, "_pane"]
    if split_by:
        blocks = split_groups(exploded, pane_keys, "_position", split_by)
    else:
        blocks = single_block_per_group(exploded, pane_keys, "_position")
    partials = blocks.running(
        forward={f"_head_{name}": merge for name, merge in aggregates.items()},
        backward={f"_tail_{name}": merge for name, merge in aggregates.items()},
    )
    merged = {
        name: merge.pair.format(earlier=f"_tail_{name}", later=f"_head_{name}")
        + f" AS {name}"
        for name, merge in aggregates.items()
    }
    return partials.where("_copy = 0").selectExpr(
        [merged.get(name, name) for name in rows.columns]
    )
