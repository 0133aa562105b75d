"""Skew-tolerant window operations on groups that may be too large for one task.

A window partitioned by series processes each series in a single task, and one series may hold a
third of the table. :func:`split_groups` range-partitions such groups into blocks of similar size.
Windows then run per block, with one extra row carrying the state needed from other blocks.
Smaller groups are not split, and if no group is split, the query plan uses plain windows.

Session settings change the block boundaries, which affects load balancing but never the results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from gaugeline.functions.summaries import Merge
from gaugeline.operators.spread import with_columns_once

BLOCK_ROWS_SETTING = "spark.gaugeline.blockRows"
MAX_BLOCKS_SETTING = "spark.gaugeline.maxBlocks"

_DEFAULT_BLOCK_ROWS = 65_536
_DEFAULT_MAX_BLOCKS = 1_000_000
_SAMPLES_PER_BLOCK = 8


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``block`` column: 0 in unsplit groups, and 1, 2, ... by ``order`` in split ones.

    ``cuts`` holds the block boundaries of each split group, as inclusive upper bounds on
    ``order``. It is ``None`` if no group is split.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: str
    cuts: DataFrame | None = None

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, "block"]

    def over(self, direction: str | None = "ASC") -> str:
        """Build the per-block SQL ``OVER`` clause, sorted in ``direction`` unless it is ``None``."""
        order_by = (
            f" ORDER BY {self.order} {direction} NULLS FIRST" if direction else ""
        )
        return f"OVER (PARTITION BY {', '.join(self.block_keys)}{order_by})"

    def with_rows(self, rows: DataFrame) -> "Blocks":
        """Return a copy with the same boundaries and new ``rows`` derived from the current ones."""
        return replace(self, rows=rows)

    def rows_of_cut_groups(self) -> DataFrame:
        """Return the rows of groups that were split into multiple blocks."""
        return self.rows.where("block > 0")

    def with_previous(self, **columns: str) -> DataFrame:
        """Add ``new_name=column`` values of the group's previous row; ``order`` must be unique."""
        return self._across_cuts("lag", columns, keep="block = _own_block")

    def with_next(self, **columns: str) -> DataFrame:
        """Add ``new_name=column`` values of the group's next row; ``order`` must be unique."""
        return self._across_cuts(
            "lead", columns, keep="block = _own_block + int(ends_block)"
        )

    def _across_cuts(
        self, function: str, columns: Mapping[str, str], keep: str
    ) -> DataFrame:
        """Copy boundary rows into the next block, apply the window, then deduplicate by ``keep``."""
        window_exprs = [
            f"{function}({column}) {self.over()} AS {alias}"
            for alias, column in columns.items()
        ]
        if self.cuts is None:
            return self.rows.selectExpr("*", *window_exprs)
        block_ids = expr(
            "explode(if(ends_block, array(block, block + 1), array(block)))"
        )
        overlapping_df = self.rows.selectExpr("*", "block AS _own_block").withColumn(
            "block", block_ids
        )
        return (
            overlapping_df.selectExpr("*", *window_exprs).where(keep).drop("_own_block")
        )

    def running(
        self,
        forward: Mapping[str, Merge],
        backward: Mapping[str, Merge] | None = None,
        totals: Sequence[str] = (),
    ) -> DataFrame:
        """Replace columns with their running aggregates over the group. ``order`` must not be null.

        ``forward`` columns aggregate up to the current row and ``backward`` columns from the
        current row on, both including ties in ``order``. ``totals`` are summed over the group.
        """
        aggregates = [
            *((name, merge.function, "ASC") for name, merge in forward.items()),
            *(
                (name, merge.function, "DESC")
                for name, merge in (backward or {}).items()
            ),
            *((name, "sum", None) for name in totals),
        ]
        rows = self.rows
        if self.cuts is not None:
            rows = rows.unionByName(
                self._from_other_blocks(aggregates), allowMissingColumns=True
            )
        window_exprs = {
            name: expr(f"{function}({name}) {self.over(direction)}")
            for name, function, direction in aggregates
        }
        return rows.withColumns(window_exprs).where(f"{self.order} IS NOT NULL")

    def _from_other_blocks(
        self, aggregates: Sequence[tuple[str, str, str | None]]
    ) -> DataFrame:
        """Build one row per block aggregating the other blocks. Its null ``order`` sorts first."""
        partition_by = f"PARTITION BY {', '.join(self.keys)}"

        def carry_over_sql(name: str, function: str, direction: str | None) -> str:
            if direction is None:
                return f"sum({name}) OVER ({partition_by}) - {name} AS {name}"
            frame = f"ORDER BY block {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            return f"{function}({name}) OVER ({partition_by} {frame}) AS {name}"

        agg_exprs = (
            expr(f"{function}({name}) AS {name}") for name, function, _ in aggregates
        )
        per_block_df = (
            self.rows_of_cut_groups().groupBy(self.block_keys).agg(*agg_exprs)
        )
        return per_block_df.selectExpr(
            *self.block_keys, *starmap(carry_over_sql, aggregates)
        )

    def join_per_group(self, lookup_df: DataFrame) -> "Blocks":
        """Inner-join ``lookup_df`` on the group keys, replicating its rows to each block."""
        if self.cuts is None:
            per_block_df = lookup_df.withColumn("block", lit(0))
        else:
            block_ids = expr(
                "explode(if(cuts IS NULL, array(0), sequence(1, size(cuts) + 1)))"
            )
            per_block_df = lookup_df.join(broadcast(self.cuts), list(self.keys), "left")
            per_block_df = per_block_df.withColumn("block", block_ids).drop("cuts")
        return self.with_rows(self.rows.join(per_block_df, self.block_keys))


def single_block_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> Blocks:
    """Treat every group as one block, for groups that are small by construction."""
    return Blocks(
        rows.selectExpr("*", "0 AS block", "false AS ends_block"), keys, order
    )


def split_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    id_cols: Sequence[str] | None = None,
    row_cost: int = 1,
    block_rows: int | None = None,
) -> Blocks:
    """Split the large groups of ``rows`` into blocks that are contiguous in ``order``.

    ``id_cols`` uniquely identify a row and default to ``keys`` plus ``order``. Boundaries are
    chosen from rows sampled by a hash of these columns. That filter is pushed down below any
    aggregate on the same columns, so sampling needs only a narrow scan and a minimal shuffle.
    ``row_cost`` divides the block size, for operations that are expensive per row. Callers whose
    results depend on the boundaries must set ``block_rows``, which overrides the session setting.
    """
    configured_rows = rows.sparkSession.conf.get(
        BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)
    )
    block_size = (block_rows or int(configured_rows)) / row_cost
    boundary_info = _find_block_boundaries(
        rows, keys, order, id_cols or [*keys, order], block_size
    )
    if boundary_info is None:
        return single_block_per_group(rows, keys, order)
    boundaries, max_boundaries = boundary_info
    search_df = rows.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_passed", lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_idx = f"_passed + {2**bit}"
        binary_search_step = (
            f"if(try_element_at(cuts, {probe_idx}) < {order}, {probe_idx}, _passed)"
        )
        search_df = search_df.withColumn("_passed", expr(binary_search_step))
    assigned_df = with_columns_once(
        search_df,
        block=expr("if(cuts IS NULL, 0, _passed + 1)"),
        ends_block=expr(f"get(cuts, _passed) <=> {order}"),
    )
    return Blocks(assigned_df.drop("cuts", "_passed"), keys, order, boundaries)


def _find_block_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    id_cols: Sequence[str],
    block_rows: float,
) -> tuple[DataFrame, int] | None:
    """Return each large group's sorted boundaries and the maximum count per group, or ``None``.

    Block size grows with the table to limit the total number of boundaries to about half of
    ``maxBlocks``. The total is checked before the boundaries are broadcast.
    """
    spark = rows.sparkSession
    max_blocks = int(spark.conf.get(MAX_BLOCKS_SETTING, str(_DEFAULT_MAX_BLOCKS)))

    def sample_by_hash(fraction: float) -> DataFrame:
        return rows.where(shiftrightunsigned(xxhash64(*id_cols), 11) < fraction * 2**53)

    fraction = min(1.0, _SAMPLES_PER_BLOCK / block_rows)
    large_groups = (
        sample_by_hash(fraction)
        .groupBy(*keys)
        .count()
        .where(f"count >= {2 * _SAMPLES_PER_BLOCK}")
    )
    num_samples = large_groups.agg(F.sum("count")).first()[0]
    if not num_samples:
        return None
    fraction *= min(1.0, _SAMPLES_PER_BLOCK * max_blocks / (2 * num_samples))
    every_nth_sample = f"filter(marks, (mark, i) -> (i + 1) % {_SAMPLES_PER_BLOCK} = 0)"
    boundaries = (
        sample_by_hash(fraction)
        .groupBy(*keys)
        .agg(sort_array(collect_set(order)).alias("marks"))
        .where(f"size(marks) >= {2 * _SAMPLES_PER_BLOCK}")
        .select(*keys, expr(every_nth_sample).alias("cuts"))
        .toArrow()
    )
    lengths = boundaries["cuts"].combine_chunks().value_lengths().to_numpy()
    if lengths.sum() > max_blocks:
        raise RuntimeError(
            f"{lengths.sum()} cuts exceed {MAX_BLOCKS_SETTING}={max_blocks}"
        )
    return (
        (spark.createDataFrame(boundaries), int(lengths.max()))
        if len(lengths)
        else None
    )
