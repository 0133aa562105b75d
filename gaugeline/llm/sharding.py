"""Assign documents to shards by best-fit-decreasing bin packing, co-locating duplicate texts.

Documents are grouped by text, and the packing is planned on a histogram of group sizes. A corpus of
B bytes has at most sqrt(2B) distinct group sizes, so the plan stays small for any corpus while
giving exactly the same result as packing the groups one by one. Each group is then joined to its
shard by its rank among groups of the same size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, octet_length, shiftright, xxhash64

from gaugeline.llm.kernels.best_fit import Placement, best_fit_decreasing
from gaugeline.llm.texts import annotate, text_key, text_or_empty
from gaugeline.operators.salting import unique_column_name
from gaugeline.operators.scans import prefix_scan, exclusive_prefix_sum
from gaugeline.session import get_shuffle_partitions
from gaugeline.sources.scratch import scratch_tables, materialize_parquet

_RANKS_PER_PAGE = 1024


def assign_shards(
    docs: DataFrame, *, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Add each document's ``size`` (UTF-8 bytes plus one), ``shard`` and contiguous ``slot`` in it.

    Pass ``capacity`` in bytes to use as few shards as best fit allows, or ``n_shards`` to create
    that many shards of roughly equal size. With ``n_shards``, the capacity is an even share of the
    total, and a group that fits in no shard goes to the least loaded one. In both modes, a group
    larger than the capacity gets its own shard.

    Null and empty texts form one group. Every row gets a slot, even if its id is null or duplicated.
    Slot order is pseudo-random, and groups of equal size are placed in hash order. Other columns are
    preserved, except that existing ``size``, ``shard`` and ``slot`` columns are overwritten. Empty
    input returns no rows.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    size = octet_length(text_or_empty()).cast("long") + 1
    page_bits = get_shuffle_partitions(docs.sparkSession).bit_length() + 2
    hash_col = unique_column_name("draw")
    row_index = exclusive_prefix_sum(lit(1))
    # Pages are ranges of the sort hash, so ranks do not depend on the number of pages.
    page = shiftright(hash_col, 64 - page_bits)

    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = docs.select(text_key(), size.alias("each"))
        groups = store(
            doc_sizes.groupBy("text_key", "each").agg(F.sum("each").alias("size"))
        )
        plan = _plan_shards(groups, capacity, n_shards)
        groups = groups.withColumn(hash_col, xxhash64("text_key"))
        ranked = prefix_scan(
            groups, ["size"], page, [hash_col, "text_key"], rank=row_index
        )
        ranked = ranked.withColumn("page", expr(f"rank div {_RANKS_PER_PAGE}"))
        assignments = ranked.join(plan, ["size", "page"]).where(
            "rank BETWEEN first AND last"
        )
        assignments = materialize_parquet(
            assignments.select("text_key", "each", "shard")
        )

    def build_columns(assignment: Column) -> dict[str, Column]:
        sort_hash = xxhash64("doc_id", assignment["text_key"])
        return {
            "size": assignment["each"],
            "shard": assignment["shard"],
            hash_col: sort_hash,
        }

    sharded = annotate(docs, assignments, build_columns)
    return prefix_scan(sharded, ["shard"], page, [hash_col], slot=row_index).drop(
        hash_col
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``folder``, partitioned by shard.

    Reading a shard's files in filename order returns its rows in slot order. Each task writes a
    range of slots, so there is no limit on shard size.
    """
    with scratch_tables(sharded.sparkSession) as store:
        partitioned = store(sharded).repartitionByRange("shard", "slot")
        partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(folder)


def _plan_shards(
    groups: DataFrame, capacity: int | None, n_shards: int | None
) -> DataFrame:
    """Map each ``size`` and rank range ``first, last`` to a ``shard``, one row per rank ``page``."""
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    capacity = capacity or _target_shard_bytes(histogram, n_shards)
    placements = best_fit_decreasing(histogram, capacity, n_shards)
    fields = np.fromiter(placements, (np.int64, len(Placement._fields))).T
    plan = groups.sparkSession.createDataFrame(
        pa.table(list(fields), Placement._fields)
    )
    plan = plan.selectExpr(
        "size", "first", "first + taken - 1 AS last", "int(bin) AS shard"
    )
    pages = f"sequence(first div {_RANKS_PER_PAGE}, last div {_RANKS_PER_PAGE})"
    return plan.withColumn("page", explode(expr(pages)))


def _target_shard_bytes(histogram: list[tuple[int, int]], n_shards: int) -> int:
    """Return the target bytes per shard after giving each oversized group its own shard."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * n_shards <= total:
            break
        total = total - size * count
        n_shards = n_shards - count
    return total // n_shards
