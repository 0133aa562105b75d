"""Pack tokenised documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned across the leaves of a tree, and each leaf is packed independently.
Nearly full bins are finalised. Underfull bins are repacked as items at the next level, until no two
of them fit together. Packing uses only sizes, so token IDs are not shuffled between levels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gaugeline.llm.kernels.arrays import Ragged, lengths_to_offsets, concat_ranges
from gaugeline.llm.kernels.best_fit import best_fit_decreasing
from gaugeline.llm.texts import document_id, text_or_empty
from gaugeline.llm.tokenization import TextEncoder
from gaugeline.operators.spread import repartition_by_hash
from gaugeline.sources.scratch import scratch_tables, materialize_parquet

_PIECES_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
_LEVEL_SCHEMA = (
    "node LONG, item LONG, bin LONG, offset LONG, handed_up LONG, climbs BOOLEAN"
)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens.

    A bin is nearly full once it reaches ``full_share`` of the capacity. Each tree node has
    ``fan_in`` children and receives the two emptiest bins from each, so the globally emptiest bins
    reach the same node in a logarithmic number of levels. Other underfull bins are hash-partitioned
    across the next level, which is sized so that each node packs about ``node_items`` items.
    """

    capacity: int = 2048
    full_share: float = 0.995
    node_items: int = 32_768
    fan_in: int = 16

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.node_items:
            raise ValueError(
                "capacity must be positive, and fan_in from 2 to node_items"
            )

    def pack(self, docs: DataFrame, encoder: TextEncoder) -> DataFrame:
        """Return one row per document piece, with its assigned sequence and offset.

        Only documents longer than the capacity are split, into full pieces plus a remainder. The
        output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (within the document),
        ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (within the sequence, with no gaps
        between pieces) and ``ids``.

        Null text is encoded as just the end token. Every row is packed, even with a null or
        duplicate ID, and equal-length pieces are placed in read order. Other columns are ignored,
        and empty input returns no rows.
        """

        def tokenize_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, ids in encoder.encode(batches):
                counts = -(-ids.lengths // self.capacity)
                rows = np.repeat(np.arange(len(batch)), counts)
                piece_idx = concat_ranges(0, counts)
                lengths = np.minimum(
                    ids.lengths[rows] - piece_idx * self.capacity, self.capacity
                )
                columns = {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * self.capacity,
                    "length": lengths,
                    "ids": Ragged(ids.values, lengths_to_offsets(lengths)).to_binary(),
                }
                yield pa.record_batch(columns)

        pieces = docs.select(document_id(), text_or_empty()).mapInArrow(
            tokenize_and_split, _PIECES_SCHEMA
        )
        extra_columns = {
            "ids_crc32": crc32("ids"),
            "item": monotonically_increasing_id(),
        }
        pieces = materialize_parquet(pieces.withColumns(extra_columns))
        assignments = self.place(pieces.selectExpr("item", "length AS size"))
        return pieces.join(assignments, "item").selectExpr(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            "bin AS sequence_id",
            "offset",
            "ids",
        )

    def place(self, items: DataFrame) -> DataFrame:
        """Assign a ``bin`` and ``offset`` to each unique ``item`` based on its ``size``.

        A bin's ID is the ID of its first item.
        """
        n_nodes = items.count() // self.node_items + 1
        items = items.withColumn("node", pmod(xxhash64("item"), lit(n_nodes)))
        with scratch_tables(items.sparkSession) as materialize:
            levels = []
            while True:
                by_node = repartition_by_hash(items, "node").groupBy("node")
                levels.append(
                    materialize(
                        by_node.applyInArrow(
                            lambda table: self._pack_node(table), _LEVEL_SCHEMA
                        )
                    )
                )
                underfull = (
                    levels[-1].withColumnRenamed("handed_up", "size").where("size > 0")
                )
                if n_nodes == 1 or not self._any_fit_together(underfull):
                    break
                n_nodes = max(
                    -(-n_nodes // self.fan_in), underfull.count() // self.node_items + 1
                )
                hash_expr = f"pmod(xxhash64(item, {len(levels)}), {n_nodes})"
                node_expr = f"IF(climbs, node div {self.fan_in}, {hash_expr}) AS node"
                items = underfull.selectExpr(node_expr, "item", "size")

            assignments = levels.pop()
            for level in reversed(levels):
                merges = assignments.selectExpr(
                    "item AS bin", "bin AS merged", "offset AS shift"
                )
                assignments = level.join(merges, "bin", "left").selectExpr(
                    "item",
                    "coalesce(merged, bin) AS bin",
                    "offset + coalesce(shift, 0) AS offset",
                )
            return materialize_parquet(assignments.select("item", "bin", "offset"))

    def _any_fit_together(self, bins: DataFrame) -> bool:
        smallest_sizes = [
            size for (size,) in bins.select("size").orderBy("size").take(2)
        ]
        return len(smallest_sizes) == 2 and sum(smallest_sizes) <= self.capacity

    def _pack_node(self, items: pa.Table) -> pa.Table:
        """Pack one node's items using best-fit decreasing.

        On the first item of each underfull bin, ``handed_up`` holds the bin's total size and
        ``climbs`` marks whether it is one of the two bins promoted to the parent node.
        """
        items = items.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = items["item"].to_numpy()
        sizes = items["size"].to_numpy()
        histogram = np.transpose(np.unique(sizes, return_counts=True))[::-1].tolist()
        _, _, counts, bins, offsets = np.array(
            list(best_fit_decreasing(histogram, self.capacity))
        ).T
        bins = np.repeat(bins, counts)
        offsets = np.repeat(offsets, counts) + concat_ranges(0, counts) * sizes

        first_items = np.flatnonzero(offsets == 0)
        loads = np.bincount(bins, sizes).astype(np.int64)
        carryover = np.zeros(len(items), np.int64)
        promoted = np.zeros(len(items), bool)
        carryover[first_items] = np.where(
            loads < self.full_share * self.capacity, loads, 0
        )
        promoted[first_items[np.argsort(loads, kind="stable")[:2]]] = True
        columns = {
            "item": item_ids,
            "bin": item_ids[first_items[bins]],
            "offset": offsets,
        }
        return pa.table(
            {
                "node": items["node"],
                **columns,
                "handed_up": carryover,
                "climbs": promoted,
            }
        )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``doc_ids, offsets, ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
