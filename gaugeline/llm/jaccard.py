"""An exact Jaccard self-join of documents on their word shingles.

1. Count shingles across the corpus and sort them by ascending frequency. Shingles unique to one
   text can't be in an intersection, so they only count towards its set size. Texts with too many
   unique shingles are pruned.
2. Apply prefix filtering: two similar sets must share a prefix token. Each such token is assigned
   to a *cell*, keyed by the smallest id of the texts containing it, so a near-duplicate cluster
   maps to only a few cells. A set is shuffled once per cell rather than once per candidate pair.
3. Join each cell within one bounded-size partition (a *tile*) using ``kernels.set_join``.
4. Split oversized cells into overlapping tiles first, which connects a large near-duplicate cluster
   in linear time. Sets that remain disconnected are then joined exactly, tile by tile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from gaugeline.llm.kernels.arrays import Ragged, lengths_to_offsets, run_offsets
from gaugeline.llm.kernels.set_join import similar_sets
from gaugeline.llm.kernels.words import SECOND_BASE, Words, splitmix64, window_hashes
from gaugeline.llm.texts import WORD, annotate, document_id, text_key, text_or_empty
from gaugeline.llm.window_counts import BLOCK_BYTES, CountLookup, TextBlocks
from gaugeline.operators.components import connected_components
from gaugeline.operators.salting import unique_column_name, salted_join
from gaugeline.operators.spread import repartition_by_hash
from gaugeline.sources.scratch import Store, scratch_tables, materialize_parquet

_LOWER_CASE = bytes(range(256)).lower()
_SETS_SCHEMA = (
    "text_id LONG, text_key BINARY, first_id LONG, size LONG, tokens ARRAY<LONG>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have at least ``percent`` percent Jaccard similarity.

    A shingle is ``shingle_words`` consecutive words, with A-Z lowercased. A shorter text forms one
    shingle. Null texts and texts without words have no shingles and match nothing. Repeated rows
    are treated as duplicates, and empty input gives empty output. The other fields only control
    task size: a tile holds about ``tile_tokens`` shingles or ``tile_sets`` sets, whichever limit
    is reached first.
    """

    shingle_words: int = 5
    percent: int = 75
    block_bytes: int = BLOCK_BYTES
    tile_tokens: int = 500_000
    tile_sets: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and percent must be from 1 to 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the connected component's smallest ``doc_id``.

        Documents with null ids are matched but never supply a component id; a component with only
        null ids gets null. Existing columns with either name are replaced and the rest are kept.
        """

        def build_columns(match: Column) -> dict[str, Column]:
            component = when(match["size"] > 0, match["component_id"]).otherwise(
                document_id()
            )
            return {"n_shingles": match["size"], "component_id": component}

        return annotate(docs, self._classes(docs), build_columns)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one complete row per component, choosing a row with the smallest ``doc_id``.

        The join key combines text and id. This distributes duplicates of a text across all tasks
        and lets a single shuffle both drop duplicate rows and find each component's canonical row.
        """
        key_col = unique_column_name("row")
        canonical_col = unique_column_name("leads")

        def build_key(text: Column, doc_id: Column) -> Column:
            return concat(text, coalesce(doc_id.cast("string"), lit("")).cast("binary"))

        join_key = build_key(col("text_key"), col("component_id")).alias(key_col)
        canonical_keys = (
            self._classes(docs)
            .where("leads")
            .select(join_key, col("leads").alias(canonical_col))
        )
        unique_docs = docs.withColumn(
            key_col, build_key(text_key(), document_id())
        ).dropDuplicates([key_col])
        should_keep = col(canonical_col) | ~text_or_empty().rlike(WORD)
        return (
            unique_docs.join(canonical_keys, key_col, "left")
            .where(should_keep)
            .drop(key_col, canonical_col)
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return every matching pair of distinct texts as ``doc_id, other_id, jaccard``.

        Each text is identified by the smallest id among its exact duplicates. Unlike
        ``components``, the output grows quadratically with the size of a near-duplicate cluster.
        """
        with scratch_tables(docs.sparkSession) as store:
            sets = self._sets(docs, store)
            members = self._cell_members(sets, store)
            single_tiles = members.where("parts = 1").withColumn("tile", lit(0))
            split_tiles = self._pair_tiles(members.where("parts > 1"), store)
            tiles = single_tiles.unionByName(split_tiles, allowMissingColumns=True)
            edges = store(self._join_tiles(tiles, sets, every_pair=True).distinct())
            for endpoint, other_endpoint in (("node", "root"), ("root", "node")):
                id_lookup = sets.selectExpr(
                    f"text_id AS {endpoint}", f"first_id AS {endpoint}_id"
                )
                edges = salted_join(
                    edges, id_lookup, [endpoint], spread_by=other_endpoint
                )
            ids = array_sort(array("node_id", "root_id"))
            return materialize_parquet(
                edges.select(
                    ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard"
                )
            )

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return each text's ``size`` and ``component_id``; ``leads`` flags the canonical text."""
        with scratch_tables(docs.sparkSession) as store:
            sets = self._sets(docs, store)
            roots = self._stars(sets, store).selectExpr("node AS text_id", "root")
            texts = sets.drop("tokens").join(roots, "text_id", "left")
            texts = store(texts.withColumn("root", coalesce("root", "text_id")))
            sort_key = struct(col("first_id").isNull(), "first_id", "text_key")
            canonical_texts = texts.groupBy("root").agg(F.min(sort_key).alias("leader"))
            return materialize_parquet(
                salted_join(
                    texts, canonical_texts, ["root"], spread_by="text_id"
                ).selectExpr(
                    "text_key",
                    "size",
                    "leader.first_id AS component_id",
                    "leader.text_key = text_key AS leads",
                )
            )

    def _stars(self, sets: DataFrame, store: Store) -> DataFrame:
        members = self._cell_members(sets, store)
        buckets = ", ".join(
            f"pmod(xxhash64(cell, text_id, {salt}), 2 * parts)" for salt in (1, 2)
        )
        tile = expr(
            f"explode(IF(parts > 1, array_distinct(array({buckets})), array(0L)))"
        )
        roots = connected_components(
            self._join_tiles(members.withColumn("tile", tile), sets)
        )

        oversized = members.where("parts > 1")
        if oversized.isEmpty():
            return roots
        oversized = oversized.join(
            roots.selectExpr("node AS text_id", "root"), "text_id", "left"
        )
        oversized = store(
            oversized.withColumn("label", coalesce("root", "text_id")).drop("root")
        )
        new_edges = store(
            self._join_tiles(self._pair_tiles(oversized, store), sets).select(
                "node", "root"
            )
        )
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges))
        )

    def _sets(self, docs: DataFrame, store: Store) -> DataFrame:
        """Return each text's set ``size`` and, unless pruned, shared ``tokens``, rarest first."""

        def extract_windows(texts: pa.RecordBatch):
            words, hashes, distinct_mask = self._shingles(texts)
            routing_keys = window_hashes(
                words, self.shingle_words, SECOND_BASE, whole_if_short=True
            )
            return hashes.values, routing_keys.values, distinct_mask

        def build_sets(
            texts: pa.RecordBatch, lookup_counts: CountLookup
        ) -> pa.RecordBatch:
            _, hashes, distinct_mask = self._shingles(texts)
            sets = hashes.where(distinct_mask)
            counts = lookup_counts(sets.values)
            row_ids = sets.owners
            is_candidate = (
                100 * sets.where(counts > 1).lengths >= self.percent * sets.lengths
            )
            indexes = np.flatnonzero((counts > 1) & is_candidate[row_ids])
            indexes = indexes[
                np.lexsort((sets.values[indexes], counts[indexes], row_ids[indexes]))
            ]
            offsets = lengths_to_offsets(
                np.bincount(row_ids[indexes], minlength=len(texts))
            )
            tokens = Ragged(sets.values[indexes].view(np.int64), offsets).to_lists()
            id_cols = {
                name: texts[name] for name in ("text_id", "text_key", "first_id")
            }
            return pa.record_batch({**id_cols, "size": sets.lengths, "tokens": tokens})

        with scratch_tables(docs.sparkSession) as temp_store:
            blocks = TextBlocks.of(docs, temp_store, self.block_bytes)
            return store(
                blocks.map_with_counts(
                    extract_windows, build_sets, _SETS_SCHEMA, temp_store
                )
            )

    def _shingles(self, texts: pa.RecordBatch) -> tuple[Ragged, Ragged, np.ndarray]:
        """Return word hashes, shingle hashes, and a mask that deduplicates shingles per text."""
        words = Words(texts["text"], _LOWER_CASE).hashes()
        hashes = window_hashes(words, self.shingle_words, whole_if_short=True)
        dedup_keys = hashes.values ^ splitmix64(hashes.owners.view(np.uint64))
        order = np.argsort(dedup_keys)
        distinct_mask = np.zeros(len(order), bool)
        distinct_mask[order[run_offsets(dedup_keys[order])[:-1]]] = True
        return words, hashes, distinct_mask

    def _cell_members(self, sets: DataFrame, store: Store) -> DataFrame:
        """Return one row per set and cell, with the positions (``places``) of the cell's tokens.

        ``reach`` is the largest set size that can match if the first shared token is at one of
        those positions. ``load`` is the fraction of a tile that the set occupies, and ``parts`` is
        the number of tiles its cell needs.
        """
        prefix_length = f"size(tokens) - (size * {self.percent} + 99) div 100 + 1"
        prefixes = sets.where("size(tokens) > 0").selectExpr(
            "text_id",
            "size",
            "size(tokens) AS shared",
            f"posexplode(slice(tokens, 1, int({prefix_length}))) AS (place, token)",
        )
        max_match_size = (
            f"bigint(shared - place) * {100 + self.percent} div {self.percent} - size"
        )
        prefixes = prefixes.withColumn("reach", expr(max_match_size))
        cells = prefixes.groupBy("token").agg(
            F.min("text_id").alias("cell"),
            expr("count(*) > 1 AND bool_or(reach >= size) AS useful"),
        )
        cells = cells.where("useful").drop("useful")
        load = greatest(F.max("shared") / self.tile_tokens, lit(1 / self.tile_sets))
        members = store(
            salted_join(prefixes, cells, ["token"], spread_by="text_id")
            .groupBy("cell", "text_id", "size")
            .agg(
                collect_list("place").alias("places"),
                F.max("reach").alias("reach"),
                least(load, lit(0.5)).alias("load"),
            )
        )
        tile_counts = members.groupBy("cell").agg(ceil(F.sum("load")).alias("parts"))
        members = salted_join(
            members, store(tile_counts), ["cell"], spread_by="text_id"
        )
        return store(members.withColumn("label", col("text_id")))

    def _pair_tiles(self, members: DataFrame, store: Store) -> DataFrame:
        """Split oversized cells so that any two members that could add an edge share a tile.

        Members have one of three roles. Those with the cell's most frequent label (2) are already
        connected and need not be compared with each other. Neither do those that can only match
        smaller sets (1). The rest (0) are compared with all roles. Each role is hash-partitioned
        into chunks, and a tile is a pair of chunks.
        """
        counts = members.groupBy("cell", "label").count()
        top_labels = counts.groupBy("cell").agg(
            F.max(struct("count", "label"))["label"].alias("core")
        )
        role = expr("CASE WHEN label = core THEN 2 WHEN reach < size THEN 1 ELSE 0 END")
        members = salted_join(members, top_labels, ["cell"], spread_by="text_id")
        members = store(members.withColumn("role", role))

        role_stats = members.groupBy("cell", "role").agg(
            ceil(F.sum("load")).alias("chunks"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        role_stats = role_stats.groupBy("cell").agg(
            collect_list(struct("role", "chunks", "size", "reach")).alias("roles")
        )
        own_role = "filter(roles, r -> r.role = role)[0]"
        should_compare = (
            "(r.role != role OR role = 0) AND r.size <= reach AND size <= r.reach"
        )
        tile_id = "shiftleft(least(chunk, other), 32) + greatest(chunk, other)"
        return (
            salted_join(members, store(role_stats), ["cell"], spread_by="text_id")
            .withColumn(
                "chunk", expr(f"3 * pmod(xxhash64(text_id), {own_role}.chunks) + role")
            )
            .withColumn("met", expr(f"explode(filter(roles, r -> {should_compare}))"))
            .withColumn(
                "other", expr("explode(sequence(met.role, 3 * met.chunks - 1, 3))")
            )
            .withColumn("tile", expr(tile_id))
        )

    def _join_tiles(
        self, tiles: DataFrame, sets: DataFrame, every_pair: bool = False
    ) -> DataFrame:
        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("size", "ascending"), ("text_id", "ascending")])
            ids = tile["text_id"].to_numpy()
            sizes = tile["size"].to_numpy()
            matches = similar_sets(
                Ragged.from_lists(tile["tokens"]),
                sizes,
                Ragged.from_lists(tile["places"]),
                self.percent,
                None if every_pair else tile["label"].to_numpy(),
            )
            left, right, overlap = np.array(list(matches), np.int64).reshape(-1, 3).T
            jaccard = overlap / (sizes[left] + sizes[right] - overlap)
            return pa.table({"node": ids[left], "root": ids[right], "jaccard": jaccard})

        tokens = sets.where("size(tokens) > 0").select("text_id", "size", "tokens")
        joined = tiles.select("cell", "tile", "text_id", "label", "places").join(
            tokens, "text_id"
        )
        grouped = repartition_by_hash(joined, "cell", "tile").groupBy("cell", "tile")
        return grouped.applyInArrow(join_tile, "node LONG, root LONG, jaccard DOUBLE")
