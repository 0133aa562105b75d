"""Benchmark decontamination: detect exact and edited copies of test items in training documents.

Uses seed-and-extend matching, with rare item n-grams as *seeds*. A document that contains a seed is
joined to the seed's item, and the passage around the hit is aligned with the item at word level.
The benchmark is never collected or broadcast; tasks receive only bounded-size Bloom filters, which
filter out most text before the join.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    count_distinct,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from gaugeline.llm.bloom import BloomFilter
from gaugeline.llm.kernels.alignment import MATCH, MISMATCH, align
from gaugeline.llm.kernels.arrays import (
    Ragged,
    chunks,
    lengths_to_offsets,
    concat_ranges,
)
from gaugeline.llm.kernels.words import Words, window_hashes
from gaugeline.llm.texts import annotate, document_id, text_key, text_or_empty
from gaugeline.operators.salting import unique_column_name, salted_join
from gaugeline.sources.scratch import Store, scratch_tables, materialize_parquet

_CHUNK_BYTES = 2 << 20
_BLANK_ASCII_MARKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_OTHER_MARKS = r"[^\x00-\x7F\pL\pN\pM]"
# Smoothing added to the total word count, so leaked words don't look common in a small corpus.
_PRIOR_WORDS = 100_000
# In scripts without spaces a run of letters is a clause, so estimate one word per two letters.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]{2}"
_SCORES_SCHEMA = (
    "text_key BINARY, item BINARY, length INT, needed DOUBLE, "
    "score LONG, first_word LONG, end_word LONG"
)


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against benchmark items (``item_id, text``).

    Words are lowercased runs of letters and digits. An item n-gram of ``seed_words`` words is a
    seed if the product of its words' corpus frequencies is at most ``max_seed_chance``, regardless
    of how many items contain it. Each item's ``min_seeds`` rarest and ``min_seeds`` least shared
    n-grams are always seeds, so an exact copy is found no matter how often it has leaked.

    An alignment scores +2 per matching word and -1 per substitution, deletion or insertion. It is a
    match if it reaches the score of ``min_share`` of the item or ``enough_words`` matching words,
    with the score of ``min_words`` as a lower bound. An item of at least ``min_words`` words also
    matches with any one word substituted, if the remaining words are jointly as rare as a seed.

    A shorter item matches only on its full word sequence, which must be as rare as a seed or be a
    long text in a script without spaces. Otherwise a hit could be coincidental, so the item never
    matches.

    Texts are searched in full. Null texts, empty texts and an empty benchmark produce no matches.
    Duplicate items count once, while every duplicate document is reported.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-7
    min_seeds: int = 4
    min_share: float = 0.4
    min_words: int = 8
    enough_words: int = 13

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("a seed has from one to min_words words")

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best alignment per matching document and item; ties go to the last passage.

        Output columns are ``doc_id, item_id, score``, ``similarity`` (1 for a complete exact copy),
        and the passage range ``[first_word, end_word)``. Other input columns are ignored.
        """
        text_matches = self._matching_texts(docs, benchmark)
        doc_keys = docs.select(text_key(), document_id())
        return salted_join(
            doc_keys, text_matches, ["text_key"], spread_by="doc_id"
        ).drop("text_key")

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item, preserving all columns.

        A Bloom filter of the leaked texts selects candidates, which are then verified with a join.
        All other documents avoid the shuffle.
        """
        leaked_keys = (
            self._matching_texts(docs, benchmark).select("text_key").distinct()
        )
        bloom = BloomFilter.of(
            leaked_keys.select(xxhash64("text_key").alias("hash")), "hash"
        )
        is_candidate = bloom.admits(xxhash64(text_key()))
        clean_col = unique_column_name("clean")
        candidates = materialize_parquet(docs.where(is_candidate))
        flagged = annotate(
            candidates, leaked_keys, lambda match: {clean_col: match.isNull()}
        )
        return docs.where(~is_candidate).union(flagged.where(clean_col).drop(clean_col))

    def _matching_texts(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        with scratch_tables(docs.sparkSession) as store:
            keyed_items = benchmark.select(
                "item_id", text_key().alias("item"), text_or_empty()
            )
            items = store(self._items(keyed_items.drop("item_id").distinct()))
            seeds = store(self._seeds(items, docs, store))
            candidates = store(self._suspects(docs, seeds))

            hits = candidates.select("text_key", inline(arrays_zip("seed", "place")))
            hits = salted_join(hits, seeds, ["seed"], spread_by="text_key")
            # Bucket hits by the item's implied start position, so each bucket is aligned only once.
            bucket = floor((F.col("place") - F.col("item_place")) / F.col("length"))
            pairs = hits.select(
                "text_key", "item", "needed", bucket.alias("stretch")
            ).distinct()
            item_words = items.select("item", "length", "item_words")
            pairs = salted_join(
                store(pairs), item_words, ["item"], spread_by="text_key"
            )
            # A text pairs with every item that shares a passage with it, so salt this join too.
            texts = candidates.select("text_key", "words")
            pairs = salted_join(pairs, texts, ["text_key"], spread_by="item")
            alignments = store(self._best_alignments(pairs))

            item_ids = keyed_items.select("item", "item_id").distinct()
            text_matches = salted_join(
                alignments, item_ids, ["item"], spread_by="text_key"
            )
            return materialize_parquet(
                text_matches.select("text_key", "item_id", "best.*")
            )

    def _items(self, texts: DataFrame) -> DataFrame:
        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text", _CHUNK_BYTES):
                words = _word_hashes(batch["text"])
                seeds = window_hashes(words, self.seed_words, whole_if_short=True)
                arrays = {
                    "item_words": _to_int64_lists(words),
                    "seeds": _to_int64_lists(seeds),
                }
                unspaced = pc.count_substring_regex(batch["text"], _UNSPACED).cast(
                    pa.int32()
                )
                yield pa.record_batch(
                    {"item": batch["item"], "unspaced_words": unspaced, **arrays}
                )

        schema = (
            "item BINARY, unspaced_words INT, item_words ARRAY<LONG>, seeds ARRAY<LONG>"
        )
        return texts.mapInArrow(tokenize, schema).withColumn(
            "length", size("item_words")
        )

    def _seeds(self, items: DataFrame, docs: DataFrame, store: Store) -> DataFrame:
        """Select rare n-grams as ``seed, item, item_place``, with the item's ``length, needed``."""
        entries = posexplode(arrays_zip("item_words", "seeds")).alias(
            "item_place", "entry"
        )
        item_cols = ("item", "length", "unspaced_words")
        ngrams = items.select(*item_cols, entries).selectExpr(
            *item_cols, "item_place", "entry.item_words AS word", "entry.seeds AS seed"
        )
        word_counts = store(_count_words(docs, BloomFilter.of(ngrams, "word")))
        n_words = word_counts.where("word IS NULL").agg(F.sum("n")).first()[0] or 0

        ngrams = salted_join(
            ngrams, word_counts, ["word"], spread_by="item", how="left"
        )
        item_window = Window.partitionBy("item")
        ngram_window = item_window.orderBy("item_place").rowsBetween(
            0, self.seed_words - 1
        )
        log_freq = log(coalesce("n", lit(1)) / (n_words + _PRIOR_WORDS))
        stats = {
            "chance": F.sum(log_freq).over(ngram_window),
            "needed": self._needed_score(log_freq),
        }
        ngrams = store(ngrams.withColumns(stats).dropna(subset=["seed", "needed"]))

        item_counts = ngrams.groupBy("seed").agg(
            count_distinct("item").alias("holders")
        )
        ngrams = salted_join(ngrams, item_counts, ["seed"], spread_by="item")
        # Also rank by item count: the rarest n-grams may all be template text that a copy omits.
        orderings = (["chance", "item_place"], ["holders", "chance", "item_place"])
        rank = least(
            *(row_number().over(item_window.orderBy(*cols)) for cols in orderings)
        )
        is_rare = F.col("chance") <= math.log(self.max_seed_chance)
        seeds = ngrams.withColumn("rank", rank).where(
            is_rare | (F.col("rank") <= self.min_seeds)
        )
        first_position = F.min("item_place").alias("item_place")
        return seeds.groupBy("seed", "item", "length", "needed").agg(first_position)

    def _needed_score(self, log_freq: Column) -> Column:
        """Return the item's score threshold on each of its word rows, or null if it can't match."""
        length = F.col("length")
        item_window = Window.partitionBy("item")
        log_prob = F.sum(log_freq).over(item_window)
        max_log_prob = math.log(self.max_seed_chance)
        is_distinctive = (log_prob <= max_log_prob) | (
            F.col("unspaced_words") >= self.min_words
        )
        allows_mismatch = log_prob - F.min(log_freq).over(item_window) <= max_log_prob

        required_words = least(self.min_share * length, lit(self.enough_words))
        partial_score = MATCH * greatest(required_words, lit(self.min_words))
        one_mismatch_score = when(allows_mismatch, MATCH * (length - 1) + MISMATCH)
        threshold = when(
            length >= self.min_words, least(partial_score, one_mismatch_score)
        )
        return threshold.when(is_distinctive, MATCH * length).cast("double")

    def _suspects(self, docs: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return distinct texts that may contain a seed, with ``words, seed, place`` arrays."""
        seed_filter = BloomFilter.of(seeds, "seed")
        # An item shorter than seed_words uses its full word sequence as the seed.
        short_lengths = (
            seeds.select("length").where(F.col("length") < self.seed_words).distinct()
        )
        widths = [self.seed_words, *(row["length"] for row in short_lengths.collect())]

        def find_hits(words: Ragged, width: int) -> tuple[Ragged, Ragged]:
            ngrams = window_hashes(words, width)
            mask = seed_filter.may_hold(ngrams.values)
            return ngrams.where(mask), Ragged(
                concat_ranges(0, ngrams.lengths), ngrams.offsets
            ).where(mask)

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text", _CHUNK_BYTES):
                words = _word_hashes(batch["text"])
                ngrams, positions = map(
                    _concat_rowwise, zip(*(find_hits(words, width) for width in widths))
                )
                rows = np.flatnonzero(positions.lengths)
                columns = {"words": words, "seed": ngrams, "place": positions}
                arrays = {
                    name: _to_int64_lists(col.take(rows))
                    for name, col in columns.items()
                }
                yield pa.record_batch(
                    {"text_key": batch["text_key"].take(rows), **arrays}
                )

        schema = (
            "text_key BINARY, words ARRAY<LONG>, seed ARRAY<LONG>, place ARRAY<LONG>"
        )
        candidates = docs.select(text_key(), text_or_empty()).mapInArrow(
            find_candidates, schema
        )
        return candidates.dropDuplicates(["text_key"])

    def _best_alignments(self, pairs: DataFrame) -> DataFrame:
        def score_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sequences = (
                    Ragged.from_lists(batch[name]) for name in ("item_words", "passage")
                )
                scores, starts, ends = align(*sequences)
                offset = batch["origin"].to_numpy()
                result = {
                    "score": scores,
                    "first_word": offset + starts,
                    "end_word": offset + ends,
                }
                metadata = {
                    name: batch[name]
                    for name in ("text_key", "item", "length", "needed")
                }
                yield pa.record_batch({**metadata, **result})

        # Extend the passage by one item length on each side of the item's expected span.
        passages = pairs.selectExpr(
            "text_key",
            "item",
            "length",
            "needed",
            "item_words",
            "int(greatest((stretch - 1) * length, 0)) AS origin",
            "slice(words, origin + 1, 4 * length) AS passage",
        )
        scored = passages.mapInArrow(score_passages, _SCORES_SCHEMA).where(
            "score >= needed"
        )
        similarity = (F.col("score") / (MATCH * F.col("length"))).alias("similarity")
        best_alignment = F.max(struct("score", similarity, "first_word", "end_word"))
        return scored.groupBy("text_key", "item").agg(best_alignment.alias("best"))


def _word_hashes(texts: pa.Array) -> Ragged:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_MARKS, " ")
    return Words(normalized, _BLANK_ASCII_MARKS).hashes()


def _concat_rowwise(parts: Sequence[Ragged]) -> Ragged:
    """Concatenate the corresponding rows of all ``parts``."""
    order = np.argsort(np.concatenate([part.owners for part in parts]), kind="stable")
    values = np.concatenate([part.values for part in parts])[order]
    return Ragged(values, lengths_to_offsets(sum(part.lengths for part in parts)))


def _to_int64_lists(rows: Ragged) -> pa.Array:
    return Ragged(rows.values.view(np.int64), rows.offsets).to_lists()


def _count_words(docs: DataFrame, word_filter: BloomFilter) -> DataFrame:
    """Count corpus words that pass ``word_filter``. The null word holds the unfiltered total."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", _CHUNK_BYTES):
            words = _word_hashes(batch["text"]).values
            unique_words, counts = np.unique(words, return_counts=True)
            mask = word_filter.may_hold(unique_words)
            yield pa.record_batch(
                {"word": unique_words[mask].view(np.int64), "n": counts[mask]}
            )
            yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [len(words)]})

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_per_batch, "word LONG, n LONG"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
