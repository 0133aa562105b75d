"""Quality filtering: boilerplate removal by per-host line frequency, and per-document heuristics.

Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugeline.llm.texts import (
    WORD,
    annotate,
    let,
    normalize_whitespace,
    text_key,
    text_or_empty,
)
from gaugeline.operators.salting import unique_column_name, salted_join
from gaugeline.sources.scratch import scratch_tables, materialize_parquet

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class QualityRules:
    """Removes per-host boilerplate lines and flags low-quality or mostly boilerplate documents.

    Lines are normalised by lowercasing, collapsing whitespace and replacing each number with 0. A
    line is boilerplate for a host if it appears in more than ``max_documents`` and more than
    ``max_share`` of that host's documents. Exact duplicates count as one document, so duplication
    alone never makes a text boilerplate.

    A document is ``depleted`` if removal leaves fewer than ``min_words`` words or less than
    ``min_kept_share`` of its words. It fails the base rules if the original text has fewer than
    ``min_words`` words, or if more than ``max_repeat_percent`` of its words are in repeated n-grams
    of ``repeat_window`` words.
    """

    host: str = "source"
    max_documents: int = 3
    max_share: float = 0.005
    min_words: int = 20
    min_kept_share: float = 0.3
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate from ``text`` and add the ``kept`` flag and quality metrics.

        ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
        ``base_failed`` describe the original text; ``n_lines_removed``, ``n_words_removed`` and
        ``depleted`` describe the removal. Null text stays null and fails like empty text. Null and
        empty hosts are grouped together. Duplicate rows get identical results, and empty input
        returns no rows. Existing columns with these names are overwritten; others are preserved.
        """
        host = coalesce(col(self.host).cast("string"), lit(""))
        temp_col = unique_column_name("measures")
        metrics = col(temp_col)

        def build_columns(boilerplate: Column) -> dict[str, Column]:
            n_removed = coalesce(boilerplate["n_words"], lit(0))
            n_remaining = metrics["n_words"] - n_removed
            n_required = greatest(
                lit(self.min_words), self.min_kept_share * metrics["n_words"]
            )
            is_depleted = (n_removed > 0) & (n_remaining < n_required)
            return {
                "text": _remove_lines(col("text"), boilerplate["places"]),
                **{metric: metrics[metric] for metric in _METRIC_COLUMNS},
                "n_lines_removed": coalesce(
                    array_size(boilerplate["places"]), lit(0)
                ).cast("long"),
                "n_words_removed": n_removed,
                "depleted": is_depleted,
                # A single term stops filter pushdown on this column from computing metrics twice.
                "kept": ~greatest(metrics["base_failed"], is_depleted),
            }

        with_metrics = docs.withColumn(temp_col, self._measures(text_or_empty()))
        return annotate(
            with_metrics, self._boilerplate(docs, host), build_columns, host=host
        ).drop(temp_col)

    def _boilerplate(self, docs: DataFrame, host: Column) -> DataFrame:
        """Return boilerplate line indices and word counts for each affected host and text."""
        texts = docs.select(host.alias("host"), text_key(), text_or_empty())
        lines = texts.select(
            "host", "text_key", posexplode(split("text", "\n")).alias("place", "line")
        ).where(col("line").rlike(WORD))
        lines = lines.withColumn("line", normalize_whitespace(col("line"))).selectExpr(
            "host",
            "text_key",
            "place",
            "xxhash64(lower(regexp_replace(line, '[0-9]+', '0'))) AS line",
            "octet_length(line) - octet_length(replace(line, ' ')) + 1 AS n_words",
        )
        with scratch_tables(docs.sparkSession) as materialize:
            lines = materialize(lines.distinct())
            host_totals = lines.groupBy("host").agg(
                count_distinct("text_key").alias("on_host")
            )
            line_counts = lines.groupBy("host", "line").agg(
                count_distinct("text_key").alias("n")
            )
            line_counts = materialize(line_counts.where(col("n") > self.max_documents))
            frequent_lines = salted_join(
                line_counts, host_totals, ["host"], spread_by="line"
            )
            frequent_lines = frequent_lines.where(
                col("n") > self.max_share * col("on_host")
            )
            boilerplate = salted_join(
                lines, frequent_lines, ["host", "line"], spread_by="text_key"
            )
            return materialize_parquet(
                boilerplate.groupBy("host", "text_key").agg(
                    collect_list("place").alias("places"),
                    F.sum("n_words").alias("n_words"),
                )
            )

    def _measures(self, text: Column) -> Column:
        def build_struct(words: Column, n_repeated: Column) -> Column:
            n_words = size(words).cast("long")
            lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
            counts = (
                n_words,
                length(array_join(words, "")),
                regexp_count(text, lit("[#*$%&|<>]")),
                let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
                n_repeated,
            )
            is_repetitive = 100 * n_repeated > self.max_repeat_percent * n_words
            base_failed = (n_words < self.min_words) | is_repetitive
            values = [*(count.cast("long") for count in counts), base_failed]
            return struct(
                *(value.alias(name) for name, value in zip(_METRIC_COLUMNS, values))
            )

        def compute_metrics(words: Column) -> Column:
            return let(
                _count_repeated_words(words, self.repeat_window),
                lambda n: build_struct(words, n),
            )

        return let(
            array_remove(split(normalize_whitespace(text), " "), ""), compute_metrics
        )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of length ``width`` that repeat within the text."""

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *(words[start + offset] for offset in range(width)))
        return struct(ngram.alias("window"), start.alias("start"))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                *(get(sorted_ngrams, i + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        sizes = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(width))
        )
        return aggregate(sizes, lit(0).cast("long"), lambda acc, x: acc + x)

    ngrams = transform(sequence(lit(0), size(words) - width), build_ngram)
    count = let(let(sort_array(ngrams), find_repeat_starts), count_covered_words)
    return (
        when(size(words) <= width, 0)
        .when(_may_repeat(words, width), count)
        .otherwise(0)
    )


def _may_repeat(words: Column, width: int) -> Column:
    """Return false if a hash precheck rules out repeated n-grams of length ``width``.

    No n-gram can repeat if all n-grams of some length up to ``width`` have distinct hashes. Each
    step doubles that length by combining the hashes of two adjacent n-grams.
    """

    def make_combiner(n: int) -> Callable[[Column], Column]:
        def combine_hashes(hashes: Column) -> Column:
            halves = (F.slice(hashes, start, size(hashes) - n) for start in (1, 1 + n))
            return zip_with(
                *halves, lambda left, right: shiftleft(left, n).bitwiseXOR(right)
            )

        return combine_hashes

    hashes = transform(words, lambda word: xxhash64(word))
    for step in range(width.bit_length() - 1):
        hashes = let(hashes, make_combiner(1 << step))
    return let(hashes, lambda arr: size(array_distinct(arr)) < size(arr))


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining)
    )
