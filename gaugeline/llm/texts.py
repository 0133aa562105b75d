"""Column expressions for text, and a helper that joins per-text results back to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    zip_with,
)

from gaugeline.operators.salting import unique_column_name, salted_join

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_key() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash.

    Results are keyed by this hash rather than ``doc_id``, so duplicate texts are processed once and
    null or duplicate ids can't attach a result to the wrong document.
    """
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16).alias("text_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``. Elements must be non-null.

    Each pass doubles the lookback distance (Hillis and Steele 1986). This takes O(n log n) steps,
    whereas appending to an array one element at a time would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_with_previous(value: Column, i: Column) -> Column:
            prev_index = i - call_function("shiftleft", lit(1), step)
            return when(prev_index >= 0, combine(acc[prev_index], value)).otherwise(
                value
            )

        return transform(acc, combine_with_previous)

    def scan(arr: Column) -> Column:
        return aggregate(sequence(lit(0), length(F.bin(size(arr))) - 1), arr, scan_step)

    return let(values, scan)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"{SPACE}{{2,}}|[\x09-\x0D]", " "))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping ``start, end`` spans, given in any order, and return them sorted.

    Starts and ends are sorted independently; a gap occurs wherever an end is at or before the next
    start.
    """

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: ~(get(ends, i - 1) > start).eqNullSafe(True)
        )
        merged_ends = F.filter(
            ends, lambda end, i: ~(end > get(starts, i + 1)).eqNullSafe(True)
        )
        return zip_with(merged_starts, merged_ends, make_span)

    return let(make_span(sort_array(spans["start"]), sort_array(spans["end"])), merge)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace sorted, disjoint ``start, end`` code point spans, in time linear in the text length."""

    def rebuild(characters: Column, spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = transform(sequence(start, end - 1), lambda i: characters[i])
            return when(start < end, array_join(segment, "")).otherwise("")

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(characters))
        return array_join(zip_with(starts, ends, slice_text), replacement)

    def replace(spans: Column) -> Column:
        rebuilt = let(split(text, ""), lambda characters: rebuild(characters, spans))
        return when(size(spans) > 0, rebuilt).otherwise(text)

    return let(spans, replace)


def annotate(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    **extra_keys: Column,
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null if there is no match.
    ``results`` must have at most one row per join key (``text_key`` plus ``extra_keys``). The join
    is salted by ``doc_id`` to spread duplicate texts across tasks.
    """
    join_keys = {"text_key": text_key(), **extra_keys}
    key_aliases = {key: unique_column_name(key) for key in join_keys}
    result_col = unique_column_name("found")
    lookup = results.select(
        *(col(key).alias(name) for key, name in key_aliases.items()),
        struct("*").alias(result_col),
    )
    keyed_docs = docs.withColumns(
        {key_aliases[key]: value for key, value in join_keys.items()}
    )
    joined = salted_join(
        keyed_docs, lookup, list(key_aliases.values()), spread_by="doc_id", how="left"
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        result_col, *key_aliases.values()
    )
