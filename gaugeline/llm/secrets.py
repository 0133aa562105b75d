"""Detect and redact secrets using regex patterns and randomness tests.

Only built-in Spark functions are used, and document text is never shuffled. The first pass over the
corpus fits the randomness test thresholds; the second applies them to each text in its partition.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugeline.llm.randomness import Battery
from gaugeline.llm.texts import let, merge_spans, replace_spans, running, text_or_empty

# Known secret formats: credential assignments, cloud access key ids and long hex strings.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
KINDS = (*PATTERNS, "random")
MIN_ASSIGNED_LENGTH = 6

_SPANS = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def scan_secrets(
    docs: DataFrame,
    min_length: int = 20,
    false_discovery_rate: float = 0.01,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Add ``secrets`` (the ``kind, start, end`` of each detected secret) and the ``redacted`` text.

    Each regex in ``PATTERNS`` yields its leftmost non-overlapping matches. An assignment is reported
    if its value has at least six characters, and its span includes the name. Any other run of at
    least ``min_length`` base64 or base64url characters is reported as ``random`` unless the test
    battery in ``randomness`` rejects it. A run that mixes symbols from both alphabets, such as a key
    inside a path, is split into its maximal substrings in each alphabet, and those of at least
    ``min_length`` characters are tested.
    Spans are end-exclusive code point offsets, sorted by start and then by position in ``KINDS``.
    Overlapping spans are merged for redaction.

    Texts are scanned in full. A null text has no secrets and stays null. Duplicate texts and rows
    count once towards the thresholds and get identical results. Empty input returns no rows. Other
    columns are preserved, except that existing ``secrets`` and ``redacted`` columns are overwritten.
    """
    if min_length < 2:
        raise ValueError("the tests need two characters at least")
    patterns = {**PATTERNS, "random": f"[A-Za-z0-9+/_-]{{{min_length},}}"}
    text = text_or_empty()
    tokens = _split_mixed_runs(
        _extract_tokens(text, patterns["random"]),
        min_length,
        lambda run: run,
        _extract_tokens,
    )
    runs = posexplode(tokens).alias("number", "token")
    battery = Battery.fit(
        docs.select(xxhash64(text), runs).distinct(), false_discovery_rate
    )

    def is_long_enough(match: Column) -> Column:
        value = regexp_extract(match["token"], PATTERNS["assign"], 2)
        return length(value) >= MIN_ASSIGNED_LENGTH

    matches = {
        kind: _find_matches(text, kind, pattern) for kind, pattern in patterns.items()
    }
    matches["assign"] = F.filter(matches["assign"], is_long_enough)
    candidates = _split_mixed_runs(
        matches["random"], min_length, lambda run: run["token"], _matches_within
    )
    matches["random"] = F.filter(
        candidates, lambda match: battery.accepts(match["token"])
    )
    spans = let(sort_array(concat(*matches.values())), _matches_to_spans).cast(_SPANS)
    redacted = replace_spans(col("text"), merge_spans(col("secrets")), replacement)
    return docs.withColumn("secrets", spans).withColumn("redacted", redacted)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _split_mixed_runs(
    runs: Column,
    min_length: int,
    get_token: Callable[[Column], Column],
    extract: Callable[[Column, str], Column],
) -> Column:
    """Replace each run that mixes both alphabets with its base64 and base64url substrings."""

    def split_run(run: Column) -> Column:
        is_mixed = get_token(run).rlike("[+/]") & get_token(run).rlike("[_-]")
        parts = (
            extract(run, f"[A-Za-z0-9{symbols}]{{{min_length},}}")
            for symbols in ("+/", "_-")
        )
        return when(is_mixed, concat(*parts)).otherwise(array(run))

    return flatten(transform(runs, split_run))


def _matches_within(run: Column, pattern: str) -> Column:
    return _find_matches(run["token"], "random", pattern, origin=run["start"])


def _find_matches(
    text: Column, kind: str, pattern: str, origin: Column | int = 0
) -> Column:
    """Return the ``start``, ``kind`` (index into ``KINDS``), ``end`` and ``token`` of each match.

    Spark has no function that returns all match offsets, so they are computed from a cumulative sum
    of the match and gap lengths, starting at ``origin``. When two matches have the same start and
    kind, the longer one sorts first.
    """

    def build_match(token: Column, end: Column) -> Column:
        end = origin + end
        neg_length = -length(token)
        kind_index = lit(KINDS.index(kind))
        fields = {
            "start": end + neg_length,
            "kind": kind_index,
            "order": neg_length,
            "end": end,
            "token": token,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate_tokens(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(tokens))
        strides = zip_with(gaps, tokens, lambda gap, token: length(gap) + length(token))
        matches = zip_with(tokens, running(strides, add), build_match)
        return when(size(tokens) > 0, matches).otherwise(array())

    return let(_extract_tokens(text, pattern), locate_tokens)


def _matches_to_spans(matches: Column) -> Column:
    """Convert sorted matches to ``kind, start, end``, dropping random runs inside another match."""

    def drop_contained(running_max_ends: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            extends_coverage = match["end"] > coalesce(
                get(running_max_ends, i - 1), lit(0)
            )
            return (match["kind"] != KINDS.index("random")) | extends_coverage

        return F.filter(matches, should_keep)

    def to_span(match: Column) -> Column:
        return struct(lit(list(KINDS))[match["kind"]], match["start"], match["end"])

    return transform(let(running(matches["end"], greatest), drop_contained), to_span)
