"""Detect personal data (PII) with validated regexes, plus a CRF tagger for formats they miss."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from gaugeline.llm.kernels.arrays import Ragged, chunks
from gaugeline.llm.kernels.crf import Crf, ShapeSequences
from gaugeline.llm.texts import merge_spans, replace_spans, text_or_empty

_CHUNK_BYTES = 4 << 20
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, by_pattern: BOOLEAN>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card_number(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (prefilter regex, match regex, validator). To keep matching linear on long
# inputs, the email regex also consumes strings with no domain, and the IP regex is anchored to the
# start of a number. Neither optimisation changes the results.
PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip_address),
    "card": (r"[0-9]([ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_digits(text)) <= 15,
    ),
}


@dataclass(frozen=True)
class Tagger:
    """Conditional random field (CRF) tagger, with the entity kinds its BIO labels map to."""

    kinds: list[str]
    crf: Crf

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return ``(row, kind, start, end)`` for each tagged span, aligned to word boundaries."""
        sequences = ShapeSequences(texts)
        labels = self.crf.decode(sequences)
        words = sequences.words
        kind_ids = (labels - 1) // 2
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = (labels[1:] % 2 == 1) | (kind_ids[1:] != kind_ids[:-1])
        is_boundary[sequences.firsts] = True
        first, last = (
            np.flatnonzero(mask & (labels > 0))
            for mask in (is_boundary[:-1], is_boundary[1:])
        )
        rows = np.searchsorted(words.offsets, first, "right") - 1
        starts, ends = words.code_points(rows, words.starts[first], words.ends[last])
        kind_names = (self.kinds[kind_id] for kind_id in kind_ids[first])
        return zip(rows.tolist(), kind_names, starts.tolist(), ends.tolist())


def train_tagger(
    labelled_docs: DataFrame, max_rows: int = 5_000, max_row_characters: int = 2_000
) -> Tagger:
    """Train a tagger on ``text`` and its ``spans``, each ``kind, start, end`` in code points.

    Training uses a deterministic sample of up to ``max_rows`` rows, each no longer than
    ``max_row_characters``. Any word that overlaps a span gets its label. Null texts and incomplete
    spans are ignored. A tagger trained without any spans detects nothing.
    """
    eligible = labelled_docs.select(text_or_empty(), "spans").where(
        length("text") <= max_row_characters
    )
    sample = eligible.orderBy(xxhash64("text", "spans")).limit(max_rows).toArrow()
    sequences = ShapeSequences(sample["text"])
    words = sequences.words
    word_rows = Ragged(words.starts, words.offsets).owners
    starts, ends = words.code_points(word_rows, words.starts, words.ends)

    spans = [
        (row, span["kind"], span["start"], span["end"])
        for row, row_spans in enumerate(sample["spans"].to_pylist())
        for span in row_spans or []
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = sorted({kind for _, kind, _, _ in spans})
    labels = np.zeros(len(word_rows), np.int64)
    for row, kind, start, end in spans:
        word_idx = np.arange(words.offsets[row], words.offsets[row + 1])
        overlapping = word_idx[(starts[word_idx] < end) & (ends[word_idx] > start)]
        labels[overlapping] = 2 * kinds.index(kind) + 2
        labels[overlapping[:1]] -= 1
    return Tagger(kinds, Crf.fit(sequences, labels, 2 * len(kinds) + 1))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``personal_data`` column of detected ``kind, start, end, by_pattern`` spans.

    Each regex in ``PATTERNS`` contributes its leftmost non-overlapping matches that pass
    validation. Tagger spans are stripped of surrounding punctuation and added unless they overlap
    a regex match. Offsets are in code points, end exclusive. Spans are sorted by kind (``PATTERNS``
    first), then by start.

    Each text is processed whole and independently, with no shuffle, so duplicate rows get identical
    results. Null text has no spans, and empty input returns no rows. An existing ``personal_data``
    column is overwritten; other columns are preserved.
    """

    @arrow_udf(_SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts})], "text", _CHUNK_BYTES)
        findings = [
            spans for batch in batches for spans in _find_spans(batch["text"], tagger)
        ]
        return pa.array(findings, pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn("personal_data", detect_spans(text_or_empty()))


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, replacement: str = "[PERSONAL]"
) -> DataFrame:
    """Run :func:`find_personal_data` and redact the spans in ``text``, merging any that overlap.

    Span offsets still refer to the original text. Null text stays null.
    """
    redacted = replace_spans(
        col("text"), merge_spans(col("personal_data")), replacement
    )
    return find_personal_data(docs, tagger).withColumn("text", redacted)


def _find_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    findings = [[] for _ in range(len(texts))]
    for kind, (prefilter, pattern, is_valid) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py())
            findings[row] += [
                (kind, *m.span(), True) for m in matches if is_valid(m[0])
            ]

    tagged_by_row: dict[int, list[tuple]] = {}
    for row, *span in tagger.spans(texts):
        tagged_by_row.setdefault(row, []).append(span)
    for row, spans in tagged_by_row.items():
        findings[row] += list(_new_spans(texts[row].as_py(), spans, findings[row]))

    order = [*PATTERNS, *tagger.kinds]
    return [
        sorted(spans, key=lambda span: (order.index(span[0]), span[1]))
        for spans in findings
    ]


def _new_spans(
    text: str, tagger_spans: list[tuple], regex_spans: list[tuple]
) -> Iterator[tuple]:
    bounds = sorted((start, end) for _, start, end, _ in regex_spans)
    running_max_end = list(accumulate((end for _, end in bounds), max, initial=0))
    for kind, start, end in tagger_spans:
        value = text[start:end].rstrip(".,;:!?\"')]>")
        end = start + len(value)
        start = end - len(value.lstrip("\"'[<" if ")" in value else "\"'[<("))
        if start < end and running_max_end[bisect_left(bounds, (end, 0))] <= start:
            yield kind, start, end, False
