"""Tests for quality metrics (against brute force) and boilerplate removal (hand-written cases)."""

import random
import re
from collections import Counter

from gaugeline.llm.quality import QualityRules
from tests.llm.corpus import (
    assert_keeps_other_columns,
    assert_runs_no_python,
    make_documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "#<", "\n", "\r\n", "\t", "😀 ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(200)]
    repeated_words = random_words(rng, 15)
    texts += [
        " ".join(repeated_words + random_words(rng, n) + repeated_words)
        for n in (69, 70)
    ]
    texts += [" ".join(random_words(rng, n)) for n in (19, 20)] + [
        "x " * n for n in (8, 9, 200_000)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = QualityRules().apply(with_clashing_columns(make_documents(spark, rows)))
    outcome_cols = ("n_lines_removed", "n_words_removed", "depleted", "kept")
    assert_keeps_other_columns(result, *MEASURES, *outcome_cols)
    expected = [(doc_id, *brute_force_measures(text)) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", *MEASURES), expected)
    assert_runs_no_python(result)


def test_boilerplate_removal_is_scoped_to_host(spark):
    rng = random.Random(2)
    bodies = [" ".join(random_words(rng, 30)) for _ in range(9)]
    notice = " ".join(random_words(rng, 80))
    rows = [(i, f"Page  {i} of US\n{bodies[i]}\n\n", "shop") for i in range(4)]
    rows += [(4, f"{bodies[4]}\n page 77 of us\r", "shop")]
    rows += [(5, f"Page 5 of us\n{bodies[5]}", "blog")]
    rows += [(10 + i, f"{bodies[i]}\n{notice}", None) for i in range(3)]
    rows += [(13, f"{bodies[6]} {bodies[7]}\n{notice}", "")]
    rows += [(20 + i, bodies[8], "shop") for i in range(6)]
    result = QualityRules().apply(make_documents(spark, rows))

    expected = [(i, f"{bodies[i]}\n\n", 1, 4, True) for i in range(4)]
    expected += [(4, bodies[4], 1, 4, True), (5, rows[5][1], 0, 0, True)]
    expected += [(10 + i, bodies[i], 1, 80, False) for i in range(3)]
    expected += [(13, f"{bodies[6]} {bodies[7]}", 1, 80, True)]
    expected += [(20 + i, bodies[8], 0, 0, True) for i in range(6)]
    columns = ("doc_id", "text", "n_lines_removed", "n_words_removed", "kept")
    assert_same_rows(result.select(*columns), expected)


def test_boilerplate_line_must_exceed_max_share(spark):
    headings = ["menu"] * 5 + ["rare"] * 4 + [""] * 11
    rows = [(i, f"{heading}\n{'x' * (i + 1)}") for i, heading in enumerate(headings)]
    result = QualityRules(max_share=0.2).apply(make_documents(spark, rows))
    assert_same_rows(
        result.where("n_lines_removed > 0").select("doc_id"), zip(range(5))
    )
