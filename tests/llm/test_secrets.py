"""Tests for secret scanning. All keys and passwords in this module are fake test data."""

import random
import re
from itertools import accumulate
from operator import add

from pyspark.sql.functions import col, greatest

from gaugeline.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    filter_random_tokens,
    randomness_p_value,
)
from gaugeline.llm.secrets import scan_secrets
from gaugeline.llm.texts import running
from tests.llm.corpus import (
    assert_keeps_other_columns,
    assert_runs_no_python,
    count_shuffles,
    make_documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRUCTURED_NON_SECRETS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountBalanceById",
    "AbstractSingletonProxyFactoryBean",
    "/usr/share/doc/python3/examples",
    "a-long-slug-for-a-post-from-2024",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "1000000000000000000000",
    "------------------------",
]


def brute_force_spans(text: str | None) -> list[tuple]:
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def test_known_secret_patterns_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "apiKey",
        "ſecret",
        "passwd",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "\n",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789ab", "ZZZZ2222", "token=", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        "token=token: abcdefg",
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "f" * 23,
        "f" * 24,
    ]
    rows = [*enumerate([*texts, "é secret=abcdef " * 20_000]), *edge_case_rows()]
    result = scan_secrets(with_clashing_columns(make_documents(spark, rows + rows[:5])))
    assert_keeps_other_columns(result, "secrets", "redacted")
    pattern_matches = result.selectExpr(
        "doc_id", "filter(secrets, span -> span.kind != 'random')"
    )
    assert_same_rows(
        pattern_matches, [(i, brute_force_spans(text)) for i, text in rows + rows[:5]]
    )
    assert_runs_no_python(result)


def test_running_sum_and_max_across_array_lengths(spark):
    rng = random.Random(4)
    arrays = [rng.choices(range(-50, 50), k=n) for n in range(70)]
    running_cols = (running(col("numbers"), combine) for combine in (add, greatest))
    result = make_df(spark, zip(arrays), "numbers ARRAY<INT>").select(*running_cols)
    assert_same_rows(
        result,
        [([*accumulate(values)], [*accumulate(values, max)]) for values in arrays],
    )


def test_secret_scan_does_not_shuffle(spark):
    key = "k7Qz2LmX9vB4tRw8YpN1cJ6hDs3F"
    result = scan_secrets(make_df(spark, [(f"token={key} {key}",)], "text STRING"))
    assert count_shuffles(result) == 0
    assert_same_rows(
        result.select("secrets"), [([("assign", 0, 34), ("random", 35, 63)],)]
    )


def test_redaction_merges_overlapping_spans(spark):
    cases = {
        '😀 token = "' + "ab12" * 8 + '" é': '😀 [SECRET]" é',
        "k7Qz2LmX9vB4tRw8YpN1cJ6hDs3F, then AKIA" + "Q" * 16: "[SECRET], then [SECRET]",
        "é secret=abcdef " * 20_000: "é [SECRET] " * 20_000,
        " ".join(STRUCTURED_NON_SECRETS): " ".join(STRUCTURED_NON_SECRETS),
        "": "",
        None: None,
    }
    result = scan_secrets(make_documents(spark, enumerate(cases)))
    assert_same_rows(result.select("text", "redacted"), cases.items())


def test_randomness_filter_keeps_random_tokens_and_drops_structured_tokens(spark):
    rng = random.Random(2)
    lengths = [20, 32, 64] * 40
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in lengths
    ]
    tokens = make_df(spark, zip(keys + STRUCTURED_NON_SECRETS * 100), "token STRING")
    random_tokens = {row.token for row in filter_random_tokens(tokens, 0.01).collect()}
    assert not random_tokens & set(STRUCTURED_NON_SECRETS)
    assert len(random_tokens) >= 0.97 * len(keys)


def test_p_values_are_calibrated_for_random_tokens(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=48))
        for alphabet in ENCODINGS.values()
        for _ in range(250)
    ]
    p_value = randomness_p_value(col("token"), infer_encoding(col("token")))
    values = [
        row[0]
        for row in make_df(spark, zip(keys), "token STRING").select(p_value).collect()
    ]
    for alpha in (0.01, 0.05, 0.2):
        assert (
            alpha / 2
            < sum(value <= alpha for value in values) / len(values)
            < alpha + 0.015
        )


def test_detects_keys_in_mixed_encoding_strings(spark):
    # The keys are fake test data.
    key = "k7Qz2LmX9vB4tRw8YpN1cJ6hDs3F"
    slash_key, dash_key = (f"{key[:14]}{char}{key[14:]}" for char in "/-")
    path = "/usr/share/doc/python3/examples/a-long-slug-for-a-post-from-2024"
    cases = [
        (f"😀 api-v1/{key} é", [("random", 6, 37)], "😀 api-[SECRET] é"),
        (f"sk_{slash_key}", [("random", 3, 32)], "sk_[SECRET]"),
        (f"v1/{dash_key}/raw", [("random", 3, 32)], "v1/[SECRET]/raw"),
        (
            f"files/{dash_key}/raw",
            [("random", 0, 20), ("random", 6, 35)],
            "[SECRET]/raw",
        ),
        (
            f"{key}/a-b {key}",
            [("random", 0, 30), ("random", 33, 61)],
            "[SECRET]-b [SECRET]",
        ),
        (f"token=sk_{slash_key}", [("assign", 0, 38)], "[SECRET]"),
        (path, [], path),
    ]
    result = scan_secrets(make_documents(spark, enumerate(text for text, *_ in cases)))
    assert_same_rows(result.select("text", "secrets", "redacted"), cases)
    assert_runs_no_python(result)
