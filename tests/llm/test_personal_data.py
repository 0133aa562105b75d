"""Tests for personal data (PII) detection and redaction. All addresses and numbers are fake."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.kernels.crf import Crf, ShapeSequences
from gaugeline.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from tests.llm.corpus import (
    assert_keeps_other_columns,
    make_documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

LABELLED_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def brute_force_spans(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn_check(number: str) -> bool:
        doubled = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(number))
        )
        return 13 <= len(number) <= 19 and sum(map(int, doubled)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: passes_luhn_check(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def labelled_rows(seed: int, count: int) -> list[tuple]:
    """Generate labelled text containing PII that the regexes miss, plus non-PII numbers."""
    rng, rows = random.Random(seed), []
    templates = [
        ("phone", "(###) 555-####"),
        ("ssn", "###-##-####"),
        ("email", "~ [at] ~ [dot] org"),
    ]
    for _ in range(count):
        text, spans = "", []
        for kind, template in rng.choices(
            [*templates, (None, "19##"), (None, "20##-0#-1#")], k=2
        ):
            text += " ".join([*random_words(rng, rng.randint(0, 5)), ""])
            value = re.sub("#", lambda _: str(rng.randrange(10)), template)
            value = re.sub("~", lambda _: random_words(rng, 1)[0], value)
            spans += [(kind, len(text), len(text) + len(value))] * bool(kind)
            text += value + rng.choice([" ", ". ", "\n"])
        rows.append((text, spans))
    return rows


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("word", [None, (None, 0, 4), ("ssn", 50, 60)]),
    ]
    return train_tagger(
        make_df(spark, labelled_rows(1, 400) + edge_cases, LABELLED_SCHEMA)
    )


def test_pattern_spans_match_brute_force(spark, tagger):
    rng = random.Random(2)
    fragments = ["a@b.c", "_", "@", ".", "1.2", "255.", "256", "007", "+4", " ", "-"]
    fragments += ["(", "😀", "\n", "٣", "4242 4242", "42424242", "123"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    rows = [*enumerate(texts), *edge_case_rows()[:-1]]
    result = find_personal_data(
        with_clashing_columns(make_documents(spark, rows)), tagger
    )
    assert_keeps_other_columns(result, "personal_data")
    expected = [(doc_id, brute_force_spans(text)) for doc_id, text in rows]
    assert len({span[0] for _, spans in expected for span in spans}) == 4
    pattern_spans = result.selectExpr(
        "doc_id", "filter(personal_data, span -> span.by_pattern)"
    )
    assert_same_rows(pattern_spans, expected)


def test_scans_long_character_runs_in_linear_time(spark, tagger):
    docs = make_documents(
        spark, [(1, "a" * 500_000 + " @ " + "1" * 500_000 + ".1 x@y.org")]
    )
    [spans] = find_personal_data(docs, tagger).select("personal_data").first()
    assert [span.kind for span in spans if span.by_pattern] == ["email"]


def test_tagger_is_accurate_on_held_out_rows(spark, tagger):
    rows = labelled_rows(3, 300)
    docs = make_documents(
        spark, [(i, text) for i, (text, _) in enumerate(rows)] + edge_case_rows()
    )
    tagged = find_personal_data(docs, tagger).selectExpr(
        "doc_id", "inline(personal_data)"
    )
    predicted = {row[:4] for row in tagged.collect()}
    expected = {(i, *span) for i, (_, spans) in enumerate(rows) for span in spans}
    assert len(predicted & expected) >= 0.98 * max(len(predicted), len(expected))


def test_tagger_trained_on_empty_data_adds_no_spans(spark):
    tagger = train_tagger(make_df(spark, [], LABELLED_SCHEMA))
    result = find_personal_data(
        make_documents(spark, [(1, "123-45-6789 a@b.cd")]), tagger
    )
    assert result.first().personal_data == [("email", 12, 18, True)]


def test_viterbi_and_gradients_match_brute_force():
    sequences = ShapeSequences(pa.array(["Ab 12 c-d x\n7", "", "a.b 3"]))
    labels = np.array([0, 1, 2, 0, 1, 0, 2])
    model = Crf.fit(sequences, labels, 3, passes=0)
    rng = np.random.default_rng(0)
    model.weights, model.transitions = rng.normal(size=model.weights.shape), rng.normal(
        size=(3, 3)
    )
    features = model.active_features(sequences)
    all_paths = np.array(list(product(range(3), repeat=7)))

    def score_paths(paths: np.ndarray) -> np.ndarray:
        transition_scores = sum(
            model.transitions[paths[:, i - 1], paths[:, i]] for i in (1, 2, 3, 6)
        )
        return (
            model.emissions(sequences, features)[np.arange(7), paths].sum(axis=1)
            + transition_scores
        )

    def compute_loss() -> float:
        return (
            np.logaddexp.reduce(score_paths(all_paths)) - score_paths(labels[None])[0]
        )

    assert (
        model.decode(sequences).tolist()
        == all_paths[score_paths(all_paths).argmax()].tolist()
    )
    gradients = model.gradients(sequences, features, labels)
    for params, gradient in zip((model.weights, model.transitions), gradients):
        delta = 1e-3 * rng.normal(size=params.shape)
        initial_loss = compute_loss()
        params += delta
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * delta).sum(), rel=0.05, abs=5e-5
        )
        params -= delta


def test_redacts_nested_and_tagged_spans_and_preserves_other_text(spark):
    tagger = train_tagger(make_df(spark, labelled_rows(1, 300), LABELLED_SCHEMA))
    cases = {
        "😀 +1 4111 1111 1111 11 or x4111111111111111y@a.example!": "😀 # or #!",
        "10.0.0.1,10.0.0.2": "#,#",
        "mine is 123-45-6789. Yours": "mine is #. Yours",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs = with_clashing_columns(make_documents(spark, enumerate(cases)))
    redacted = redact_personal_data(docs, tagger, replacement="#")
    assert_keeps_other_columns(redacted, "personal_data")
    assert_same_rows(redacted.select("doc_id", "text"), enumerate(cases.values()))
