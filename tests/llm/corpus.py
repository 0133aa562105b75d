"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"

# The operators' internal and output column names, plus some names that need quoting.
CLASHING_NAMES = (
    "text_key text_id size count kept spans line host block start end ids rank item n_words shard "
    "slot secrets component_id removed personal_data words token kind page a.b"
).split() + ["with space"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("aeioulmnrstké", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = random_words(
            rng, rng.choice([0, 1, 1])
        )
    return edited


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null and duplicate ids and rows, plus empty, blank, very long and unusual texts."""
    rng = random.Random(1)
    duplicate_text, other_text = (" ".join(random_words(rng, 60)) for _ in range(2))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, other_text),
        (None, other_text),
        (None, " ".join(random_words(rng, 45))),
        (None, None),
        (-5, "One"),
        (9005, "one "),
        (9006, " 😀 中文 é ́x ΟΔΟΣ İ \x00 \x01 a\x01b \x1c \x85 it's <|endoftext|>\n"),
        (9007, " ".join(random_words(rng, 30_000))),
        (2**62, "z" * 100_000),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition document DataFrame from ``(doc_id, text[, source])`` tuples."""
    document_rows = [
        (doc_id, text, None, *(source or [None]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return make_df(spark, document_rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_runs_no_python(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def count_shuffles(result: DataFrame) -> int:
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def assert_keeps_other_columns(result: DataFrame, *added_cols: str) -> None:
    """Assert that clashing columns keep their names and types, except those the operator adds."""
    passthrough_cols = [name for name in CLASHING_NAMES if name not in added_cols]
    assert set(result.columns) == {
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *passthrough_cols,
        *added_cols,
    }
    assert all(
        dtype == "string" for name, dtype in result.dtypes if name in passthrough_cols
    )
