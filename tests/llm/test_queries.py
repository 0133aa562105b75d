"""Tests for the built-in corpus queries and pipeline on typical, edge-case and empty tables."""

import random
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from gaugeline.llm import queries
from gaugeline.llm.tokenization import TextEncoder
from gaugeline.sources.scratch import materialize_parquet
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.llm.test_packing import check_contiguous_fills
from tests.llm.test_personal_data import LABELLED_SCHEMA
from tests.llm.test_quality import MEASURES, brute_force_measures
from tests.llm.test_secrets import brute_force_spans
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_same_rows, make_df

QUERIES = [
    queries.quality_verdicts,
    queries.secret_findings,
    queries.benchmark_leaks,
    queries.token_store_round_trip,
    queries.packed_pieces,
    queries.balanced_shards,
    queries.near_duplicate_components,
    queries.repeated_passage_removal,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, doc_rows, benchmark_rows) -> str:
    with_clashing_columns(make_documents(spark, doc_rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, benchmark_rows, "item_id LONG, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=["components", "passages"],
)
def test_queries_match_reference_sql(spark, data_root, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    result = query(spark, f"{data_root}/sf0.01")
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.fixture(scope="module")
def typical(spark, data_root):
    """Return the sf0.01 data directory and a mapping of doc_id to text, sorted by doc_id."""
    data_dir = f"{data_root}/sf0.01"
    docs = queries.read_documents(spark, data_dir).select("doc_id", "text")
    return data_dir, dict(sorted(docs.collect()))


def span_report(spans: list[tuple], kinds: list[str]) -> tuple:
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return *counts, sha256(serialized.encode()).hexdigest()


def test_quality_verdicts_and_secret_findings(spark, typical):
    data_dir, texts = typical
    verdicts = queries.quality_verdicts(spark, data_dir).toArrow()
    expected = [(doc_id, *brute_force_measures(text)) for doc_id, text in texts.items()]
    assert_same_rows(verdicts.select(["doc_id", *MEASURES]), expected)
    kept_mask, failed_mask = (
        verdicts[name].to_numpy() for name in ("kept", "base_failed")
    )
    assert not kept_mask[failed_mask].any() and kept_mask[~failed_mask].mean() > 0.98

    kinds = ["assign", "access", "hex"]
    expected = [
        (i, *span_report(brute_force_spans(text), kinds)) for i, text in texts.items()
    ]
    assert_same_rows(queries.secret_findings(spark, data_dir).drop("spans"), expected)


def test_every_verbatim_leak_is_reported(spark, typical):
    data_dir, texts = typical
    benchmark = queries.read_benchmark(spark, data_dir).collect()
    items = [(item_id, " ".join(text.split())) for item_id, text in benchmark]
    normalized = {doc_id: " ".join(text.split()) for doc_id, text in texts.items()}
    verbatim = {
        (i, item_id)
        for i, text in normalized.items()
        for item_id, item in items
        if item in text
    }
    reported = {row[:2] for row in queries.benchmark_leaks(spark, data_dir).collect()}
    assert verbatim and verbatim <= reported and len(reported) < 0.05 * len(texts)


def test_stored_and_packed_tokens_match_reference(spark, typical):
    data_dir, texts = typical
    encoded = reference_token_ids(
        TextEncoder.from_file(queries.VOCABULARY, end_id=1), list(texts.values())
    )
    stored_rows, pieces, start = [], [], 0
    for doc_id, ids in zip(
        texts, (np.array(token_ids, "<u4") for token_ids in encoded)
    ):
        stored_rows.append((doc_id, start, len(ids), crc32(ids)))
        start, ids[-1] = start + len(ids), 0
        chunks = np.split(ids, range(2048, len(ids), 2048))
        pieces += [
            (doc_id, n, 2048 * n, len(chunk), crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    assert_same_rows(queries.token_store_round_trip(spark, data_dir), stored_rows)
    packed = queries.packed_pieces(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in packed], pieces)
    sequence_lengths = check_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert sequence_lengths[-1] <= 2048 and len(sequence_lengths) <= 1.01 * start / 2048


def test_shards_are_balanced(spark, typical):
    data_dir, texts = typical
    result = queries.balanced_shards(spark, data_dir).collect()
    expected = [
        (i, len(t.encode()) + 1, crc32(t.encode()), "bytes") for i, t in texts.items()
    ]
    assert_same_rows([row[:4] for row in result], expected)
    sizes = np.bincount([row.shard for row in result], [row.size for row in result])
    assert len(sizes) == 8 and np.ptp(sizes) < 0.001 * sizes.mean()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path, [], [])).collect() == []


def test_empty_input_returns_no_personal_data_findings(spark):
    result = queries.personal_data_findings(
        make_documents(spark, []), make_df(spark, [], LABELLED_SCHEMA)
    )
    assert result.collect() == []


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    rng = random.Random(9)
    clean_words = random_words(rng, 200)
    benchmark_words = random_words(rng, 30)
    # The password is fake test data.
    texts = [
        clean_words,
        apply_random_edits(rng, clean_words, 2),
        random_words(rng, 50) + benchmark_words,
        ["spam"] * 50,
    ]
    texts += [[*random_words(rng, 30), "password=hunter2hunter2"]]
    rows = [*enumerate(map(" ".join, texts)), *edge_case_rows()]
    data_dir = write_tables(spark, tmp_path, rows, [(0, " ".join(benchmark_words))])

    expected_ids_by_stage = [
        [0, 1, 2, 4, 9004, 9004, 9004, None, None, 9007],
        [0, 2, 4, 9004, 9004, None, 9007],
        *[[0, 4, 9004, 9004, None, 9007]] * 2,
    ]
    docs = queries.read_documents(spark, data_dir)
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize_parquet(stage(spark, docs, data_dir))
        assert tuple(docs.columns) == queries.DOCUMENT_COLUMNS
        assert_same_rows(docs.select("doc_id"), zip(ids))
    redacted = " ".join([*texts[4][:-1], "[SECRET]"])
    expected = [(text, len(text)) for text in (rows[0][1], redacted)]
    assert_same_rows(docs.where("doc_id < 5").select("text", "n_chars"), expected)
    packed = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        packed.where("piece = 0").select("doc_id"), zip(expected_ids_by_stage[-1])
    )


@pytest.mark.parametrize("number, n_rows", [(1, 11), (2, 14), (3, 14)])
def test_downstream_stages_handle_edge_case_rows(spark, tmp_path, number, n_rows):
    data_dir = write_tables(spark, tmp_path, edge_case_rows(), [(None, None)])
    _, stage = corpus_pipeline.STAGES[number]
    assert (
        len(stage(spark, queries.read_documents(spark, data_dir), data_dir).collect())
        == n_rows
    )
