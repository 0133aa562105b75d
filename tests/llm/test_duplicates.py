"""Tests for the Jaccard join and repeated passage removal, checked against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gaugeline.llm.jaccard import JaccardJoin
from gaugeline.llm.kernels.arrays import Ragged, lengths_to_offsets
from gaugeline.llm.kernels.set_join import BlockIndex, OverlapCache
from gaugeline.llm.substrings import remove_repeated_passages
from gaugeline.session import using_settings
from gaugeline.sources.scratch import materialize_parquet
from tests.llm.corpus import (
    assert_keeps_other_columns,
    count_shuffles,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows

SMALL_BLOCK_OPTIONS = {"block_bytes": 20_000, "tile_sets": 4}


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width, 0) + 1)
    return frozenset(tuple(words[i : i + width]) for i in starts if words)


def is_similar(left: frozenset, right: frozenset, threshold_pct: int = 75) -> bool:
    smaller, larger = sorted((left, right), key=len)
    overlap = len(smaller & larger)
    return bool(smaller) and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def brute_force_components(rows, width=5, threshold_pct=75):
    shingle_sets, labels = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and is_similar(
            shingle_sets[a], shingle_sets[b], threshold_pct
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            i
            for (i, _), row_label in zip(rows, labels)
            if row_label == label and i is not None
        ]
        for label in labels
    ]
    return [
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, shingle_sets, member_ids)
    ]


@pytest.fixture(scope="module")
def near_copies():
    """Build a large cluster straddling the similarity threshold, a chain and a shared passage."""
    rng = random.Random(2)
    base = random_words(rng, 120)
    passage = random_words(rng, 80)
    chain = [random_words(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(80)
    ] + chain
    texts += [passage + random_words(rng, rng.randint(5, 40)) for _ in range(40)]
    texts += [[word.upper() for word in "a b c d e f".split()], "a b c d e f".split()]
    ids = rng.sample(range(1000), len(texts))
    return [(i, " ".join(words)) for i, words in zip(ids, texts)] + edge_case_rows()


@pytest.mark.parametrize(
    "sizes", [{}, SMALL_BLOCK_OPTIONS], ids=["whole cells", "cut cells"]
)
def test_connected_components_match_brute_force(spark, near_copies, sizes):
    components = JaccardJoin(**sizes).components(
        with_clashing_columns(make_documents(spark, near_copies))
    )
    assert_keeps_other_columns(components, "n_shingles", "component_id")
    actual = components.select("doc_id", "n_shingles", "component_id")
    assert_same_rows(actual, brute_force_components(near_copies))


def test_finds_all_similar_pairs_with_small_vocabulary(spark):
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.sample("abcdefghijklmnopq", rng.randint(3, 11))))
        for i in range(250)
    ]
    join = JaccardJoin(shingle_words=1, percent=65, **SMALL_BLOCK_OPTIONS)
    components = join.components(make_documents(spark, rows)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(components, brute_force_components(rows, 1, 65))

    sets = [shingles(text, 1) for _, text in rows]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(250), 2)
        if is_similar(sets[a], sets[b], 65)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in similar_pairs
    ]
    assert len(expected) > 50
    assert_same_rows(join.pairs(make_documents(spark, rows)), expected)


def test_similarity_threshold_is_inclusive(spark):
    words_a = random_words(random.Random(4), 104)
    words_b = random_words(random.Random(5), 104)
    texts = [words_a, words_a[:79], words_b, words_b[:78]]
    components = JaccardJoin().components(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_same_rows(
        components.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    deduplicated = JaccardJoin().deduplicate(
        with_clashing_columns(
            materialize_parquet(make_documents(spark, edge_case_rows()))
        )
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffles(deduplicated) == 2
        ), "one for the documents and one for the leaders"
    assert_keeps_other_columns(deduplicated)
    expected_ids = [9001, 9002, 9003, 9004, 9004, None, None, -5, 9006, 9007, 2**62]
    assert_same_rows(deduplicated.select("doc_id"), zip(expected_ids))


def test_index_probe_prunes_blocks_and_trailing_entries():
    sizes = np.array([50, 100, 100, 100, 120])
    positions = np.array([0, 3, 9, 14, 0])
    index = BlockIndex(np.full(5, 7), positions, np.arange(5), sizes, 75)
    assert index.probe(np.array([7]), np.array([0]), 112).tolist() == [1, 2]
    assert index.probe(np.array([7]), np.array([22]), 112).tolist() == []


def test_overlap_cache_reuses_overlaps_of_similar_set():
    rows = [range(0, 20), range(3, 23), range(4, 24)]
    overlaps = OverlapCache(Ragged(np.concatenate(rows), lengths_to_offsets([20] * 3)))
    assert overlaps.derive(1, 0, np.array([0])).tolist() == [17]
    assert overlaps.derive(2, 1, np.array([0, 1])).tolist() == [16, 19]
    overlaps.known[1, 0] += 100
    assert overlaps.derive(2, 1, np.array([0])).tolist() == [116]


def brute_force_removal(rows, width):
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, text), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), (
            None if text is None else remaining_words
        )


@pytest.mark.parametrize("width, block_bytes", [(35, 1 << 22), (35, 3_000), (2, 3_000)])
def test_removes_all_occurrences_of_repeated_passages(
    spark, near_copies, width, block_bytes
):
    rng = random.Random(6)
    too_short = random_words(rng, 34)
    passage_a = random_words(rng, 35)
    passage_b = random_words(rng, 35)
    texts = [
        too_short,
        ["x", *too_short],
        passage_a + ["😀"] + passage_a,
        passage_a + passage_b,
        passage_b,
        ["la"] * 36,
    ]
    rows = near_copies + [
        (2000 + i, " \n".join(words)) for i, words in enumerate(texts)
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    cleaned = remove_repeated_passages(docs, width, block_bytes)
    assert_keeps_other_columns(cleaned, "n_words", "n_removed", "removed")
    actual = cleaned.select("doc_id", "n_words", "n_removed", "text").collect()
    actual = [
        (*row[:3], None if row.text is None else split_words(row.text))
        for row in actual
    ]
    assert_same_rows(actual, brute_force_removal(rows, width))


def test_merges_removed_intervals_and_preserves_remaining_whitespace(spark):
    docs = make_documents(spark, [(1, "é\n\na b  c d\tkept a b"), (2, "c d")])
    row = remove_repeated_passages(docs, 2).where("doc_id = 1").first()
    assert (row.text, row.removed) == ("é\n\n\tkept ", [(3, 11), (17, 20)])
