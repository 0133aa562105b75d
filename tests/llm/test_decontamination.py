"""Tests for benchmark decontamination, using brute-force alignment and injected benchmark items."""

import random

import numpy as np

from gaugeline.llm import bloom
from gaugeline.llm.decontamination import Decontaminator
from gaugeline.llm.kernels.alignment import align
from gaugeline.llm.kernels.arrays import Ragged, lengths_to_offsets
from tests.llm.corpus import (
    assert_keeps_other_columns,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

ITEM_SCHEMA = "item_id LONG, text STRING"


def brute_force_score(item: list, passage: list) -> int:
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[j] - 1))
        best_score = max(best_score, *row)
    return best_score


def test_batched_alignment_matches_smith_waterman():
    rng = random.Random(1)
    batches = [
        [rng.choices(range(4), k=rng.randint(1, n)) for _ in range(300)]
        for n in (15, 50)
    ]
    alignments = align(
        *(
            Ragged(np.concatenate(batch), lengths_to_offsets(list(map(len, batch))))
            for batch in batches
        )
    )
    for item, passage, (score, start, end) in zip(*batches, alignments.T):
        assert score == brute_force_score(item, passage)
        assert score == brute_force_score(item, passage[start:end])


def test_edited_copy_scores_match_full_document_alignment(spark):
    rng = random.Random(2)
    items = [random_words(rng, rng.randint(15, 50)) for _ in range(8)]
    copies = [
        apply_random_edits(rng, rng.choice(items), rng.randint(0, 9)) for _ in range(40)
    ]
    copies += [item[2 : 2 + n] for item in items for n in (5, 13)]
    texts = [
        random_words(rng, rng.randint(0, 90))
        + c
        + random_words(rng, rng.randint(0, 20))
        for c in copies
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := brute_force_score(item, text))
        >= 2 * max(8, min(13, 0.4 * len(item)))
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    matches = Decontaminator().matches(
        docs, make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    )
    assert 40 < len(expected) < len(texts)
    assert_same_rows(matches.select("doc_id", "item_id", "score"), expected)


def test_handles_edge_cases_uppercase_punctuation_and_long_text(spark):
    rng = random.Random(3)
    item = random_words(rng, 20)
    uppercase_text = "“" + "”, ".join(item).upper()
    contaminated_rows = [
        (1, " ".join(random_words(rng, 40_000) + item)),
        (None, uppercase_text),
        (None, uppercase_text),
    ]
    items = [(7, " ".join(item))] * 2 + [
        (None, " ".join(item)),
        (8, None),
        (9, ""),
        (10, "One"),
    ]
    docs = make_documents(spark, contaminated_rows + edge_case_rows())
    benchmark = make_df(spark, items, ITEM_SCHEMA)

    match_starts = [(1, 40_000), (None, 0), (None, 0)]
    expected = [
        (i, item_id, 40, 1.0, start, start + 20)
        for i, start in match_starts
        for item_id in (7, None)
    ]
    assert_same_rows(
        Decontaminator().matches(with_clashing_columns(docs), benchmark), expected
    )
    cleaned = Decontaminator().clean(with_clashing_columns(docs), benchmark)
    assert_keeps_other_columns(cleaned)
    assert_same_rows(cleaned.select("doc_id", "text"), edge_case_rows())


def test_saturated_bloom_filter_does_not_drop_clean_documents(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_MAX_ADDRESS_BITS", 1)
    rng = random.Random(4)
    item = random_words(rng, 20)
    rows = [
        (i, " ".join(random_words(rng, 30) + (item if i < 60 else [])))
        for i in range(160)
    ]
    benchmark = make_df(spark, [(0, " ".join(item))], ITEM_SCHEMA)
    cleaned = Decontaminator().clean(make_documents(spark, rows), benchmark)
    assert_same_rows(cleaned.select("doc_id", "text"), rows[60:])


def test_detects_item_present_in_every_document(spark):
    item = "to be or not to be that is the question"
    docs = make_documents(spark, [(i, f"{i} {item}") for i in range(3000)])
    assert (
        Decontaminator().matches(docs, make_df(spark, [(0, item)], ITEM_SCHEMA)).count()
        == 3000
    )


def test_shared_passage_matches_every_item_containing_it(spark):
    rng = random.Random(5)
    items, texts = [], [random_words(rng, 80)]
    for n_items in (16, 17, 60):
        passage = random_words(rng, 59)
        items += [
            random_words(rng, i % 3) + passage + random_words(rng, 6)
            for i in range(n_items)
        ]
        # Synthetic exact, reworded, partial and corrupted copies.
        copies = [
            passage,
            passage + random_words(rng, 6),
            passage[20:40],
            apply_random_edits(rng, passage, 6),
        ]
        texts += [
            random_words(rng, rng.randint(0, 90)) + copy + random_words(rng, 9)
            for copy in copies
        ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := brute_force_score(item, text)) >= 2 * 13
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    assert len(expected) == 4 * len(items)
    matches = Decontaminator().matches(docs, benchmark)
    assert_same_rows(matches.select("doc_id", "item_id", "score"), expected)
    assert_same_rows(Decontaminator().clean(docs, benchmark).select("doc_id"), [(0,)])


def test_short_items_match_only_when_unlikely_by_chance(spark):
    rng = random.Random(6)
    two_words, three_words, seven_words, eight_words, nine_words = (
        random_words(rng, n) for n in (2, 3, 7, 8, 9)
    )
    # The questions and corrupted copies are synthetic.
    two_clauses = ["小船每小时走九里", "三小时走几里"]
    one_clause = ["一只蓝色的小船从北岸划到南岸需要几个小时"]
    common_phrase = ["it", "is", "so"]
    items = [
        two_words,
        three_words,
        seven_words,
        eight_words,
        nine_words,
        two_clauses,
        one_clause,
        common_phrase,
    ]
    copies = [
        *items,
        *(
            item[:4] + ["changed"] + item[5:]
            for item in (eight_words, nine_words, seven_words)
        ),
    ]
    copies += [two_words[::-1], seven_words[:6], common_phrase * 2000]
    texts = [
        " ".join(random_words(rng, 31) + copy + random_words(rng, i % 2))
        for i, copy in enumerate(copies)
    ]
    benchmark = make_df(spark, enumerate(map("，".join, items)), ITEM_SCHEMA)

    expected = [
        (i, i, 2 * len(item), 31, 31 + len(item)) for i, item in enumerate(items[:-1])
    ]
    expected += [(8, 3, 13, 31, 39), (9, 4, 15, 31, 40)]
    matches = Decontaminator().matches(
        make_documents(spark, enumerate(texts)), benchmark
    )
    assert_same_rows(matches.drop("similarity"), expected)
