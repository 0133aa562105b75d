"""Tests for best-fit bin packing of sequences and shards."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.kernels.best_fit import best_fit_decreasing
from gaugeline.llm.packing import SequencePacker, assemble_sequences
from gaugeline.llm.queries import VOCABULARY
from gaugeline.llm.sharding import assign_shards
from gaugeline.llm.tokenization import TextEncoder
from tests.llm.corpus import (
    assert_keeps_other_columns,
    make_documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_same_rows, make_df


def brute_force_fills(sizes: list[int], capacity: int) -> list[int]:
    fills = []
    for size in sorted(sizes, reverse=True):
        candidates = [fill for fill in fills if fill + size <= capacity]
        if candidates:
            fills.remove(max(candidates))
        fills.append(max(candidates, default=0) + size)
    return sorted(fills)


def check_contiguous_fills(placements) -> list[int]:
    """Assert that ``(bin, offset, size)`` rows are contiguous and return sorted bin fill levels."""
    fills = Counter()
    for bin_id, offset, size in sorted(placements):
        assert offset == fills[bin_id]
        fills[bin_id] += size
    return sorted(fills.values())


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_per_item_packing(seed):
    rng = random.Random(seed)
    sizes = rng.choices(rng.sample(range(1, 120), rng.randint(1, 40)), k=300)
    placements = best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), 100)
    fills = check_contiguous_fills(
        (p.bin, p.offset, p.size * p.taken) for p in placements
    )
    assert fills == brute_force_fills(sizes, 100)


@pytest.mark.parametrize("largest, most_bins", [(1, 13), (70, 440)])
def test_tree_merges_underfull_leaf_bins(spark, largest, most_bins):
    sizes = [1 + i % largest for i in range(1200)]
    items = make_df(spark, enumerate(sizes), "item LONG, size LONG")
    placements = SequencePacker(
        100, node_items=8 if largest == 1 else 64, fan_in=4
    ).place(items)
    fills = check_contiguous_fills(
        placements.join(items, "item").select("bin", "offset", "size").collect()
    )
    assert sum(fills) == sum(sizes) and fills[-1] <= 100
    assert fills[0] + fills[1] > 100 and len(fills) <= 1.25 * most_bins


@pytest.mark.parametrize("partner, n_bins", [(60, 401), (61, 402)])
def test_finds_only_mergeable_pair_among_many_bins(spark, partner, n_bins):
    items = make_df(
        spark, enumerate([40, *[61] * 400, partner]), "item LONG, size LONG"
    )
    placements = SequencePacker(100, node_items=16, fan_in=4).place(items)
    fills = check_contiguous_fills(
        placements.join(items, "item").select("bin", "offset", "size").collect()
    )
    assert len(fills) == n_bins and fills[-1] <= 100


def test_node_propagates_all_underfull_bins():
    sizes = [100] * 3 + [*range(60, 80)]
    items = pa.table(
        {"node": [0] * len(sizes), "item": range(len(sizes)), "size": sizes}
    )
    packed = SequencePacker(100, node_items=16, fan_in=4)._pack_node(items)
    assert sorted(packed["handed_up"].to_pylist()) == [0] * 3 + sizes[3:]
    assert sorted(packed.filter(packed["climbs"])["handed_up"].to_pylist()) == [60, 61]


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(random_words(rng, rng.randint(0, 60)))) for i in range(200)
    ] + edge_case_rows()
    rows += [(300 + n, "a " * n) for n in (126, 127, 128, 255)]
    encoder = TextEncoder.from_file(VOCABULARY, end_id=0)
    docs = with_clashing_columns(make_documents(spark, rows))
    chunks = SequencePacker(128, node_items=512, fan_in=2).pack(docs, encoder)

    expected = [
        (
            doc_id,
            start // 128,
            start,
            np.array(ids[start : start + 128], "<u4").tobytes(),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(encoder, [text for _, text in rows])
        )
        for start in range(0, len(ids), 128)
    ]
    assert_same_rows(chunks.select("doc_id", "piece", "start", "ids"), expected)
    fills = check_contiguous_fills(
        chunks.select("sequence_id", "offset", "length").collect()
    )
    assert fills[-1] <= 128 and len(fills) <= 1.02 * sum(fills) / 128

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks).collect()
    }
    for chunk in chunks.collect():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)


def shard_sizes(sharded, rows) -> list[int]:
    """Validate rows, sizes, slots and duplicate co-location, then return sorted bytes per shard."""
    actual = sharded.select("doc_id", "text", "size", "shard", "slot").collect()
    expected = [(doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_same_rows([row[:3] for row in actual], expected)
    check_contiguous_fills((row.shard, row.slot, 1) for row in actual)
    assert len({(row.text, row.shard) for row in actual}) == len(
        {row.text for row in actual}
    )
    bytes_by_shard = defaultdict(int)
    for row in actual:
        bytes_by_shard[row.shard] += row.size
    assert sorted(bytes_by_shard) == list(range(len(bytes_by_shard)))
    return sorted(bytes_by_shard.values())


def test_fixed_capacity_shards_match_best_fit_decreasing(spark):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, rng.randint(1, 90))) for _ in range(200)]
    rows = [
        *enumerate(rng.choices(texts, k=400) + [f"{n:05}" for n in range(3000)]),
        *edge_case_rows(),
    ]
    sharded = assign_shards(
        with_clashing_columns(make_documents(spark, rows)), capacity=5000
    )
    assert_keeps_other_columns(sharded, "size", "shard", "slot")
    text_counts = Counter(text or "" for _, text in rows)
    sizes = [count * (len(text.encode()) + 1) for text, count in text_counts.items()]
    assert shard_sizes(sharded, rows) == brute_force_fills(sizes, 5000)


def test_isolates_hot_group_and_balances_remaining_shards(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"{i:04}") for i in range(1500)]
    *other_sizes, hot_size = shard_sizes(
        assign_shards(make_documents(spark, rows), n_shards=8), rows
    )
    assert (
        hot_size == 2500
        and len(other_sizes) == 7
        and other_sizes[-1] - other_sizes[0] <= 5
    )


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 5, "n_shards": 2}, {"n_shards": 0}]
)
def test_requires_exactly_one_of_capacity_or_n_shards(spark, limits):
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), **limits)
