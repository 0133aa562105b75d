"""Tests for the skew-handling operators that split a large group across tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from gaugeline.functions.summaries import MAX, SUM
from gaugeline.operators.blocks import (
    BLOCK_ROWS_SETTING,
    MAX_BLOCKS_SETTING,
    split_groups,
)
from gaugeline.operators.components import connected_components
from gaugeline.operators.spread import explode_count
from gaugeline.operators.trailing import aggregate_trailing_window
from gaugeline.session import using_settings
from tests.support import assert_same_rows, make_df


@pytest.fixture
def lopsided(spark):
    """Return skewed data: one key has a third of the rows, mostly in a narrow position range."""
    return spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        "if(id < 290000, id, id * id) AS position",
    )


def test_splits_hot_key_evenly_and_leaves_small_groups_intact(spark, lopsided):
    with using_settings(spark, {BLOCK_ROWS_SETTING: "2000"}):
        blocks = split_groups(lopsided, ["key"], "position")
    block_stats = blocks.rows.groupBy("key", "block").agg(
        count("*").alias("n"),
        F.min("position").alias("low"),
        F.max("position").alias("high"),
    )
    split_blocks = block_stats.where("block > 0").orderBy("block").collect()
    assert {row.key for row in split_blocks} == {-1}
    assert max(row.n for row in split_blocks) < 3 * 2000
    assert all(
        left.high < right.low for left, right in zip(split_blocks, split_blocks[1:])
    )


def test_block_size_grows_to_limit_broadcast_split_points(spark, lopsided):
    with using_settings(spark, {BLOCK_ROWS_SETTING: "8", MAX_BLOCKS_SETTING: "100"}):
        blocks = split_groups(lopsided, ["key"], "position")
    assert 0 < sum(len(row.cuts) for row in blocks.cuts.collect()) <= 100


def make_rows_with_ties():
    rng = Random(2)
    return [
        (i, rng.choice("aaab"), rng.randrange(-200, 200), rng.choice([None, *range(9)]))
        for i in range(900)
    ]


def test_running_aggregates_span_block_boundaries(spark, any_blocks):
    rows = make_rows_with_ties()
    df = make_df(spark, rows, "id INT, key STRING, position BIGINT, x BIGINT")
    df = df.selectExpr("*", "x AS before", "x AS after", "x AS total")
    blocks = split_groups(df, ["key"], "position")
    result = blocks.running({"before": SUM}, {"after": MAX}, ["total"])
    expected = []
    for i, key, position, _ in rows:
        group = [(p, x) for _, k, p, x in rows if k == key and x is not None]
        prefix = [x for p, x in group if p <= position]
        suffix_max = max((x for p, x in group if p >= position), default=None)
        expected.append(
            (i, sum(prefix) if prefix else None, suffix_max, sum(x for _, x in group))
        )
    assert_same_rows(result.select("id", "before", "after", "total"), expected)


@pytest.mark.parametrize("width", [1, 7, 150])
def test_trailing_windows_match_brute_force(spark, tiny_blocks, width):
    rows = make_rows_with_ties()
    df = make_df(spark, rows, "id INT, key STRING, position BIGINT, x BIGINT")
    result = aggregate_trailing_window(
        df, ["key"], "position", width, {"x": SUM}, split_by=["id"]
    )
    expected = []
    for i, key, end, _ in rows:
        window_values = [
            x
            for _, k, p, x in rows
            if k == key and end - width < p <= end and x is not None
        ]
        expected.append((i, sum(window_values) if window_values else None))
    assert_same_rows(result.select("id", "x"), expected)


def test_explode_count_distributes_large_count_across_partitions(spark):
    counts = make_df(
        spark, [(1, 2_000_003), (2, 1), (3, 0), (4, None)], "id INT, n BIGINT"
    )
    exploded_df = explode_count(counts, "id", col("n"), "i")
    assert_same_rows(
        exploded_df.groupBy("id").agg(
            count_distinct("i"), count("*"), F.min("i"), F.max("i")
        ),
        [(1, 2_000_003, 2_000_003, 0, 2_000_002), (2, 1, 1, 0, 0)],
    )
    assert (
        exploded_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 500_000
    )


@pytest.mark.parametrize("links_per_task", [1000, 100])
def test_connected_components_handles_long_chains_and_hubs(spark, links_per_task):
    chain = list(range(200))
    Random(3).shuffle(chain)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(1000, leaf) for leaf in range(500, 600)] + [(2001, 2000), (2001, 2000)]
    components = connected_components(
        make_df(spark, edges, "node INT, root INT"), links_per_task
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 600)
    ]
    assert_same_rows(components, [*expected, (1000, 500), (2001, 2000)])
