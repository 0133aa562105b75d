"""Tests for prefix scans, salted joins and scratch tables."""

from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from gaugeline.operators.salting import salted_join
from gaugeline.operators.scans import (
    exclusive_prefix_max,
    prefix_scan,
    exclusive_prefix_sum,
)
from gaugeline.session import using_settings
from gaugeline.sources.scratch import scratch_tables, materialize_parquet
from tests.support import assert_same_rows, make_df


def test_prefix_scan_accumulates_across_blocks_and_resets_per_key(spark):
    values = [i * 7 % 11 for i in range(40)]
    rows = [(k, *entry) for k in "ab" for entry in enumerate(values)]
    df = make_df(spark, rows, "k STRING, i INT, v INT")
    scans = {
        "total": exclusive_prefix_sum(col("v")),
        "peak": exclusive_prefix_max(col("v")),
    }
    scanned_df = prefix_scan(df, ["k"], expr("i div 3"), ["i"], **scans)
    expected = list(
        zip(range(40), values, accumulate([0, *values]), accumulate([0, *values], max))
    )
    assert_same_rows(scanned_df, [(k, *entry) for k in "ab" for entry in expected])


def test_salted_join_matches_regular_join_and_distributes_hot_key(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "nullif(if(id % 10 > 0, -1, id), 0) AS key"
    )
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "2 * id AS fact")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, shuffle_join_conf):
        for how in ("inner", "left"):
            joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
            assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 4500
        )


def test_scratch_tables_are_deleted_and_materialized_tables_persist(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(5))
        materialized_df, [scratch_file, *_] = (
            materialize_parquet(scratch_df),
            scratch_df.inputFiles(),
        )
    assert (
        materialized_df.count() == 5 and not Path(urlparse(scratch_file).path).exists()
    )
