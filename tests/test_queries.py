"""Tests that each query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from gaugeline.plans.catalog import all_queries, get_reference_sql
from gaugeline.plans.quality import error_code_census
from gaugeline.session import using_settings
from tests.support import assert_matches_sql

WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_typical_data(spark, data_root, query):
    # The smallest dataset has no error code shared by two series families.
    data_dir = f"{data_root}/{'sf0.01' if query is error_code_census else 'sf0.001'}"
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_edge_cases_with_small_blocks_and_non_utc_time_zone(
    spark, awkward_dir, tiny_blocks, query
):
    with using_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_matches_sql(
            query(spark, awkward_dir), get_reference_sql(query), awkward_dir
        )
