"""Helpers to build small tables and compare results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.sources.datasets import table_path

START = datetime(2025, 1, 1, tzinfo=UTC)
FIRST_SLOT = int(START.timestamp()) // 30


def timestamp_at(
    seconds: float | None = 0, hours: float = 0, days: float = 0
) -> datetime | None:
    """Return ``START`` plus the given offset, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(days, seconds, hours=hours)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a Spark DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def rows_of(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples with UTC timestamps, sorted deterministically by content."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(_normalize_value, table), key=_row_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in value and type, ignoring row order and float rounding error."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match the reference SQL output, which must be non-empty."""
    expected = run_sql(sql, data_dir)
    assert len(expected), "comparing two empty tables proves nothing"
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    """Count the hash- and range-partitioning exchanges in a physical plan."""
    return plan.count("Exchange hashpartitioning") + plan.count(
        "Exchange rangepartitioning"
    )
