"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from gaugeline.session import get_shuffle_partitions
from gaugeline.sources.files import unique_token
from gaugeline.sources.scratch import materialize

_BROADCAST_ROWS = 100_000


def unique_column_name(label: str) -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{label}_{unique_token()}"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join skewed ``rows`` to a ``lookup`` table with few rows per key.

    A salt hashed from ``spread_by`` distributes each key's rows across all partitions. Lookup rows
    are replicated only for the salts that occur for their key, which avoids needless copies of rare
    keys and requires no broadcast. The trade-off is a second scan of the key columns of ``rows``.
    """
    salt_col = unique_column_name("salt")
    num_salts = lit(get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn(salt_col, pmod(xxhash64(spread_by), num_salts))
    salted_lookup = (
        salted.select(*join_keys, salt_col).distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, salt_col], how).drop(salt_col)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Broadcast a small ``lookup`` to avoid a shuffle; otherwise use :func:`salted_join`."""
    lookup = materialize(lookup)
    if lookup.count() <= _BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(join_keys), how)
    return salted_join(rows, lookup, join_keys, spread_by, how)
