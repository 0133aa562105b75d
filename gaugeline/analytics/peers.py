"""Correlation analysis for sensors in the same family.

Readings are never self-joined. Each series is aggregated to one row of hourly means, and
correlations are computed by matrix multiplication over tiles of these rows. A large family is split
into many tiles, with each tile pair as a unit of work, so no task holds the whole family.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, size

from gaugeline.analytics.rollups import hourly_curves
from gaugeline.functions.correlation import pearson, pearson_matrix
from gaugeline.functions.series import family_of
from gaugeline.operators.components import connected_components
from gaugeline.operators.salting import salted_join
from gaugeline.operators.spread import repartition_by_hash
from gaugeline.sources.scratch import materialize

MIN_SHARED_HOURS = 48
TILE_SERIES = 512

# Series with long histories get smaller tiles, keeping a task's matrices to about 16 MB each.
_MAX_MEANS_PER_TILE = 2_000_000


def peer_correlations(readings: DataFrame, tile_series: int = TILE_SERIES) -> DataFrame:
    """Compute the Pearson correlation of hourly means for same-family pairs with enough overlap."""
    schema = "family STRING, series_a STRING, series_b STRING, shared_hours BIGINT, correlation DOUBLE"
    members = _assign_tiles(
        _filter_comparable_series(materialize(hourly_curves(readings))), tile_series
    )
    return _apply_to_tile_pairs(members, "sequence(0L, tiles - 1)", _correlate, schema)


def correlated_groups(
    readings: DataFrame, min_correlation: float = 0.8, tile_series: int = TILE_SERIES
) -> DataFrame:
    """Label each series with the name and size of its connected component in the correlation graph.

    A component is named after its smallest series name. Each tile pair emits only a spanning forest
    of its edges. The first pass compares each tile with itself and its neighbours, which connects
    most of a highly correlated family in linear time. The second pass compares only the series
    outside the family's largest component with all others.
    """

    def compute_edges(members: DataFrame, partner_tiles_sql: str) -> DataFrame:
        def kernel(tile_pair: pd.DataFrame) -> pd.DataFrame:
            return _spanning_links(tile_pair, min_correlation)

        return _apply_to_tile_pairs(
            members, partner_tiles_sql, kernel, "node STRING, root STRING"
        )

    curves = materialize(hourly_curves(readings))
    members = materialize(_assign_tiles(_filter_comparable_series(curves), tile_series))
    components = compute_edges(
        members, "sequence(greatest(tile - 1, 0), least(tile + 1, tiles - 1))"
    )
    if not (
        large_families := members.where("tiles > 1").drop("tile", "tiles")
    ).isEmpty():
        components = connected_components(components)
        retiled = _retile_largest_group_last(
            _with_group_name(large_families, components), tile_series
        )
        extra_edges = compute_edges(
            retiled, "sequence(0L, if(tile < outer_tiles, tiles, outer_tiles) - 1)"
        )
        components = connected_components(components.union(extra_edges))
    labelled = materialize(_with_group_name(curves.select("series"), components))
    group_sizes = labelled.groupBy("group_name").agg(count("*").alias("group_size"))
    joined = salted_join(labelled, group_sizes, ["group_name"], spread_by="series")
    return joined.select("series", "group_name", "group_size")


def _filter_comparable_series(curves: DataFrame) -> DataFrame:
    return curves.where(size("hours") >= MIN_SHARED_HOURS).select("*", family_of())


def _with_group_name(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "series"), "series", "left")
    return joined.selectExpr("* EXCEPT (root)", "coalesce(root, series) AS group_name")


def _load(tile_series: int) -> str:
    """Return SQL for the fractional number of tiles needed to hold a group of series."""
    return (
        f"greatest(count(*) / {tile_series}, sum(size(hours)) / {_MAX_MEANS_PER_TILE})"
    )


def _assign_tiles(members: DataFrame, tile_series: int) -> DataFrame:
    """Hash each series to a ``tile``, and add its family's tile count as ``tiles``."""
    tile_counts = members.groupBy("family").agg(
        expr(f"ceil({_load(tile_series)}) AS tiles")
    )
    joined = salted_join(members, tile_counts, ["family"], spread_by="series")
    return joined.selectExpr("*", "pmod(xxhash64(series), tiles) AS tile")


def _retile_largest_group_last(members: DataFrame, tile_series: int) -> DataFrame:
    """Retile multi-group families, placing the largest group after the others' ``outer_tiles``."""
    group_loads = members.groupBy("family", "group_name").agg(
        expr(f"{_load(tile_series)} AS load")
    )
    families = group_loads.groupBy("family").agg(
        expr("max(struct(load, group_name)).group_name AS core"),
        expr("ceil(sum(load) - max(load)) AS outer_tiles"),
        expr("ceil(max(load)) AS core_tiles"),
    )
    hash_bucket_sql = "pmod(xxhash64(series), {})".format
    tile_sql = f"if(group_name = core, outer_tiles + {hash_bucket_sql('core_tiles')}, {hash_bucket_sql('outer_tiles')})"
    multi_group_families = materialize(families.where("outer_tiles > 0"))
    retiled = salted_join(members, multi_group_families, ["family"], spread_by="series")
    return retiled.selectExpr(
        "*", f"{tile_sql} AS tile", "outer_tiles + core_tiles AS tiles"
    )


def _apply_to_tile_pairs(
    members: DataFrame,
    partner_tiles_sql: str,
    kernel: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each tile pair from ``partner_tiles_sql``, which must be symmetric."""
    tile_pairs = members.selectExpr(
        "*", f"explode({partner_tiles_sql}) AS partner"
    ).selectExpr("*", "least(tile, partner) AS low", "greatest(tile, partner) AS high")
    keys = ["family", "low", "high"]
    return (
        repartition_by_hash(tile_pairs, *keys)
        .groupBy(keys)
        .applyInPandas(kernel, schema)
    )


def _correlate(members: pd.DataFrame) -> pd.DataFrame:
    """Correlate series across the ``low`` and ``high`` tiles, or within the tile if they match."""
    members = members.sort_values("series")
    hours, col_indices = np.unique(
        np.concatenate(members["hours"].to_list()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(members)), members["hours"].map(len))
    means = np.full((len(members), len(hours)), np.nan)
    means[row_indices, col_indices] = np.concatenate(members["means"].to_list())
    left, right = (
        np.flatnonzero(members["tile"] == members[side]) for side in ("low", "high")
    )
    shared_hours, correlation, needs_recompute = pearson_matrix(
        means[left], means[right]
    )
    pair_mask = shared_hours >= MIN_SHARED_HOURS
    if members["low"].iat[0] == members["high"].iat[0]:
        pair_mask = np.triu(pair_mask, 1)
    for row in np.flatnonzero((pair_mask & needs_recompute).any(axis=1)):
        correlation[row] = pearson(means[left[row]], means[right])[1]
    a, b = np.nonzero(pair_mask)
    names = members["series"].to_numpy()
    return pd.DataFrame(
        {
            "family": members["family"].iat[0],
            "series_a": names[np.minimum(left[a], right[b])],
            "series_b": names[np.maximum(left[a], right[b])],
            "shared_hours": shared_hours[a, b],
            "correlation": correlation[a, b],
        }
    )


def _spanning_links(members: pd.DataFrame, min_correlation: float) -> pd.DataFrame:
    """Link each series to the smallest name in its connected component within this tile pair."""
    pairs = _correlate(members)
    pairs = pairs.loc[pairs["correlation"] >= min_correlation, ["series_a", "series_b"]]
    names, endpoints = np.unique(pairs.to_numpy(), return_inverse=True)
    src, dst = endpoints.reshape(-1, 2).T
    roots = np.arange(len(names))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    edges = pd.DataFrame({"node": names, "root": names[roots]})
    return edges[edges["node"] != edges["root"]]
