"""Clustering and similarity search on z-normalised daily curves."""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, lit, pandas_udf, xxhash64

from gaugeline.analytics.distributions import hour_of_day_medians
from gaugeline.analytics.rollups import hourly_means
from gaugeline.functions.time import date_of_day
from gaugeline.models.training import SEED, stable_layout
from gaugeline.operators.blocks import split_groups
from gaugeline.operators.spread import repartition_by_hash
from gaugeline.sources.scratch import materialize

HOURS = 24
CANDIDATES = 8192

_DAY_KEY = ["series", "reading_date"]
_BITS_PER_AXIS = 6
_DISTANCES_PER_BATCH = 4_000_000
_MATCH_SCHEMA = "series STRING, reading_date DATE, match_series STRING, match_date DATE, distance DOUBLE"


def _standardize_curves(
    hourly_df: DataFrame, keys: list[str], hour_col: str, value_col: str
) -> DataFrame:
    """Return a z-normalised ``curve`` for each non-constant group that has all 24 hours."""
    daily_df = hourly_df.groupBy(keys).agg(
        expr(f"sort_array(collect_list(struct({hour_col}, {value_col} AS y))).y AS y")
    )
    array_sum_sql = "aggregate({}, 0D, (total, y) -> total + {})".format
    return (
        daily_df.where(
            f"size(y) = {HOURS} AND double(array_min(y)) < double(array_max(y))"
        )
        .selectExpr("*", f"{array_sum_sql('y', 'y')} / {HOURS} AS centre")
        .selectExpr(
            "*", f"sqrt({array_sum_sql('y', 'pow(y - centre, 2)')} / {HOURS}) AS scale"
        )
        .selectExpr(*keys, "transform(y, y -> (y - centre) / scale) AS curve")
    )


def day_curves(readings: DataFrame) -> DataFrame:
    """Return the z-normalised hourly means for each complete day of each series."""
    reading_date = date_of_day(floor(col("hour") / HOURS))
    hourly_df = hourly_means(readings).withColumn("reading_date", reading_date)
    return _standardize_curves(hourly_df, _DAY_KEY, "hour", "mean")


def cluster_profiles(readings: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Run k-means on median daily profiles; return each series' cluster and centroid distance."""
    medians = hour_of_day_medians(readings)
    profiles = materialize(
        _standardize_curves(medians, ["series"], "hour_of_day", "median_value")
    )
    profiles = profiles.withColumn("features", array_to_vector("curve"))
    num_profiles = profiles.count()
    if not num_profiles:
        return profiles.selectExpr("series", "0 AS cluster_id", "0D AS distance")
    with stable_layout(profiles, ["series"], num_profiles) as train_df:
        k_means = KMeans(
            k=num_clusters, maxIter=100, tol=0.02, seed=SEED, predictionCol="cluster_id"
        )
        clustered_df = k_means.fit(train_df).transform(profiles)
    centroid = expr(
        f"array({', '.join(f'avg(curve[{hour}])' for hour in range(HOURS))}) AS centre"
    )
    centroids = clustered_df.groupBy("cluster_id").agg(centroid)
    squared_diffs = "zip_with(curve, centre, (a, b) -> pow(a - b, 2))"
    # Safe to broadcast: there are at most `num_clusters` centroids.
    return clustered_df.join(broadcast(centroids), "cluster_id").selectExpr(
        "series",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )


def similar_days(
    readings: DataFrame,
    query_days: DataFrame,
    top_k: int = 5,
    orderings: int = 4,
    candidates: int = CANDIDATES,
) -> DataFrame:
    """Find approximate nearest neighbours in other series for each query ``series, reading_date``.

    Curves are sorted by Z-order to preserve locality, split into blocks, and compared only within
    a block. Using several randomly rotated orderings recovers neighbours that a single ordering
    separates. Each block holds about ``candidates`` curves regardless of the total count, so even
    a large set of identical curves is split evenly.
    """
    query_keys = query_days.select(_DAY_KEY).distinct().withColumn("wanted", lit(True))
    curves = materialize(
        day_curves(readings).join(query_keys, _DAY_KEY, "left").fillna(False)
    )
    z_order = pandas_udf(_z_order, "BINARY")("ordering", "curve", xxhash64(*_DAY_KEY))
    indexed_df = curves.selectExpr(
        "*", f"explode(sequence(1, {orderings})) AS ordering"
    )
    indexed_df = indexed_df.withColumn("position", z_order)
    blocks = split_groups(
        indexed_df, ["ordering"], "position", _DAY_KEY, block_rows=candidates
    )
    fallback = _fallback_curves(curves, top_k)
    grouped = repartition_by_hash(
        blocks.rows.drop("position"), *blocks.block_keys
    ).groupBy(blocks.block_keys)
    rank_window = Window.partitionBy(_DAY_KEY).orderBy(
        "distance", "match_series", "match_date"
    )
    return (
        grouped.applyInPandas(
            lambda block: _search_block(block, fallback, top_k), _MATCH_SCHEMA
        )
        .repartition(*_DAY_KEY)
        .dropDuplicates([*_DAY_KEY, "match_series", "match_date"])
        .withColumn("place", F.row_number().over(rank_window))
        .where(col("place") <= top_k)
        .select(*_DAY_KEY, "place", "match_series", "match_date", "distance")
    )


def _fallback_curves(curves: DataFrame, top_k: int) -> pd.DataFrame:
    """Collect fallback candidates so that a series alone in its block still gets matches."""
    row_number = F.row_number().over(
        Window.partitionBy("series").orderBy("reading_date")
    )
    earliest_curves = curves.withColumn("place", row_number).where(
        col("place") <= top_k
    )
    fallback_rows = (
        earliest_curves.orderBy(_DAY_KEY).select(*_DAY_KEY, "curve").take(2 * top_k)
    )
    return pd.DataFrame(map(tuple, fallback_rows), columns=[*_DAY_KEY, "curve"])


def _z_order(
    orderings: pd.Series, curves: pd.Series, tie_breaks: pd.Series
) -> pd.Series:
    points = np.stack(curves)
    for ordering in orderings.unique():
        rng = np.random.default_rng([SEED, ordering])
        rotation = np.linalg.qr(rng.normal(size=(HOURS, HOURS))).Q
        mask = (orderings == ordering).to_numpy()
        points[mask] = points[mask] @ rotation + rng.normal(scale=0.3, size=HOURS)
    quantized = ((np.tanh(0.8 * points) + 1) / 2 * (2**_BITS_PER_AXIS - 1e-9)).astype(
        np.uint8
    )
    bit_planes = np.hstack(
        [quantized >> bit & 1 for bit in reversed(range(_BITS_PER_AXIS))]
    )
    tie_bytes = tie_breaks.to_numpy(copy=True).view(np.uint8).reshape(-1, 8)
    return pd.Series(
        [
            row.tobytes()
            for row in np.hstack([np.packbits(bit_planes, axis=1), tie_bytes])
        ]
    )


def _search_block(
    block: pd.DataFrame, fallback: pd.DataFrame, top_k: int
) -> pd.DataFrame:
    query_rows = np.flatnonzero(block["wanted"])
    candidates = pd.concat([block[fallback.columns], fallback]).drop_duplicates(
        _DAY_KEY
    )
    points = np.stack(candidates["curve"])
    series_ids = pd.factorize(candidates["series"])[0]
    k = min(top_k, len(candidates))
    neighbours = []
    for batch in np.array_split(
        query_rows, len(query_rows) * len(candidates) // _DISTANCES_PER_BATCH + 1
    ):
        # All curves have the same norm, so the largest dot products give the smallest distances.
        dissimilarity = np.where(
            series_ids[batch, None] == series_ids, np.inf, -points[batch] @ points.T
        )
        neighbours.append(np.argpartition(dissimilarity, k - 1, axis=1)[:, :k])
    query_idx = np.repeat(query_rows, k)
    match_idx = np.concatenate(neighbours).ravel()
    series_names = candidates["series"].to_numpy()
    dates = candidates["reading_date"].to_numpy()
    matches = pd.DataFrame(
        {
            "series": series_names[query_idx],
            "reading_date": dates[query_idx],
            "match_series": series_names[match_idx],
            "match_date": dates[match_idx],
            "distance": np.linalg.norm(points[query_idx] - points[match_idx], axis=1),
        }
    )
    return matches[series_ids[query_idx] != series_ids[match_idx]]
