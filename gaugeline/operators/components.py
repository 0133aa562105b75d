"""Connected components using the large-star/small-star algorithm (Kiveris et al. 2014).

Each task contracts its local edges between iterations, which greatly reduces the iteration count.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit, pmod, xxhash64

from gaugeline.operators.salting import salted_join
from gaugeline.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce ``node, root`` edges to one star graph per connected component.

    Returns one row per non-root node, with its component's minimum node as ``root``. The number of
    iterations is logarithmic, and no step collects all of a node's neighbours in a single task.
    """
    while True:
        links = materialize(links.select("node", "root").distinct())
        partition_id = pmod(
            xxhash64("node", "root"), lit(links.count() // edges_per_task + 1)
        )
        partitions = links.withColumn("part", partition_id).groupBy("part")
        links = materialize(partitions.applyInArrow(_local_components, links.schema))
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _local_components(links: pa.Table) -> pa.Table:
    nodes = pc.unique(
        pa.chunked_array(links["node"].chunks + links["root"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(links[column], nodes).to_numpy() for column in ("node", "root")
    )
    roots = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes.take(leaves), "root": nodes.take(roots[leaves])})


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(
        least("node", F.min("root")).alias("smallest")
    )
    return salted_join(links, min_neighbours, ["node"], spread_by="root")


def _large_star(links: DataFrame) -> DataFrame:
    symmetric_edges = _with_min_neighbour(links.union(links.select("root", "node")))
    return (
        symmetric_edges.where("root > node")
        .selectExpr("root AS node", "smallest AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    edge_exprs = ["explode(array(node, root)) AS node", "smallest AS root"]
    return _with_min_neighbour(links).selectExpr(*edge_exprs).where("node != root")


def _is_star_forest(links: DataFrame) -> bool:
    roles_by_node = links.selectExpr(
        "stack(2, node, 1, root, 0) AS (name, is_leaf)"
    ).groupBy("name")
    is_invalid_leaf = expr("sum(is_leaf) > 0 AND count(*) > 1 AS tangled")
    return roles_by_node.agg(is_invalid_leaf).where("tangled").isEmpty()
