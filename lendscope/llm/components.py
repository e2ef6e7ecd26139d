"""Connected components, computed in memory within a task or distributed over an edge table of any size."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import LookupTable
from lendscope.sources.scratch import checkpoint, checkpoint_to_parquet

_EDGES_PER_TASK = 2_000_000


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in ``roots`` along new edges and return the smallest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _map_to_representatives(
    df: DataFrame, column: str, representatives: LookupTable
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmatched nodes unchanged."""
    joined = representatives.attach(df.withColumn("node", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("leader", "node")).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected by the edges (``a``, ``b``) to its component's representative, ``leader``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the
    lowest hash among itself and its neighbours, and the result is contracted again with a new seed. The graph
    shrinks by a constant factor per iteration, regardless of topology. Neighbours are aggregated rather than
    collected, so there is no limit on node degree.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = checkpoint_to_parquet(edges.select("a", "b").where("a <> b"))
    mappings = []
    for seed in count():
        if not (n_edges := edges.count()):
            break
        n_partitions = max(parallelism, n_edges // _EDGES_PER_TASK)
        min_endpoint = F.least(
            *(
                F.struct(F.xxhash64(F.lit(seed), c).alias("lot"), F.col(c).alias("id"))
                for c in "ab"
            )
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lowest")
        )
        representatives = endpoints.groupBy("node").agg(
            F.min_by("lowest.id", "lowest.lot").alias("leader")
        )
        mappings.append(LookupTable(representatives.coalesce(n_partitions), ["node"]))
        contracted = _map_to_representatives(
            _map_to_representatives(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a <> b")
        canonical_edges = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpoint(canonical_edges.distinct().coalesce(n_partitions))

    if not mappings:
        return edges.toDF("node", "leader")
    components = mappings.pop()
    while mappings:
        resolved = _map_to_representatives(
            mappings.pop().table.toDF("member", "merged_into"),
            "merged_into",
            components,
        )
        components = LookupTable(resolved.toDF("node", "leader"), ["node"])
    return components.table
