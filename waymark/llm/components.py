"""Connected components of an edge list.

Each task first contracts a bounded batch of edges into star graphs. Alternating large-star and
small-star steps (Kiveris et al., 2014) then merge the stars of all batches in a logarithmic number
of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least

from waymark.llm.staging import find_skewed_keys, store
from waymark.operators.joins import salted_join

EDGES_PER_BATCH = 500_000


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum node of its component in ``edges``."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "other": nodes[parent]}).filter(
        nodes != nodes[parent]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame, skewed_keys: list) -> DataFrame:
    """Add a ``least`` column with the minimum of each edge's ``node`` and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("least")
    )
    return salted_join(edges, min_neighbours, "node", skewed_keys, "inner")


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star connects each node's larger neighbours to the minimum of its neighbourhood.
    Small-star does the same for its smaller neighbours and the node itself.
    """
    skewed_keys = find_skewed_keys(edges, "node", "other")
    large_star = _with_min_neighbour(_symmetrize_edges(edges), skewed_keys).filter(
        "other > node"
    )
    edges = store(large_star.select("other", "least").toDF("node", "other").distinct())
    endpoints = explode(array("node", "other")).alias("node")
    small_star = _with_min_neighbour(edges, skewed_keys).select(
        endpoints, col("least").alias("other")
    )
    return store(small_star.filter("node != other").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_inner = (F.min("other") < col("node")) & (count("*") > 1)
    nodes = _symmetrize_edges(edges).groupBy("node").agg(is_inner.alias("is_inner"))
    return nodes.filter("is_inner").count() == 0


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node connected to it.

    ``edges`` has two integer columns and should be cheap to scan twice. Edge direction, duplicate
    edges and edges with a null endpoint are ignored. The minimum node of each component is omitted
    from the result.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_batch:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    endpoints = (col(name).cast("long") for name in ("node", "other"))
    edges = edges.toDF("node", "other").select(*endpoints).dropna()
    n_tasks = max(math.ceil(edges.count() / edges_per_batch), 1)
    stars = store(edges.coalesce(n_tasks).mapInArrow(contract_partition, edges.schema))
    while not _is_star_forest(stars):
        stars = _run_star_steps(stars)
    return stars.toDF("node", "component")
