"""Connected components by iterative contraction of bounded edge partitions (cells).

Each pass hash-partitions the edges into cells and contracts each cell to stars rooted at its lowest vertices. A
vertex with different roots in different cells connects those roots, and these links are the edges of the next pass.
The vertex order is randomized again for each pass, so a constant fraction of the vertices is eliminated each time,
and even a long chain needs only a logarithmic number of passes (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import salted_join
from tidewatch.session import scratch_tables, store

EDGES_PER_CELL = 250_000


def _contract_to_stars(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each vertex ``a`` to the lowest vertex ``b`` reachable through ``edges``. Seed 0 orders vertices by id."""
    endpoints, vertices = pd.factorize(edges[["a", "b"]].to_numpy().ravel(), sort=True)
    if seed:
        order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(vertices) + np.uint64(seed))
        )
        endpoints = np.argsort(order)[endpoints]
        vertices = vertices[order]
    a, b = endpoints[0::2], endpoints[1::2]
    parent = np.arange(len(vertices))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pd.DataFrame({"a": vertices, "b": vertices[parent]})


def _find_local_roots(edges: DataFrame, cells: int, seed: int) -> DataFrame:
    """Return each ``vertex`` with its roots in the cells that contain it, as ``leaders``.

    Each Arrow batch is also contracted before the shuffle, so a high-degree vertex sends only one edge per batch
    to its own cell.
    """
    contracted = edges.mapInPandas(
        lambda batches: (_contract_to_stars(pdf, seed) for pdf in batches), edges.schema
    )
    bucketed = contracted.where(F.col("a") != F.col("b")).withColumn(
        "cell", F.pmod(F.xxhash64("a", F.lit(seed)), cells)
    )
    stars = bucketed.groupBy("cell").applyInPandas(
        lambda pdf: _contract_to_stars(pdf, seed), edges.schema
    )
    return stars.groupBy(F.col("a").alias("vertex")).agg(
        F.collect_set("b").alias("leaders")
    )


def _relabel_components(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each ``component`` found in the first column of ``mapping`` with the value in the second."""
    joined = salted_join(
        labels, mapping.toDF("component", "name"), ["component"], "left"
    )
    return joined.select("vertex", F.coalesce("name", "component").alias("component"))


def connected_components(
    edges: DataFrame, edges_per_cell: int = EDGES_PER_CELL
) -> DataFrame:
    """Assign a ``component`` to each ``vertex`` that ``edges`` (columns ``a`` and ``b``) connect to another.

    A component is labelled with its minimum vertex id. Self-loops and edges with a null endpoint are ignored.
    The result is a stored table, so it is cheap to read again.
    """
    with scratch_tables(edges.sparkSession) as store_temp:
        edges = store_temp(edges.select("a", "b").where(F.col("a") != F.col("b")))
        pass_labels = []
        while (num_edges := edges.count()) or not pass_labels:
            roots = store_temp(
                _find_local_roots(
                    edges, cells=num_edges // edges_per_cell + 1, seed=len(pass_labels)
                )
            )
            pass_labels.append(
                roots.select("vertex", F.array_min("leaders").alias("component"))
            )
            root_edges = roots.select(
                F.array_min("leaders").alias("a"), F.explode("leaders").alias("b")
            )
            edges = root_edges.where(F.col("a") != F.col("b"))

        labels = pass_labels.pop()
        while len(pass_labels) > 1:
            labels = store_temp(_relabel_components(pass_labels.pop(), labels))
        if pass_labels:
            # The first pass ordered vertices by id, so a component's minimum vertex is one of its roots.
            min_vertices = labels.groupBy("component").agg(F.min("vertex"))
            labels = _relabel_components(
                pass_labels.pop(), store_temp(_relabel_components(labels, min_vertices))
            )
        return store(labels)
