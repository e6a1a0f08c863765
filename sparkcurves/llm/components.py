"""Compute the connected components of a graph given as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcurves.operators.joins import lookup
from sparkcurves.workspace import materialize

LINK_SCHEMA = "node long, component long"
LINKS_PER_PARTITION = 200_000


def connected_components(
    links: DataFrame, links_per_part: int = LINKS_PER_PARTITION
) -> DataFrame:
    """Label each ``node`` with the smallest node reachable from it, as its ``component``.

    ``links`` is an undirected edge list with the same two columns. The smallest node of each
    component has no row in the output.

    Each iteration hash-partitions the links into parts of bounded size, contracts every part into
    stars centred on its smallest nodes, and then points each node at its grandparent (pointer
    jumping). The number of links never grows, path lengths halve, and no iteration collects all
    neighbours of a high-degree node.
    """
    stars = materialize(links)
    n_links = stars.count()
    partition_cols = ["node", "component"]
    while n_links:
        n_parts = math.ceil(n_links / links_per_part)
        parts = stars.groupBy(F.pmod(F.xxhash64(*partition_cols), F.lit(n_parts)))
        stars = materialize(parts.applyInArrow(_contract_to_stars, LINK_SCHEMA))
        if n_parts == 1:
            break
        parents = materialize(
            stars.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        with_grandparents = materialize(
            lookup(stars, parents, ["component"], salt=["node"])
        )
        n_links, n_jumps = with_grandparents.agg(F.count("*"), F.count("above")).first()
        if n_jumps == 0 and n_links == parents.count():
            break
        stars = with_grandparents.select(
            "node", F.coalesce("above", "component").alias("component")
        )
        # Each node now has at most one parent per part, so it is safe to partition by node alone.
        partition_cols = ["node"]
    return stars


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["component"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[root] != nodes
    return pa.table({"node": nodes[is_leaf], "component": nodes[root[is_leaf]]})
