"""Connected components, computed locally on bounded edge partitions and then merged across partitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pitchmart.llm.tasks import Columns, map_groups
from pitchmart.operators.components import connected_components
from pitchmart.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def label_components(links: DataFrame, count: int) -> DataFrame:
    """Label each ``node`` in ``count`` edges ``(a, b)`` with its ``component``, identified by one of its nodes.

    The edges are hash-partitioned, and each task reduces its partition to one star graph per component. With multiple
    partitions, a distributed contraction then merges the stars.
    """
    num_partitions = count // LINKS_PER_TASK + 1
    edges_df = (
        links.select("a", "b")
        .distinct()
        .selectExpr("*", f"pmod(xxhash64(a, b), {num_partitions}) AS share")
    )
    stars_df = materialize(
        map_groups(
            edges_df,
            "share",
            lambda group: spanning_stars(np.stack([group["a"], group["b"]])),
            "a long, b long",
        )
    )
    return (
        stars_df.toDF("node", "component")
        if num_partitions == 1
        else connected_components(stars_df)
    )


def spanning_stars(links: np.ndarray) -> Columns:
    """Given a 2 x N edge array, return each node as ``a`` and the smallest node in its component as ``b``.

    Uses vectorised union-find: attach each edge's larger root to the smaller one and compress paths, until no edge
    connects two trees.
    """
    nodes, endpoints = np.unique(links, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return {"a": nodes, "b": nodes[parents]}
