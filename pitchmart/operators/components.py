"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges every node into the node with the lowest hash among itself and its neighbours. The graph shrinks by a constant
fraction per iteration regardless of topology, so even a long chain converges in O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Edges with different values in the ``scope`` columns belong to separate graphs. These columns must not be null.
    """
    mappings = []
    for seed in count():
        mapping_df = materialize(_find_min_neighbours(edges, scope, seed))
        mappings.append(mapping_df)
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mapping_df, scope), links="count(1)"
        )
        if not metrics["links"]:
            break

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        final_labels_df = labels_df.selectExpr(
            *scope, "node AS component", "component AS final"
        )
        joined_df = mapping_df.join(final_labels_df, [*scope, "component"], "left")
        labels_df = joined_df.selectExpr(
            *scope, "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _find_min_neighbours(
    edges: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    def rank_sql(node: str) -> str:
        return f"struct(xxhash64({seed}, {node}) AS hash, {node} AS node)"

    candidates_df = edges.selectExpr(
        *scope,
        "explode(array(a, b)) AS node",
        f"least({rank_sql('a')}, {rank_sql('b')}) AS offer",
    )
    return candidates_df.groupBy("node", *scope).agg(
        expr("min(offer).node AS component")
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, scope: Sequence[str]
) -> DataFrame:
    for end in ("a", "b"):
        edges = edges.join(
            mapping.selectExpr(*scope, f"node AS {end}", f"component AS new_{end}"),
            [*scope, end],
        )
    cross_edges_df = edges.filter("new_a != new_b")
    return cross_edges_df.selectExpr(
        *scope, "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
