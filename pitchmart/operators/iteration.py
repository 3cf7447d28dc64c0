"""Helpers for iterative graph algorithms that repeatedly join the same edges to updated node values."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pitchmart.sources.scratch import checkpoint, materialize

# Total broadcast budget across all iterations, since every broadcast passes through the driver.
BROADCAST_BYTES = 32 << 20
# Spark propagates size estimates through checkpoints and multiplies them at every join. Materializing resets them.
CHECKPOINT_INTERVAL = 8
NODES_PER_BLOCK = 1 << 16


@dataclass
class GraphIteration:
    """Edges prepared for repeated joins. Each iteration's result is written to shared storage to avoid recomputation."""

    edges: DataFrame
    broadcasts: bool
    steps: int = 0

    def lookup(self, values: DataFrame) -> DataFrame:
        """Add a join hint to the node values. Otherwise Spark would choose a strategy from each iteration's size alone."""
        return broadcast(values) if self.broadcasts else values.hint("merge")

    def settle(self, values: DataFrame) -> DataFrame:
        """Compute an iteration's node values and truncate their lineage."""
        self.steps += 1
        return (
            checkpoint(values)
            if self.broadcasts and self.steps % CHECKPOINT_INTERVAL
            else materialize(values)
        )


@contextmanager
def iterate_over(
    edges: DataFrame, node: str, node_bytes: int, filtered_by: str | None = None
) -> Iterator[GraphIteration]:
    """Prepare edges for repeated joins on ``node``; ``node_bytes`` is the size of the node values across all iterations.

    If the values are small enough to broadcast, any node's edges fit in one task, so the edges are partitioned by node
    and cached. Otherwise each iteration uses a shuffle join, in which Spark splits the skewed partitions of hub nodes.
    If each iteration uses only a subset of the edges, ``filtered_by`` names the filter column.
    """
    if node_bytes > BROADCAST_BYTES:
        stored_df = (
            materialize(edges.hint("rebalance", filtered_by), partition_by=filtered_by)
            if filtered_by
            else materialize(edges)
        )
        yield GraphIteration(stored_df, broadcasts=False)
        return
    cached_df = edges.repartition(
        edges.sparkSession.sparkContext.defaultParallelism, node
    )
    cached_df = (
        cached_df.sortWithinPartitions(filtered_by) if filtered_by else cached_df
    ).persist()
    try:
        yield GraphIteration(cached_df, broadcasts=True)
    finally:
        cached_df.unpersist()


@dataclass
class BlockGraphIteration:
    """Edges partitioned by node block. Each iteration's values are stored as one array per block."""

    blocks: DataFrame
    routes: DataFrame
    partitions: int

    def start(self, value: float) -> DataFrame:
        """Initialise every node to ``value``."""
        return self.blocks.selectExpr(
            "block", f"array_repeat(double({value}), size(nodes)) AS held"
        )

    def step(self, values: DataFrame, update_fn: Callable[[str], str]) -> DataFrame:
        """Run one iteration. ``update_fn`` takes SQL for the weighted sum over a node's neighbours and may use ``node``."""
        messages_sql = "transform(routes, way -> struct(way.target AS block, transform(way.places, i -> held[i]) AS sent))"
        received_df = (
            self._beside(self.routes, values.repartition(self.partitions, "block"))
            .selectExpr("block AS source", f"inline({messages_sql})")
            .repartition(self.partitions, "block")
            .groupBy("block")
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(source, sent))).sent) AS received"
                )
            )
        )
        terms_sql = (
            "zip_with(own.positions, own.weights, (i, weight) -> weight * received[i])"
        )
        value_sql = update_fn(
            f"aggregate({terms_sql}, 0d, (total, term) -> total + term)"
        )
        joined_df = self._beside(self.blocks, received_df)
        return materialize(
            joined_df.selectExpr(
                "block", f"zip_with(nodes, edges, (node, own) -> {value_sql}) AS held"
            )
        )

    def by_node(self, values: DataFrame, name: str) -> DataFrame:
        """Explode the block arrays into one row per ``node``, with its value in the column ``name``."""
        exploded_df = values.selectExpr("block", f"posexplode(held) AS (place, {name})")
        return exploded_df.selectExpr(
            f"block * {NODES_PER_BLOCK} + place AS node", name
        )

    @staticmethod
    def _beside(cached: DataFrame, rows: DataFrame) -> DataFrame:
        return cached.join(rows.hint("merge"), "block")


@contextmanager
def iterate_in_blocks(
    nodes: DataFrame, edges: DataFrame
) -> Iterator[BlockGraphIteration]:
    """Prepare ``(node, other, weight)`` edges for algorithms that use every edge in each iteration.

    A join would shuffle every edge in every iteration. Instead, edges are shuffled once into blocks of consecutive
    nodes, and each iteration sends a block only its neighbours' values, deduplicated and without IDs. ``node`` IDs
    must be contiguous from 0, and every node must have at least one edge.
    """
    block_sql = f"node div {NODES_PER_BLOCK} AS block"
    num_partitions = nodes.count() // NODES_PER_BLOCK + 1
    block_nodes_df = (
        nodes.selectExpr(block_sql, "node", "struct(*) AS member")
        .repartition(num_partitions, "block")
        .groupBy("block")
        .agg(expr("sort_array(collect_list(struct(node, member))).member AS nodes"))
    )
    blocks_df = (
        edges.selectExpr("node", "other", "weight", block_sql)
        .repartition(num_partitions, "block")
        .selectExpr(
            "*", "dense_rank() OVER (PARTITION BY block ORDER BY other) - 1 AS position"
        )
        .groupBy("block", "node")
        .agg(expr("sort_array(collect_list(struct(position, weight, other))) AS own"))
        .groupBy("block")
        .agg(
            expr(
                "sort_array(collect_list(struct(node, own.position AS positions, own.weight AS weights))) AS edges"
            ),
            expr("array_distinct(flatten(collect_list(own.other))) AS neighbours"),
        )
        .join(block_nodes_df.hint("merge"), "block")
        .persist()
    )
    try:
        # Populate the cache now, since Spark only uses its partitioning once it is materialized.
        blocks_df.count()
        routes_df = (
            blocks_df.selectExpr("block AS target", "explode(neighbours) AS node")
            .groupBy("target", expr(block_sql))
            .agg(
                expr(
                    f"sort_array(collect_list(int(node % {NODES_PER_BLOCK}))) AS places"
                )
            )
            .repartition(num_partitions, "block")
            .groupBy("block")
            .agg(expr("collect_list(struct(target, places)) AS routes"))
            .persist()
        )
        try:
            routes_df.count()
            yield BlockGraphIteration(blocks_df, routes_df, num_partitions)
        finally:
            routes_df.unpersist()
    finally:
        blocks_df.unpersist()
