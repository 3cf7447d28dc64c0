"""Clusters near-duplicate documents using fast similarity sketches, LSH banding and exact verification.

Exact duplicates are first collapsed into one *node*. Nodes whose sketches match in a band share a *bucket*, and any
two nodes in a bucket are a candidate pair. Only the connected components matter, so a pair is resolved either by
comparing its full shingle sets or by finding that both nodes are already in the same component:

1. Compare each bucket's members with one pivot. This resolves nearly all pairs in a cluster of near duplicates.
2. If a bucket is still large, prune members that provably cannot match and retry with new pivots.
3. Compare members still outside a bucket's largest component with all its members. No bucket is capped or skipped.

Candidate pairs are never materialized as rows. Texts are grouped into *tiles* of bounded size, where one matrix
product computes all their intersection sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from pitchmart.llm.arrays import lengths_to_offsets
from pitchmart.llm.components import label_components, spanning_stars
from pitchmart.llm.corpus import broadcast_if_small
from pitchmart.llm.sketching import (
    band_hashes,
    fast_sketches,
    intersection_sizes,
    shingle_sets,
)
from pitchmart.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    text_bytes,
    apply_text_udf,
)
from pitchmart.sources.scratch import materialize, materialize_with_metrics

# Approximate number of shingles per side of a tile. Each text counts as at least SHINGLES_PER_TEXT.
TILE_SHINGLES = 1 << 17
SHINGLES_PER_TEXT = 256
# Pruning the buckets costs about as much as replicating each member to this many tiles.
TILES_PER_MEMBER = 8
MEMBER_COLUMNS = ("bucket", "node", "label", "weight", "n_shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two texts match if the Jaccard similarity of their word shingles is at least ``percent``.

    With the default bands, the LSH false negative rate is about 5 in a million at exactly 80% similarity, and about 6
    in a billion at 85%. A lower threshold needs more or narrower bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Null texts and texts without words match nothing. Rows that share an id are each evaluated on their own text, so
    duplicate rows get identical results. Rows with a null id are matched too, but ``component_id`` is null only if no
    member has an id. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    return _assign_components(documents, similarity).drop("digest")


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by :func:`group_near_duplicates`, with one arbitrary row per duplicate id and text."""
    # Materialize so the count does not reuse the digest join's partitioning, which would prevent splitting skewed keys.
    key_counts = (
        materialize(_assign_components(documents, similarity))
        .groupBy("doc_id", "digest", "kept")
        .count()
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("NOT kept OR count > 1"),
        size="count(1)",
        repeated="count_if(kept)",
    )
    duplicate_keys = broadcast_if_small(
        duplicate_keys.selectExpr("doc_id AS its_id", "digest AS its_digest", "kept"),
        metrics["size"],
    )
    rows = documents.select(
        struct("*").alias("document"), "doc_id", _text_digest().alias("digest")
    )
    join_condition = expr("doc_id <=> its_id AND digest = its_digest")
    deduplicated = rows.join(duplicate_keys, join_condition, "left_anti")
    if metrics["repeated"]:
        kept_duplicates = rows.join(
            duplicate_keys.filter("kept"), join_condition, "left_semi"
        )
        deduplicated = deduplicated.union(
            kept_duplicates.dropDuplicates(["doc_id", "digest"])
        )
    return deduplicated.select("document.*")


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = apply_text_udf(
        documents.sparkSession,
        partial(_sketch, similarity=similarity),
        "n_shingles long, buckets array<long>",
    )
    sketched = materialize(
        documents.select("doc_id", _text_digest().alias("digest"), sketch.alias("it"))
        .select("*", "it.*")
        .drop("it")
    )
    nodes = materialize(
        sketched.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    labelled = _label_candidates(documents, nodes, similarity)
    components = materialize(
        labelled.groupBy("label").agg(F.min("first_id").alias("group_id"))
    )
    node_components = nodes.join(
        labelled.join(components, "label").select("digest", "group_id"),
        "digest",
        "left",
    )

    component_sql = "if(n_shingles > 0, coalesce(group_id, first_id), doc_id)"
    return sketched.join(
        materialize(node_components.select("digest", "first_id", "group_id")),
        "digest",
        "left",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_sql} AS component_id",
        f"doc_id <=> {component_sql} AS kept",
        "digest",
    )


def _label_candidates(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share a bucket with another, each with a ``label`` identifying its connected component."""
    node_buckets = nodes.selectExpr("node", "explode(buckets) AS bucket")
    # An original text appears in most of its variants' buckets, so its high weight makes it the best pivot.
    candidates, metrics = materialize_with_metrics(
        node_buckets.join(
            materialize(node_buckets.groupBy("bucket").count().filter("count > 1")),
            "bucket",
        )
        .groupBy("node")
        .agg(expr("sum(count) AS weight"), expr("collect_list(bucket) AS buckets"))
        .join(nodes.drop("buckets"), "node")
        .selectExpr("*", "node AS label"),
        size="count(1)",
    )
    texts = materialize(
        documents.select(_text_digest().alias("digest"), text_bytes().alias("text"))
        .join(
            broadcast_if_small(candidates.select("digest", "node"), metrics["size"]),
            "digest",
        )
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    label_updates = _link_candidates(
        candidates.withColumn("bucket", explode("buckets")), texts, similarity
    )
    return materialize(
        reduce(
            _apply_label_updates,
            label_updates,
            candidates.select("digest", "first_id", "label"),
        )
    )


def _link_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Resolve all candidate pairs within buckets. Each pass yields the new ``component`` of the labels it merged."""
    members, n_members, cost = _unresolved_buckets(members)
    while cost:
        label_updates = _link(
            members.selectExpr(
                *MEMBER_COLUMNS, "pivot AS crowd", "node = pivot AS probe"
            ),
            texts,
            similarity,
        )
        yield label_updates
        previous_cost = cost
        members, n_members, cost = _unresolved_buckets(
            _apply_label_updates(members.filter("node != pivot"), label_updates)
        )
        if cost > TILES_PER_MEMBER * n_members:
            members, n_members, cost = _unresolved_buckets(
                materialize(_filter_by_overlap_bound(members, texts, similarity))
            )
        if cost and (cost <= TILES_PER_MEMBER * n_members or 2 * cost > previous_cost):
            yield _link(
                members.selectExpr("*", "label != largest AS probe"), texts, similarity
            )
            return


def _unresolved_buckets(members: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the members of buckets spanning multiple components, their count, and their total tile assignments.

    Each member is annotated with its bucket's ``pivot``, ``largest`` component label, ``smallest`` shingle set size,
    and ``crowd``, a fingerprint shared by buckets with the same members.
    """
    component_stats = members.groupBy("bucket", "label").agg(
        expr("count(1) AS size"),
        expr("max(struct(weight, node)) AS best"),
        expr("min(n_shingles) AS least"),
        expr(f"sum({_tile_fraction_sql()}) AS tiles"),
        expr("bit_xor(xxhash64(node)) AS roll"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        expr("count(1) AS groups"),
        expr("sum(size) AS members"),
        expr("max(best).node AS pivot"),
        expr("max(struct(size, label)).label AS largest"),
        expr("min(least) AS smallest"),
        expr("bit_xor(roll) AS crowd"),
        expr(
            "sum(size) * ceil(sum(tiles) - max(struct(size, label, tiles)).tiles) AS load"
        ),
    )
    unresolved, metrics = materialize_with_metrics(
        bucket_stats.filter("groups > 1"), members="sum(members)", load="sum(load)"
    )
    return (
        materialize(members.select(*MEMBER_COLUMNS).join(unresolved, "bucket")),
        metrics["members"] or 0,
        metrics["load"] or 0,
    )


def _link(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each ``probe`` with every member of its ``crowd`` by exact Jaccard similarity and merge matching labels.

    Each ``crowd`` gets a grid of tiles, with probes hash-partitioned across rows and all members across columns.
    """
    distinct_members = members.groupBy("crowd", "node", "label", "n_shingles").agg(
        F.max("probe").alias("probe")
    )
    grids = distinct_members.groupBy("crowd").agg(
        expr(f"ceil(sum({_tile_fraction_sql()}) FILTER (WHERE probe)) AS height"),
        expr(f"ceil(sum({_tile_fraction_sql()})) AS width"),
    )
    column_tiles_sql = "transform(sequence(0L, height - 1), row -> row * width + pmod(xxhash64(node), width))"
    row_tiles_sql = "transform(sequence(0L, width - 1), column -> pmod(xxhash64(node, 1), height) * width + column)"
    tiles = (
        distinct_members.join(materialize(grids), "crowd")
        .join(texts, "node")
        .selectExpr(
            "*",
            f"explode(if(probe, array_union({column_tiles_sql}, {row_tiles_sql}), {column_tiles_sql})) AS tile",
        )
        .repartition("crowd", "tile")
        .groupBy("crowd", "tile")
        .agg(expr("collect_list(struct(label, probe, text)) AS members"))
    )
    edges = map_batches(
        tiles.select("members"),
        partial(_verify_candidate_pairs, similarity=similarity),
        "a long, b long",
    )
    edges, metrics = materialize_with_metrics(edges, size="count(1)")
    return label_components(edges, metrics["size"])


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Verify each tile's candidate pairs and yield the edges of a spanning forest over the matching labels."""
    for batch in batches:
        stars = []
        for tile in batch["members"]:
            labels, is_probe, texts = tile.values.flatten()
            labels = labels.to_numpy()
            probes = np.flatnonzero(is_probe)
            sets = shingle_sets(texts.to_pylist(), similarity.shingle_words)
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            overlaps = intersection_sizes(sets, probes)
            a, b = np.nonzero(
                100 * overlaps
                >= similarity.percent * (sizes[probes, None] + sizes - overlaps)
            )
            stars.append(spanning_stars(np.stack([labels[probes[a]], labels[b]])))
        yield {
            endpoint: np.concatenate([star[endpoint] for star in stars])
            for endpoint in "ab"
        }


def _tile_fraction_sql() -> str:
    return f"least(greatest(n_shingles, {SHINGLES_PER_TEXT}) / {TILE_SHINGLES}, 1)"


def _apply_label_updates(labelled: DataFrame, moves: DataFrame) -> DataFrame:
    joined = labelled.join(moves.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune members that share too few shingles with other components to match, such as pages from one template.

    Sets of sizes ``m`` and ``n`` need an overlap of at least ``(m + n) * percent / (100 + percent)`` to match.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = shingle_sets(batch["text"].to_pylist(), similarity.shingle_words)
            row_indices = np.repeat(
                np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
            )
            key_columns = {
                name: batch[name].take(row_indices) for name in ("node", "label")
            }
            yield {**key_columns, "shingle": np.concatenate(sets).view(np.int64)}

    labelled = texts.join(members.select("node", "label").distinct(), "node")
    shingles = materialize(
        map_texts(labelled, explode_shingles, "node long, label long, shingle long")
    )
    exclusive_shingles = (
        shingles.groupBy("shingle")
        .agg(expr("min(label) = max(label) AS private"))
        .filter("private")
    )
    exclusive_counts = (
        shingles.join(materialize(exclusive_shingles), "shingle", "left_semi")
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )
    max_overlap_sql = "(n_shingles - coalesce(n_private, 0))"
    percent = similarity.percent
    return (
        members.join(exclusive_counts, "node", "left")
        .filter(f"100 * {max_overlap_sql} >= {percent} * n_shingles")
        .filter(
            f"{100 + percent} * {max_overlap_sql} >= {percent} * (n_shingles + smallest)"
        )
    )


def _sketch(texts: list[bytes], similarity: SimilarityConfig) -> Columns:
    sets = shingle_sets(texts, similarity.shingle_words)
    buckets = band_hashes(
        fast_sketches(sets, similarity.bands * similarity.band_rows), similarity.bands
    )
    return {
        "n_shingles": [len(shingle_set) for shingle_set in sets],
        "buckets": pa.LargeListArray.from_arrays(
            lengths_to_offsets([similarity.bands] * len(sets)), buckets.ravel()
        ),
    }


def _text_digest() -> Column:
    """Return the text's SHA-256 digest, truncated to 128 bits."""
    return substring(unhex(sha2(text_bytes(), 256)), 1, 16)
