"""An exact similarity join for edit distances up to 2 that avoids a cross join.

Each candidate string is split into segments. Two edits affect at most two segments and shift the others by known
offsets, so a string within distance 2 matches the candidate everywhere outside some pair of segments. For every pair,
both sides hash the remainder into a signature, which is used as the key of an equi-join.

A few wide segments produce few signatures, but put many dissimilar strings in one bucket, such as all names ending in
"Wanderers". Oversized buckets are not joined. Instead, their two excluded segments are subdivided repeatedly, until
the buckets are small enough or the segments are single characters, in which case the strings really are similar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.operators.merge import union_all
from pitchmart.sources.scratch import materialize, materialize_with_metrics

MAX_DISTANCE = 2
INITIAL_SEGMENTS = 6
REFINEMENT_FACTOR = 3
# A signature bucket is oversized if it would produce more than this many pairs per string.
MAX_BUCKET_SIZE = 25
# Target number of segmentations per task. Each one expands to fewer than 200 signature rows.
SEGMENTATIONS_PER_TASK = 20_000
SEGMENTATION_COLUMNS = ("text", "is_probe", "size", "segments", "i", "j")


def find_similar_pairs(
    probes: DataFrame, candidates: DataFrame, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return every ``(probe, candidate, distance)`` within edit distance 2.

    The ``probe`` and ``candidate`` input columns must each hold distinct strings. ``crowd`` is the number of pairs per
    string above which a bucket is subdivided.
    """
    pairs = find_candidate_pairs(probes, candidates, crowd).distinct()
    distance = f"array(levenshtein(probe, candidate, {MAX_DISTANCE}))"
    # A filter would be pushed down below the distinct, computing the distance for every duplicate pair.
    return pairs.selectExpr("*", f"explode(array_remove({distance}, -1)) AS distance")


def find_candidate_pairs(
    probes: DataFrame, candidates: DataFrame, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the pairs that share a signature, with duplicates. This is a superset of the pairs within distance 2."""
    texts, metrics = materialize_with_metrics(
        probes.selectExpr("probe AS text", "true AS is_probe").union(
            candidates.selectExpr("candidate", "false")
        ),
        cuts="count(1)",
    )
    segmentations = _build_initial_segmentations(
        _repartition_segmentations(texts, metrics["cuts"])
    )
    pair_dfs = []
    while True:
        signatures = _compute_signatures(segmentations)
        bucket_stats = signatures.groupBy("signature").agg(
            expr("count(1) AS texts"),
            expr("count_if(is_probe) AS probes"),
            expr("any(segments < size) AS wide"),
        )
        is_oversized = (
            f"wide AND double(probes) * (texts - probes) > {crowd} * texts AS crowded"
        )
        shared_buckets, metrics = materialize_with_metrics(
            bucket_stats.filter("probes BETWEEN 1 AND texts - 1").selectExpr(
                "signature", "texts", is_oversized
            ),
            cuts="sum(if(crowded, texts, 0))",
        )
        matched = materialize(
            signatures.join(shared_buckets.drop("texts"), "signature")
        )
        probe_signatures = matched.filter("NOT crowded AND is_probe").selectExpr(
            "signature", "text AS probe"
        )
        candidate_signatures = matched.filter(
            "NOT crowded AND NOT is_probe"
        ).selectExpr("signature", "text AS candidate")
        pair_dfs.append(
            probe_signatures.join(candidate_signatures.hint("merge"), "signature").drop(
                "signature"
            )
        )
        if not metrics["cuts"]:
            return union_all(pair_dfs)
        segmentations = _refine_segmentations(
            _repartition_segmentations(
                matched.filter("crowded").select(*SEGMENTATION_COLUMNS), metrics["cuts"]
            )
        )


def _repartition_segmentations(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition before exploding, because Spark sizes tasks by their input and cannot predict the fan-out."""
    return df.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            row_count // SEGMENTATIONS_PER_TASK,
        ),
        "text",
    )


def _build_initial_segmentations(texts: DataFrame) -> DataFrame:
    """Enumerate the segment pairs ``i < j`` to exclude, splitting each string like a candidate of length ``size``."""
    tolerance = f"if(is_probe, {MAX_DISTANCE}, 0)"
    return (
        texts.selectExpr(
            "*",
            f"explode(sequence(greatest(length(text) - {tolerance}, 0), length(text) + {tolerance})) AS size",
        )
        .selectExpr(
            "*", f"bigint(greatest(2, least(size, {INITIAL_SEGMENTS}))) AS segments"
        )
        .selectExpr("*", "explode(sequence(0L, segments - 2)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, segments - 1)) AS j")
    )


def _refine_segmentations(df: DataFrame) -> DataFrame:
    """Subdivide the two excluded segments and enumerate every pair of non-empty subsegments to exclude."""
    subsegments = f"flatten(transform(array(i, j), whole -> sequence({REFINEMENT_FACTOR} * whole, {REFINEMENT_FACTOR} * whole + {REFINEMENT_FACTOR - 1})))"
    return (
        df.selectExpr(
            "text",
            "is_probe",
            "size",
            f"{REFINEMENT_FACTOR} * segments AS segments",
            f"{subsegments} AS parts",
        )
        .withColumn(
            "parts",
            expr(
                f"filter(parts, part -> {_segment_boundary_sql('part')} < {_segment_boundary_sql('part + 1')})"
            ),
        )
        .selectExpr("*", "explode(parts) AS i")
        .selectExpr("*", "explode(filter(parts, part -> part > i)) AS j")
        .select(*SEGMENTATION_COLUMNS)
        .distinct()
    )


def _compute_signatures(df: DataFrame) -> DataFrame:
    """Hash the text outside the excluded segments, for every way two edits can change a probe's segment lengths."""

    def substring_sql(start: str, end: str, offset: str) -> str:
        return f"substr(text, {_segment_boundary_sql(start)} + {offset} + 1, {_segment_boundary_sql(end)} - {_segment_boundary_sql(start)})"

    length_diff = "(length(text) - size)"
    substrings = [
        substring_sql("0", "i", "0"),
        substring_sql("i + 1", "j", "grown_i"),
        substring_sql("j + 1", "segments", length_diff),
    ]
    return (
        df.selectExpr(
            "*",
            f"explode(if(is_probe, sequence(-{MAX_DISTANCE}, {MAX_DISTANCE}), array(0))) AS grown_i",
        )
        .filter(f"abs(grown_i) + abs({length_diff} - grown_i) <= {MAX_DISTANCE}")
        .filter(f"j > i + 1 OR grown_i = {length_diff}")
        .selectExpr(
            *SEGMENTATION_COLUMNS,
            f"xxhash64(size, i, j, {', '.join(substrings)}) AS signature",
        )
    )


def _segment_boundary_sql(segment: str) -> str:
    return f"int(({segment}) * size div segments)"
