"""Searches all earlier documents and positions for the source of each passage that starts in still uncovered words.

No prefix or suffix of an optimal alignment scores below 0, so it starts and ends with ``SEED_WORDS`` matching words.

1. Every n-gram of that length is a seed, and one shuffle of compact blocks identifies the shared seeds.
2. An *opening* is a candidate passage start: a shared seed followed by enough other shared seeds to form a passage.
3. Each uncovered opening (a *query*) is aligned with openings of the same seed in earlier documents (its *sources*)
   until one matches or none remain. Openings of a frequent seed are partitioned into tiles of bounded size, and their
   words are joined in only for the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, shiftright, substring, xxhash64

from pitchmart.llm.arrays import (
    to_binary_array,
    coverage_mask,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
    salt_hashes,
    window_hashes,
)
from pitchmart.llm.chaining import EDIT_COST
from pitchmart.llm.corpus import broadcast_if_small
from pitchmart.llm.seed_blocks import (
    BLOCK_SCHEMA,
    Seeds,
    from_blocks,
    buffer_seeds,
    to_blocks,
)
from pitchmart.llm.tasks import Columns, map_batches, map_groups, map_texts
from pitchmart.llm.texts import Texts
from pitchmart.sources.scratch import materialize, materialize_with_metrics

SEED_WORDS = EDIT_COST - 1
TILE_OPENINGS = 8192
# Number of adjacent sources that are prefiltered together using one merged sketch.
CHUNK_SIZE = 16
CHUNKS_PER_BATCH = 1 << 15
ALIGNED_PAIRS = 2048
SKETCH_BITS = 512
# A *mark* packs a word position above these flag bits. BORROWED: an earlier document also has the seed. LENT: a later
# document queries it. OPEN: a passage starting here would include uncovered words.
BORROWED, LENT, OPEN, FLAG_BITS = 1, 2, 4, 3


def find_remaining_anchors(
    texts: DataFrame,
    known_passages: DataFrame,
    buckets: int,
    min_words: int,
    margin: int,
) -> DataFrame:
    """Return ``doc_id``, ``place`` and the earliest source location of each opening outside ``known_passages``.

    Each opening is aligned over its seed plus ``margin`` words. Seeds are hash-partitioned into ``buckets`` buckets.
    """
    covered_spans = known_passages.groupBy("doc_id").agg(
        expr("collect_list(struct(start, end)) AS found")
    )
    texts_with_spans = texts.join(
        broadcast_if_small(covered_spans, known_passages.count()), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "text",
        "nvl(found.start, array()) AS starts",
        "nvl(found.end, array()) AS ends",
    )
    window_sizes = {"min_words": min_words, "reach": SEED_WORDS + margin}
    build_blocks = partial(_seed_blocks, buckets=buckets, **window_sizes)
    blocks = map_texts(texts_with_spans, build_blocks, BLOCK_SCHEMA)
    shared_seeds = map_groups(
        blocks, "bucket", _flag_shared_seeds, "doc_id long, mark long"
    )
    marks_by_doc = shared_seeds.groupBy("doc_id").agg(
        expr("sort_array(collect_list(mark)) AS marks")
    )
    candidates = map_batches(
        marks_by_doc,
        partial(_find_candidate_starts, min_words=min_words),
        "doc_id long, marks array<long>",
    )
    candidates, metrics = materialize_with_metrics(
        candidates, documents="count(1)", openings="nvl(sum(size(marks)), 0)"
    )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id"), metrics["documents"]),
        "doc_id",
        "left_semi",
    )
    tokenized = materialize(hashed_words(candidate_texts).join(candidates, "doc_id"))
    excerpt_sql = f"substring(words, 4 * place + 1, {4 * window_sizes['reach']})"
    openings = (
        tokenized.selectExpr("doc_id", "words", "explode(marks) AS mark")
        .withColumn("place", shiftright("mark", FLAG_BITS).cast("int"))
        .withColumn("words", expr(excerpt_sql))
        .withColumns(
            {
                "seed": xxhash64(substring("words", 1, 4 * SEED_WORDS)),
                "wording": xxhash64("words"),
            }
        )
    )
    assignments_by_doc = _assign_tiles(openings).repartition("doc_id").groupBy("doc_id")
    tiles = (
        tokenized.join(
            assignments_by_doc.agg(
                expr("collect_list(struct(tile, place, lends)) AS dealt")
            ),
            "doc_id",
        )
        .selectExpr("doc_id", "words", "inline(dealt)")
        .withColumns(
            {
                "words": expr(excerpt_sql),
                "share": pmod("tile", lit(metrics["openings"] // TILE_OPENINGS + 1)),
            }
        )
    )
    output_schema = "doc_id long, place int, source_doc_id long, source_place int"
    sources = map_groups(
        tiles, "share", partial(_find_earliest_sources, **window_sizes), output_schema
    ).groupBy("doc_id", "place")
    earliest = sources.agg(expr("min(struct(source_doc_id, source_place)) AS first"))
    return earliest.select("doc_id", "place", "first.*")


def hashed_words(texts: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``words`` encoded as 32-bit hashes."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Texts(batch["text"].to_pylist(), lower=True).words()
            yield {
                "doc_id": batch["doc_id"],
                "words": to_binary_array(words.hashes.astype(np.uint32), words.offsets),
            }

    return map_texts(texts, hash_words, "doc_id long, words binary")


def _seed_blocks(
    batches: Iterator[pa.RecordBatch], buckets: int, min_words: int, reach: int
) -> Iterator[Columns]:
    """Partition seeds into blocks by the high 32 bits of their hash. Only the low 32 bits are shuffled."""
    for hashes, doc_ids, positions in buffer_seeds(
        _flagged_seeds(batches, min_words, reach)
    ):
        yield to_blocks(
            (hashes >> 32) % buckets, (hashes.astype(np.uint32), doc_ids, positions)
        )


def _flagged_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, reach: int
) -> Iterator[Seeds]:
    """Yield seeds with flags packed into the high bits of their positions.

    At this stage ``BORROWED`` marks every seed that an ``OPEN`` position may need, whether or not it is shared.
    """
    for batch in batches:
        words = Texts(batch["text"].to_pylist(), lower=True).words()
        seed_starts, hashes = words.windows(SEED_WORDS)
        if not len(seed_starts):
            continue
        doc_offsets = words.offsets[segment_ids(batch["starts"].offsets.to_numpy())]
        span_bounds = [
            doc_offsets + batch[name].flatten().to_numpy()
            for name in ("starts", "ends")
        ]
        uncovered_cumsum = lengths_to_offsets(
            ~coverage_mask(len(words.hashes), *span_bounds)
        )
        doc_indices = words.owners[seed_starts]
        uncovered_at_end = uncovered_cumsum[
            np.minimum(seed_starts + min_words, words.offsets[doc_indices + 1])
        ]
        is_needed = (
            uncovered_at_end
            > uncovered_cumsum[
                np.maximum(seed_starts - reach, words.offsets[doc_indices])
            ]
        )
        flags = BORROWED * is_needed + OPEN * (
            uncovered_at_end > uncovered_cumsum[seed_starts]
        )
        yield hashes, batch["doc_id"].to_numpy()[doc_indices], (
            flags << 32
        ) + seed_starts - words.offsets[doc_indices]


def _flag_shared_seeds(group: pa.Table) -> Columns:
    """Return a bucket's ``BORROWED`` or ``LENT`` seeds. Hash collisions only add candidates that fail verification."""
    seeds, doc_ids, positions = from_blocks(zip(*group.columns), np.uint32)
    sort_indices = np.argsort(seeds)
    offsets = run_offsets(seeds[sort_indices])
    doc_ids = doc_ids[sort_indices]
    positions = positions[sort_indices]
    run_ids = segment_ids(offsets)
    flags = positions >> 32
    min_doc_ids = np.minimum.reduceat(doc_ids, offsets[:-1])[run_ids]
    is_query = (flags & BORROWED > 0) & (doc_ids > min_doc_ids)
    is_source = (
        doc_ids
        < np.maximum.reduceat(np.where(is_query, doc_ids, min_doc_ids), offsets[:-1])[
            run_ids
        ]
    )
    marks = (
        ((positions & 0xFFFFFFFF) << FLAG_BITS)
        + BORROWED * is_query
        + LENT * is_source
        + (flags & OPEN)
    )
    return {
        "doc_id": doc_ids[is_query | is_source],
        "mark": marks[is_query | is_source],
    }


def _find_candidate_starts(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    """Yield each document's candidate passage starts, as query or source, skipping documents that have none."""
    for batch in batches:
        marks = batch["marks"].flatten().to_numpy()
        doc_indices = segment_ids(batch["marks"].offsets.to_numpy())
        positions = marks >> FLAG_BITS
        roles = np.zeros_like(marks)
        for role in (BORROWED, LENT):
            seeds = np.flatnonzero(marks & role)
            roles[
                seeds[
                    _can_start_passage(doc_indices[seeds], positions[seeds], min_words)
                ]
            ] |= role
        roles[marks & OPEN == 0] &= LENT
        if len(candidates := np.flatnonzero(roles)):
            offsets = run_offsets(doc_indices[candidates])
            mark_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                (positions[candidates] << FLAG_BITS) + roles[candidates],
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices[candidates[offsets[:-1]]]),
                "marks": mark_lists,
            }


def _can_start_passage(
    doc_indices: np.ndarray, places: np.ndarray, min_words: int
) -> np.ndarray:
    """Return a mask of the shared seeds that can start a passage. Input must be sorted by document and position.

    An edit invalidates at most ``SEED_WORDS`` seeds, so at least one in ``EDIT_COST`` seeds is shared in every prefix
    and suffix of a passage. Its first seed therefore has the lowest cumulative score, and its last the highest.
    """
    start = end = np.arange(len(places))
    scores = max_score = EDIT_COST * start - places
    has_next = np.diff(doc_indices, append=-1) == 0
    can_start = np.zeros(len(places), bool)
    while len(start):
        is_viable = scores[end] >= scores[start]
        is_complete = (scores[end] == max_score) & (
            places[end] + SEED_WORDS - places[start] >= min_words
        )
        can_start[start[is_complete]] = True
        active = is_viable & ~is_complete & has_next[end]
        start, end = start[active], end[active] + 1
        max_score = np.maximum(max_score[active], scores[end])
    return can_start


def _assign_tiles(openings: DataFrame) -> DataFrame:
    """Replicate openings so that each query-source pair with the same seed shares one ``tile``.

    Sources, flagged by ``lends``, are deduplicated by their words, keeping the earliest.
    """
    queries = materialize(
        openings.filter(f"mark & {BORROWED} > 0").selectExpr(
            "seed", "doc_id", "place", "false AS lends"
        )
    )
    sources = openings.filter(f"mark & {LENT} > 0").join(
        materialize(queries.select("seed").distinct()), "seed"
    )
    sources = sources.groupBy("seed", "wording").agg(
        expr("min(struct(doc_id, place)) AS first")
    )
    combined = queries.union(
        materialize(sources.selectExpr("seed", "first.*", "true AS lends"))
    )
    grids = combined.groupBy("seed").agg(
        expr(f"ceil(count_if(lends) / {TILE_OPENINGS}) AS height"),
        expr(f"ceil(count_if(NOT lends) / {TILE_OPENINGS}) AS width"),
    )
    replicated = combined.join(
        materialize(grids.filter("height > 0")), "seed"
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id, place), if(lends, height, width)) AS own",
        "explode(sequence(0, if(lends, width, height) - 1)) AS other",
    )
    tile_sql = "xxhash64(seed, if(lends, own, other), if(lends, other, own)) AS tile"
    return replicated.selectExpr(tile_sql, "doc_id", "place", "lends")


def _find_earliest_sources(group: pa.Table, min_words: int, reach: int) -> Columns:
    """For each query in a group of tiles, find the earliest source in its tile that aligns with it as a passage."""
    group = group.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "lends", "place")]
    )
    tiles, doc_ids, is_source, positions = (
        group[name].to_numpy() for name in ("tile", "doc_id", "lends", "place")
    )
    # Pad queries and sources with different bytes so that nothing matches past the end of a text.
    padded = [
        row.ljust(4 * reach, bytes([pad_byte]))
        for row, pad_byte in zip(group["words"].to_pylist(), is_source.tolist())
    ]
    words = np.frombuffer(b"".join(padded), np.uint32).reshape(-1, reach)
    # Deduplicate queries by tile, document and words: search for the first and reuse its result for the rest.
    first_row_by_key = {}
    canonical_rows = np.array(
        [
            first_row_by_key.setdefault(key, row)
            for row, key in enumerate(zip(tiles, doc_ids, is_source, padded))
        ]
    )
    sources = np.flatnonzero(is_source)
    queries = np.unique(canonical_rows[~is_source])
    tile_offsets = run_offsets(tiles)
    query_sketches = _build_sketches(words, min_words, min_words)
    source_sketches = _build_sketches(
        words[sources], min_words + _max_shift(min_words), min_words
    )
    chunk_sketches = np.bitwise_or.reduceat(
        source_sketches, np.arange(0, len(sources), CHUNK_SIZE), axis=-1
    )

    ends = lengths_to_offsets(is_source)
    starts = ends[tile_offsets[segment_ids(tile_offsets)]]
    earliest_match = np.full(len(doc_ids), len(doc_ids))
    next_chunk = starts[queries] // CHUNK_SIZE
    step = 1
    while len(queries):
        n_chunks = np.minimum(
            (ends[queries] + CHUNK_SIZE - 1) // CHUNK_SIZE - next_chunk, step
        )
        query_idx, chunk_idx = _filter_pairs_by_sketch(
            query_sketches,
            np.repeat(queries, n_chunks),
            chunk_sketches,
            ranges(next_chunk, n_chunks),
            min_words,
        )
        low = np.maximum(CHUNK_SIZE * chunk_idx, starts[query_idx])
        high = np.minimum(CHUNK_SIZE * (chunk_idx + 1), ends[query_idx])
        query_idx, source_idx = _filter_pairs_by_sketch(
            query_sketches,
            np.repeat(query_idx, high - low),
            source_sketches,
            ranges(low, high - low),
            min_words,
        )
        for start in range(0, len(query_idx), ALIGNED_PAIRS):
            query_rows = query_idx[start : start + ALIGNED_PAIRS]
            source_rows = sources[source_idx[start : start + ALIGNED_PAIRS]]
            is_match = _verify_passage_starts(
                words[query_rows], words[source_rows], min_words
            )
            np.minimum.at(earliest_match, query_rows[is_match], source_rows[is_match])
        active = (CHUNK_SIZE * (next_chunk + n_chunks) < ends[queries]) & (
            earliest_match[queries] == len(doc_ids)
        )
        queries = queries[active]
        next_chunk = (next_chunk + n_chunks)[active]
        step = min(4 * step, CHUNKS_PER_BATCH // (len(queries) + 1) + 1)
    query_idx = np.flatnonzero(earliest_match[canonical_rows] < len(doc_ids))
    source_idx = earliest_match[canonical_rows[query_idx]]
    return {
        "doc_id": doc_ids[query_idx],
        "place": positions[query_idx],
        "source_doc_id": doc_ids[source_idx],
        "source_place": positions[source_idx],
    }


def _build_sketches(
    words: np.ndarray, prefix_length: int, min_words: int
) -> np.ndarray:
    """Build two bitsets per row: the multiset of its first ``prefix_length`` words, and its possible end seeds."""
    sorted_prefix = np.sort(words[:, :prefix_length], axis=1)
    positions = np.arange(prefix_length, dtype=np.uint32)
    occurrence_idx = positions - np.maximum.accumulate(
        positions * (sorted_prefix != np.roll(sorted_prefix, 1, axis=1)), axis=1
    )
    suffixes = words[:, max(min_words - SEED_WORDS, 0) :].astype(np.uint64)
    seeds = window_hashes(
        np.pad(suffixes.ravel(), (0, SEED_WORDS - 1)), SEED_WORDS
    ).reshape(suffixes.shape)
    bitsets = np.zeros((2, len(words), SKETCH_BITS), bool)
    for bitset, hashes in zip(
        bitsets,
        (salt_hashes(sorted_prefix, occurrence_idx), seeds[:, : 1 - SEED_WORDS]),
    ):
        np.put_along_axis(bitset, (hashes % SKETCH_BITS).astype(np.intp), True, axis=1)
    return np.packbits(bitsets, axis=-1).view(np.uint64).transpose(0, 2, 1).copy()


def _filter_pairs_by_sketch(
    query_sketches: np.ndarray,
    query_idx: np.ndarray,
    source_sketches: np.ndarray,
    source_idx: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs the sketches cannot rule out. Each query prefix bit missing from the source costs an edit."""
    n_missing = sum(
        np.bitwise_count(a.take(query_idx) & ~b.take(source_idx)).astype(np.int16)
        for a, b in zip(query_sketches[0], source_sketches[0])
    )
    query_idx, source_idx = (
        indices[n_missing <= min_words // EDIT_COST]
        for indices in (query_idx, source_idx)
    )
    shares_end_seed = np.any(
        [
            a.take(query_idx) & b.take(source_idx)
            for a, b in zip(query_sketches[1], source_sketches[1])
        ],
        axis=0,
    )
    return query_idx[shares_end_seed], source_idx[shares_end_seed]


def _max_shift(words: int) -> int:
    """Return the maximum number of extra words in the source of a passage of length ``words``."""
    return 2 * words // (2 * EDIT_COST - 1)


def _verify_passage_starts(
    queries: np.ndarray, sources: np.ndarray, min_words: int
) -> np.ndarray:
    """Check whether the best prefix alignment of each query-source pair spans at least ``min_words`` on both sides.

    Scores are doubled to keep them integers. An alignment terminates when its score drops below 0.
    """
    (n_pairs, window_size), band = queries.shape, _max_shift(queries.shape[1])
    dtype = np.min_scalar_type(-64 * window_size).type
    edit_cost = 2 * EDIT_COST
    pruned_score = dtype(-4 * window_size)
    shifts = np.arange(-band, band + 1)
    gap_offsets = ((edit_cost - 1) * shifts).astype(dtype)[:, None]
    queries, sources = queries.T.copy(), np.pad(
        sources.T.copy(), ((band, band), (0, 0)), constant_values=1
    )
    scores = np.full((len(shifts), n_pairs), pruned_score)
    scores[band] = 0
    pairs, best_short, best_long = (
        np.arange(n_pairs),
        np.zeros(n_pairs, dtype),
        np.full(n_pairs, pruned_score),
    )
    for prefix_length in range(1, window_size + 1):
        next_scores = (
            scores
            + (queries[0] == sources[: len(shifts)]) * dtype(edit_cost)
            + dtype(2 - edit_cost)
        )
        np.maximum(
            next_scores[:-1], scores[1:] + dtype(1 - edit_cost), out=next_scores[:-1]
        )
        next_scores += gap_offsets
        for step in 1 << np.arange(band.bit_length()):
            next_scores[step:] = np.maximum(next_scores[step:], next_scores[:-step])
        scores, queries, sources = next_scores - gap_offsets, queries[1:], sources[1:]
        np.putmask(scores, scores < 0, pruned_score)
        n_short = (
            len(shifts)
            if prefix_length < min_words
            else max(band + min_words - prefix_length, 0)
        )
        best_short[pairs] = np.maximum(
            best_short[pairs], scores[:n_short].max(axis=0, initial=pruned_score)
        )
        best_long[pairs] = np.maximum(
            best_long[pairs], scores[n_short:].max(axis=0, initial=pruned_score)
        )
        active = scores.max(axis=0) >= 0
        if not active.any():
            break
        if 2 * active.sum() < len(pairs):
            pairs, scores, queries, sources = (
                array.compress(active, axis=-1)
                for array in (pairs, scores, queries, sources)
            )
    return best_long >= best_short
