"""Finds exact and near-duplicate passages across documents and removes the later copies.

1. Extract *seeds* from each document: word n-gram hashes, sampled by winnowing.
2. Join each shared seed to the first document that contains it, its source. A passage in a million documents thus
   produces a million pairs, and its copies are never paired with each other.
3. Chain the seeds of each pair, then fetch and align only the words around each chain.
4. The seeds of a passage may all point to even earlier documents that contain only parts of it. Where shared seeds are
   dense but no passage covers them, repeat the search with seeds of the minimum passage length.
5. These steps find exact copies cheaply but can miss edited ones. For the remaining words,
   :mod:`pitchmart.llm.openings` tries every earlier document and position at which a passage could start.

Words are split on ASCII whitespace, and only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    concat,
    concat_ws,
    expr,
    flatten,
    greatest,
    lit,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from pitchmart.llm.arrays import (
    coverage_mask,
    segment_ids,
    ranges,
    run_offsets,
    salt_hashes,
    window_hashes,
)
from pitchmart.llm.chaining import (
    EDIT_COST,
    X_DROP,
    Match,
    Passage,
    align_chain,
    collinear_chains,
)
from pitchmart.llm.corpus import broadcast_if_small, deduplicate_by_id, with_text
from pitchmart.llm.expressions import let, prefix_scan
from pitchmart.llm.openings import SEED_WORDS, hashed_words, find_remaining_anchors
from pitchmart.llm.seed_blocks import Seeds, find_shared_seeds
from pitchmart.llm.tasks import Columns, map_batches
from pitchmart.llm.texts import Texts
from pitchmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    short_lived_pins,
)

# Bytes of input text per seed bucket, about a million words.
BUCKET_BYTES = 6_000_000
PASSAGE_SCHEMA = "doc_id long, source_doc_id long, start int, end int, source_start int, source_end int, edits int"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings for passages of at least ``min_words`` words.

    The fast first pass finds any passage with ``seed_words + seed_window - 1`` consecutive unedited words.
    """

    min_words: int = 50
    seed_words: int = 6
    seed_window: int = 12

    @property
    def margin(self) -> int:
        """Number of context words fetched on each side of a chain."""
        return 2 * self.min_words


def find_repeated_passages(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a lower id, with at most one edit per five words.

    ``start`` and ``end`` are word offsets in ``doc_id``, and ``source_start`` and ``source_end`` in ``source_doc_id``,
    all zero-based and end-exclusive. ``edits`` counts inserted, deleted and replaced words. Ends with more than one edit
    per five words are trimmed before a passage is measured. Words with several sources are reported with at least one.

    Repeats within a document are not reported. Null and empty texts have no passages, rows with a null id are skipped,
    and for duplicate ids only the maximum text is searched. Other columns are ignored regardless of their names, and
    empty input returns no rows.
    """
    texts = deduplicate_by_id(documents)
    buckets = texts.selectExpr(
        f"nvl(sum(octet_length(text)), 0) div {BUCKET_BYTES} + 1"
    ).first()[0]
    first_pass = _find_first_pass_passages(texts, search, buckets)
    anchors = find_remaining_anchors(
        texts, first_pass, buckets, search.min_words, search.margin
    )
    # Below the minimum length, an alignment's score cannot drop by more than its matching words have contributed.
    drop = search.min_words + EDIT_COST
    remaining = _anchors_to_passages(
        anchors,
        texts,
        replace(search, seed_words=SEED_WORDS, seed_window=SEED_WORDS),
        drop,
    )
    # In repetitive text, every position starts a passage nested in the previous one, so keep only the outermost.
    order = "start, end DESC, source_doc_id, source_start, source_end, edits"
    max_end = f"max(end) OVER (PARTITION BY doc_id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    outermost = (
        remaining.withColumn("reached", expr(max_end))
        .filter("end > nvl(reached, 0)")
        .drop("reached")
    )
    return first_pass.union(outermost).distinct()


def remove_repeated_passages(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove each passage found by :func:`find_repeated_passages`, along with its trailing whitespace.

    All rows are returned. Those that are not searched or have no repeated passages are unchanged.
    """
    text_hashes = deduplicate_by_id(documents).selectExpr(
        "doc_id", "xxhash64(text) AS text_hash"
    )
    passages_by_doc = find_repeated_passages(documents, search).groupBy("doc_id")
    removals = materialize(
        passages_by_doc.agg(
            expr("sort_array(collect_set(struct(start, end))) AS ranges")
        ).join(text_hashes, "doc_id")
    )
    text = documents["text"].cast("string")

    def remove_ranges(words: Column) -> Column:
        def slice_before(span: Column, prev_end: Column) -> Column:
            return F.slice(words, prev_end + 2, greatest(span.start - prev_end, lit(0)))

        parts = zip_with(
            removals.ranges,
            prefix_scan(removals.ranges.end, lambda a, b: greatest(a, b)),
            slice_before,
        )
        suffix = F.slice(words, array_max(removals.ranges.end) + 2, F.size(words))
        return concat_ws("", substr(words[0], lit(2)), flatten(parts), suffix)

    # Each word keeps its trailing whitespace. Prepending a space ensures the first element is always whitespace.
    cleaned_text = let(split(concat(lit(" "), text), r"(?<=\s)(?=\S)"), remove_ranges)
    joined = documents.join(
        removals,
        (documents["doc_id"] == removals.doc_id)
        & (xxhash64(text) == removals.text_hash),
        "left",
    )
    return with_text(
        joined,
        when(removals.ranges.isNull(), text).otherwise(cleaned_text),
        documents["*"],
    )


def _find_first_pass_passages(
    texts: DataFrame, search: SearchConfig, buckets: int
) -> DataFrame:
    """Find passages by matching each seed to the first document that contains it."""
    spark = texts.sparkSession
    has_earlier_source = "doc_id != source_doc_id"
    path = f"{create_scratch_folder(spark, 'passages')}/found"
    with short_lived_pins(spark):
        shared_seeds = materialize(
            find_shared_seeds(texts, partial(_winnow_seeds, search=search), buckets)
        )
        passages = materialize(
            _anchors_to_passages(shared_seeds.filter(has_earlier_source), texts, search)
        )
        windows = _unmatched_windows(shared_seeds, passages, texts, search)
        long_seeds = find_shared_seeds(
            windows, partial(_window_seeds, size=search.min_words), buckets
        )
        verbatim = _anchors_to_passages(
            long_seeds.filter(has_earlier_source),
            texts,
            replace(search, seed_words=search.min_words),
        )
        passages.union(verbatim).write.parquet(path)
    return spark.read.schema(PASSAGE_SCHEMA).parquet(path)


def _anchors_to_passages(
    anchors: DataFrame, texts: DataFrame, search: SearchConfig, drop: int = X_DROP
) -> DataFrame:
    anchors = anchors.groupBy("doc_id", "source_doc_id").agg(
        expr(
            "sort_array(collect_list(shiftleft(bigint(source_place - place), 32) + place)) AS anchors"
        )
    )
    chained = map_batches(
        anchors,
        partial(_build_chains, search=search),
        "doc_id long, source_doc_id long, chain array<int>",
    )
    chains, metrics = materialize_with_metrics(chained, size="count(1)")
    excerpts = _with_excerpts(chains, 2 * metrics["size"], texts, search.margin)
    return map_batches(
        excerpts, partial(_align_chains, search=search, drop=drop), PASSAGE_SCHEMA
    )


def _unmatched_windows(
    shared_seeds: DataFrame, passages: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return texts with the ``starts`` of candidate windows of ``min_words`` words that no passage covers.

    A window is a candidate if all its seeds are shared and at least one comes from an earlier document.
    """
    size = search.min_words
    span = search.min_words - search.seed_words

    def find_starts(
        positions: np.ndarray,
        copied_positions: np.ndarray,
        passage_starts: np.ndarray,
        passage_ends: np.ndarray,
    ):
        limit = positions[-1] + 1
        bounds = np.concatenate([[-1], positions, [positions[-1] + size]])
        gaps = np.flatnonzero(np.diff(bounds) > search.seed_window)
        # A window that extends a full winnowing window into a gap must contain an unshared seed.
        starts = np.concatenate(
            [bounds[gaps] + search.seed_window - span, passage_starts]
        )
        ends = (
            np.concatenate([bounds[gaps + 1] - search.seed_window, passage_ends - size])
            + 1
        )
        excluded = coverage_mask(limit, starts.clip(0, limit), ends.clip(0, limit))
        return np.flatnonzero(
            coverage_mask(
                limit, (copied_positions - span).clip(0), copied_positions + 1
            )
            & ~excluded
        )

    def find_batch_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            starts = [
                find_starts(*[cell.values.to_numpy() for cell in row])
                for row in zip(*batch.columns[1:])
            ]
            yield {
                "doc_id": batch["doc_id"],
                "starts": [doc_starts.astype(np.int32) for doc_starts in starts],
            }

    seeds_by_doc = shared_seeds.groupBy("doc_id").agg(
        expr("sort_array(collect_list(place)) AS places"),
        expr("collect_list(place) FILTER (WHERE doc_id != source_doc_id) AS borrowed"),
    )
    candidates = seeds_by_doc.filter(
        f"size(borrowed) > 0 AND size(places) >= {(span + 1) // search.seed_window}"
    )
    passages_by_doc = passages.groupBy("doc_id").agg(
        expr("collect_list(struct(start, end)) AS found")
    )
    joined = candidates.join(passages_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "places",
        "borrowed",
        "nvl(found.start, array()) AS starts",
        "nvl(found.end, array()) AS ends",
    )
    windows = map_batches(
        joined, find_batch_starts, "doc_id long, starts array<int>"
    ).filter("size(starts) > 0")
    windows, metrics = materialize_with_metrics(windows, size="count(1)")
    candidate_texts = texts.join(
        broadcast_if_small(windows.select("doc_id"), metrics["size"]),
        "doc_id",
        "left_semi",
    )
    return candidate_texts.join(windows, "doc_id")


def _window_seeds(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Seeds]:
    for batch in batches:
        words = Texts(batch["text"].to_pylist(), lower=True).words()
        starts = batch["starts"].flatten().to_numpy()
        rows = segment_ids(batch["starts"].offsets.to_numpy())
        in_bounds = starts + size <= words.counts[rows]
        hashes = window_hashes(words.hashes, size)[
            (words.offsets[rows] + starts)[in_bounds]
        ]
        yield hashes, batch["doc_id"].to_numpy()[rows[in_bounds]], starts[in_bounds]


def _winnow_seeds(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[Seeds]:
    """Select seeds by winnowing (Schleimer, Wilkerson and Aiken): keep the minimum hash of each sliding window."""
    for batch in batches:
        words = Texts(batch["text"].to_pylist(), lower=True).words()
        starts, hashes = words.windows(search.seed_words)
        if len(hashes) < search.seed_window:
            continue
        rows = words.owners[starts]
        windows = np.lib.stride_tricks.sliding_window_view(hashes, search.seed_window)
        min_indices = (windows.argmin(axis=1) + np.arange(len(windows)))[
            rows[: len(windows)] == rows[-len(windows) :]
        ]
        selected = min_indices[run_offsets(min_indices)[:-1]]
        selected = selected[np.argsort(hashes[selected], kind="stable")]
        starts = starts[selected]
        hashes = hashes[selected]
        rows = rows[selected]

        # Salt back-to-back repeats with their occurrence number, so a seed's n-th occurrence joins the source's n-th.
        is_repeat = (
            (hashes[1:] == hashes[:-1])
            & (rows[1:] == rows[:-1])
            & (np.diff(starts) < search.min_words)
        )
        run_lengths = np.diff(
            np.flatnonzero(np.concatenate([[len(selected) > 0], ~is_repeat, [True]]))
        )
        salted_hashes = salt_hashes(
            hashes, ranges(np.zeros_like(run_lengths), run_lengths)
        )
        # Ids and positions compress best in text order.
        order = np.argsort(starts)
        yield salted_hashes[order], batch["doc_id"].to_numpy()[rows[order]], (
            starts - words.offsets[rows]
        )[order]


def _build_chains(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[Columns]:
    """Yield one row per chain, with its matches as flattened triples.

    Each anchor packs its diagonal into the high 32 bits and its position into the low 32 bits.
    """
    for batch in batches:
        anchors = batch["anchors"].flatten().to_numpy()
        pair_ids = segment_ids(batch["anchors"].offsets.to_numpy())
        # Merge consecutive seeds on the same diagonal into one match.
        is_boundary = (np.diff(pair_ids) != 0) | (np.diff(anchors) > search.seed_window)
        runs = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        first = anchors[runs[:-1]]
        last = anchors[runs[1:] - 1]
        starts = first & 0xFFFFFFFF
        matches = np.column_stack(
            [starts, starts + (first >> 32), last - first + search.seed_words]
        ).tolist()
        pair_offsets = run_offsets(pair_ids[runs[:-1]])
        rows, chains = [], []
        for row, (start, end) in enumerate(zip(pair_offsets, pair_offsets[1:])):
            for chain in collinear_chains(
                [Match(*match) for match in matches[start:end]]
            ):
                rows.append(row)
                chains.append([value for match in chain for value in match])
        yield {"chain": chains} | {
            name: batch[name].take(rows) for name in ("doc_id", "source_doc_id")
        }


def _with_excerpts(
    chains: DataFrame, max_docs: int, texts: DataFrame, margin: int
) -> DataFrame:
    """Add both documents' words within ``margin`` of each chain, as 32-bit hashes, and their start offsets.

    Only the source excerpt is shuffled with a chain. The target excerpt is sliced in the task that aligns it.
    """
    doc_ids = chains.selectExpr(
        "explode(array(doc_id, source_doc_id)) AS doc_id"
    ).distinct()
    candidate_texts = texts.join(
        broadcast_if_small(doc_ids, max_docs), "doc_id", "left_semi"
    )
    word_hashes = hashed_words(candidate_texts).withColumnRenamed("doc_id", "holder")

    def with_excerpt(
        df: DataFrame, side_index: int, prefix: str, join_key: str
    ) -> DataFrame:
        end = f"element_at(chain, {side_index - 3}) + element_at(chain, -1) + {margin}"
        start = f"greatest(chain[{side_index}] - {margin}, 0)"
        exprs = (
            f"{start} AS {prefix}_start",
            f"substring(words, 4 * {start} + 1, 4 * ({end} - {start})) AS {prefix}_words",
        )
        return df.join(word_hashes, expr(f"{join_key} = holder")).selectExpr(
            *df.columns, *exprs
        )

    # Fix the partition count so Spark does not coalesce by size: excerpts that compress well are no faster to align.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_excerpt(
        with_excerpt(chains, 1, "source", "source_doc_id").repartition(
            n_partitions, "doc_id"
        ),
        0,
        "own",
        "doc_id",
    )


def _align_chains(
    batches: Iterator[pa.RecordBatch], search: SearchConfig, drop: int
) -> Iterator[Columns]:
    # Cache alignments because repetitive text produces many identical excerpts.
    @cache
    def align(matches: tuple[Match, ...], *excerpts: bytes) -> list[Passage]:
        return list(
            align_chain(
                *[memoryview(excerpt).cast("I") for excerpt in excerpts],
                list(matches),
                drop,
            )
        )

    for batch in batches:
        align.cache_clear()
        rows, passages = [], []
        offsets = np.column_stack(
            [batch["own_start"], batch["source_start"], np.zeros(len(batch), np.int64)]
        )
        for row, (chain, *excerpts) in enumerate(
            zip(batch["chain"], batch["own_words"], batch["source_words"])
        ):
            matches = tuple(
                Match(*match)
                for match in (
                    chain.values.to_numpy().reshape(-1, 3) - offsets[row]
                ).tolist()
            )
            for passage in align(matches, *[excerpt.as_py() for excerpt in excerpts]):
                if (
                    min(
                        passage.end - passage.start,
                        passage.source_end - passage.source_start,
                    )
                    >= search.min_words
                ):
                    rows.append(row)
                    passages.append(passage + offsets[row, [0, 0, 1, 1, 2]])
        if rows:
            ids = {name: batch[name].take(rows) for name in ("doc_id", "source_doc_id")}
            yield ids | dict(zip(Passage._fields, np.array(passages).T))
