"""Shuffles seeds in *blocks*: each row packs many seeds of one hash bucket, with their document ids and positions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.llm.arrays import to_binary_array, segment_ids, run_offsets
from pitchmart.llm.tasks import Columns, map_batches, map_texts

# Three parallel arrays: unsigned hashes, document ids, and positions within those documents.
Seeds = tuple[np.ndarray, np.ndarray, np.ndarray]

BLOCK_SCHEMA = "bucket int, seeds binary, places binary"
SHARED_SEED_SCHEMA = "doc_id long, place int, source_doc_id long, source_place int"
SEED_BUFFER_SIZE = 1 << 19


def find_shared_seeds(
    texts: DataFrame,
    extract_seeds: Callable[[Iterator[pa.RecordBatch]], Iterator[Seeds]],
    buckets: int,
) -> DataFrame:
    """Return every occurrence of the 64-bit seeds shared by multiple documents, with the seed's first occurrence.

    Within a buffer, only the lowest and highest document ids of a seed affect whether it is shared and where it first
    occurs. Their occurrences go to an even bucket, which is loaded into memory. The rest are streamed block by block
    from the following odd bucket, so a hot seed uses little memory.
    """

    def bucket_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for hashes, doc_ids, positions in buffer_seeds(extract_seeds(batches)):
            _, inverse, min_ids, max_ids = _min_max_ids_by_hash(hashes, doc_ids)
            is_interior = (min_ids[inverse] < doc_ids) & (doc_ids < max_ids[inverse])
            yield to_blocks(
                2 * (hashes % buckets) + is_interior, (hashes, doc_ids, positions)
            )

    blocks = (
        map_texts(texts, bucket_seeds, BLOCK_SCHEMA)
        .repartition(expr("bucket div 2"))
        .sortWithinPartitions("bucket")
    )
    return map_batches(blocks, _with_sources, SHARED_SEED_SCHEMA)


def buffer_seeds(chunks: Iterable[Seeds]) -> Iterator[Seeds]:
    """Buffer seeds across batches to avoid tiny blocks when there are many buckets."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk[0])) >= SEED_BUFFER_SIZE:
            combined = _concat_seeds(buffer)
            buffer = []
            size = 0
            yield combined
    if size:
        yield _concat_seeds(buffer)


def to_blocks(buckets: np.ndarray, seeds: Seeds) -> Columns:
    """Serialize seeds into one row per distinct value of ``buckets``."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    offsets, (hashes, doc_ids, positions) = run_offsets(buckets[order]), (
        column[order] for column in seeds
    )
    return {
        "bucket": buckets[order[offsets[:-1]]],
        "seeds": to_binary_array(hashes, offsets),
        "places": [
            _serialize_postings(doc_ids[start:end], positions[start:end])
            for start, end in zip(offsets, offsets[1:])
        ],
    }


def from_blocks(blocks: Iterable[tuple[pa.Scalar, ...]], hash_type: type) -> Seeds:
    """Deserialize rows produced by :func:`to_blocks` back into seeds."""
    return _concat_seeds(
        _deserialize_postings(np.frombuffer(seeds.as_py(), hash_type), postings.as_py())
        for _, seeds, postings in blocks
    )


def _concat_seeds(chunks: Iterable[Seeds]) -> Seeds:
    return tuple(np.concatenate(column) for column in zip(*chunks))


def _serialize_postings(doc_ids: np.ndarray, positions: np.ndarray) -> bytes:
    """Compress postings with zstd, first delta-encoding the ids and byte-shuffling to produce long runs of zeros."""
    postings = np.column_stack([np.diff(doc_ids, prepend=0), positions])
    return pa.compress(postings.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _deserialize_postings(hashes: np.ndarray, block: bytes) -> Seeds:
    byte_planes = np.frombuffer(
        pa.decompress(block, 16 * len(hashes), "zstd"), np.uint8
    ).reshape(16, len(hashes))
    id_deltas, positions = byte_planes.T.copy().view(np.int64).T
    return hashes, id_deltas.cumsum(), positions


def _min_max_ids_by_hash(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct hashes, each input's index into them, and the min and max document id per hash."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    doc_ids = doc_ids[order]
    inverse = np.empty_like(order)
    inverse[order] = segment_ids(offsets)
    return (
        hashes[order[offsets[:-1]]],
        inverse,
        np.minimum.reduceat(doc_ids, offsets[:-1]),
        np.maximum.reduceat(doc_ids, offsets[:-1]),
    )


def _with_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for bucket, blocks in groupby(rows, lambda row: row[0].as_py()):
        if bucket % 2:
            chunks = (from_blocks([block], np.uint64) for block in blocks)
        else:
            hashes, doc_ids, positions = from_blocks(blocks, np.uint64)
            unique_hashes, inverse, min_ids, max_ids = _min_max_ids_by_hash(
                hashes, doc_ids
            )
            source_positions, is_source, is_shared = (
                np.full(len(unique_hashes), positions.max()),
                doc_ids == min_ids[inverse],
                min_ids < max_ids,
            )
            np.minimum.at(source_positions, inverse[is_source], positions[is_source])
            chunks = [
                tuple(
                    column[is_shared[inverse]]
                    for column in (hashes, doc_ids, positions)
                )
            ]
            unique_hashes = unique_hashes[is_shared]
            min_ids = min_ids[is_shared]
            source_positions = source_positions[is_shared]
        for hashes, doc_ids, positions in chunks:
            idx = np.searchsorted(unique_hashes, hashes)
            yield {
                "doc_id": doc_ids,
                "place": positions,
                "source_doc_id": min_ids[idx],
                "source_place": source_positions[idx],
            }
