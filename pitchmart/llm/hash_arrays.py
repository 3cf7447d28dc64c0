"""Count tables stored as sorted hash arrays in a shared folder and memory-mapped by the workers that read them.

A table is a folder of shards, and each shard is one Arrow file, sorted by key and written by a single task. The top
bits of a key index a directory of buckets of about 20 keys each, and the next 32 bits are stored as a fingerprint, so
the false positive rate is about 5 in a billion at any table size. Counts are dictionary-encoded with a codebook.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from pitchmart.llm.arrays import (
    GOLDEN_GAMMA,
    lower_bounds,
    mix64,
    lengths_to_offsets,
    run_offsets,
)

KEYS_PER_SLOT = 32
# Stay below the usual limit of 65,530 memory mappings per process.
MAPPED_SHARDS = 1 << 15


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard ID of each key. Keys are rehashed so that the shard is independent of the stored bits."""
    return downcast((mix64(keys) >> 32) * shards >> 32)


def downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def write_shard(
    folder: str, shard_id: int, keys: np.ndarray, counts: list[np.ndarray]
) -> None:
    """Write sorted, distinct keys and their count columns. The write is atomic, so task retries are safe."""
    row_hashes = np.zeros(len(keys), np.uint64)
    for column in counts:
        row_hashes *= GOLDEN_GAMMA
        row_hashes += column
    codes, unique_hashes = pd.factorize(row_hashes)
    codebook_rows = np.empty(len(unique_hashes), np.int64)
    codebook_rows[codes] = np.arange(len(keys))
    bucket_bits = max((len(keys) // KEYS_PER_SLOT).bit_length(), 1)
    buckets, fingerprints = _split_keys(keys, bucket_bits)
    arrays = {
        "directory": downcast(
            lengths_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
        ),
        "fingerprints": fingerprints,
        "codes": downcast(codes),
        "codebook": np.concatenate([column[codebook_rows] for column in counts]),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    filesystem, path = fs.FileSystem.from_uri(_local_path(folder) or folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, f"{path}/{shard_id}.arrow")


def distribute_shards(spark: SparkSession, folder: str) -> None:
    """Have Spark copy a remote folder to each executor. Locally mounted folders are memory-mapped in place."""
    if not _local_path(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def look_up(folder: str, shards: int, keys: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` count columns for the given keys, with zeros for missing keys."""
    shard_ids = shard_of(keys, shards)
    sort_order = np.argsort(shard_ids, kind="stable")
    keys_by_shard = keys[sort_order]
    counts = np.zeros((len(keys), width))
    for start, end in pairwise(run_offsets(shard_ids[sort_order])):
        directory, fingerprints, codes, codebook = _map_shard(
            folder, f"{shard_ids[sort_order[start]]}.arrow"
        )
        if len(fingerprints):
            buckets, query_fingerprints = _split_keys(
                keys_by_shard[start:end], len(directory).bit_length() - 1
            )
            low = directory[buckets].astype(np.int64)
            high = directory[buckets + 1].astype(np.int64)
            positions = lower_bounds(fingerprints.take, low, high, query_fingerprints)
            found = (positions < high) & (
                fingerprints.take(positions, mode="clip") == query_fingerprints
            )
            entries = codebook.reshape(width, -1).take(
                codes.take(positions, mode="clip"), axis=1
            )
            counts[sort_order[start:end]] = (entries * found).T
    return counts.T


@lru_cache(maxsize=MAPPED_SHARDS)
def _map_shard(folder: str, name: str) -> list[np.ndarray]:
    with pa.memory_map(
        f"{_local_path(folder) or SparkFiles.get(folder.rpartition('/')[2])}/{name}"
    ) as mapped_file:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(mapped_file).get_batch(0).columns
        ]


def _local_path(folder: str) -> str | None:
    return (
        "/" + folder.removeprefix("file:").lstrip("/")
        if urlparse(folder).scheme in ("", "file")
        else None
    )


def _split_keys(keys: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 64 - bucket_bits).view(np.int64), (keys >> 32 - bucket_bits).astype(
        np.uint32
    )
