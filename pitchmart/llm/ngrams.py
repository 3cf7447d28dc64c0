"""N-gram counts and their serialization into blocks for shuffling.

Most n-grams in a corpus occur once, so map-side aggregation saves little, and one row per n-gram would make the
shuffle several times the size of the text. Each task therefore emits one row per shard, holding a columnar block of
n-grams. Words are encoded by vocabulary rank, so most of their bytes are zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pitchmart.llm.arrays import GOLDEN_GAMMA, mix64, run_offsets
from pitchmart.llm.hash_arrays import downcast, shard_of

ZSTD = pa.Codec("zstd", 1)


def ngram_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram, given one column per word position."""
    keys = mix64(words[0].astype(np.uint64) + GOLDEN_GAMMA)
    for column in words[1:]:
        keys = mix64(keys + column)
    return keys


@dataclass
class NGrams:
    """Columnar n-grams: one column per word position, plus count columns that are summed when duplicates merge."""

    words: list[np.ndarray]
    counts: list[np.ndarray]

    def merged(self) -> tuple[np.ndarray, NGrams]:
        """Merge duplicates, returning the sorted hash keys and the distinct n-grams with their summed counts."""
        keys = ngram_keys(self.words)
        sort_indices = np.argsort(keys)
        offsets = run_offsets(keys[sort_indices])
        first_rows = sort_indices[offsets[:-1]]
        run_ends = offsets[1:] - 1
        sums = [
            np.diff(
                np.cumsum(column[sort_indices], dtype=np.int64)[run_ends], prepend=0
            )
            for column in self.counts
        ]
        return keys[first_rows], NGrams(
            [column[first_rows] for column in self.words],
            [downcast(column) for column in sums],
        )

    def blocks(self, shards: int) -> dict[str, list]:
        """Partition and serialize the n-grams into ``shard`` and ``block`` columns, one row per non-empty shard."""
        keys, ngrams = self.merged()
        shard_ids = shard_of(keys, shards)
        sort_indices = np.argsort(ngrams.words[0])
        sort_indices = sort_indices[np.argsort(shard_ids[sort_indices], kind="stable")]
        offsets = run_offsets(shard_ids[sort_indices])
        words, counts = (
            np.stack([column[sort_indices] for column in columns])
            for columns in (ngrams.words, ngrams.counts)
        )
        return {
            "shard": shard_ids[sort_indices[offsets[:-1]]].tolist(),
            "block": [
                _serialize_block(words[:, start:end], downcast(counts[:, start:end]))
                for start, end in pairwise(offsets)
            ],
        }

    @classmethod
    def from_blocks(cls, blocks: Sequence[bytes], order: int, width: int) -> NGrams:
        """Deserialize and concatenate blocks of n-grams with ``order`` word columns and ``width`` count columns."""
        parts = [(np.empty((order, 0), np.uint8), np.empty((width, 0), np.uint8))]
        parts += [_deserialize_block(block, order, width) for block in blocks]
        return cls(*[list(np.concatenate(arrays, axis=1)) for arrays in zip(*parts)])


def _serialize_block(words: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a header, separately compressed word byte planes, and the counts.

    The first word column is sorted, so it is delta-encoded.
    """
    (order, n_ngrams), words = words.shape, words.copy()
    words[0, 1:] = np.diff(words[0])
    planes = (
        words.view(np.uint8)
        .reshape(order, n_ngrams, -1)
        .transpose(0, 2, 1)
        .reshape(-1, n_ngrams)
    )
    frames = [
        ZSTD.compress(frame.tobytes(), asbytes=True) for frame in (*planes, counts)
    ]
    return b"".join(
        [np.array([n_ngrams, words.itemsize, counts.itemsize], "<u4"), *frames]
    )


def _deserialize_block(
    block: bytes, order: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    n_ngrams, word_bytes, count_bytes = np.frombuffer(block, "<u4", 3).tolist()
    body = ZSTD.decompress(
        block[12:], n_ngrams * (order * word_bytes + width * count_bytes), asbytes=True
    )
    planes = np.frombuffer(body, np.uint8, n_ngrams * order * word_bytes).reshape(
        order, word_bytes, n_ngrams
    )
    words = (
        planes.transpose(0, 2, 1)
        .copy()
        .view(f"<u{word_bytes}")
        .reshape(order, n_ngrams)
    )
    words[0] = np.cumsum(words[0])
    return words, np.frombuffer(body, f"<u{count_bytes}", offset=planes.size).reshape(
        width, n_ngrams
    )
