"""Shingle sets and their fast similarity sketches.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017). Two sketches match in each
coordinate with probability equal to the Jaccard similarity of their sets, and the number of matches obeys the same
Chernoff bounds as with independent MinHash functions. However, ``n`` elements and ``t`` coordinates cost only
``n + t log t`` hashes.
"""

from __future__ import annotations

import numpy as np

from pitchmart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
    salt_hashes,
    segment_sums,
)
from pitchmart.llm.texts import Texts

EMPTY_BIN = np.iinfo(np.uint64).max
# A bin value stores the pass number above this many hash bits, so values from earlier passes are always smaller.
HASH_BITS = 48
COLUMNS_PER_BATCH = 4096


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, with ASCII letters lower-cased.

    A text with fewer than ``width`` words yields a single shingle, and a text without words yields none.
    """
    words = Texts(texts, lower=True).words()
    window_starts, hashes = words.windows(width)
    sets = [
        np.sort(text_hashes)
        for text_hashes in np.split(
            hashes, np.searchsorted(window_starts, words.offsets[1:-1])
        )
    ]
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < width))
    word_idx = ranges(words.offsets[short_texts], words.counts[short_texts])
    salted = salt_hashes(
        words.hashes[word_idx], word_idx - words.offsets[words.owners[word_idx]]
    )
    for text_idx, shingle_hash in zip(
        short_texts,
        segment_sums(salted, lengths_to_offsets(words.counts[short_texts]), np.uint64),
    ):
        sets[text_idx] = np.array([shingle_hash])
    return [shingles[run_offsets(shingles)[:-1]] for shingles in sets]


def intersection_sizes(sets: list[np.ndarray], probes: np.ndarray) -> np.ndarray:
    """Compute the exact intersection size of each probe set with every other set, as a product of 0/1 matrices."""
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    order = np.argsort(elements)
    doc_freqs = np.diff(run_offsets(elements[order]))
    set_ids = set_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    sizes = np.zeros((len(probes), len(sets)), np.int64)
    for start in range(0, len(offsets) - 1, COLUMNS_PER_BATCH):
        batch_offsets = offsets[start : start + COLUMNS_PER_BATCH + 1]
        matrix = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        matrix[
            set_ids[batch_offsets[0] : batch_offsets[-1]], segment_ids(batch_offsets)
        ] = 1
        sizes += (matrix[probes] @ matrix.T).astype(np.int64)
    return sizes


def fast_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates per set, one per row. Only an empty set's bins remain ``EMPTY_BIN``.

    Each pass hashes every element into a bin, which keeps its minimum value. After the first ``size`` passes, each
    pass sends all elements to one bin in turn, so no bin can stay empty. A set is finished once all its bins are
    filled. Extra passes do not change the result, so passes run in batches of increasing size.
    """
    lengths = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    starts = lengths_to_offsets(lengths)
    sketches = np.full((len(sets), size), EMPTY_BIN, np.uint64)
    unfilled, next_pass = np.flatnonzero(lengths), 0
    while len(unfilled):
        passes = np.arange(
            next_pass, min(next_pass + 1 + min(next_pass // 2, 16), 2 * size)
        )[:, None]
        hashes = salt_hashes(
            elements[ranges(starts[unfilled], lengths[unfilled])], passes
        )
        bins = np.where(
            passes < size, ((hashes >> 32) * size >> 32).view(np.int64), passes - size
        )
        values = passes.astype(np.uint64) << HASH_BITS | mix64(hashes) >> 64 - HASH_BITS
        np.minimum.at(
            sketches.ravel(),
            (bins + np.repeat(unfilled * size, lengths[unfilled])).ravel(),
            values.ravel(),
        )
        unfilled = unfilled[(sketches[unfilled] == EMPTY_BIN).any(axis=1)]
        next_pass = next_pass + len(passes)
    return sketches


def band_hashes(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each sketch. Hashes are salted by position, so all bands can share a column."""
    salted = salt_hashes(sketches, np.arange(sketches.shape[1]))
    return (
        salted.reshape(len(sketches), num_bands, -1)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )
