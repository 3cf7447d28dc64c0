"""A word-level suffix array for one shard of training text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pandas as pd

from pitchmart.llm.arrays import lower_bounds, segment_ids, ranges, run_offsets
from pitchmart.llm.texts import Words

OCCURRENCES_PER_BATCH = 1 << 18


class SuffixArray:
    """A suffix array over multiple texts. Each ends in a unique sentinel, so no match crosses a text boundary."""

    def __init__(self, words: Words):
        codes, vocabulary = pd.factorize(words.hashes)
        text_idx = np.arange(len(words.counts))
        self.vocabulary = pd.Index(vocabulary)
        self.symbols = np.insert(codes, words.offsets[1:], len(vocabulary) + text_idx)
        self.text_starts = words.offsets[:-1] + text_idx
        self.suffixes = sort_suffixes(self.symbols)

    def maximal_matches(
        self, hashes: np.ndarray, offsets: np.ndarray, window: int
    ) -> np.ndarray:
        """Find the maximal exact matches of query items given as word hashes.

        Returns sorted rows of (text index, word offset in the text, item index, word offset in the item, length).
        A match cannot be extended in either direction, and spans at least ``window`` words or a whole item. It is a
        run of window hits on one diagonal, so its first and last hits determine its length, however long it is.
        """
        query = self.vocabulary.get_indexer(hashes)
        item_idx = segment_ids(offsets)
        widths = np.minimum(np.diff(offsets), window)[item_idx]
        words_before = np.arange(len(query)) - offsets[item_idx]
        words_after = np.diff(offsets)[item_idx] - words_before - widths

        first_hits = [np.empty((2, 0), np.int64)]
        last_hits = [np.empty((2, 0), np.int64)]
        for query_pos, shard_pos in self._occurrences(
            query, np.flatnonzero((query >= 0) & (words_after >= 0)), widths
        ):
            width = widths[query_pos]
            hits = np.stack([query_pos, shard_pos - query_pos])
            is_first = (words_before[query_pos] == 0) | (
                self.symbols[shard_pos - 1] != query[query_pos - 1]
            )
            is_last = (words_after[query_pos] == 0) | (
                self.symbols[shard_pos + width]
                != query.take(query_pos + width, mode="clip")
            )
            first_hits.append(hits[:, is_first])
            last_hits.append(hits[:, is_last])

        (first, diagonal), (last, _) = (
            endpoints[:, np.lexsort(endpoints)]
            for endpoints in map(np.hstack, (first_hits, last_hits))
        )
        text_idx = np.searchsorted(self.text_starts, first + diagonal, "right") - 1
        text_pos = first + diagonal - self.text_starts[text_idx]
        lengths = last - first + widths[first]
        matches = np.column_stack(
            [text_idx, text_pos, item_idx[first], words_before[first], lengths]
        )
        return matches[np.lexsort(matches.T[::-1])]

    def _occurrences(
        self, query: np.ndarray, query_pos: np.ndarray, widths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query position, shard position) pairs of matching windows, in bounded batches.

        Each query window narrows its range of the suffix array by binary search, one word at a time.
        """
        low = np.zeros_like(query_pos)
        high = np.full_like(query_pos, len(self.suffixes))
        for depth in range(widths.max(initial=0)):
            active = np.flatnonzero(depth < widths[query_pos])
            low[active], high[active] = self._narrow(
                low[active], high[active], depth, query[query_pos[active] + depth]
            )
            has_match = low < high
            query_pos = query_pos[has_match]
            low = low[has_match]
            high = high[has_match]
        counts = high - low
        for batch in starmap(
            slice, pairwise(run_offsets(np.cumsum(counts) // OCCURRENCES_PER_BATCH))
        ):
            yield np.repeat(query_pos[batch], counts[batch]), self.suffixes[
                ranges(low[batch], counts[batch])
            ]

    def _narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbol: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        def symbol_at(suffix_idx: np.ndarray) -> np.ndarray:
            return self.symbols[self.suffixes[suffix_idx] + depth]

        return lower_bounds(symbol_at, low, high, symbol), lower_bounds(
            symbol_at, low, high, symbol + 1
        )


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses Manber-Myers prefix doubling. Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = positions = suffixes[tied[order]]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[positions] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
