"""Stores a batch of texts in one buffer, so that words can be split and hashed without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pitchmart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    salt_hashes,
    window_hashes,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps the bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
CONTINUATION = byte_class(rb"[\x80-\xBF]")
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts:
    """UTF-8 texts with a line feed before and after each. Text ``i`` starts at byte ``offsets[i]``."""

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        """Concatenate ``texts`` into one buffer, lower-casing ASCII letters if ``lower`` is set."""
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.buffer = joined.lower() if lower else joined
        self.offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.buffer.translate(table), bool)

    def words(self, table: bytes = NOT_SPACE) -> Words:
        """Split the texts into maximal runs of bytes from a byte class, which must exclude the line feed."""
        in_word = self.marks(table)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each full byte range, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        lengths = ends - starts
        sums = mix64(uint64_view[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) >> 3
        tail_offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        positions = np.repeat(starts[long_idx], tail_counts) + tail_offsets
        tail_blocks = (
            uint64_view[positions]
            & BYTE_PREFIX_MASKS[
                np.minimum(np.repeat(ends[long_idx], tail_counts) - positions, 8)
            ]
        )
        sums[long_idx] += np.add.reduceat(
            salt_hashes(mix64(tail_blocks), tail_offsets),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return salt_hashes(sums, lengths)

    def code_points(self, positions: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within their texts."""
        continuations = np.flatnonzero(self.marks(CONTINUATION))
        starts = self.offsets[text_idx]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


@dataclass
class Words:
    """The words of a batch of texts as byte ranges. Text ``i`` has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, used in place of the word in all comparisons."""
        return self.texts.hashes(self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every sliding window of ``width`` words within a single text."""
        hashes = window_hashes(self.hashes, width)
        window_starts = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[width - 1 :]
        )
        return window_starts, hashes[window_starts]
