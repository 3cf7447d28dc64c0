"""Numpy building blocks for the work inside tasks.

Ragged data is one flat array plus *offsets*: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on all bits of the input."""
    mixed = values ^ (values >> 30)
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """A hash of each hash together with a number."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_GAMMA)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, by the place of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its segment."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each segment; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values[: offsets[-1]], offsets[filled], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    cuts = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=cuts[1:-1])
    return np.flatnonzero(cuts)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def lower_bounds(
    value_at: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """Many binary searches at once: in each sorted range ``[low, high)``, the first place with at least ``wanted``.

    For an empty range, ``value_at`` may be asked about the place before it, and the answer is ignored.
    """
    below, last = low - 1, high - 1
    for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
        probe = np.minimum(below + (1 << bit), last)
        below += (probe - below) * (value_at(probe) < wanted)
    return below + 1


def to_struct_list_array(offsets: np.ndarray, **fields) -> pa.ListArray:
    """Ragged records as an Arrow column of ``array<struct>``."""
    records = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), records)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each segment as an Arrow column, without a copy."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
