"""Collinear chaining of exact matches between two texts, and gapped alignment of the chains into passages."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Penalty per edit. Each word scores 1, so a passage scores >= 0 if and only if at least 80% of it is unchanged.
EDIT_COST = 5
# Stop extending an alignment once its score drops this far below the best score.
X_DROP = 25
# Penalty per word in the gap between two chained matches, in either text.
GAP_COST = 0.125
# A gap that needs more edits than this splits the chain into separate passages.
MAX_GAP_EDITS = 16


class Match(NamedTuple):
    """A run of ``length`` words at ``start`` in a text, aligned with those at ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Aligned word ranges in a text and its source, with the alignment's word-level edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def score(self) -> float:
        return (
            self.end - self.start + self.source_end - self.source_start
        ) / 2 - EDIT_COST * self.edits


class MaxFenwickTree:
    """A Fenwick tree with point updates and prefix-maximum queries, both in O(log n)."""

    def __init__(self, size: int, min_value: tuple):
        self.nodes = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the maximum at the 1-based ``index`` with ``value``."""
        while index < len(self.nodes):
            self.nodes[index] = max(self.nodes[index], value)
            index += index & -index

    def greatest(self, index: int) -> tuple:
        """Return the maximum value up to and including ``index``."""
        prefix_max = self.nodes[0]
        while index:
            prefix_max = max(prefix_max, self.nodes[index])
            index &= index - 1
        return prefix_max


def collinear_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition the matches into chains whose positions increase in both texts, highest score first.

    A chain's score is its matched word count minus its gap penalties. A gap penalty separates into one term per
    endpoint, so a sweep over one text finds each match's best predecessor with a prefix-maximum query over the other.
    """
    matches = sorted(matches)
    source_ends = sorted({match.source_start + match.length for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda i: -matches[i].start - matches[i].length
    )
    tree = MaxFenwickTree(len(source_ends), (float("-inf"), None))
    scores, predecessors = [], []
    for match in matches:
        while (
            pending
            and (prior := matches[pending[-1]]).start + prior.length <= match.start
        ):
            adjusted_score = scores[pending[-1]] + GAP_COST * (
                prior.start + prior.source_start + 2 * prior.length
            )
            tree.offer(
                bisect_right(source_ends, prior.source_start + prior.length),
                (adjusted_score, pending.pop()),
            )
        adjusted_score, best_index = tree.greatest(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(best_index if gain > 0 else None)

    chains, visited = [], set()
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while index is not None and index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    drop: int = X_DROP,
) -> list[Passage]:
    """Align the gaps of a chain and extend its ends. A gap that aligns poorly starts a new passage."""
    seeds: list[Passage] = []
    for start, source_start, length in chain:
        text_slice, source_slice = (
            words[start : start + length],
            source[source_start : source_start + length],
        )
        edits = (
            0
            if text_slice == source_slice
            else sum(a != b for a, b in zip(text_slice, source_slice))
        )
        seed = Passage(
            start, start + length, source_start, source_start + length, edits
        )
        if seeds and (merged := _align_gap(words, source, seeds[-1], seed)):
            seeds[-1] = merged
        else:
            seeds.append(seed)

    passages: list[Passage] = []
    for seed in seeds:
        if not passages or seed.end > passages[-1].end:
            left_ext = _extend_alignment(
                words[: seed.start][::-1], source[: seed.source_start][::-1], drop
            )
            right_ext = _extend_alignment(
                words[seed.end :], source[seed.source_end :], drop
            )
            text_slice = seed.start - left_ext[0], seed.end + right_ext[0]
            source_slice = (
                seed.source_start - left_ext[1],
                seed.source_end + right_ext[1],
            )
            passages.append(
                Passage(
                    *text_slice, *source_slice, left_ext[2] + seed.edits + right_ext[2]
                )
            )
    return [passage for passage in passages if passage.score >= 0]


def _align_gap(
    words: Sequence[int], source: Sequence[int], left: Passage, right: Passage
) -> Passage | None:
    text_gap = words[left.end : right.start]
    source_gap = source[left.source_end : right.source_start]
    for edits, wavefront in zip(
        range(MAX_GAP_EDITS + 1), _wavefronts(text_gap, source_gap)
    ):
        if wavefront.get(len(source_gap) - len(text_gap)) == len(text_gap):
            merged = left._replace(
                end=right.end,
                source_end=right.source_end,
                edits=left.edits + edits + right.edits,
            )
            return (
                merged
                if merged.score >= max(left.score, right.score) - X_DROP
                and merged.score >= 0
                else None
            )
    return None


def _extend_alignment(
    words: Sequence[int], source: Sequence[int], drop: int
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) for the best prefix alignment, preferring the longest on ties."""
    best, best_score = (0, 0, 0), 0.0
    for edits, wavefront in enumerate(_wavefronts(words, source)):
        for diag, offset in list(wavefront.items()):
            score = offset + diag / 2 - EDIT_COST * edits
            if score >= best_score:
                best = (offset, offset + diag, edits)
                best_score = score
            elif score <= best_score - drop:
                del wavefront[diag]
    return best


def _wavefronts(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest offset in ``words`` for 0, 1, 2, ... edits (Ukkonen's algorithm).

    The caller may prune diagonals by deleting them from the yielded dict.
    """
    wavefront = {0: 0}
    while wavefront:
        for diag, offset in wavefront.items():
            limit = min(len(words), len(source) - diag)
            while offset < limit and words[offset] == source[offset + diag]:
                offset += 1
            wavefront[diag] = offset
        yield wavefront
        next_wavefront: dict[int, int] = {}
        for diag, offset in wavefront.items():
            for new_diag, new_offset in (
                (diag, offset + 1),
                (diag - 1, offset + 1),
                (diag + 1, offset),
            ):
                if (
                    next_wavefront.get(new_diag, -1)
                    < new_offset
                    <= min(len(words), len(source) - new_diag)
                ):
                    next_wavefront[new_diag] = new_offset
        wavefront = next_wavefront
