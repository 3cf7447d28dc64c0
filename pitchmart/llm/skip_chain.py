"""A skip-chain conditional random field over the tokens of whole documents, following Sutton and McCallum (2004).

In addition to its neighbours, each name-like token is linked to the most confident other mention of a similar token in
the same document, at any distance. Evidence from "Dr. Okafor" therefore reaches every bare "Okafor" in one step, and is
not outweighed by many mentions that lack a contextual cue. These skip edges create cycles, so marginals are computed
with loopy belief propagation, in both training and inference.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, count
from math import prod

import numpy as np
import pandas as pd

from pitchmart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_ids,
    run_offsets,
    salt_hashes,
)
from pitchmart.llm.texts import ALPHANUMERIC, Texts, byte_class

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

UPPER = byte_class(rb"[A-Z]")
LOWER = byte_class(rb"[a-z\x80-\xFF]")
DIGIT = byte_class(rb"[0-9]")
TWO_BYTE_CAPITALS = np.array([chr(code).isupper() for code in range(0x800)])
# Words are similar if they share a case-insensitive prefix of this many bytes.
STEM_BYTES = 6
# Messages have converged when no relative change exceeds this value.
TOLERANCE = 1e-4
# Damping starts after this many iterations, so that messages oscillating around a cycle also converge.
UNDAMPED_ITERATIONS = 16
EPOCHS = 6
BATCH_SIZE = 12
LEARNING_RATE = 1.0
# Softmax-margin cost: in training, the true label must outscore the others by this much (Gimpel and Smith, 2010).
MARGIN = 3.0
# Keep a feature if it reaches the minimum count inside spans or overall. Rarer features would only overfit.
SEEN_IN_SPANS, SEEN_IN_ALL = 15, 1000
# Bounds on log potentials, which keep products of messages within floating-point range.
EDGE_LIMITS, NODE_LIMIT = (-12.0, 3.0), 25.0


class TokenGraph:
    """The tokens of a batch of texts, their hashed ``features``, and the ``mentions`` of repeated ``stems``.

    ``earlier`` and ``later`` pair consecutive mentions, from which the skip-edge potentials are learned.
    """

    def __init__(self, batch: Sequence[bytes]):
        texts = Texts(batch)
        lowered = Texts(batch, lower=True)
        self.words = words = texts.words(ALPHANUMERIC)
        starts = words.starts
        ends = words.ends
        lengths = words.ends - words.starts
        self.firsts = words.offsets[:-1][words.counts > 0]
        self.lasts = words.offsets[1:][words.counts > 0] - 1

        data = np.frombuffer(texts.buffer, np.uint8)
        lead_byte = data[starts].astype(np.int32)
        second_byte = data[starts + 1]
        is_capitalised = (
            texts.marks(UPPER)[starts]
            | (lead_byte >> 5 == 6)
            & TWO_BYTE_CAPITALS[(lead_byte & 31) << 6 | second_byte & 63]
        )
        has_lower, has_digit = (
            np.logical_or.reduceat(texts.marks(table), starts)
            for table in (LOWER, DIGIT)
        )
        word = lowered.hashes(starts, ends)
        left_word = self._left(word)
        right_word = self._right(word)
        capped_length = np.minimum(lengths, np.where(has_digit, 20, 3))
        repeats_neighbour = ~has_digit & ((word == left_word) | (word == right_word))
        shape = mix64(
            (
                16 * capped_length
                + 8 * repeats_neighbour
                + 4 * is_capitalised
                + 2 * has_lower
                + has_digit
            ).astype(np.uint64)
        )
        left_shape = self._left(shape)
        right_shape = self._right(shape)

        gap_starts = np.roll(ends, 1)
        gap_ends = np.roll(starts, -1)
        gap_starts[self.firsts] = texts.offsets[:-1][words.counts > 0] - 1
        gap_ends[self.lasts] = texts.offsets[1:][words.counts > 0]
        left_sep = texts.hashes(np.maximum(gap_starts, starts - 2), starts)
        right_sep = texts.hashes(ends, np.minimum(gap_ends, ends + 2))
        templates = [
            (np.zeros_like(shape),),
            (shape,),
            (shape, word),
            (shape, left_word),
            (shape, left_sep, right_sep),
            (shape, left_word, left_sep),
            (shape, left_word, self._left(left_word), left_sep),
            (shape, left_shape, self._left(left_word), left_sep),
            (shape, right_word, right_sep),
            (shape, right_shape, self._right(right_word), right_sep),
            (shape, left_shape, left_sep),
            (shape, right_shape, right_sep),
        ]
        self.features = np.stack(
            [
                _feature_keys(template_id, parts)
                for template_id, parts in enumerate(templates)
            ]
        )

        mentions = np.flatnonzero(
            np.where(has_digit, lengths >= 5, is_capitalised & (lengths >= 3))
        )
        stem_ends = np.where(has_digit, ends, np.minimum(ends, starts + STEM_BYTES))[
            mentions
        ]
        stems = salt_hashes(
            lowered.hashes(starts[mentions], stem_ends), words.owners[mentions]
        )
        order = np.argsort(stems, kind="stable")
        # Adjacent tokens already share a chain edge, and a second edge would double-count their evidence.
        is_pair = (stems[order[1:]] == stems[order[:-1]]) & (
            np.diff(mentions[order]) > 1
        )
        self.earlier = mentions[order[:-1][is_pair]]
        self.later = mentions[order[1:][is_pair]]
        stem_offsets = run_offsets(stems[order])
        repeated = order[np.diff(stem_offsets)[segment_ids(stem_offsets)] > 1]
        self.mentions = mentions[repeated]
        self.stems = stems[repeated]

    def skip_edges(self, non_entity_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each mention with the other mention of its stem that has the lowest non-entity probability.

        Pairs of adjacent tokens are dropped.
        """
        ranked = self.mentions[np.lexsort((non_entity_probs, self.stems))]
        stem_offsets = run_offsets(self.stems)
        best_idx = stem_offsets[segment_ids(stem_offsets)]
        best_idx[stem_offsets[:-1]] += 1
        non_adjacent = abs(ranked - ranked[best_idx]) > 1
        return ranked[non_adjacent], ranked[best_idx[non_adjacent]]

    def places(self) -> np.ndarray:
        """Return the start and end offsets of each token within its text, in code points."""
        return self.words.texts.code_points(
            np.stack([self.words.starts, self.words.ends]), self.words.owners
        )

    def _left(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.firsts] = 0
        return shifted

    def _right(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[self.lasts] = 0
        return shifted


@dataclass
class SkipChainTagger:
    """A CRF tagger with log potentials for each feature and label, and for label pairs on chain and skip edges.

    Label 0 is non-entity text, and label ``i`` is ``kinds[i - 1]``. ``weights`` has one row per entry of ``features``,
    plus a final row of zeros for unknown features. The model size is bounded by the training examples.
    """

    kinds: tuple[str, ...]
    features: pd.Index
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], entity_types: Sequence[str]
    ) -> SkipChainTagger:
        """Train on texts with labelled spans by maximising the conditional likelihood with AdaGrad."""
        batches = [
            _encode_examples(batch, entity_types)
            for batch in batched(examples, BATCH_SIZE)
        ]
        features = np.union1d(
            _frequent_features(
                [graph.features[:, targets[0] == 0] for graph, targets in batches],
                SEEN_IN_SPANS,
            ),
            _frequent_features([graph.features for graph, _ in batches], SEEN_IN_ALL),
        )
        num_labels = len(entity_types) + 1
        params = [
            np.zeros((num_rows, num_labels), np.float32)
            for num_rows in (len(features) + 1, num_labels, num_labels)
        ]
        tagger = cls(tuple(entity_types), pd.Index(features), *params)
        accumulators = [np.full_like(param, 0.5) for param in params]
        # An infinite accumulator freezes a weight at zero. If matching labels on a skip edge were rewarded, repetition
        # alone would be enough to tag a word as a name.
        accumulators[0][-1] = accumulators[2][np.diag_indices(num_labels)] = np.inf
        for graph, targets in batches * EPOCHS:
            for param, accumulator, gradient in zip(
                params, accumulators, tagger._gradients(graph, targets)
            ):
                accumulator += gradient**2
                param += LEARNING_RATE * gradient / np.sqrt(accumulator)
        return tagger

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return marginal probabilities, with one row per label and one column per token."""
        nodes, forward, backward, *_ = self._propagate(graph)
        return _normalise(nodes * forward * backward)

    def _propagate(
        self, graph: TokenGraph, penalties: np.ndarray | int = 0
    ) -> tuple[np.ndarray, ...]:
        """Run belief propagation on the chain to find the most confident mentions, and then on all edges.

        Returns the node potentials multiplied by their skip messages, the forward and backward chain messages, and
        the beliefs, excluding skip messages, for the earlier and later mention of each consecutive pair.
        """
        scores = (
            sum(self.weights.take(rows, axis=0) for rows in self._rows(graph)).T.copy()
            - penalties
        )
        unary = np.exp(np.maximum(scores - scores.max(axis=0), -NODE_LIMIT))
        chain = _potentials(self.chain)
        skip = _potentials(self.skip)
        nodes = unary.copy()
        forward = np.ones_like(unary)
        backward = np.ones_like(unary)
        tokens = np.arange(unary.shape[1])
        has_left = ~np.isin(tokens, graph.firsts)
        has_right = ~np.isin(tokens, graph.lasts)

        def get_beliefs(token_idx: np.ndarray) -> np.ndarray:
            return _normalise(_product(token_idx, unary, forward, backward))

        def run_to_convergence(
            active: np.ndarray, receivers: np.ndarray, senders: np.ndarray
        ) -> None:
            """Update messages until they converge. Only tokens whose incoming messages changed send new ones."""
            for iteration in count(1):
                if not active.any():
                    return
                forward_src = np.flatnonzero(active & has_right)
                backward_src = np.flatnonzero(active & has_left)
                dst = receivers[active[senders]]
                src = senders[active[senders]]
                skip_messages = np.where(
                    src < dst,
                    _message(skip, get_beliefs(src)),
                    _message(skip.T, get_beliefs(src)),
                )
                updates = [
                    (
                        forward,
                        forward_src + 1,
                        _message(chain, _product(forward_src, nodes, forward)),
                    ),
                    (
                        backward,
                        backward_src - 1,
                        _message(chain.T, _product(backward_src, nodes, backward)),
                    ),
                    (nodes, dst, unary[:, dst] * skip_messages),
                ]
                active = np.zeros_like(active)
                for table, token_idx, new in updates:
                    old = table.take(token_idx, axis=1)
                    ratio = (new / old) ** min(1, UNDAMPED_ITERATIONS / iteration)
                    table[:, token_idx] = old * ratio
                    active[token_idx[abs(ratio - 1).max(axis=0) > TOLERANCE]] = True

        run_to_convergence(np.ones(len(tokens), bool), tokens[:0], tokens[:0])
        receivers, senders = graph.skip_edges(get_beliefs(graph.mentions)[0])
        run_to_convergence(np.isin(tokens, senders), receivers, senders)
        return (
            nodes,
            forward,
            backward,
            get_beliefs(graph.earlier),
            get_beliefs(graph.later),
        )

    def _gradients(self, graph: TokenGraph, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients for ``weights``, ``chain`` and ``skip``: observed minus expected counts."""
        nodes, forward, backward, earlier, later = self._propagate(
            graph, MARGIN * targets
        )
        errors = targets - _normalise(nodes * forward * backward)
        rows = self._rows(graph).ravel() % len(self.weights)
        feature_gradients = [
            np.bincount(
                rows, np.tile(label_errors, len(graph.features)), len(self.weights)
            )
            for label_errors in errors
        ]

        def edge_gradient(
            table: np.ndarray,
            a: np.ndarray,
            b: np.ndarray,
            belief_a: np.ndarray,
            belief_b: np.ndarray,
        ):
            potentials = _potentials(table)
            totals = (belief_a * (potentials @ belief_b)).sum(axis=0)
            return targets[:, a] @ targets[:, b].T - potentials * (
                (belief_a / totals) @ belief_b.T
            )

        left = np.delete(np.arange(targets.shape[1]), graph.lasts)
        return [
            np.column_stack(feature_gradients),
            edge_gradient(
                self.chain,
                left,
                left + 1,
                (nodes * forward)[:, left],
                (nodes * backward)[:, left + 1],
            ),
            edge_gradient(self.skip, graph.earlier, graph.later, earlier, later),
        ]

    def _rows(self, graph: TokenGraph) -> np.ndarray:
        return self.features.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )


def _encode_examples(
    examples: Sequence[Example], entity_types: Sequence[str]
) -> tuple[TokenGraph, np.ndarray]:
    graph = TokenGraph([text.encode() for text, _ in examples])
    starts, ends = graph.places()
    labels = np.zeros(len(starts), np.int64)
    for text_idx, (_, spans) in enumerate(examples):
        for entity_type, start, end in spans:
            labels[
                (graph.words.owners == text_idx) & (starts < end) & (ends > start)
            ] = (entity_types.index(entity_type) + 1)
    return graph, np.eye(len(entity_types) + 1, dtype=np.float32)[:, labels]


def _frequent_features(features: Sequence[np.ndarray], min_count: int) -> np.ndarray:
    keys, counts = np.unique(np.concatenate(features, axis=None), return_counts=True)
    return keys[counts >= min_count]


def _feature_keys(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    combined = np.uint64(template_id << 40)
    for part in parts:
        combined = (combined + part) * GOLDEN_GAMMA
    return combined


def _potentials(log_potentials: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(log_potentials, *EDGE_LIMITS))


def _product(tokens: np.ndarray, *tables: np.ndarray) -> np.ndarray:
    return prod(table.take(tokens, axis=1) for table in tables)


def _message(potentials: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
    return _normalise(np.einsum("ab,an->bn", potentials, beliefs))


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)
