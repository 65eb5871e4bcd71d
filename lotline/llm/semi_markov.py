"""A semi-Markov conditional random field, from Sarawagi and Cohen (2004).

A text is split into segments: labelled entities of bounded token length, and single tokens outside any entity.
A segment's score is the sum of its span-level feature weights and a transition score from the previous label. Outside
tokens score 0. Training marginalizes over all segmentations and decoding finds the best one, so boundaries and labels
are predicted jointly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from lotline.llm.arrays import sizes_to_offsets, slices
from lotline.llm.memory import release_memory
from lotline.llm.optimize import minimize

Segment = tuple[int, int, int]
ScoredSegment = tuple[int, int, int, float]

_L2_PENALTY = 0.2
_BLOCK_ROWS = 512
# The gradient is accumulated over batches of examples with about this many candidates each.
_GROUP_ROWS = 32_768


@dataclass(frozen=True)
class Lattice:
    """Candidate segments over ``size`` tokens, each with a span in ``places`` and a row of uint64 ``features``."""

    size: int
    places: np.ndarray | Sequence[tuple[int, int]]
    features: np.ndarray | Sequence[tuple[int, ...]]


@dataclass(frozen=True)
class SemiMarkovModel:
    """A fitted model. ``weights`` has a per-label row for each feature in ``index``, then a zero row for unknowns."""

    index: dict[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    @cached_property
    def _columns(self) -> dict[int, tuple[pd.Index, np.ndarray]]:
        """The vocabulary and weights of each feature column, with a trailing zero row for unknown values."""
        rows_by_column: dict[int, dict[int, int]] = {}
        for (column, value), row in self.index.items():
            rows_by_column.setdefault(column, {})[value] = row
        zeros = np.zeros_like(self.weights[:1])
        return {
            column: (
                pd.Index(np.fromiter(vocab, np.uint64)),
                np.vstack([self.weights[list(vocab.values())], zeros]),
            )
            for column, vocab in rows_by_column.items()
        }

    def scores(
        self, features: Sequence[np.ndarray], first_column: int = 0
    ) -> np.ndarray:
        """Return the score contribution of consecutive feature columns for each candidate and label."""
        scores = np.zeros((len(features[0]), len(self.transitions)))
        for column, values in enumerate(features, first_column):
            if column in self._columns:
                vocab, weights = self._columns[column]
                scores += weights.take(vocab.get_indexer(values), axis=0)
        return scores

    def highest(self, column: int) -> float:
        """Return the maximum score contribution of a feature column."""
        return self._columns[column][1].max() if column in self._columns else 0.0

    @property
    def floor(self) -> float:
        """The pruning threshold.

        Dropping an entity loses at most its score and two transitions, so one scoring below this is never selected.
        """
        return -2 * self.transitions.max(initial=0)

    def contenders(
        self, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
    ) -> Iterator[ScoredSegment]:
        """Return ``(start, end, label, score)`` for the candidates that score above the pruning threshold."""
        rows, labels = np.divmod(np.flatnonzero(scores > self.floor), scores.shape[1])
        return zip(
            starts[rows].tolist(),
            ends[rows].tolist(),
            labels.tolist(),
            scores[rows, labels].tolist(),
        )

    def best_entities(self, candidates: Iterable[ScoredSegment]) -> list[Segment]:
        """Run Viterbi decoding over the candidates and return the entities as ``(start, end, label)``."""
        segments_by_end: dict[int, list[tuple[int, int, float]]] = {0: []}
        for start, end, label, score in candidates:
            segments_by_end.setdefault(start, [])
            segments_by_end.setdefault(end, []).append((start, label, score))

        # Best score and backpointer for each position and last segment label (None if outside).
        trellis: dict[int, dict] = {0: {None: (0.0, 0, None)}}
        for prev_end, end in pairwise(sorted(segments_by_end)):
            trellis[end] = states = {}
            for start, label, score in [(prev_end, None, 0.0), *segments_by_end[end]]:
                for prev_label, (total, _, _) in trellis[start].items():
                    total += score + (
                        0
                        if None in (prev_label, label)
                        else self.transitions[prev_label, label]
                    )
                    if label not in states or total > states[label][0]:
                        states[label] = (total, start, prev_label)

        entities, end = [], max(trellis)
        label = max(trellis[end], key=lambda state: trellis[end][state][0])
        while end:
            _, start, prev_label = trellis[end][label]
            if label is not None:
                entities.append((start, end, label))
            end, label = start, prev_label
        return entities[::-1]

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entities of the best segmentation as ``(start, end, label)``."""
        if not len(lattice.places):
            return []
        scores = self.scores(np.asarray(lattice.features, np.uint64).T)
        return self.best_entities(
            self.contenders(*np.asarray(lattice.places).T, scores)
        )


def forward_backward(
    spans: np.ndarray, potentials: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward on a batch of lattices. Each row of ``spans`` is a candidate's ``(lattice, start, end)``.

    Returns the log partition function, each candidate's marginal probability per label, and the expected transition
    counts. Outside tokens score 0, so all lattices can be padded to the same length.
    """
    lattice_ids, starts, ends = spans.T.copy()
    max_len = ends.max()
    batch_size = lattice_ids.max() + 1
    num_labels = potentials.shape[1]
    exp_transitions = np.exp(transitions)
    start_nodes = starts * batch_size + lattice_ids
    end_nodes = ends * batch_size + lattice_ids
    shape = (max_len + 1, batch_size, num_labels)
    alpha_end = np.zeros(shape)
    beta_start = np.zeros(shape)
    alpha_start = np.ones(shape)
    beta_end = np.ones(shape)

    def sum_per_lattice(
        rows: np.ndarray, messages: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        path_weights = potentials.take(rows, axis=0) * messages.reshape(
            -1, num_labels
        ).take(nodes[rows], axis=0)
        bins = lattice_ids[rows, None] * num_labels + np.arange(num_labels)
        return np.bincount(
            bins.ravel(), path_weights.ravel(), batch_size * num_labels
        ).reshape(batch_size, num_labels)

    alpha_outside = np.ones((batch_size, 1))
    for end in range(1, max_len + 1):
        alpha_end[end] = sum_per_lattice(
            np.flatnonzero(ends == end), alpha_start, start_nodes
        )
        alpha_start[end] = alpha_outside + alpha_end[end] @ exp_transitions
        alpha_outside += alpha_end[end].sum(axis=1, keepdims=True)

    # Initialize the backward pass with 1 / Z so that the products below are normalized probabilities.
    beta_end[max_len] = beta_outside = 1 / alpha_outside
    for start in range(max_len - 1, -1, -1):
        beta_start[start] = sum_per_lattice(
            np.flatnonzero(starts == start), beta_end, end_nodes
        )
        beta_end[start] = beta_outside + beta_start[start] @ exp_transitions.T
        beta_outside += beta_start[start].sum(axis=1, keepdims=True)
    marginals = alpha_start.reshape(-1, num_labels).take(start_nodes, axis=0)
    for offset in range(0, len(spans), _BLOCK_ROWS):
        rows = slice(offset, offset + _BLOCK_ROWS)
        marginals[rows] *= potentials[rows] * beta_end.reshape(-1, num_labels).take(
            end_nodes[rows], axis=0
        )
    return (
        np.log(alpha_outside).sum(),
        marginals,
        exp_transitions
        * (alpha_end.reshape(-1, num_labels).T @ beta_start.reshape(-1, num_labels)),
    )


def _index_features(
    lattices: Sequence[Lattice],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return each column's vocabulary, the feature frequencies, and all candidates' feature ids by column.

    Values that occur only once are excluded from the vocabulary and share the last id.
    """
    matrices = [np.asarray(lattice.features, np.uint64) for lattice in lattices]
    vocabs = []
    frequencies = []
    feature_ids = np.empty((matrices[0].shape[1], sum(map(len, matrices))), np.int32)
    for column, column_ids in enumerate(feature_ids):
        values = np.concatenate([matrix[:, column] for matrix in matrices])
        distinct, inverse, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        column_ids[:] = np.where(
            counts > 1, sum(map(len, vocabs)) + np.cumsum(counts > 1) - 1, -1
        )[inverse]
        vocabs.append(distinct[counts > 1])
        frequencies.append(counts[counts > 1])
    feature_ids[feature_ids < 0] = sum(map(len, vocabs))
    return vocabs, np.concatenate(frequencies), feature_ids


@dataclass(frozen=True)
class _ExampleBatch:
    """A batch of training examples: candidate spans, feature ids, flat gold-label indices and gold transition counts."""

    places: np.ndarray
    features: np.ndarray
    true_cells: np.ndarray
    true_transitions: np.ndarray

    @classmethod
    def of(
        cls,
        examples: Sequence[tuple[Lattice, list[Segment]]],
        feature_ids: np.ndarray,
        num_labels: int,
    ) -> _ExampleBatch:
        sizes = [len(lattice.places) for lattice, _ in examples]
        spans = np.concatenate([lattice.places for lattice, _ in examples])
        gold_indices = set()
        gold_transitions = np.zeros((num_labels, num_labels))
        for (_, entities), (offset, stop) in zip(
            examples, pairwise(sizes_to_offsets(sizes))
        ):
            label_by_end = {}
            for start, end, label in sorted(entities):
                rows = offset + np.flatnonzero(
                    (spans[offset:stop] == (start, end)).all(axis=1)
                )
                if not len(rows):
                    raise ValueError(
                        f"Tokens {start}:{end} of an example are no candidate segment."
                    )
                gold_indices.add(rows[0] * num_labels + label)
                label_by_end[end] = label
                if start in label_by_end:
                    gold_transitions[label_by_end[start], label] += 1
        batch_spans = np.column_stack(
            [np.repeat(np.arange(len(examples)), sizes), spans]
        ).astype(np.int32)
        return cls(
            batch_spans,
            feature_ids,
            np.array(sorted(gold_indices), int),
            gold_transitions,
        )

    def add_gradient(
        self, weights: np.ndarray, transitions: np.ndarray, gradient: np.ndarray
    ) -> float:
        """Accumulate the weight and transition gradients into ``gradient`` and return the batch loss."""
        num_labels = len(transitions)
        scores = np.empty((len(self.places), num_labels))
        for offset in range(0, len(scores), _BLOCK_ROWS):
            rows = slice(offset, offset + _BLOCK_ROWS)
            weights.take(self.features[:, rows], axis=0).sum(axis=0, out=scores[rows])
        gold_score = scores.flat[self.true_cells].sum() + np.vdot(
            transitions, self.true_transitions
        )
        log_partition, errors, expected_transitions = forward_backward(
            self.places, np.exp(scores, out=scores), transitions
        )
        errors.flat[self.true_cells] -= 1
        feature_ids = self.features.astype(np.intp).ravel()
        for label, row in enumerate(errors.T):
            gradient[: -num_labels - 1, label] += np.bincount(
                feature_ids, np.tile(row, len(self.features)), len(weights)
            )[:-1]
        gradient[-num_labels:] += expected_transitions - self.true_transitions
        return log_partition - gold_score


def _build_example_batches(
    examples: Sequence[tuple[Lattice, list[Segment]]], num_labels: int
) -> tuple[list, np.ndarray, list[_ExampleBatch]]:
    """Return the vocabularies and frequencies from ``_index_features``, and the examples split into batches."""
    vocabs, frequencies, feature_ids = _index_features(
        [lattice for lattice, _ in examples]
    )
    offsets = sizes_to_offsets([len(lattice.places) for lattice, _ in examples])
    chunks = slices(np.diff(offsets), _GROUP_ROWS)
    batches = [
        _ExampleBatch.of(
            examples[chunk],
            feature_ids[:, offsets[chunk.start] : offsets[chunk.stop]],
            num_labels,
        )
        for chunk in chunks
    ]
    return vocabs, frequencies, [batch for batch in batches if len(batch.places)]


def fit_semi_markov(
    examples: Iterable[tuple[Lattice, list[Segment]]], num_labels: int
) -> SemiMarkovModel:
    """Fit the model to lattices and their gold entities by maximum likelihood. Singleton features are dropped.

    Raises ``ValueError`` if an entity is not a candidate in its lattice, since it would be learned as outside text.
    """
    vocabs, frequencies, batches = _build_example_batches(list(examples), num_labels)
    release_memory()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        (weights, transitions), gradient = (
            np.split(params.reshape(-1, num_labels), [-num_labels]),
            _L2_PENALTY * params,
        )
        loss = sum(
            batch.add_gradient(weights, transitions, gradient.reshape(-1, num_labels))
            for batch in batches
        )
        return loss + _L2_PENALTY * (params @ params) / 2, gradient

    scales = np.append(1 / np.sqrt(frequencies + 10), np.full(num_labels + 1, 0.1))
    weights, transitions = np.split(
        minimize(objective, np.repeat(scales, num_labels), 3e-3).reshape(
            -1, num_labels
        ),
        [-num_labels],
    )
    features = (
        (column, value)
        for column, values in enumerate(vocabs)
        for value in values.tolist()
    )
    return SemiMarkovModel(
        {feature: row for row, feature in enumerate(features)}, weights, transitions
    )
