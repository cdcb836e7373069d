"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

A pattern is a combination of up to three lengths that fills a sequence exactly. NNLS finds the repeat count
for each pattern that best matches the histogram (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The cost depends only on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Stop fitting once no pattern's summed residual exceeds this, since rounding would cancel any further gain.
_TOLERANCE = 0.5
_STEPS_PER_LENGTH = 8
# Added to the fitted repeat counts before rounding down. Lower offsets leave more pieces for residual packing.
_ROUNDING_OFFSETS = (0.5, 1e-6, -0.5, -1.0, -2.0)


class PackingStrategy(NamedTuple):
    """A sequence layout used ``repeats`` times, with ``count`` pieces for each ``(length, count)`` in ``contents``."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingStrategy]:
    """Return packing strategies with exactly ``histogram[n]`` slots of each length n.

    The last index of the histogram is the sequence capacity.
    """
    patterns = enumerate_full_patterns(histogram)
    fitted_repeats = fit_repeats(patterns, histogram)
    plans = (
        _round_repeats(
            patterns,
            np.maximum(fitted_repeats + offset, 0) * (fitted_repeats > 0),
            histogram,
        )
        for offset in _ROUNDING_OFFSETS
    )
    return min(plans, key=lambda plan: sum(strategy.repeats for strategy in plan))


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one zero-padded row per combination of up to three observed lengths that sum to the capacity."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.column_stack([capacity - shortest - middle, middle, shortest])
    return patterns[(patterns[:, 0] >= middle) & is_present[patterns].all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts that minimize the squared error against the histogram.

    Uses the Lawson-Hanson active-set method, which selects at most one pattern per length, so the rounding
    loss is small. ``inverse_gram`` is the inverse Gram matrix of the active patterns. It is updated
    incrementally as patterns enter and leave the active set.
    """
    size = len(histogram)
    lengths = np.ascontiguousarray(patterns.T)
    active = np.full(size, -1)
    repeats = np.zeros(size)
    inverse_gram = _LazyUpdateMatrix(size)
    for _ in range(_STEPS_PER_LENGTH * size if len(patterns) else 0):
        residual = histogram - np.bincount(
            patterns[active].ravel(), np.repeat(repeats, 3), size
        )
        residual[0] = 0
        gains = (
            residual.take(lengths[0])
            + residual.take(lengths[1])
            + residual.take(lengths[2])
        )
        entering, slot = gains.argmax(), active.argmin()
        column = np.bincount(patterns[entering], patterns[entering] > 0, size)
        inner_products = column[patterns[active]].sum(axis=1) * (active >= 0)
        direction = -inverse_gram.times(inner_products) * (active >= 0)
        schur_complement = column @ column + inner_products @ direction
        if gains[entering] <= _TOLERANCE or schur_complement < 1e-7:
            break
        active[slot], direction[slot] = entering, 1
        inverse_gram.add_outer(direction, 1 / schur_complement)
        unconstrained = repeats + direction * gains[entering] / schur_complement
        while len(negative_slots := np.flatnonzero(unconstrained < 0)):
            step_sizes = repeats[negative_slots] / (
                repeats[negative_slots] - unconstrained[negative_slots]
            )
            leaving = negative_slots[step_sizes.argmin()]
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )
            pivot = inverse_gram.times(np.arange(size) == leaving) * (active >= 0)
            inverse_gram.add_outer(pivot, -1 / pivot[leaving])
            unconstrained -= pivot * unconstrained[leaving] / pivot[leaving]
            active[leaving], repeats[leaving], unconstrained[leaving] = -1, 0, 0
        repeats = unconstrained
    return np.bincount(active[active >= 0], repeats[active >= 0], len(patterns))


def pack_residual(histogram: list[int]) -> list[PackingStrategy]:
    """Pack pieces using best-fit decreasing (longest first, tightest fit), filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[tuple[int, PackingStrategy]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_index = bisect_left(by_free_space, (length,))
            free_space, (contents, repeats) = (
                by_free_space.pop(best_index)
                if best_index < len(by_free_space)
                else (capacity, PackingStrategy((), remaining))
            )
            count = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // count)
            insort(
                by_free_space,
                (
                    free_space - count * length,
                    PackingStrategy((*contents, (length, count)), n_filled),
                ),
            )
            if contents and n_filled < repeats:
                insort(
                    by_free_space,
                    (free_space, PackingStrategy(contents, repeats - n_filled)),
                )
            remaining -= count * n_filled
    return [strategy for _, strategy in by_free_space]


def _round_repeats(
    patterns: np.ndarray, fitted_repeats: np.ndarray, histogram: np.ndarray
) -> list[PackingStrategy]:
    """Round repeat counts down, largest first and capped by the available pieces, then pack the residual."""
    remaining, strategies = histogram.tolist(), []
    for index in np.argsort(-fitted_repeats, kind="stable")[
        : np.count_nonzero(fitted_repeats)
    ]:
        contents = Counter(filter(None, patterns[index].tolist()))
        repeats = min(
            int(fitted_repeats[index]),
            *(remaining[length] // count for length, count in contents.items()),
        )
        if repeats:
            strategies.append(PackingStrategy(tuple(contents.items()), repeats))
            for length, count in contents.items():
                remaining[length] -= count * repeats
    return strategies + pack_residual(remaining)


class _LazyUpdateMatrix:
    """A symmetric matrix that buffers rank-one updates and applies each batch as a single matrix product."""

    def __init__(self, size: int, batch: int = 128) -> None:
        self._matrix = np.zeros((size, size))
        self._vectors = np.zeros((batch, size))
        self._weights = np.zeros(batch)
        self._pending = 0

    def add_outer(self, vector: np.ndarray, weight: float) -> None:
        if self._pending == len(self._weights):
            self._matrix += self._vectors.T * self._weights @ self._vectors
            self._weights[:], self._pending = 0, 0
        self._vectors[self._pending], self._weights[self._pending] = vector, weight
        self._pending += 1

    def times(self, sparse_vector: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(sparse_vector)
        pending_product = (
            self._vectors[:, rows] @ sparse_vector[rows] * self._weights
        ) @ self._vectors
        return sparse_vector[rows] @ self._matrix[rows] + pending_product
