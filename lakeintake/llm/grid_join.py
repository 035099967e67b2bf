"""Epsilon grid order join (Böhm et al., 2001) of two sequences of unit vectors within a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

# Intervals of at most this many vectors are compared with a single matrix multiplication.
LEAF_VECTORS = 384

# Maps an interval's start and stop to its minimum and maximum coordinate along each axis.
_BoundingBoxFn = Callable[[int, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Grid:
    """A grid over orthonormal ``axes`` (columns). Cell width is the distance between unit vectors at ``min_cosine``."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        """The maximum distance between linked unit vectors, with a tolerance for rounding error."""
        return float(np.sqrt(2 - 2 * self.min_cosine) + 1e-6)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell index along each axis."""
        return np.floor(vectors @ self.axes / self.epsilon).astype(np.int32)

    def links(
        self, vectors: np.ndarray, pairs: Iterable[tuple[slice, slice]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of links found within ``pairs`` of identical or disjoint intervals of ``vectors``."""
        projections = np.asfortranarray(vectors @ self.axes)
        bounding_box = cache(
            lambda start, stop: (
                projections[start:stop].min(axis=0),
                projections[start:stop].max(axis=0),
            )
        )
        augmented = _append_residual_norms(projections)
        prefilter_threshold = (
            self.min_cosine - (augmented.shape[1] + 4) * np.finfo(np.float32).eps
        )
        for left, right in (
            leaves
            for pair in pairs
            for leaves in self._close_leaves(bounding_box, *pair)
        ):
            candidates = left.start + np.flatnonzero(
                (augmented[right] @ augmented[left].T).max(axis=0)
                >= prefilter_threshold
            )
            rows, columns = np.nonzero(
                vectors[candidates] @ vectors[right].T >= self.min_cosine
            )
            src, dst = candidates[rows], columns + right.start
            if left == right:
                src, dst = src[src < dst], dst[src < dst]
            if len(src):
                yield src, dst

    def _close_leaves(
        self, bounding_box: _BoundingBoxFn, left: slice, right: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield the pairs of leaf intervals whose bounding boxes are at most ``epsilon`` apart.

        Projection never increases a distance, so the pruned pairs cannot contain a link.
        """
        left, right = sorted(
            [left, right], key=lambda interval: interval.start - interval.stop
        )
        (left_low, left_high), (right_low, right_high) = bounding_box(
            left.start, left.stop
        ), bounding_box(right.start, right.stop)
        gaps = np.maximum(left_low - right_high, right_low - left_high)
        if np.linalg.norm(np.maximum(gaps, 0)) > self.epsilon:
            return
        if left.stop - left.start <= LEAF_VECTORS:
            yield left, right
            return
        middle = (left.start + left.stop) // 2
        low = slice(left.start, middle)
        high = slice(middle, left.stop)
        for pair in (
            [(low, low), (low, high), (high, high)]
            if left == right
            else [(low, right), (high, right)]
        ):
            yield from self._close_leaves(bounding_box, *pair)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge ``left`` with ``right`` in the union-find forest ``parents``. Each node points to itself or a lower index."""
    left, right = parents[left], parents[right]
    while (unmerged := left != right).any():
        left = find_roots(parents, left[unmerged])
        right = find_roots(parents, right[unmerged])
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root (lowest index) of each node's component, applying path compression to ``parents``."""
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[parents[roots]], roots):
        parents[roots] = ancestors
        roots = ancestors
    parents[nodes] = roots
    return roots


def _append_residual_norms(projections: np.ndarray) -> np.ndarray:
    """Append the norm of each unit vector's off-axis residual to ``projections``, in single precision.

    The dot product of two resulting rows is a cheap upper bound on the cosine similarity of their vectors.
    """
    residual_norms = np.sqrt(np.maximum(1 - np.square(projections).sum(axis=1), 0))
    return np.column_stack([projections, residual_norms]).astype(np.float32, order="C")
