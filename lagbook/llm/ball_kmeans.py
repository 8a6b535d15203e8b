"""The exact assignment step of Ball k-means (Xia et al., 2020) for integer points.

Each codebook entry is a centroid. Its *ball* is the cluster of points assigned to it, with a radius
equal to the distance to the farthest one. A point can be reassigned only if its distance to its
current centroid is at least half the distance between that centroid and the candidate. Therefore:

- a ball's *neighbours* are limited to centroids within twice its radius;
- points nearer than halfway to the closest neighbour form the *stable area* and are skipped;
- a point in the n-th *annulus* around that area is compared with only the n closest neighbours.
"""

from typing import NamedTuple

import numpy as np

_MAX_DISTANCE = np.iinfo(np.int64).max


class Assignment(NamedTuple):
    """Each point's nearest centroid index and squared error, plus the total comparison count."""

    nearest: np.ndarray
    errors: np.ndarray
    comparisons: int


def reassign(points: np.ndarray, entries: np.ndarray, balls: np.ndarray) -> Assignment:
    """Assign each point to its nearest centroid in ``entries``, breaking ties by lowest index.

    ``balls`` holds each point's previous centroid index. Any initial assignment gives the same
    result, but starting from a nearby centroid requires fewer comparisons.
    """
    nearest = balls.copy()
    errors = _squared_norms(points - entries.take(balls, axis=0))
    sq_search_radii = 4 * errors
    neighbours, neighbour_sq_dists = _find_ball_neighbours(
        entries, balls, sq_search_radii
    )
    active, comparisons = np.arange(len(points)), 0
    for rank in range(neighbours.shape[1]):
        active = active[
            sq_search_radii[active] >= neighbour_sq_dists[balls[active], rank]
        ]
        candidates = neighbours[balls[active], rank]
        offsets = points.take(active, axis=0) - entries.take(candidates, axis=0)
        sq_dists = _squared_norms(offsets)
        best = errors[active]
        better = (sq_dists < best) | (
            (sq_dists == best) & (candidates < nearest[active])
        )
        nearest[active[better]], errors[active[better]] = (
            candidates[better],
            sq_dists[better],
        )
        comparisons += len(active)
    return Assignment(nearest, errors, comparisons)


def _find_ball_neighbours(
    entries: np.ndarray, balls: np.ndarray, sq_search_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ball's neighbour indices and squared distances, sorted nearest first."""
    sq_diameters = np.full(len(entries), -1)
    np.maximum.at(sq_diameters, balls, sq_search_radii)
    sq_dists = _squared_norms(entries[:, None] - entries)
    is_neighbour = (sq_dists <= sq_diameters[:, None]) & ~np.eye(
        len(entries), dtype=bool
    )
    sq_dists[~is_neighbour] = _MAX_DISTANCE
    neighbours = np.argsort(sq_dists, axis=1)[:, : is_neighbour.sum(axis=1).max()]
    return neighbours, np.take_along_axis(sq_dists, neighbours, axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)
