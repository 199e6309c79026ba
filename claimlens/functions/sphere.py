"""Nearest places on the globe, with numpy.

Places are points on the unit sphere, sorted into the cells of a cube grid around
it. A grid in space has no seam at the date line and no crowding at the poles.
"""

from __future__ import annotations

import numpy as np

EARTH_RADIUS_KM = 6371.0

# Pairs of places compared at once, which bounds memory.
PAIRS_AT_ONCE = 2_000_000

_AROUND = np.array([(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])


def unit_vectors(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Points on the unit sphere of places given in degrees."""
    lat, lng = np.radians(lat), np.radians(lng)
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)


def distance_km(lat: np.ndarray, lng: np.ndarray, other_lat: np.ndarray, other_lng: np.ndarray) -> np.ndarray:
    """Great-circle distance of places given in degrees (haversine formula, exact for near places too)."""
    lat, lng, other_lat, other_lng = map(np.radians, (lat, lng, other_lat, other_lng))
    a = np.sin((other_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(other_lat) * np.sin((other_lng - lng) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def _cells(points: np.ndarray, side: float) -> tuple[np.ndarray, int]:
    """Cell coordinates of points on the unit sphere, from 1, and how many values one can take."""
    return np.floor((points + 1) / side).astype(np.int64) + 1, int(2 / side) + 3


def _key(cells: np.ndarray, width: int) -> np.ndarray:
    return (cells[..., 0] * width + cells[..., 1]) * width + cells[..., 2]


def nearest(points: np.ndarray, targets: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
    """For each point the index of the nearest target; of equally near ones, the one with the least id.

    Each point looks at its cell and the 26 around it. Whatever lies nearer than a
    cell's side is among them, so a target found within that distance is the nearest;
    points without one look again with cells twice as wide."""
    found = np.full(len(points), -1)
    waiting = np.arange(len(points))
    side = min(2.0, np.sqrt(4 * np.pi / max(len(targets), 1)))  # about one target in a cell
    while len(waiting) and len(targets):
        cells, width = _cells(targets, side)
        order = np.argsort(_key(cells, width), kind="stable")
        keys = _key(cells, width)[order]
        around = _key(_cells(points[waiting], side)[0][:, None, :] + _AROUND, width)
        first, last = np.searchsorted(keys, around, "left"), np.searchsorted(keys, around, "right")
        pairs = np.cumsum((last - first).sum(axis=1))
        settled = np.zeros(len(waiting), bool)
        start = 0
        while start < len(waiting):
            done = pairs[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(pairs, done + PAIRS_AT_ONCE, "right")))
            rows = slice(start, end)
            chosen, near = _nearest_of(points[waiting[rows]], targets, target_ids, order, first[rows], last[rows])
            settled[rows] = near <= side * (1 - 1e-9) if side < 2 else True
            found[waiting[rows]] = chosen
            start = end
        waiting = waiting[~settled]
        side *= 2
    return found


def _nearest_of(
    points: np.ndarray, targets: np.ndarray, ids: np.ndarray, order: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest target and its straight distance among ``order[first:last]`` of each point; -1 and infinity if there is none."""
    sizes = (last - first).ravel()
    ends = np.cumsum(sizes)
    places = np.repeat(first.ravel() - ends + sizes, sizes) + np.arange(ends[-1])
    candidates = order[places]
    per_point = (last - first).sum(axis=1)
    distance = ((np.repeat(points, per_point, axis=0) - targets[candidates]) ** 2).sum(axis=1)
    chosen, near = np.full(len(points), -1), np.full(len(points), np.inf)
    filled = per_point > 0
    if filled.any():
        begins = (np.cumsum(per_point) - per_point)[filled]
        least = np.minimum.reduceat(distance, begins)
        owner = np.repeat(np.arange(filled.sum()), per_point[filled])
        best = np.flatnonzero(distance == least[owner])
        best = best[np.lexsort((ids[candidates[best]], owner[best]))]
        best = best[np.concatenate([[True], owner[best][1:] != owner[best][:-1]])]
        chosen[filled], near[filled] = candidates[best], np.sqrt(least)
    return chosen, near
