"""Partition-and-enumerate signatures of sets, for exact Jaccard joins.

Sets whose sizes fall in one band and whose Jaccard similarity reaches the
threshold differ in at most ``k`` elements. The hash domain is cut into more
than ``k / 2`` partitions, so in at least one of them the two sets differ in at
most one element; each partition is cut into three parts, and each choice of
two parts gives a signature. One of the three choices avoids the differing
element, so similar sets always share a signature, and no similar pair is lost.
Set sizes grow by a factor of 1 / threshold from band to band, so a set takes
part in its own band and, at most, the next.

A few partitions hold no element of a set, and all sets would agree there. Each
band therefore has spare partitions: a set with no more empty choices than
spares leaves them out and still shares another signature with every similar
set. Sets with more (a small, bounded share) keep theirs.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from claimlens.llm.arrays import mix


class Band(NamedTuple):
    low: int  # smallest size of the band
    high: int
    edges: np.ndarray  # first hash of each part but the first
    salts: np.ndarray  # one per signature: (partitions, choices)
    spare: int


class Similarity(NamedTuple):
    """The threshold as a ratio of whole numbers, such as 4 of 5, so that ties are exact."""

    part: int
    whole: int

    def reached(self, shared: np.ndarray | int, union: np.ndarray | int) -> np.ndarray | bool:
        return self.whole * shared >= self.part * union


@lru_cache(maxsize=4096)
def band(similarity: Similarity, number: int) -> Band:
    part, whole = similarity
    before = band(similarity, number - 1) if number else None
    low = before.high + 1 if before else 1
    high = low * whole // part
    most = 2 * high * (whole - part) // (whole + part)  # differing elements of two similar sets
    if not most:
        return Band(low, high, np.zeros(0, np.uint64), mix(np.array([[number + 1]], np.uint64)), 0)
    partitions = most // 2 + 1
    smallest = before.low if before else low
    empty = 3 * partitions * math.exp(-2 * smallest / (3 * partitions))
    spare = math.ceil(empty + 3 * math.sqrt(empty))
    partitions += spare
    edges = np.array([(i << 64) // (3 * partitions) for i in range(1, 3 * partitions)], dtype=np.uint64)
    salts = np.arange(3 * partitions, dtype=np.uint64) + np.uint64((number + 1) << 32)
    return Band(low, high, edges, mix(salts).reshape(-1, 3), spare)


@lru_cache(maxsize=1 << 16)
def band_of(similarity: Similarity, size: int) -> int:
    number = 0
    while band(similarity, number).high < size:
        number += 1
    return number


def signatures(elements: np.ndarray, similarity: Similarity) -> list[tuple[int, np.ndarray]]:
    """(band, signatures) of one set, given as its sorted distinct 64-bit hashes; an empty set has none."""
    size = len(elements)
    if not size:
        return []
    own = band_of(similarity, size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(mix(elements), out=sums[1:])
    out = []
    for number in (own, own + 1):
        b = band(similarity, number)
        if number > own and similarity.whole * size < similarity.part * b.low:
            continue  # too small for any set of the next band
        if not len(b.edges):
            out.append((number, mix(sums[-1:] + b.salts[0])))
            continue
        cuts = np.concatenate(([0], np.searchsorted(elements, b.edges), [size]))
        parts = np.diff(sums[cuts]).reshape(-1, 3)
        counts = np.diff(cuts).reshape(-1, 3)
        found = mix(parts.sum(axis=1, keepdims=True) - parts + b.salts)
        filled = counts.sum(axis=1, keepdims=True) > counts
        out.append((number, found[filled] if (~filled).any(axis=1).sum() <= b.spare else found.ravel()))
    return out
