"""The numeric helpers and general joins against exhaustive search, over made-up values."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from claimlens.functions import sphere
from claimlens.operators import overlap
from claimlens.operators.spelling import join_by_spelling


@pytest.mark.parametrize("pairs_at_once", [7, 2_000_000])
def test_nearest_equals_comparing_all_places(monkeypatch, pairs_at_once):
    monkeypatch.setattr(sphere, "PAIRS_AT_ONCE", pairs_at_once)
    rng = np.random.default_rng(2)
    for size in (1, 3, 200):
        # A dense region, single places around the globe, both poles and the date line.
        lat = np.concatenate([rng.uniform(40, 41, size), rng.uniform(-90, 90, size), [90, -90, 0, 0]])
        lng = np.concatenate([rng.uniform(-90, -89, size), rng.uniform(-180, 180, size), [0, 0, 180, -179.9]])
        places, ids = sphere.unit_vectors(lat, lng), rng.permutation(len(lat))
        targets = np.concatenate([places[::2], places[:5]])  # some places twice
        target_ids = np.concatenate([ids[::2], -ids[:5]])
        found = sphere.nearest(places, targets, target_ids)
        distance = ((places[:, None] - targets) ** 2).sum(axis=2)
        for i, at in enumerate(found):
            best = np.flatnonzero(distance[i] == distance[i].min())
            assert target_ids[at] == target_ids[best].min()
    assert sphere.nearest(places, targets[:0], target_ids[:0]).tolist() == [-1] * len(places)


def test_known_distances():
    km = sphere.distance_km(np.array([0.0, 90.0, 10.0]), np.array([0.0, 0.0, 20.0]), np.array([0.0, -90.0, 10.0]), np.array([180.0, 50.0, 20.0]))
    assert km == pytest.approx([np.pi * 6371, np.pi * 6371, 0])


def _cheapest_cut(series, shortest, penalty):
    ways = []
    for k in range(len(series) // shortest):
        for cut in combinations(range(shortest, len(series)), k):
            ends = [0, *cut, len(series)]
            if min(np.diff(ends)) >= shortest:
                runs = (series[a:b] for a, b in zip(ends, ends[1:]))
                ways.append((sum(((r - r.mean()) ** 2).sum() for r in runs) + k * penalty, k, cut))
    least = min(ways)[0]
    return min((k, cut) for cost, k, cut in ways if cost <= least * (1 + 1e-9) + 1e-12)[1]


def _errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("errors", [1, 2])
def test_spelling_join_equals_comparing_all_texts(spark, errors):
    rnd = random.Random(errors)
    texts = ["", "a", "é", "ab", "abcabcabc" * 40, "abcabcabc" * 39 + "abcabXabc"]
    texts += ["".join(rnd.choices("abé", k=rnd.randint(0, 7))) for _ in range(60)]
    left = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)] + [(None, 0)], "written STRING, state INT")
    right = spark.createDataFrame([(t, i % 2) for i, t in enumerate(reversed(texts))] + [(None, 0)], "name STRING, state INT")
    found = {(r.written, r.name, r.state, r.distance) for r in join_by_spelling(left, right, "written", "name", ["state"], errors).collect()}
    expected = {
        (a, b, i % 2, _errors(a, b))
        for i, a in enumerate(texts)
        for j, b in enumerate(reversed(texts))
        if i % 2 == j % 2 and abs(len(a) - len(b)) <= errors and _errors(a, b) <= errors
    }
    assert found == expected


@pytest.mark.parametrize("tile_items", [5, 2048])
def test_shared_owners_equal_plain_sets(spark, monkeypatch, tile_items):
    monkeypatch.setattr(overlap, "TILE_ITEMS", tile_items)
    rnd = random.Random(tile_items)
    items = [f"item {i}" for i in range(30)] + ["É", ""]
    rows = [(f"o{rnd.randint(0, 40)}", rnd.choice(items)) for _ in range(300)]
    rows += [("everything", item) for item in items] + [(None, "item 1"), ("o1", None)] + rows[:20]
    owners = {}
    for owner, item in rows:
        if owner is not None and item is not None:
            owners.setdefault(item, set()).add(owner)
    expected = {
        (a, b, len(owners[a] & owners[b]), len(owners[a]), len(owners[b]))
        for a, b in combinations(sorted(owners), 2)
        if owners[a] & owners[b]
    }
    frame = spark.createDataFrame(rows, "owner STRING, item STRING")
    assert {tuple(r) for r in overlap.shared_owners(frame, "owner", "item").collect()} == expected
    assert overlap.shared_owners(frame.limit(0), "owner", "item").collect() == []
