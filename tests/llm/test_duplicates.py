"""Exact and near duplicates against brute force, on small invented texts."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm.components import connected_components
from claimlens.llm.exact_duplicates import exact_duplicates
from claimlens.llm import near_duplicates as near
from claimlens.llm.near_duplicates import near_duplicates, shared_elements
from claimlens.llm.signatures import Similarity, signatures


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def smallest_reached(ids, links):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def edited(random, words, changes):
    words = list(words)
    for _ in range(changes):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    rows = [None, "", "  \n ", "one", "ONE", "one two", "é É", "é é", "x" * 50_000, "a b c d e", "A b\tc d  e"]
    for size in (8, 30, 200, 3000):
        words = [f"w{rnd.randrange(400)}" for _ in range(size)]
        rows += [edited(rnd, words, rnd.randrange(0, size // 12 + 2)) for _ in range(14)]
    rows += ["the same line again and again " * 40] * 6
    rnd.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "similarity"), [(5, (4, 5)), (4, (85, 100)), (2, (1, 2))])
def test_near_duplicates_equal_brute_force(docs, texts, size, similarity):
    sets = {i: shingles(t, size) for i, t in texts}
    part, whole = similarity
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), c) for i, c in smallest_reached(sets, links).items()}
    found = near_duplicates(docs(texts), size, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len(found) == len(texts)


def test_near_duplicates_of_odd_rows(docs):
    found = near_duplicates(docs([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(2, 2), (3, 2), (3, 2)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert near_duplicates(docs([])).collect() == []


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for similarity in (Similarity(4, 5), Similarity(85, 100)):
        for size in (1, 3, 7, 20, 57, 150, 1000):
            for _ in range(60):
                base = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
                other = np.union1d(base[rng.random(len(base)) > rng.random() * 0.2], rng.integers(0, 2**64, rng.integers(0, size // 8 + 1), dtype=np.uint64))
                shared, union = len(np.intersect1d(base, other)), len(np.union1d(base, other))
                if len(other) and similarity.reached(shared, union):
                    a, b = (np.concatenate([s for _, s in signatures(x, similarity)]) for x in (base, other))
                    assert len(np.intersect1d(a, b))


def test_shared_elements_across_column_slices():
    sets = [np.arange(0, 50, dtype=np.uint64), np.arange(25, 90, dtype=np.uint64), np.arange(80, 81, dtype=np.uint64)]
    assert shared_elements(sets, columns=7)[0].tolist()[1] == 25
    assert shared_elements(sets, columns=7)[1].tolist()[2] == 1


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a LONG, b LONG")).collect()
    nodes = {n for link in links for n in link if n is not None}
    assert {r.node: r.component for r in found} == smallest_reached(nodes, [x for x in links if None not in x])
    assert len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a LONG, b LONG")).count() == 0


@pytest.mark.parametrize("digest_length", [64, 1])
def test_exact_duplicates_equal_brute_force(docs, texts, digest_length):
    """With one hex digit most digests collide, and only the comparison of texts tells them apart."""
    groups = {}
    for i, text in texts:
        groups.setdefault(lower(text), []).append(i)
    expected = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = exact_duplicates(docs(texts), digest_length=digest_length).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    assert len(found) == len(texts)


def test_exact_duplicates_of_odd_rows(docs):
    found = exact_duplicates(docs([(None, "same"), (4, "Same"), (4, "Same"), (None, "alone")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, False), (0, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True),
    ]
    assert exact_duplicates(docs([])).collect() == []


def test_sets_of_a_large_cluster_are_passed_on_in_small_lots():
    """Each of these texts goes to 99 pairs of blocks, 160 MB in all."""
    texts = [" ".join(f"w{i}-{k}" for k in range(1000)) for i in range(200)]
    clusters = [[{"component": {"band": 3, "id": 7}, "blocks": 100}]] * len(texts)
    kind = pa.list_(pa.struct([("component", pa.struct([("band", pa.int32()), ("id", pa.int64())])), ("blocks", pa.int32())]))
    batch = pa.record_batch([pa.array(range(200)), pa.array(texts), pa.array(clusters, kind)], ["id", "text", "clusters"])
    lots = [(lot.num_rows, lot.nbytes) for lot in near._deal(5)(iter([batch]))]
    assert sum(rows for rows, _ in lots) == 99 * 200
    assert max(size for _, size in lots) < 20_000_000
