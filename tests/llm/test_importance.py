"""Importance resampling and the radix sort behind its ranks, against plain Python.

All texts are made up for these tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from claimlens.llm import radix_sort
from claimlens.llm.importance import BUCKETS, gains, importance_scores, resample
from claimlens.llm.radix_sort import number_within, with_places


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected_rows(docs, target, percent, least_words, longest):
    """The whole draw with plain sorting."""

    def bucket(feature):
        return zlib.crc32(feature.encode()) % BUCKETS

    in_docs, in_target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for texts, counts in ((docs, in_docs), (target, in_target)):
        for _, text in texts:
            for feature in features(text, longest)[1]:
                counts[bucket(feature)] += 1
    all_docs, all_target = in_docs.sum() + BUCKETS, in_target.sum() + BUCKETS
    rows = []
    for row_id, text in docs:
        words, found = features(text, longest)
        weight = sum(
            math.floor(1000 * math.log((in_target[b] + 1) * all_docs / ((in_docs[b] + 1) * all_target))) for b in map(bucket, found)
        )
        h = int(hashlib.sha256(f"2024:{'' if row_id is None else row_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([row_id, len(words), len(found), weight, score, None])
    ordered = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(ordered[: len(ordered) * percent // 100], start=1):
        row[5] = rank
    return rows


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, v or 0) for v in r])


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_python(spark, docs, longest):
    rnd = random.Random(longest)
    vocabulary = ["Sun", "moon", "étoile", "x1", "rain", "—", "a-b", "42"]
    rows = [(i * 2**30, " ".join(rnd.choices(vocabulary, k=rnd.randint(0, 12)))) for i in range(-40, 80)]
    rows += [(None, None), (None, "sun sun sun sun"), (None, "sun sun sun sun"), (7, ""), (8, "rain " * 5000), (9, "moon moon moon"), (9, "moon moon moon")]
    target = [(1, "Sun étoile"), (2, None), (3, "étoile étoile x1")]
    found = resample(docs(rows), docs(target), percent=60, least_words=3, longest=longest).collect()
    assert in_order(found) == in_order(expected_rows(rows, target, 60, 3, longest))


def test_resampling_of_empty_tables(docs):
    assert resample(docs([]), docs([(1, "sun")])).collect() == []
    assert [tuple(r) for r in importance_scores(docs([(1, None)]), docs([])).select("n_words", "weight").collect()] == [(0, 0)]


def test_documents_like_the_target_are_drawn(docs):
    rows = [(i, ("river stone " if i % 5 == 0 else "market price ") * 20) for i in range(200)]
    drawn = resample(docs(rows), docs([(1, "river stone")]), percent=20).where("rank IS NOT NULL").collect()
    assert sorted(r.doc_id for r in drawn) == list(range(0, 200, 5))


def test_gain_of_a_bucket():
    corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    corpus[0] = target[1] = BUCKETS
    assert gains(corpus, target)[[0, 1, 2]].tolist() == [math.floor(-1000 * math.log(10001)), math.floor(1000 * math.log(10001)), 0]


def test_numbers_within_digits_go_on_from_batch_to_batch():
    seen = np.zeros(4, np.int64)
    assert number_within(np.array([2, 0, 2, 2]), seen).tolist() == [0, 0, 1, 2]
    assert number_within(np.array([0, 3, 2]), seen).tolist() == [1, 0, 3]


@pytest.mark.parametrize("bits", [3, 14])
def test_places_follow_the_keys(spark, monkeypatch, bits):
    monkeypatch.setattr(radix_sort, "DIGIT_BITS", bits)
    rnd = random.Random(bits)
    rows = [(rnd.randint(-300, 300), rnd.choice([-(2**40), 0, 5, 2**41])) for _ in range(500)]
    found = with_places(spark.createDataFrame(rows, "a LONG, b LONG"), ["a", "b"], "place").collect()
    found.sort(key=lambda r: r.place)
    assert [r.place for r in found] == list(range(500))
    assert [(r.a, r.b) for r in found] == sorted(rows)


def test_places_of_equal_rows_and_of_none(spark):
    same = spark.createDataFrame([(1,)] * 7, "a LONG")
    assert sorted(r.place for r in with_places(same, ["a"], "place").collect()) == list(range(7))
    assert with_places(same.limit(0), ["a"], "place").collect() == []
