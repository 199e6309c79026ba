"""Operators that read one text at a time, against plain regular expressions and the tokenizer library.

All texts are made up for these tests; so are the card numbers, addresses and keys in them.
"""

import os
import random
import re
import time

import pyarrow as pa
import pytest

from claimlens.llm import leaks
from claimlens.llm.arrays import text_slices, word_hashes
from claimlens.llm.leaks import CHANGED, MASKS, WINDOW, Passages, find_leaks
from claimlens.llm.licenses import evaluate, scan_licenses
from claimlens.llm.personal_data import BASE_KINDS, Finder, find_personal_data
from claimlens.llm.sentencepiece_ids import MODEL, encode, token_digests
from claimlens.llm.toxicity import kernel, score, toxicity_scores
from claimlens.llm.document_quality import isotonic, quality_scores


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def luhn(text):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits(text)))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def test_personal_data_equals_regular_expressions():
    rnd, finder = random.Random(1), Finder()
    pieces = ["1", "25", "256", "0", ".", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "é", "4111111111111111", "1234567890"]
    for _ in range(20_000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 16)))
        expected = sorted(
            (m.start(), BASE_KINDS.index(kind), m.end())
            for kind, (pattern, valid) in PATTERNS.items()
            for m in re.finditer(pattern, text)
            if valid(m[0])
        )
        assert [(a, BASE_KINDS.index(k), b) for a, b, k in finder.find(text) if k in BASE_KINDS] == expected, text


def test_personal_data_that_a_cue_announces(docs):
    rows = [(1, "IBAN: DE89 3704 0044 0532 0130 00."), (2, "ftp://me:pw@host.org"), (3, 'token = "a1b2c3d4e5f6a7b8c9"'), (4, None), (None, "")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(docs(rows)).collect()}
    assert found == {1: ["account"], 2: ["login", "email"], 3: ["secret"], 4: [], None: []}


def test_identifiers_behind_cues_in_any_letter_case():
    finder = Finder()
    for text, number in [
        ("Account Number: 12345678", "12345678"), ("Passport No. X1234567", "X1234567"), ("PASSPORT X1234567", "X1234567"),
        ("account no: 1234-5678", "1234-5678"), ("Tax ID 98-7654321", "98-7654321"), ("İ İ Social Security Number 123-45-6789", "123-45-6789"),
    ]:
        assert [text[a:b] for a, b, kind in finder.find(text) if kind == "account"] == [number], text
    assert finder.find("On account of rain, no passport office opens before noon.") == []


def test_standard_notices(docs):
    """The usual wording of notices, shortened."""
    rows = [
        (1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        (2, "Redistribution and use in source and binary forms, with or without modification, are permitted"),
        (3, "Licensed under the Apache License, Version 2.0 (the \"License\");"),
        (4, "under the terms of the GNU Lesser General Public License as published by"),
        (5, "Permission to use, copy, modify, and/or distribute this software for any purpose"),
        (6, "Permission is granted to nobody"),
    ]
    found = {r.doc_id: r.labels for r in scan_licenses(docs(rows)).collect()}
    assert found == {1: ["mit"], 2: ["bsd"], 3: ["apache"], 4: ["gpl"], 5: ["isc"], 6: []}


def test_licence_expressions():
    assert evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl"}, 0.9)
    assert evaluate("MIT AND GPL-3.0-only") == ({"mit", "gpl"}, 0.4)
    assert evaluate("(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0 -->") == ({"mit", "apache", "gpl"}, 0.4)
    assert evaluate("Custom-1.0") == ({"custom-1.0"}, 0.5)
    for broken in ("", "OR MIT", "(MIT", "MIT AND", "()"):
        assert evaluate(broken) is None


def test_licence_notices(docs):
    rows = [(1, "All  rights-RESERVED. Under CC BY CC-BY"), (2, "// SPDX-License-Identifier: MIT\nx"), (3, None), (4, "ccc by éall rights reserved")]
    found = {r.doc_id: (r.n_words, [(n.word, n.phrase) for n in r.notices], r.labels) for r in scan_licenses(docs(rows)).collect()}
    assert found[1] == (8, [(0, "all rights reserved"), (4, "cc by"), (6, "cc by")], ["cc-by", "reserved"])
    assert found[2] == (5, [], ["mit"])
    assert found[3] == (0, [], [])
    assert found[4] == (5, [], [])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_token_ids_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    library, rnd = SentencePieceProcessor(model_file=model), random.Random(2)
    pieces = ["a", " ", "  ", "the ", "é", "\n", "\0", "😀", "▁", "<s>", "\t", " ?", "ing", "　"]
    rows = [(i, "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 9)))) for i in range(3000)]
    rows += [(9000, None), (9001, "x" * 100_000), (9002, "word " * 50_000)]
    found = encode(docs(rows), model)
    texts = dict(rows)
    for row in found.collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.ids, row.decoded) == (ids, library.decode(ids))
    assert token_digests(found).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def test_masks_find_every_window_with_two_changes():
    from itertools import combinations

    for changed in combinations(range(WINDOW), CHANGED):
        assert any(not {at + k for k in mask} & set(changed) for mask in MASKS for at in range(WINDOW - mask[-1]))


def test_leaks(spark, docs):
    passage = "Which of these twelve planets, if any, goes around a distant red star twice?"
    words = passage.split()
    changed = " ".join("other" if i in (3, 9) else w for i, w in enumerate(words))
    rows = [(1, f"before {passage} after"), (2, f"x {changed.upper()}"), (3, " ".join(words[:9])), (4, " ".join(words[2:])), (5, None), (6, "Why not, then?"), (None, passage)]
    benchmark = spark.createDataFrame([(7, passage), (7, passage), (8, "why not"), (9, None), (10, "Why not, then or now?")], "item_id LONG, text STRING")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in find_leaks(docs(rows), benchmark).collect()}
    assert found == {(1, 7): (1, 14, 14), (2, 7): (1, 14, 12), (4, 7): (0, 12, 12)}
    assert find_leaks(docs(rows), benchmark.where("false")).count() == 0


def test_short_passages_leak_as_whole_texts(spark, docs):
    benchmark = spark.createDataFrame([(1, "Why not?"), (2, "Yes"), (3, "!"), (4, "why NOT")], "item_id LONG, text STRING")
    rows = [(1, "why, not"), (2, "Why not, then?"), (3, "yes"), (4, "..."), (5, "yes yes")]
    assert {(r.doc_id, r.item_id, r.n_equal) for r in find_leaks(docs(rows), benchmark).collect()} == {(1, 1, 2), (1, 4, 2), (3, 2, 1)}


def _best_overlap(text, passage):
    """The best place of a passage in a text, by laying it over every word."""
    best = None
    window = min(WINDOW, len(passage))
    for shift in range(-len(passage) + 1, len(text)):
        low, high = max(shift, 0), min(shift + len(passage), len(text))
        same = [text[i] == passage[i - shift] for i in range(low, high)]
        least = window - (CHANGED if window == WINDOW else 0)
        found = [i for i in range(len(same) - window + 1) if sum(same[i : i + window]) >= least]
        if found:
            first, last = found[0], found[-1] + window
            overlap = (sum(same[first:last]), -(low + first), last - first)
            best = max(best or overlap, overlap, key=lambda o: o[:2])
    return best and (-best[1], best[2], best[0])


@pytest.mark.parametrize("pass_chars", [300, 20_000_000])
def test_leaks_equal_laying_passages_over_every_word(spark, docs, monkeypatch, pass_chars):
    monkeypatch.setattr(leaks, "PASS_CHARS", pass_chars)
    rnd = random.Random(6)
    passages = {i: rnd.choices("abcdefgh", k=rnd.choice([5, 8, 12, 30])) for i in range(12)}
    passages[20] = ["same"] * 15
    rows = {i: rnd.choices("abcdefgh", k=rnd.randint(0, 20)) for i in range(40)}
    for i in rows:
        part = list(rnd.choice(list(passages.values())))[rnd.randint(0, 3) :]
        part[rnd.randrange(len(part))] = "changed"
        rows[i] = rows[i] + part + rows[i][:2]
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in passages.items()], "item_id LONG, text STRING")
    found = {(r.doc_id, r.item_id): tuple(r)[2:] for r in find_leaks(docs([(i, " ".join(t)) for i, t in rows.items()]), benchmark).collect()}
    expected = {(i, j): _best_overlap(t, p) for i, t in rows.items() for j, p in passages.items()}
    assert found == {key: best for key, best in expected.items() if best}


def test_repetitive_texts_are_searched_in_arrays():
    passages = Passages([1], ["very " * 50])
    (_, data, offsets), = text_slices(pa.array(["very " * 128_000]))
    words, _, _, bounds = word_hashes(data, offsets)
    started = time.process_time()
    found = passages.overlaps(0, passages.hits(words)[:, 1], words, bounds)
    assert found.tolist() == [[0, 0, 50, 50]]
    assert time.process_time() - started < 5


@pytest.mark.parametrize("insult", ["zog", "scumbag", "дурак"])
def test_insults_of_any_length_and_script_are_learnt(spark, docs, insult):
    """Made-up texts of common words, of which every third one holds the insult."""
    rnd = random.Random(1)
    common = ["the", "und", "stone", "water", "как", "это", "river", "дом", "cat", "log", "fog", "tree", "house", "blue"]
    rows = [(i, " ".join([*rnd.choices(common, k=15), *[insult] * (i % 3 == 0), *rnd.choices(common, k=15)])) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id LONG, toxic INT")
    found = toxicity_scores(docs(rows), labels).where("held_out").collect()
    assert all((r.score > 0.9) if r.doc_id % 3 == 0 else (r.score < 0.1) for r in found)


def test_isotonic_curve_rises():
    x, y = isotonic([0, 1, 2, 3], [1, 1, 2, 1], [0, 1, 0, 1])
    assert list(y) == [0, 1 / 3, 1]
    assert list(x) == [0, 5 / 3, 3]


@pytest.mark.parametrize(("scores", "label", "least"), [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, scores, label, least):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels"))
    found = scores(docs, labels)
    right, n = found.where("held_out").join(labels, "doc_id").selectExpr(f"sum(int(predicted = {label}))", "count(*)").first()
    assert n > 500 and right / n >= least
    assert found.where("score IS NULL OR score < 0 OR score > 1").count() == 0


@pytest.mark.parametrize("scores", [quality_scores, toxicity_scores])
def test_scores_of_odd_rows(spark, docs, scores):
    rows = [(1, None), (2, ""), (None, "some words"), (3, "word " * 60_000), (3, "word " * 60_000)]
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id LONG, quality INT, toxic INT")
    for known in (labels, labels.where("false")):
        found = scores(docs(rows), known).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert scores(docs([]), labels).collect() == []


def test_disguised_words_stay_close():
    plain, inserted, doubled, other = kernel(["scoundrel", "scounxdrel", "scounndrel", "committee"], ["scoundrel"])[:, 0]
    assert plain > doubled > 0.5 and inserted > 0.4 > 0.1 > other
