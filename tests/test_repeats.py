"""Rows with a key of their own are neither grouped nor moved. All rows are made up for these tests."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from claimlens.operators import repeats
from claimlens.plans import current_versions, history
from claimlens.tables import PRESC_COLUMNS, PRESC_SCHEMA

KEYS = [(None, "a"), (None, "a"), ("a", None), ("b", "b"), ("b", "b"), ("b", "b"), (None, None), (None, None), ("c", "")]


@pytest.mark.parametrize("marks", [repeats.MARKS, repeats.PAGE])
def test_repeated_keys_are_told_apart(spark, monkeypatch, marks):
    monkeypatch.setattr(repeats, "MARKS", marks)
    rows = [(*key, i) for i, key in enumerate(KEYS)] + [(str(i), "x", i) for i in range(2000)]
    alone, repeated = repeats.split_repeated(spark.createDataFrame(rows, "a STRING, b STRING, n INT"), ["a", "b"])
    alone, repeated = ([tuple(r) for r in part.collect()] for part in (alone, repeated))
    assert sorted(alone + repeated, key=str) == sorted(rows, key=str)
    assert {(*KEYS[i], i) for i in (0, 1, 3, 4, 5, 6, 7)} <= set(repeated)
    assert len(repeated) < 20  # the others only by a shared mark


def _moved(df) -> list[str]:
    """The shuffles of a plan that carry whole rows."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    steps = re.findall(r"\(\d+\) Exchange\nInput[^\n]*", out.getvalue())
    return [step for step in steps if "generic_name" in step or "_latest" in step or "max" in step]


def test_only_lines_with_copies_are_moved(spark):
    lines = [{"npi": str(i), "drug_name": "x", "source_file": "f", "line_no": i} for i in range(50)]
    rows = spark.createDataFrame([tuple(line.get(c) for c in PRESC_COLUMNS) for line in lines + lines[:1]], PRESC_SCHEMA)
    versions = rows.selectExpr("*", "1L AS versions")
    for made, n in ((history.deduplicated_lines(rows), 50), (current_versions._latest_versions(versions), 50)):
        assert len(_moved(made)) == 1 and made.count() == n
    alone, _ = repeats.split_repeated(rows, history.LINE_KEY)
    assert alone.count() == 49 and not _moved(alone)
    assert [tuple(r) for r in history.duplicate_fact_lines(rows).collect()] == [("f", 0, 2)]
