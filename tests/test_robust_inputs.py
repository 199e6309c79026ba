"""Inputs that differ from the usual ones: reordered headers, inferred types,
broken-off landings, names already taken. All rows are made up for the test."""

from __future__ import annotations

import pytest

from claimlens import tables
from claimlens.plans import cleaning
from claimlens.tables import PRESC_FILE_FIELDS


@pytest.mark.parametrize("mode", cleaning.MODES)
def test_cleaning_takes_inferred_types(spark, mode):
    text = [("1", "A", "3"), ("1", "A", None), ("1", "A", "4"), ("2", None, "5")]
    names = ("npi", "drug_name", "total_claim_count")
    rows = [tuple(dict(zip(names, r, strict=True)).get(n) for n in PRESC_FILE_FIELDS) for r in text]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} STRING" for n in PRESC_FILE_FIELDS))
    inferred = raw.withColumns({n: raw[n].cast("int") for n in ("npi", "total_claim_count")})
    expected, found = cleaning.clean_prescriptions(raw, mode), cleaning.clean_prescriptions(inferred, mode)
    assert found.schema == expected.schema
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
