"""Physical plan shapes that matter at scale: no Python evaluation, one scan per
report, the rank limit before the shuffle, filters and pruning at the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from claimlens import queries, tables
from claimlens.plans import cleaning


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "clean_prescriptions",
        "clean_prescriptions_text",
        "current_fact_versions",
        "fact_quality_profile",
    ],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "state_claims_summary",
        "specialty_claims_summary",
        "drug_cost_summary",
    ],
)
def test_reports_read_the_prescriptions_once(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert len(re.findall(r"FileScan.*presc_raw", plan)) == 1


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("monthly_cost_per_claim_by_state", ["nppes_provider_city"]),
        ("monthly_claims_by_state", ["nppes_provider_city", "total_drug_cost"]),
        ("prescriber_drug_totals", ["nppes_provider_state"]),
    ],
)
def test_reports_on_current_versions_move_only_their_columns(spark, sf001, name, unused):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "total_claim_count" in plan and not [c for c in ["generic_name", "specialty_description", *unused] if c in plan]


def test_cost_index_moves_only_its_columns(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(queries.costs, "prescriber_cost_index", lambda current: seen.append(_plan(current)))
    queries.prescriber_cost_index(spark, sf001)
    assert "total_drug_cost" in seen[0] and "generic_name" not in seen[0] and "nppes_provider_state" not in seen[0]


def test_cleaning_starts_no_job(spark, sf001):
    raw = tables.presc_raw(spark, sf001)
    spark.sparkContext.setJobGroup("cleaning", "plans only")
    cleaning.clean_prescriptions(raw)
    cleaning.prescriber_totals(raw, "presc_state")
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("cleaning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not started
