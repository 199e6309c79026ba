"""Grouped summaries of the cleaned prescriptions.

Sums and exact prescriber counts are taken in two steps, per group and prescriber
first and then per group, so a hot group never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.plans.cleaning import CLEAN_PRESCRIPTIONS_SQL as _CLEAN
from claimlens.plans.cleaning import DECIMAL_SQL, claim_value, prescriber_totals


def _summary(presc_raw: DataFrame, key: str) -> DataFrame:
    return prescriber_totals(presc_raw, key).groupBy(key).agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.count("presc_id").alias("prescribers"),
        F.sum("claims").alias("total_claims"),
        F.sum("drug_cost").alias("total_drug_cost"),
    )


def state_claims_summary(presc_raw: DataFrame) -> DataFrame:
    """Per presc_state value (exact, NULL a value): rows, distinct prescribers,
    total claims and total readable drug cost."""
    return _summary(presc_raw, "presc_state")


def specialty_claims_summary(presc_raw: DataFrame) -> DataFrame:
    """Per specialty: distinct prescribers, rows, total claims and claims per prescriber."""
    return _summary(presc_raw, "presc_spclt").select(
        "presc_spclt",
        "prescribers",
        "fact_rows",
        "total_claims",
        (F.col("total_claims") / F.col("prescribers")).alias("claims_per_prescriber"),
    )


def drug_cost_summary(presc_raw: DataFrame) -> DataFrame:
    """Per drug: distinct prescribers, total claims, total readable cost and
    cost per claim (NULL when either total is NULL or claims are 0)."""
    s = _summary(presc_raw, "drug_name")
    per_claim = F.when(F.col("total_claims") != 0, F.col("total_drug_cost") / F.col("total_claims"))
    return s.select("drug_name", "prescribers", "total_claims", "total_drug_cost", per_claim.alias("cost_per_claim"))


def claim_count_quantiles_by_state(
    facts: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per presc_state: count of readable claim counts and approximate
    quantiles (rank error at most n / ``accuracy``). Each group keeps a
    bounded-size summary, so no group's values are gathered in one place."""
    value = claim_value(facts)
    q = F.percentile_approx(value, list(quantiles), accuracy)
    names = [f"p{round(x * 100):d}" for x in quantiles]
    return facts.groupBy("presc_state").agg(F.count(value).alias("n"), q.alias("_q")).select(
        "presc_state", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


# Reference SQL (DuckDB dialect) stating what the summaries return.
_COST_SQL = DECIMAL_SQL.format(x="total_drug_cost")

STATE_CLAIMS_SUMMARY_SQL = f"""
SELECT presc_state, count(*) AS fact_rows, count(DISTINCT presc_id) AS prescribers,
       sum(trx_cnt) AS total_claims, sum({_COST_SQL}) AS total_drug_cost
FROM ({_CLEAN}) GROUP BY presc_state
"""

SPECIALTY_CLAIMS_SUMMARY_SQL = f"""
SELECT presc_spclt, count(DISTINCT presc_id) AS prescribers, count(*) AS fact_rows,
       sum(trx_cnt) AS total_claims, sum(trx_cnt) / count(DISTINCT presc_id) AS claims_per_prescriber
FROM ({_CLEAN}) GROUP BY presc_spclt
"""

DRUG_COST_SUMMARY_SQL = f"""
SELECT drug_name, prescribers, total_claims, total_drug_cost,
       CASE WHEN total_claims <> 0 THEN total_drug_cost / total_claims END AS cost_per_claim
FROM (SELECT drug_name, count(DISTINCT presc_id) AS prescribers, sum(trx_cnt) AS total_claims,
             sum({_COST_SQL}) AS total_drug_cost
      FROM ({_CLEAN}) GROUP BY drug_name)
"""
