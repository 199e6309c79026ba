"""Prices and moves with results worked out by hand, on made-up rows."""

from __future__ import annotations

from datetime import datetime

from claimlens import queries
from claimlens.plans import history
from claimlens.tables import PRESC_COLUMNS


def _rows(spark, odd, rows):
    """Landed rows with the given fields; the others are null."""
    schema = spark.read.parquet(f"{odd}/presc_raw.parquet").select(*PRESC_COLUMNS).schema
    return spark.createDataFrame([tuple(r.get(c) for c in PRESC_COLUMNS) for r in rows], schema)


def _row(npi, month, line, city="Rome", state="GA", claims="1", cost="1", day=1):
    return {
        "npi": npi, "claim_month": month, "drug_name": "D", "source_file": "f", "line_no": line, "loaded_at": datetime(2024, 5, day),
        "nppes_provider_city": city, "nppes_provider_state": state, "total_claim_count": claims, "total_drug_cost": cost,
    }


def test_moves(spark, odd):
    rows = [
        _row("1", "2023-01", 1, " rome ", "ga"), _row("1", "2023-02", 2), _row("1", "2023-04", 3, "Macon"), _row("1", "2023-03", 4, "  "),
        _row("1", "2023-05", 5, "Rome", day=1), _row("1", "2023-05", 6, "Macon", day=2), _row("1", "2023-06", 7, "Rome", "NY"),
        _row("2", "2023-01", 8), _row("2", "2023-02", 9, None), _row(None, "2023-03", 10), _row(None, "2023-04", 11, "Macon"),
    ]
    found = history.prescriber_moves(_rows(spark, odd, rows + rows[:3])).collect()
    assert sorted(map(tuple, found)) == [
        ("1", "2023-04", "ROME", "GA", "MACON", "GA"),
        ("1", "2023-06", "MACON", "GA", "ROME", "NY"),
    ]


def test_cost_per_claim(spark, odd):
    rows = [
        _row("1", "2023-01", 1, claims=" 4", cost="10"), _row("2", "2023-01", 2, claims="1", cost="2.5"), _row("3", "2023-01", 3, claims="x"),
        _row("4", "2023-01", 4, cost="$9"), _row("5", "2023-01", 5, state=None, claims="0", cost="3"), _row("6", "2023-02", 6, claims=None),
    ]
    current = history.current_fact_versions(_rows(spark, odd, rows + rows[:2]))
    found = {tuple(r) for r in history.monthly_cost_per_claim_by_state(current).collect()}
    assert found == {("2023-01", "GA", 2, 5.0, 12.5, 2.5), ("2023-01", None, 1, 0.0, 3.0, None)}
